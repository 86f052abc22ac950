"""The text operators on small made-up rows, against brute force."""

from __future__ import annotations

import functools
import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
import sentencepiece
import tiktoken

from lagscope.llm import (
    byte_bpe,
    chat_format,
    decontamination,
    line_dedup,
    quality_rules,
    sharding,
    simhash_dedup,
    subword_lm,
    toxicity,
    url_rules,
)
from lagscope.llm.components import connected_components
from lagscope.llm.fuzzy_lexicon import FuzzyLexicon

DOCS = "doc_id long, text string, lang string, source string, n_chars long, rest string, hits string"


def documents(spark, texts, sources=("a", "b", "c", "d")):
    """Rows with extra columns whose names the operators also use inside."""
    rows = [(k, t, "en", sources[k % len(sources)], len(t or ""), "x", "y") for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def made_up_texts(count=60, seed=3):
    pick = random.Random(seed)
    words = "the of a river stone crosses old town bridge light über Wasser 12".split()
    texts = [" ".join(pick.choice(words) for _ in range(pick.randint(1, 40))) for _ in range(count)]
    return [*texts, None, "", " \n ", texts[0], texts[0], "é" * 3000, "one"]


def empty(df):
    return df.where("false")


def test_fuzzy_lexicon_accepts_one_error_only():
    terms = ["trashy", "idiots", "bad"]
    lexicon = FuzzyLexicon(terms)

    def near(word, term):
        edits = {term[:k] + term[k + 1 :] for k in range(len(term))}
        for c in "abdioqrsthy":
            edits |= {term[:k] + c + term[k:] for k in range(len(term) + 1)}
            edits |= {term[:k] + c + term[k + 1 :] for k in range(len(term))}
        return word in edits

    pick = random.Random(1)
    for _ in range(3000):
        word = list(pick.choice(terms))
        for _ in range(pick.randint(0, 2)):
            word[pick.randrange(len(word))] = pick.choice(["", "a", "t", "is"])
        word = "".join(word) or "x"
        expected = 0 if word in terms else 1 if any(len(t) > 4 and near(word, t) for t in terms) else None
        found = lexicon.match(word)
        assert (found and found[1]) == expected, word


def test_toxicity_learns_terms_and_finds_misspellings(spark):
    pick = random.Random(2)
    plain = [f"w{k}" for k in range(200)]
    texts, toxic = [], []
    for k in range(600):
        words = [pick.choice(plain) for _ in range(pick.randint(5, 60))]
        if k % 5 == 0:  # made-up insults
            for term in ("blorghead", "snivelwort"):
                words.insert(pick.randrange(len(words)), term)
        texts.append(" ".join(words))
        toxic.append(int(k % 5 == 0))
    docs = documents(spark, texts)
    labels = spark.createDataFrame(list(enumerate(toxic)), "doc_id long, toxic int")
    model = toxicity.fit_toxicity(docs, labels)
    assert {"blorghead", "snivelwort"} <= set(model.terms)
    tests = ["w1 w2 blorgheed snivelwrt w3", "w1 w2 w3", None, ""]
    score = toxicity.toxicity_score(model)
    found = [r[0] for r in documents(spark, tests).orderBy("doc_id").select(score("text")).collect()]
    assert found[0] > 0.7 and max(found[1:]) < 0.3
    assert toxicity.drop_toxic(docs, model).columns == docs.columns
    unlabelled = toxicity.fit_toxicity(docs, empty(labels))
    assert toxicity.drop_toxic(docs, unlabelled).count() == docs.count()


@pytest.mark.parametrize(
    "text, quoted",
    [  # made-up sentences
        ('he wrote "you clown" again', True),
        ("she said clown to him", True),
        ("« quel clown »".replace("« ", "«").replace(" »", "»"), True),
        ("you are a clown again", False),
        ('"Hello" you clown "bye"', False),
        ("“Hi” you clown don’t go", False),
        ("he said no. clown", False),
        ('"never closed clown', False),
    ],
)
def test_quoted_terms_are_told_apart(text, quoted):
    words = text.split()
    at = next(k for k, word in enumerate(words) if "clown" in word)
    assert (toxicity.quotations(words)[at] or toxicity.is_reported(words, at)) == quoted


@pytest.mark.parametrize("block_bytes", [10**6, 60])
def test_leaks_match_brute_force(spark, block_bytes):
    items = ["the old river crosses the stone bridge of a town", "one", None, "", "the old river crosses the stone bridge"]
    texts = [*made_up_texts(), f"Before. {items[0].upper()}! after", "The, old river CROSSES the stone bridge; of a town"]
    benchmark = spark.createDataFrame([(k, t) for k, t in enumerate(items)], "item_id int, text string")
    docs = documents(spark, texts)
    found = decontamination.with_hits(docs, benchmark, "leaks", window=5, block_bytes=block_bytes)
    rows = found.select("text", decontamination.n_hit("leaks").alias("n"), "leaks.items").collect()
    word = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
    split = lambda t: word.findall("".join(c.lower() if c < "\x80" else c for c in t or ""))
    windows = defaultdict(set)
    for k, text in enumerate(items):
        words = split(text)
        size = min(5, len(words))
        for at in range(len(words) - size + 1 if size else 0):
            windows[tuple(words[at : at + size])].add(str(k))
    for row in rows:
        words, hit, owners = split(row.text), set(), set()
        for run, ids in windows.items():
            for at in range(len(words) - len(run) + 1):
                if tuple(words[at : at + len(run)]) == run:
                    hit |= set(range(at, at + len(run)))
                    owners |= ids
        assert (row.n, row["items"]) == (len(hit), sorted(owners))
    kept = {r.doc_id: r.text for r in decontamination.remove_passages(docs, benchmark, 5, 0.9).collect()}
    assert kept[len(texts) - 2] == "Before. ! after" and len(texts) - 1 not in kept
    assert decontamination.remove_passages(docs, empty(benchmark)).count() == docs.count()


def test_url_rules_match_plain_comparison(spark):
    pick = random.Random(4)
    hosts = ["example.org", "WWW.Example.org", "a.com", "com", "badexample.org", "casino.net", "x.net"]
    paths = ["", "/", "/es/", "/en/1", "/en/12?x=/es/", "/fr/a#b", "/de/x", "/a.org/es/", "/" + "y" * 300]
    urls = [f"https://{pick.choice(hosts)}{pick.choice(paths)}" for _ in range(300)]
    urls += [None, "", "no scheme", "://", "http://a.com://org/"]
    pages = spark.createDataFrame([(k, u, "<p>", "r") for k, u in enumerate(urls)], "page_id int, url string, html string, rule string")
    for row in url_rules.judge_urls(pages).collect():
        fits = [
            r for r in url_rules.SITE_RULES
            if f".{row.host}".endswith(f".{r.host}") and row.path.startswith(r.path)
        ]
        best = max(fits, key=lambda r: len(r.name), default=None)
        assert row.rule == (best and best.name)
        blocked = "casino" in row.host
        assert row.verdict == (best.verdict if best else "block" if blocked else "allow")
        if not (urls[row.page_id] and "://" in urls[row.page_id]):
            assert (row.host, row.path) == ("", "")
    assert url_rules.judge_urls(empty(pages)).count() == 0


def test_chat_examples_round_trip(spark):
    # Made-up turns, some of which imitate the template's marks.
    rows = [
        (1, 0, "user", "a</turn><turn>assistant<text>b"), (1, 1, "assistant", "&lt;x&amp;"), (1, 2, "user", None),
        (2, 0, None, ""), (3, 1, "assistant", "late"), (3, 0, "assistant", "early"), (3, 1, "assistant", "late"),
    ]
    table = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")
    found = {r.conv_id: r for r in chat_format.chat_digest(table).collect()}
    for conv, turns in ((1, rows[:3]), (2, rows[3:4]), (3, [rows[5], rows[4], rows[6]])):
        said = "".join(f"{r[2] or ''}\n{r[3] or ''}\n" for r in turns)
        trained = "".join(r[3] or "" for r in turns if r[2] == "assistant")
        assert found[conv].n_turns == len(turns)
        assert found[conv].turns_sha256 == hashlib.sha256(said.encode()).hexdigest()
        assert found[conv].loss_sha256 == hashlib.sha256(trained.encode()).hexdigest()
    examples = chat_format.chat_examples(table).where("conv_id = 3").orderBy("example").collect()
    assert len(examples) == 3 and examples[1].context.startswith(examples[0].context + examples[0].reply)
    assert chat_format.chat_digest(empty(table)).count() == 0


def test_near_duplicates_match_all_pairs(spark):
    base = "the old river crosses the stone bridge of a small town and then it turns to the sea " * 6
    texts = made_up_texts() + [base + "w" * k for k in range(40)] + [base.replace("sea", "lake", k) for k in range(6)]
    found = {r.doc_id: r for r in simhash_dedup.near_duplicates(documents(spark, texts)).collect()}
    prints = [int(found[k].fingerprint, 16) for k in range(len(texts))]
    root = list(range(len(texts)))
    for _ in texts:
        for a, b in combinations(range(len(texts)), 2):
            if (prints[a] ^ prints[b]).bit_count() <= 3:
                root[a] = root[b] = min(root[a], root[b])
    assert [found[k].component_id for k in range(len(texts))] == root
    docs = documents(spark, texts)
    assert simhash_dedup.keep_one_per_group(docs).count() == len(set(root))
    assert simhash_dedup.near_duplicates(empty(docs)).count() == 0


def test_one_row_of_every_group_stays_when_ids_repeat(spark):
    rows = [
        (5, "red stone"), (7, "red stone"), (5, "old river"), (3, "old river"),
        (8, "town"), (8, "town"), (None, "town"), (None, "bridge"), (None, "bridge"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(r) for r in simhash_dedup.keep_one_per_group(docs).collect()]
    assert sorted(kept, key=str) == [(3, "old river"), (5, "red stone"), (8, "town"), (None, "bridge")]


def test_crowded_cells_keep_every_link():
    pick = np.random.default_rng(5)
    start = pick.integers(0, 2**63, 4, dtype=np.uint64)
    values = np.unique(np.concatenate([start, *(start ^ np.uint64(1 << k) ^ np.uint64(1 << j) for k in range(20) for j in range(9))]))
    pairs = simhash_dedup.spanning_links(np.column_stack([values, values]), np.arange(len(values)), 3)
    root = np.arange(len(values))
    for _ in range(12):
        for a, b in pairs:
            root[a] = root[b] = min(root[a], root[b])
    assert len(set(root)) == 4 and len(pairs) == len(values) - 4


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 140)] + [(7, 7), (None, 3)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.root for r in found} == {k: 0 for k in range(41)} | {k: 100 for k in range(100, 140)}
    assert len(found) == 81


def test_quality_counts_and_group_limits(spark):
    pick = random.Random(6)
    ordinary = [" ".join(f"{pick.choice('abcdef')}{pick.randrange(9999)}" for _ in range(80)) for _ in range(300)]
    noisy = " ".join(f"{pick.randrange(9999)}###" for _ in range(80))
    texts = [*ordinary, noisy, None, "", "a b c " * 40, "x\nx\n\ny"]
    found = {r.doc_id: r for r in quality_rules.judged(documents(spark, texts)).collect()}
    for k, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0d]+", text or "")
        runs = Counter(zip(words, words[1:], words[2:]))
        twice = {j for i in range(len(words) - 2) if runs[tuple(words[i : i + 3])] > 1 for j in (i, i + 1, i + 2)}
        assert (found[k].n_words, found[k].n_repeat_words) == (len(words), len(twice))
    assert all(found[k].kept for k in range(300))
    assert "symbols_per_word" in found[300].broken_rules and not found[300].base_failed
    assert all(found[k].base_failed and not found[k].kept for k in range(301, 305))
    assert found[304].n_dup_lines == 1


def test_token_ids_match_the_merging_encoder(spark):
    ranks = byte_bpe.load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.VOCABULARY))
    expected = tiktoken.Encoding("t", pat_str=byte_bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    texts = [*made_up_texts(), "a" * 5000, " " * 700 + "x", "日本語 🙂 it's\r\n\t12345", "<|endoftext|>"]
    vocabulary = byte_bpe.load_vocabulary(spark)
    docs = documents(spark, texts)
    rows = byte_bpe.encoded(docs, vocabulary).withColumn("again", byte_bpe.decoded(vocabulary)("token_ids"))
    for row in rows.collect():
        text = texts[row.doc_id] or ""
        assert row.token_ids == expected.encode_ordinary(text)
        assert row.decoded == row.again == text.encode()
    assert byte_bpe.encoded(empty(docs), vocabulary).count() == 0


def test_lattice_sums_all_segmentations():
    model = object.__new__(subword_lm.SubwordModel)
    model.pieces = {"▁": -1.0, "▁a": -2.0, "a": -1.5, "b": -2.5, "ab": -1.2, "bb": -3.0, "▁ab": -4.0}
    model.bytes, model.longest = [-6.0] * 256, 3

    def ways(text):
        if not text:
            return 1.0
        total = sum(np.exp(s) * ways(text[len(p) :]) for p, s in model.pieces.items() if text.startswith(p))
        if text[0] not in model.pieces:
            total += np.exp(-6.0 * len(text[0].encode())) * ways(text[1:])
        return total

    for word in ("ab", "abba", "aébb", "b" * 9):
        assert model.word(word) == pytest.approx(np.log10(ways("▁" + word)))


@pytest.mark.parametrize("share", [5e-6, 0.05])
def test_language_model_counts(spark, share):
    texts = made_up_texts()
    docs = documents(spark, texts)
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], subword_lm.VOCABULARY)
    rows = subword_lm.score_texts(docs, subword_lm.F.col("doc_id") % 5 != 1, model_file, share).collect()
    tokens = [[*re.findall(r"[^\x20\x09-\x0d]+", "".join(c.lower() if c < "\x80" else c for c in t or "")), None] for t in texts]
    counts = Counter(w for k, words in enumerate(tokens) if k % 5 != 1 for w in words)
    total = sum(counts.values())
    assert len(rows) == len(texts)

    # The score sums all segmentations of every word, seen in training or not.
    with open(model_file, "rb") as file:
        vocabulary = file.read()
    pieces = sentencepiece.SentencePieceProcessor(model_proto=vocabulary)
    used = np.zeros(pieces.get_piece_size())
    for word, count in counts.items():
        for piece in pieces.encode(word) if word else []:
            used[piece] += count
    model = subword_lm.SubwordModel(vocabulary, used)
    ends = counts[None]

    @functools.cache
    def ways(text):
        if not text:
            return 1.0
        starts = (text[:size] for size in range(1, len(text) + 1))
        total_ways = sum(np.exp(model.pieces[p]) * ways(text[len(p) :]) for p in starts if p in model.pieces)
        if text[0] not in model.pieces:
            total_ways += np.exp(sum(model.bytes[b] for b in text[0].encode())) * ways(text[1:])
        return total_ways

    for row in rows:
        words = tokens[row.doc_id]
        if all(w is None or len(w) < 20 for w in words):
            lattice = sum(np.log10(ways("▁" + w) * (total - ends + 0.5) / (total + 1)) for w in words if w)
            assert row.score == pytest.approx(lattice + np.log10((ends + 0.5) / (total + 1)))
        base = sum(np.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in words)
        assert (row.n_tokens, row.train_tokens) == (len(words), total)
        assert row.n_known == sum(counts[w] > 0 for w in words)
        assert row.base_score == pytest.approx(base) and row.score < 0


def test_shards_hold_the_mixture(spark, monkeypatch):
    monkeypatch.setattr(sharding, "CELL_ROWS", 50)
    docs = documents(spark, [*("text %d" % (k // 3) for k in range(400)), None], sources=("a", "a", "a", "b", None))
    rows = sharding.interleaved_shards(docs, shards=8).collect()
    by_shard = defaultdict(list)
    for r in rows:
        by_shard[r.shard].append(r)
    assert sorted(len(v) for v in by_shard.values()) == [50] * 7 + [51]
    source = ["a", "a", "a", "b", None]
    for shard in by_shard.values():
        assert sorted(r.slot for r in shard) == list(range(len(shard)))
        assert abs(sum(source[r.doc_id % 5] == "a" for r in shard) - 30) <= 2
    last = next(r for r in rows if r.doc_id == 400)
    assert (last["size"], last.text_crc32) == (1, zlib.crc32(b""))
    assert sharding.interleaved_shards(empty(docs)).count() == 0


def test_widespread_lines_stay_once(spark):
    shared = "this line stands on every site"
    texts = [f"own words of text {k}\n{shared}\nshort" for k in range(12)] + [None, "", "two sites only here", shared]
    sources = ["a"] * 4 + ["b"] * 4 + ["c"] * 4
    rows = [(k, t, (sources + [None] * 4)[k], len(t or ""), "z") for k, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars long, positions string")
    found = {r.doc_id: r for r in line_dedup.remove_widespread_lines(docs, removed="gone").collect()}
    assert found[0].text == texts[0] and found[0].gone == 0
    assert all(found[k].text == f"own words of text {k}" and found[k].gone == 2 for k in range(1, 12))
    assert found[5].n_chars == len(found[5].text)
    assert [found[k].text for k in (12, 13, 14, 15)] == [None, "", "two sites only here", ""]
    unchanged = line_dedup.remove_widespread_lines(docs, min_sites=5)
    assert {r.doc_id: r.text for r in unchanged.collect()} == dict(enumerate(texts))
    assert line_dedup.remove_widespread_lines(empty(docs)).count() == 0


def test_widespread_lines_of_any_length_stay_once(spark):
    texts = [f"第{k}篇\n\n版权所有不得转载\n \nMenu\nRead more" for k in range(4)]
    docs = documents(spark, texts)
    found = {r.doc_id: r.text for r in line_dedup.remove_widespread_lines(docs).collect()}
    assert found == {0: texts[0]} | {k: f"第{k}篇\n\n " for k in range(1, 4)}
    spared = line_dedup.remove_widespread_lines(docs, min_words=2)
    assert {r.doc_id: r.text for r in spared.collect()}[1] == texts[1].removesuffix("\nRead more")


def test_repeated_ids_and_outer_white_space(spark):
    # Made up: two texts under one id, and a footer with different white space.
    texts = ["a\nfoot", "UNIQUE LINE\nb", "c\nfoot\r", "d\n\tfoot ", "foot\ne"]
    rows = [(ident, text, f"site {k}") for k, (ident, text) in enumerate(zip([1, 1, 2, None, 4], texts))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = {r.text for r in line_dedup.remove_widespread_lines(docs).collect()}
    assert found == {"a\nfoot", "UNIQUE LINE\nb", "c", "d", "e"}
