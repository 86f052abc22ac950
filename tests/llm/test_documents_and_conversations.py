"""Set-sketch components, tokenizer alignment and the prefix trie against plain versions."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import sentencepiece
from tokenizers import Tokenizer

from lagscope.llm import prefix_trie, setsketch_dedup, token_alignment


def similar_texts():
    """Made up: chains of texts with a few changed words, copies, and odd rows."""
    pick = random.Random(4)
    texts = []
    for family in range(6):
        words = [f"w{family}x{pick.randrange(300)}" for _ in range(120)]
        for _ in range(12):
            texts.append(" ".join(words))
            words = words.copy()
            for _ in range(pick.randint(1, 4)):
                words[pick.randrange(len(words))] = f"v{pick.randrange(10**6)}"
    return [*texts, texts[3], texts[3].upper(), None, "", " \n", "one", "one", "one two", "two one", "é " * 4000]


def test_components_match_all_pairs(spark, monkeypatch):
    texts = similar_texts()
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[k : k + 3]) for k in range(max(1, len(words) - 2))} if words else set())
    root = list(range(len(texts)))
    for i, one in enumerate(sets):
        for j, other in enumerate(sets[:i]):
            if one and 100 * len(one & other) >= 85 * len(one | other):
                old, new = max(root[i], root[j]), min(root[i], root[j])
                root = [new if r == old else r for r in root]
    docs = spark.createDataFrame([(k, t, 0) for k, t in enumerate(texts)], "doc_id long, text string, node int")
    for limit in (None, 600):  # the second deals every group into many tasks
        if limit:
            monkeypatch.setattr(setsketch_dedup, "HASHES_A_TASK", limit)
            monkeypatch.setattr(setsketch_dedup, "SKETCHES_A_TASK", 4)
        rows = setsketch_dedup.similar_documents(docs).collect()
        expected = {(k, len(sets[k]), root[k], root[k] == k) for k in range(len(texts))}
        assert {tuple(r) for r in rows} == expected and len(rows) == len(texts)
    assert setsketch_dedup.similar_documents(docs.where("false")).count() == 0


def test_sketches_merge_and_estimate():
    pick = np.random.default_rng(1)
    hashes = pick.integers(1 << 62, size=6000, dtype=np.uint64) * 4 + 1
    one, other = setsketch_dedup.sketch(hashes[:5000]), setsketch_dedup.sketch(hashes[1000:])
    assert (np.maximum(one, other) == setsketch_dedup.sketch(hashes)).all()
    sizes = np.array([5000])
    likely = [bool(setsketch_dedup.at_least(one, other[None], 5000, sizes, j)[0]) for j in (0.5, 0.8)]
    assert likely == [True, False]  # the similarity is 2/3


def test_alignment_matches_a_walk_over_both_sequences(spark):
    folder = os.environ["TOKENIZER_DIR"]
    files = [os.path.join(folder, f) for f in (token_alignment.BYTE_VOCABULARY, token_alignment.PIECE_VOCABULARY)]
    texts = ["The stone bridge", "über die Brücke, 1234!", "<|endoftext|> <s> 第 🙂", "a\n\n  b", "▁x", "", None, "The stone bridge", "the " * 300]
    one = Tokenizer.from_file(files[0])
    one.encode_special_tokens = True
    other = sentencepiece.SentencePieceProcessor(model_file=files[1])
    letters = token_alignment.byte_letters()
    spelt = lambda i: bytes([int(p[3:5], 16)]) if other.is_byte(i) and (p := other.id_to_piece(i)) else other.id_to_piece(i).replace("▁", " ").encode()
    expected, counts = {}, Counter()
    for k, text in enumerate(texts):
        a = one.encode(" " + text, add_special_tokens=False).ids if text else []
        b = other.encode(text) if text else []
        bytes_a, bytes_b = [bytes(letters[c] for c in one.id_to_token(i)) for i in a], [spelt(i) for i in b]
        links, groups = [], []
        if text and b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode():
            owner_b = [j for j, token in enumerate(bytes_b) for _ in token]
            owner_a = [i for i, token in enumerate(bytes_a) for _ in token]
            links = [(a[i], b[j]) for i, j in sorted(set(zip(owner_a, owner_b)))]
            start_a = start_b = 0
            for at in range(len(owner_a)):
                last = at + 1 == len(owner_a)
                if last or (owner_a[at] != owner_a[at + 1] and owner_b[at] != owner_b[at + 1]):
                    groups.append((a[start_a : owner_a[at] + 1], b[start_b : owner_b[at] + 1]))
                    start_a, start_b = owner_a[at] + 1, owner_b[at] + 1
        else:
            a = b = []
        expected[k] = a, b, groups, links
        counts.update(set(links))
    top = defaultdict(int)
    for (i, _), n in counts.items():
        top[i] = max(top[i], n)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    for block_links in (token_alignment.BLOCK_LINKS, 20):
        rows = token_alignment.align_tokens(docs, *files, block_links=block_links).collect()
        assert len(rows) == len(texts)
        for row in rows:
            a, b, groups, links = expected[row.doc_id]
            text = ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)
            assert tuple(row)[1:] == (
                len(a), len(b), len(groups), len(links), sum(counts[x] == top[x[0]] for x in links),
                sum(counts[x] for x in links), hashlib.sha256(text.encode()).hexdigest() if groups else "",
            )
    assert token_alignment.align_tokens(docs.where("false"), *files).count() == 0


def test_trie_matches_a_dictionary_of_prefixes(spark):
    pick = random.Random(6)
    talks = {}  # made-up conversations, many with a common beginning
    for ident in range(90):
        talks[ident] = [(pick.choice(["user", "assistant"]), pick.choice(["", "hello", "ähm"])) for _ in range(pick.randint(0, 6))]
    turns = [(c, k, *turn) for c, talk in talks.items() for k, turn in enumerate(talk)]
    turns = [(c, k or None, role, text or None) for c, k, role, text in turns] + [(None, 1, "user", "lost")]
    members, children = defaultdict(list), defaultdict(set)
    for ident, talk in talks.items():
        for depth in range(len(talk) + 1):
            members[tuple(talk[:depth])].append(ident)
            if depth:
                children[tuple(talk[: depth - 1])].add(tuple(talk[:depth]))
    leaves, saved, expected = {}, {}, Counter()
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = sum(saved[c] for c in children[node]) + ((len(members[node]) - 1) * len(node[-1][1]) if node else 0)
        ends = ",".join(str(c) for c in members[node] if len(talks[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        expected[
            min(members[node]), len(node), parent, len(members[node]), len(children[node]), leaves[node], saved[node],
            hashlib.sha256(ends.encode()).hexdigest(),
        ] += 1
    rows = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    ids = spark.createDataFrame([(c,) for c in talks], "conv_id long")
    for size in (50_000, 7):
        assert Counter(map(tuple, prefix_trie.prefix_trie(rows, ids, shard_paths=size).collect())) == expected
    assert prefix_trie.prefix_trie(rows.where("false")).count() == 0
