"""Document probability under a subword model, over all segmentations.

The vocabulary is that of an existing subword tokenizer; the distinct words of
the training documents give each piece its probability.  A word's probability,
seen in training or not, is the sum over every way to build it from pieces,
found by a forward recursion in log space along the word's lattice.  Pieces
never cross words, so a document's log probability is the sum over its words and
the end of the text.

Words are counted over all training documents.  Each distinct word passes
through its lattice once.  Documents then look their words up: those that make
up at least `frequent_share` of the tokens (their number is at most the
inverse of that share) in a table on every executor, all others by a join.

Null texts are empty: their only token is the end.  Every input row gives one
output row, also when ids repeat.  Without training documents all pieces are
equally likely.
"""

from __future__ import annotations

import math
import os
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import sentencepiece
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lagscope.llm.common import id_remainder, read_table, stored

VOCABULARY = "piece_bpe_32k.model"
SPACE = "▁"
SMOOTHING = 0.5
FREQUENT_SHARE = 5e-6  # at most 200,000 words
# Distinct words gathered in a worker before they are handed on.
WORDS_AT_ONCE = 400_000
SEED = 42


def words_of(text: str | None) -> list[bytes]:
    """Words between ASCII white space, with A-Z lower-cased."""
    return text.encode().lower().split() if text else []


def word_key(word: bytes) -> int:
    """The 64-bit hash that stands for a word in joins."""
    key = xxhash.xxh64_intdigest(word, SEED)
    return key - (1 << 64) if key >> 63 else key


def _count_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    trained: Counter[bytes] = Counter()
    others: set[bytes] = set()

    def found() -> pd.DataFrame:
        for word in others:
            trained.setdefault(word, 0)
        out = pd.DataFrame({"word": [w.decode() for w in trained], "count": list(trained.values())})
        trained.clear()
        others.clear()
        return out

    for pdf in batches:
        for text, training in zip(pdf["text"], pdf["training"]):
            (trained if training else others).update(words_of(text))
            if len(trained) + len(others) > WORDS_AT_ONCE:
                yield found()
    if trained or others:
        yield found()


def word_counts(docs: DataFrame, training: Column) -> DataFrame:
    """Every word of `docs` and its count in the training documents (maybe 0)."""
    rows = docs.select("text", F.coalesce(training, F.lit(False)).alias("training"))
    return rows.mapInPandas(_count_words, "word string, count long").groupBy("word").agg(F.sum("count").alias("count"))


def piece_counts(words: DataFrame, vocabulary: bytes) -> np.ndarray:
    """How often the training documents use each piece."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = sentencepiece.SentencePieceProcessor(model_proto=vocabulary)
        totals = np.zeros(tokenizer.get_piece_size())
        for pdf in batches:
            ids = tokenizer.encode(pdf["word"].tolist(), num_threads=1)
            flat = np.fromiter((i for row in ids for i in row), np.int64)
            times = np.repeat(pdf["count"].to_numpy(float), [len(row) for row in ids])
            totals += np.bincount(flat, times, len(totals))
        used = np.flatnonzero(totals)
        if len(used):
            yield pd.DataFrame({"piece": used, "count": totals[used]})

    found = words.where("count > 0").mapInPandas(count, "piece int, count double")
    size = sentencepiece.SentencePieceProcessor(model_proto=vocabulary).get_piece_size()
    totals = np.zeros(size)
    for piece, total in found.groupBy("piece").agg(F.sum("count")).collect():  # one row per piece
        totals[piece] = total
    return totals


class SubwordModel:
    """Probabilities of pieces and single bytes, and of words built from them."""

    def __init__(self, vocabulary: bytes, totals: np.ndarray):
        tokenizer = sentencepiece.SentencePieceProcessor(model_proto=vocabulary)
        logs = np.log(totals + SMOOTHING) - math.log(totals.sum() + SMOOTHING * len(totals))
        self.pieces: dict[str, float] = {}
        self.bytes = [0.0] * 256
        for i, value in enumerate(logs.tolist()):
            if tokenizer.is_byte(i):
                self.bytes[int(tokenizer.id_to_piece(i)[1:-1], 16)] = value
            elif not (tokenizer.is_control(i) or tokenizer.is_unknown(i)):
                self.pieces[tokenizer.id_to_piece(i)] = value
        self.longest = max(map(len, self.pieces), default=1)

    def word(self, word: str) -> float:
        """Log10 of the summed probability of all segmentations of a word."""
        text = SPACE + word
        pieces, longest = self.pieces, self.longest
        forward = [0.0]
        for end in range(1, len(text) + 1):
            ways = [
                forward[start] + pieces[text[start:end]]
                for start in range(max(0, end - longest), end)
                if text[start:end] in pieces
            ]
            if text[end - 1] not in pieces:  # spelt in bytes
                ways.append(forward[end - 1] + sum(self.bytes[b] for b in text[end - 1].encode()))
            best = max(ways)
            forward.append(best if len(ways) == 1 else best + math.log(sum([math.exp(w - best) for w in ways])))
        return forward[-1] / math.log(10)


PARTS = ["row", "doc_id", "summed", "key", "n", "known", "base", "lattice"]


def _words_left(rows: list[int], keys: list[int], times: list[int]) -> pd.DataFrame:
    left = {"row": rows, "doc_id": None, "summed": False, "key": keys, "n": times}
    return pd.DataFrame(left | {"known": 0, "base": 0.0, "lattice": 0.0}, columns=PARTS)


def scored_words(words: DataFrame, model: SubwordModel, total: int, distinct: int, texts: int) -> DataFrame:
    """key, word, count, base (log10 word frequency) and lattice (log10 of all ways to build it)."""

    def score(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame(
                {"key": [word_key(w.encode()) for w in batch], "lattice": [model.word(w) for w in batch]}
            )

    found = words.withColumn("s", F.pandas_udf(score, "key long, lattice double")("word"))
    frequency = F.log10((F.col("count") + 0.5) / (total + 0.5 * (distinct + 1)))
    # A token is a word with this probability, and else the end of the text.
    goes_on = math.log10((total - texts + 0.5) / (total + 1))
    lattice = F.col("s.lattice") + goes_on
    return found.select("s.key", "word", "count", frequency.alias("base"), lattice.alias("lattice"))


def score_texts(
    docs: DataFrame, training: Column, model_file: str, frequent_share: float = FREQUENT_SHARE
) -> DataFrame:
    """doc_id, n_tokens, n_known, train_tokens, base_score and score of every row.

    `training` marks the documents to learn from; `model_file` is the
    tokenizer whose pieces are used.
    """
    spark = docs.sparkSession
    with open(model_file, "rb") as file:
        vocabulary = file.read()
    words = stored(word_counts(docs, training), "lm-words")
    texts = docs.where(training).count()
    total, distinct = words.agg(F.sum("count"), F.count(F.when(F.col("count") > 0, 1))).first()
    total, distinct = (total or 0) + texts, distinct + (texts > 0)
    model = SubwordModel(vocabulary, piece_counts(words, vocabulary))
    table = stored(scored_words(words, model, total, distinct, texts), "lm-scores")

    frequent = table.where(F.col("count") >= max(1, frequent_share * total))
    lookup = {r.word.encode(): (r.base, r.lattice) for r in frequent.select("word", "base", "lattice").toLocalIterator()}
    shared = spark.sparkContext.broadcast(lookup)
    base_end = math.log10((texts + 0.5) / (total + 0.5 * (distinct + 1)))
    end = base_end, math.log10((texts + 0.5) / (total + 1)), int(texts > 0)

    def look_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """One row of sums per document, and one row per word left to join."""
        frequent = shared.value
        for pdf in batches:
            sums = []
            rows, keys, times = [], [], []
            for row, doc_id, text in zip(pdf["row"], pdf["doc_id"], pdf["text"]):
                n, (base, lattice, known) = 1, end
                before = len(keys)
                for word, count in Counter(words_of(text)).items():
                    score = frequent.get(word)
                    if score is None:
                        keys.append(word_key(word))
                        times.append(count)
                    else:
                        n += count
                        base += count * score[0]
                        lattice += count * score[1]
                rows += [row] * (len(keys) - before)
                sums.append((row, doc_id, True, word_key(str(row).encode()), n, n - 1 + known, base, lattice))
                if len(keys) > WORDS_AT_ONCE:
                    yield _words_left(rows, keys, times)
                    rows, keys, times = [], [], []
            if keys:
                yield _words_left(rows, keys, times)
            yield pd.DataFrame(sums, columns=PARTS)

    numbered = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("string"), "text")
    parts = numbered.mapInPandas(
        look_up,
        "row long, doc_id string, summed boolean, key long, n long, known long, base double, lattice double",
    )
    table = table.select("key", "count", F.col("base").alias("word_base"), F.col("lattice").alias("word_lattice"))
    either = lambda own, joined: F.sum(F.when(F.col("summed"), F.col(own)).otherwise(joined))
    scores = parts.join(table, "key", "left").groupBy("row").agg(
        F.max("doc_id").cast(docs.schema["doc_id"].dataType).alias("doc_id"),
        F.sum("n").alias("n_tokens"),
        either("known", F.when(F.col("count") > 0, F.col("n")).otherwise(0)).alias("n_known"),
        either("base", F.col("n") * F.col("word_base")).alias("base_score"),
        either("lattice", F.col("n") * F.col("word_lattice")).alias("score"),
    )
    return scores.select(
        "doc_id", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", "score"
    )


def score_documents(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Scores of every document by a model of four fifths of them.

    `tokenizers` is the folder of the vocabulary, by default $TOKENIZER_DIR.
    """
    model_file = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], VOCABULARY)
    scores = score_texts(read_table(spark, data_dir, "documents"), id_remainder(5) != 1, model_file)
    return scores.select("doc_id", (id_remainder(5) == 1).alias("held_out"), *scores.columns[1:])
