"""Quality rules whose thresholds follow each language and source.

Every text is measured once.  Two fixed rules reject texts that are far too
short or mostly repeat themselves.  For everything else the limits come from
the corpus: quantile sketches of each measure per (lang, source) give an
ordinary range, and documents outside the range of their own group go.
Sketches merge, so the range of the whole language costs no further pass over
the texts.  It is mixed into each group's own range, the less the more texts
the group has.

Null and empty texts have no words and fail the fixed rules.  Null languages
and sources form groups of their own.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lagscope.llm.common import read_table, stored

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
SKETCH_K = 1000  # about 0.3% rank error
# The range of the language counts as much as this many texts of the group.
LANGUAGE_WEIGHT = 200
# A limit lies this many quartile ranges beyond the quartile, plus the margin
# that a measure always grants.
FENCE = 4.0
MARGINS = {"symbols_per_word": 0.15, "capital_share": 0.08, "repeated_share": 0.15, "duplicate_lines": 0.25}
LENGTH_MARGIN = 1.0

SYMBOLS = b"#*$%&|<>"
CAPITALS = bytes(range(0x41, 0x5B))
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals"]


def repeated_words(words: list[bytes]) -> int:
    """Words inside three-word windows that the text holds twice or more."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    counts = Counter(windows)
    twice = np.fromiter((counts[w] > 1 for w in windows), bool, len(windows))
    covered = np.zeros(len(words), bool)
    for shift in range(3):
        covered[shift : shift + len(twice)] |= twice
    return int(covered.sum())


def text_counts(text: str | None) -> tuple[int, ...]:
    """The COUNTS of one text; words are separated by ASCII white space."""
    if not text:
        return (0,) * len(COUNTS)
    data = text.encode()
    words = data.split()
    blanks = sum(map(text.count, " \t\n\v\f\r"))
    lines = [line for line in data.split(b"\n") if line.strip()]
    return (
        len(words),
        len(text) - blanks,
        len(data) - len(data.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
        len(lines),
        len(data) - len(data.translate(None, CAPITALS)),
    )


def _count_batch(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([text_counts(t) for t in texts], columns=COUNTS, dtype="int64")


def measured(docs: DataFrame) -> DataFrame:
    """doc_id, lang, source, the COUNTS and the measures of every text."""
    count = F.pandas_udf(_count_batch, ", ".join(f"{c} long" for c in COUNTS))
    # Prefixed, so that null groups match in the join below.
    group = lambda c: F.coalesce(F.concat(F.lit("="), F.col(c).cast("string")), F.lit("")).alias(c)
    rows = docs.select("doc_id", group("lang"), group("source"), count("text").alias("n"))
    words = F.greatest("n_words", F.lit(1))
    return rows.select("doc_id", "lang", "source", "n.*").select(
        "*",
        (F.col("n_symbols") / words).alias("symbols_per_word"),
        (F.col("n_capitals") / F.greatest("word_chars", F.lit(1))).alias("capital_share"),
        (F.col("n_repeat_words") / words).alias("repeated_share"),
        (F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1))).alias("duplicate_lines"),
        (F.col("word_chars") / words).alias("word_length"),
    )


def base_failed() -> Column:
    repeated = 100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    return (F.col("n_words") < MIN_WORDS) | repeated


def adaptive_limits(texts: DataFrame) -> DataFrame:
    """Per lang and source: the upper limit of each measure, and the lower one of word_length."""
    names = [*MARGINS, "word_length"]
    sketches = texts.groupBy("lang", "source").agg(
        F.count("*").alias("texts"), *[F.kll_sketch_agg_double(c, F.lit(SKETCH_K)).alias(c) for c in names]
    )
    by_language = sketches.groupBy("lang").agg(*[F.kll_merge_agg_double(c).alias(f"all_{c}") for c in names])
    both = sketches.join(by_language, "lang")
    own = F.col("texts") / (F.col("texts") + LANGUAGE_WEIGHT)
    quartile = lambda sketch, p: F.kll_sketch_get_quantile_double(sketch, F.lit(p))
    limits = []
    for c in names:
        low, high = (own * quartile(c, p) + (1 - own) * quartile(f"all_{c}", p) for p in (0.25, 0.75))
        reach = FENCE * (high - low) + MARGINS.get(c, LENGTH_MARGIN)
        limits.append((high + reach).alias(f"most_{c}"))
        if c == "word_length":
            limits.append((low - reach).alias(f"least_{c}"))
    return both.select("lang", "source", *limits)


def judged(docs: DataFrame) -> DataFrame:
    """Counts of every document, base_failed, the broken adaptive rules, and kept."""
    texts = stored(measured(docs).withColumn("base_failed", base_failed()), "quality-counts")
    limits = adaptive_limits(texts.where("n_words > 0"))
    rows = texts.join(limits, ["lang", "source"], "left")
    broken = [F.when(F.col(c) > F.col(f"most_{c}"), F.lit(c)) for c in [*MARGINS, "word_length"]]
    broken.append(F.when(F.col("word_length") < F.col("least_word_length"), F.lit("word_length")))
    rows = rows.withColumn("broken_rules", F.array_compact(F.array(*broken)))
    return rows.select(
        "doc_id", *COUNTS[:5], "base_failed",
        (~F.col("base_failed") & (F.size("broken_rules") == 0)).alias("kept"), "broken_rules",
    )


def judge_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return judged(read_table(spark, data_dir, "documents"))
