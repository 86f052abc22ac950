"""Removing lines that spread over many sites.

A line is boilerplate when it stands on at least `min_sites` different sites
(values of `source`).  Sites are counted with one HyperLogLog sketch per line
hash; sketches merge while rows are aggregated, so a line found everywhere
costs no more than any other.  Lines whose estimate is close to the threshold
are counted exactly.

The first occurrence (smallest doc_id, null last, then position) stays, so the corpus
keeps every text once.  Every line that is not blank counts, however short; a
larger `min_words` spares lines of fewer words, which are told apart by white
space.

Lines that differ only in white space at their ends are the same line.  A null
source is one nameless site.  Null texts stay null.  Rows are told apart by
their own number, so a repeated or missing doc_id mixes up no texts.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lagscope.llm.common import fresh_name, read_table, stored, with_new_text

MIN_SITES = 3
MIN_WORDS = 1
SKETCH_LOG_SIZE = 12  # 4,096 registers: about 1.6% standard error
# Estimates this far from the threshold, relative to it, are trusted.
MARGIN = 0.1
KEY = ["line", "check"]
# What Unicode counts as white space around a line.
OUTER_SPACE = r"(?U)^\s+|\s+$"


def line_rows(docs: DataFrame, row: str, min_words: int) -> DataFrame:
    """row, doc_id, site, position and hashes of every line with enough words.

    `row` names the column that numbers the rows of `docs`.
    """
    lines = docs.select(
        F.col(row).alias("row"),
        "doc_id",
        F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")).alias("site"),
        F.posexplode(F.split("text", "\n")).alias("position", "content"),
    )
    content = F.regexp_replace("content", OUTER_SPACE, "")
    enough = F.col("content").rlike(r"^\s*" + r"\S+\s+" * (min_words - 1) + r"\S")
    # Two hashes: 96 bits keep different lines apart at any corpus size.
    return lines.where(enough).select(
        "row", "doc_id", "site", "position", F.xxhash64(content).alias("line"), F.hash(content).alias("check")
    )


def place() -> Column:
    """Where a line stands, in the order in which its first occurrence is chosen."""
    return F.struct(F.isnull("doc_id").alias("nameless"), "doc_id", "row", "position")


def widespread_lines(lines: DataFrame, min_sites: int) -> DataFrame:
    """Keys of the lines on at least `min_sites` sites, with their first place."""
    spread = lines.groupBy(*KEY).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", SKETCH_LOG_SIZE)).alias("sites"),
        F.min(place()).alias("first"),
    )
    slack = max(1, round(MARGIN * min_sites))
    spread = stored(spread.where(F.col("sites") >= min_sites - slack), "line-spread")
    close = F.col("sites") <= min_sites + slack
    exact = (
        lines.join(spread.where(close).select(*KEY), KEY, "left_semi")
        .groupBy(*KEY)
        .agg(F.count_distinct("site").alias("exact"))
        .where(F.col("exact") >= min_sites)
    )
    counted = spread.where(close).join(exact.select(*KEY), KEY)
    return spread.where(~close).unionByName(counted).select(*KEY, "first")


def repeated_positions(docs: DataFrame, row: str, min_sites: int, min_words: int) -> DataFrame:
    """Per row, the positions of lines to remove."""
    lines = stored(line_rows(docs, row, min_words), "lines")
    widespread = stored(widespread_lines(lines, min_sites), "widespread-lines")
    found = lines.join(widespread, KEY).where(~place().eqNullSafe(F.col("first")))
    return found.groupBy("row").agg(F.collect_set("position").alias("positions"))


def _without_lines(texts: pd.Series, positions: pd.Series) -> pd.Series:
    out = []
    for text, drop in zip(texts, positions):
        if text is not None:
            unwanted = set(drop.tolist())
            text = "\n".join(line for k, line in enumerate(text.split("\n")) if k not in unwanted)
        out.append(text)
    return pd.Series(out, dtype=object)


def remove_widespread_lines(
    docs: DataFrame, min_sites: int = MIN_SITES, min_words: int = MIN_WORDS, removed: str | None = None
) -> DataFrame:
    """`docs` without repeated widespread lines in `text`; all rows and columns stay.

    n_chars, where present, is that of the new text.  `removed` names an
    added column with the number of lines taken out.
    """
    name, row = fresh_name(docs, "positions"), fresh_name(docs, "row")
    # Stored, so that every later read finds the same numbers.
    numbered = stored(docs.withColumn(row, F.monotonically_increasing_id()), "line-documents")
    places = repeated_positions(numbered, row, min_sites, min_words)
    marked = numbered.join(places.withColumnsRenamed({"positions": name, "row": row}), row, "left")
    if removed:
        marked = marked.withColumn(removed, F.when(F.col(name).isNull(), 0).otherwise(F.size(name)))
    # Only texts that lose lines are sent to Python.
    affected = F.when(F.col(name).isNotNull(), F.col("text"))
    shorter = F.pandas_udf(_without_lines, "string")(affected, name)
    return with_new_text(marked, shorter).select(*docs.columns, *([removed] if removed else []))


def clean_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without lines repeated from other sites, and how many went."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    return remove_widespread_lines(docs, removed="n_removed_lines")
