"""Near-duplicate documents by SimHash fingerprints a few bits apart.

Each text gets a 64-bit fingerprint of its word shingles.  Fingerprints that
differ in at most `max_bits` bits are linked, and linked documents form a
component, named by its smallest doc_id.

Candidates come from an embedding: the fingerprint is cut into 32 segments
of two bits and each segment is replaced by its number of set bits.  The
Manhattan distance of two such vectors never exceeds the number of differing
bits, so links keep to vectors at distance `max_bits` or less.  The
coordinates are dealt into `max_bits` + 3 groups; two such vectors agree in at
least three whole groups, which makes the range join an equality join on the
cells of those groups.  Candidates are then compared bit by bit.

Equal fingerprints are merged before any comparison, and a crowded cell
yields a spanning tree of its links, never all pairs.

Null, empty and blank texts have fingerprint zero.  Ids must be integers; rows
without an id belong to the component of their fingerprint, if it has one.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lagscope.llm.common import fresh_name, read_table, stored
from lagscope.llm.components import connected_components

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
SEGMENTS = 32
LOW_BITS = 0x5555555555555555
# Cells with up to this many fingerprints are compared pair by pair.
SMALL_CELL = 16
HASHES_AT_ONCE = 1 << 16


def fingerprint(text: str | None, shingle: int = SHINGLE_WORDS) -> int:
    """SimHash of a text's word shingles (A-Z lower-cased, ASCII white space)."""
    words = text.encode().lower().split() if text else []
    if not words:
        return 0
    digest = xxhash.xxh64_intdigest
    if len(words) <= shingle:
        return digest(b" ".join(words), SEED)
    ones = np.zeros(64, np.int64)
    total = len(words) - shingle + 1
    for start in range(0, total, HASHES_AT_ONCE):
        part = words[start : start + HASHES_AT_ONCE + shingle - 1]
        runs = zip(*(part[k:] for k in range(shingle)))
        hashes = np.array([digest(b" ".join(run), SEED) for run in runs], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<u8")[0])


def fingerprints(shingle: int = SHINGLE_WORDS):
    """Spark function giving the fingerprint of a text column as a long."""

    def compute(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t, shingle) for t in texts], np.uint64).view(np.int64))

    return F.pandas_udf(compute, "long")


def as_signed(bits: int) -> int:
    return bits - (1 << 64) if bits >> 63 else bits


def segment_counts(value: Column) -> Column:
    """Set bits of every two-bit segment, written in unary: 00, 01 or 11.

    In this form the Manhattan distance of two vectors is the number of bits
    in which the codes differ.
    """
    low = F.lit(LOW_BITS)
    high = F.shiftrightunsigned(value, 1).bitwiseAND(low)
    value = value.bitwiseAND(low)
    return value.bitwiseOR(high).bitwiseOR(F.shiftleft(value.bitwiseAND(high), 1))


def grid_masks(max_bits: int) -> list[int]:
    """Bit masks of every choice of three coordinate groups."""
    groups = max_bits + 3
    edges = [2 * (SEGMENTS * k // groups) for k in range(groups + 1)]
    masks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [a | b | c for a, b, c in combinations(masks, 3)]


def _near(one: np.ndarray, other: np.ndarray, max_bits: int) -> np.ndarray:
    """Whether fingerprints (columns: bits, counts) are linked.

    The distance of the segment counts bounds that of the bits from below.
    """
    near = np.bitwise_count(one[..., 1] ^ other[..., 1]) <= max_bits
    near &= np.bitwise_count(one[..., 0] ^ other[..., 0]) <= max_bits
    return near


def cell_links(cell: np.ndarray, values: np.ndarray, nodes: np.ndarray, max_bits: int) -> Iterator[np.ndarray]:
    """Links (node, node) inside runs of equal `cell`; rows are sorted by it."""
    starts = np.flatnonzero(np.r_[True, cell[1:] != cell[:-1]])
    sizes = np.diff(np.r_[starts, len(cell)])
    small = np.repeat(sizes <= SMALL_CELL, sizes)
    for shift in range(1, SMALL_CELL):
        first = np.flatnonzero((cell[shift:] == cell[:-shift]) & small[shift:])
        if not len(first):
            break
        first = first[_near(values[first], values[first + shift], max_bits)]
        yield np.column_stack([nodes[first], nodes[first + shift]])
    for start, size in zip(starts[sizes > SMALL_CELL], sizes[sizes > SMALL_CELL]):
        yield spanning_links(values[start : start + size], nodes[start : start + size], max_bits)


def spanning_links(values: np.ndarray, nodes: np.ndarray, max_bits: int) -> np.ndarray:
    """A spanning forest of the links among many fingerprints.

    Breadth first: each fingerprint is compared with those not reached yet,
    so a dense group costs little more than one pass.
    """
    left = np.arange(len(values))
    found = []
    while len(left):
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            at = queue.pop()
            near = _near(values[left], values[at], max_bits)
            reached, left = left[near], left[~near]
            queue.extend(reached)
            found.append(np.column_stack([nodes[reached], np.full(len(reached), nodes[at])]))
    return np.concatenate(found) if found else np.zeros((0, 2), np.int64)


def fingerprint_links(points: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) between `points` (bits, node) that connect all near ones."""
    counts = points.withColumn("counts", segment_counts(F.col("bits")))
    masks = F.array(*[F.lit(as_signed(m)) for m in grid_masks(max_bits)])
    cells = counts.select("*", F.posexplode(masks).alias("grid", "mask")).select(
        F.xxhash64("grid", F.col("counts").bitwiseAND(F.col("mask"))).alias("cell"), "bits", "counts", "node"
    )

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[np.ndarray] = []  # the last cell may go on in the next batch

        def links(rows: np.ndarray) -> Iterator[pd.DataFrame]:
            values = rows[:, 1:3].view(np.uint64)
            for pairs in cell_links(rows[:, 0], values, rows[:, 3], max_bits):
                if len(pairs):
                    yield pd.DataFrame(pairs, columns=["a", "b"])

        for pdf in batches:
            rows = pdf.to_numpy(np.int64)
            if not len(rows):
                continue
            last = int(np.searchsorted(rows[:, 0], rows[-1, 0]))
            if held and (last or held[-1][-1, 0] != rows[-1, 0]):
                yield from links(np.concatenate([*held, rows[:last]]))
                held = []
            elif last:
                yield from links(rows[:last])
            held.append(rows[last:])
        if held:
            yield from links(np.concatenate(held))

    together = cells.repartition("cell").sortWithinPartitions("cell")
    return together.mapInPandas(link, "a long, b long").distinct()


def near_duplicates(
    docs: DataFrame, shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """doc_id, fingerprint (16 hex digits) and component_id of every document."""
    marked = docs.select(F.col("doc_id").cast("long").alias("doc_id"), fingerprints(shingle)("text").alias("bits"))
    marked = stored(marked, "simhash-fingerprints")
    points = stored(marked.groupBy("bits").agg(F.min("doc_id").alias("node")), "simhash-points")
    links = stored(fingerprint_links(points.where("node IS NOT NULL"), max_bits), "simhash-links")
    roots = connected_components(links)
    named = points.join(roots, "node", "left").select(
        "bits", F.coalesce("root", "node").alias("component_id")
    )
    # Stored, so that a fingerprint shared by very many rows can be split in the join.
    found = marked.join(stored(named, "simhash-components"), "bits", "left")
    digits = F.lpad(F.lower(F.hex("bits")), 16, "0")
    return found.select("doc_id", digits.alias("fingerprint"), "component_id")


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    return near_duplicates(read_table(spark, data_dir, "documents"))


def keep_one_per_group(docs: DataFrame, shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Exactly one row of every group, with all columns: the one with the smallest doc_id.

    Rows are told apart by their own number, so a repeated doc_id is no link:
    of rows that repeat id and text one stays, and different texts under one id
    are judged each in its own group.  Rows without a doc_id stay only where no
    row of their group has one, and then one of them.
    """
    row = fresh_name(docs, "row")
    # Stored, so that every later read finds the same numbers.
    numbered = stored(docs.withColumn(row, F.monotonically_increasing_id()), "simhash-rows")
    groups = near_duplicates(numbered.select(F.col(row).alias("doc_id"), "text"), shingle, max_bits)
    members = numbered.select(row, "doc_id").join(groups.select(F.col("doc_id").alias(row), "component_id"), row)
    order = F.struct(F.col("doc_id").isNull(), "doc_id", row)
    kept = members.groupBy("component_id").agg(F.min(order)[row].alias(row))
    return numbered.join(kept.select(row), row, "left_semi").select(docs.columns)
