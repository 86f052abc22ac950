"""Near-duplicate documents by the Jaccard similarity of their word shingles.

Each set of shingles is summed up in a SetSketch: every register holds the
smallest of the set's hash values under one hash function, on an exponential
scale and cut off at both ends.  Sketches of parts merge by taking the larger
registers, which is how long texts are sketched piece by piece.

1. Equal sets are merged first.  Registers are cut into bands, and sets that
   agree in a whole band meet.  Pairs of similarity 0.85 share none of the 32
   bands in fewer than one case in 100 million.
2. Where two sets meet, a likelihood estimate from their registers and sizes
   says whether they can be similar enough, with six standard errors to spare.
   The links found this way form loose groups.
3. Inside a loose group the full sets are compared, and only confirmed links
   count.

Neither step lists all pairs of a group: both look for a spanning forest,
comparing each member only with those not reached yet.  Large groups are dealt
into blocks that are compared two at a time.

Texts without words, and null texts, have an empty set and are linked with
nothing.  Ids must be integers.  Rows that repeat an id are one document; rows
without an id belong to the component of their set, if it has one.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lagscope.llm.common import read_table, stored
from lagscope.llm.components import connected_components
from lagscope.llm.group_work import meetings, task_runs

SHINGLE_WORDS = 3
SIMILARITY = 0.85
SEED = 42
BANDS, BAND_ROWS = 32, 5
REGISTERS = BANDS * BAND_ROWS
# Register scale: values are exponentials of this rate, on a logarithmic scale of this base.
RATE, BASE = 20.0, 1.001
TOP = (1 << 16) - 1
# Hash values sketched at once, and the most that a task compares with one another.
HASHES_AT_ONCE = 1 << 11
SKETCHES_A_TASK = 20_000
HASHES_A_TASK = 1_500_000
# One odd multiplier for each register's hash function.
MULTIPLIERS = np.random.default_rng(SEED).integers(1 << 62, size=REGISTERS, dtype=np.uint64) * 2 + 1


def shingle_hashes(text: str | None, shingle: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted 64-bit hashes of a text's distinct shingles (A-Z lower-cased, ASCII white space)."""
    words = text.encode().lower().split() if text else []
    if not words:
        return np.zeros(0, np.uint64)
    runs = zip(*(words[k:] for k in range(shingle))) if len(words) > shingle else [words]
    return np.unique(np.fromiter((xxhash.xxh64_intdigest(b" ".join(run), SEED) for run in runs), np.uint64))


def sketch(hashes: np.ndarray) -> np.ndarray:
    """The registers of a set that is not empty."""
    registers = np.zeros(REGISTERS, np.uint16)
    for start in range(0, len(hashes), HASHES_AT_ONCE):
        least = (hashes[start : start + HASHES_AT_ONCE, None] * MULTIPLIERS).min(0)
        exponential = -np.log1p(-(least.astype(np.float64) + 0.5) / 2.0**64) / RATE
        part = np.floor(1 - np.log(exponential) / math.log(BASE))
        registers = np.maximum(registers, np.clip(part, 0, TOP).astype(np.uint16))
    return registers


def at_least(one: np.ndarray, others: np.ndarray, size: int, sizes: np.ndarray, similarity: float) -> np.ndarray:
    """Whether the most likely similarity of one sketch to each of the others reaches `similarity`.

    The likelihood of the counts of larger, smaller and equal registers has a
    single peak, so its slope at `similarity` tells on which side the peak lies.
    """
    larger, smaller = (one > others).sum(1), (one < others).sum(1)
    equal = len(one) - larger - smaller
    u, v = size / (size + sizes), sizes / (size + sizes)
    step = (BASE - 1) / BASE
    rest = [1 - step * np.maximum(u - v * similarity, 1e-9), 1 - step * np.maximum(v - u * similarity, 1e-9)]
    p_larger, p_smaller = (-np.log(r) / math.log(BASE) for r in rest)
    d_larger, d_smaller = -v * step / math.log(BASE) / rest[0], -u * step / math.log(BASE) / rest[1]
    slope = larger * d_larger / p_larger + smaller * d_smaller / p_smaller
    return slope - equal * (d_larger + d_smaller) / (1 - p_larger - p_smaller) >= 0


def spanning_forest(size: int, near: Callable[[int, np.ndarray], np.ndarray]) -> Iterator[tuple[int, int]]:
    """Links that connect all that are near each other, however indirectly.

    near(i, others) tells which of the others are linked with i.
    """
    left = np.arange(size)
    while len(left) > 1:
        queue, left = [int(left[0])], left[1:]
        while queue and len(left):
            at = queue.pop()
            found = near(at, left)
            queue.extend(left[found].tolist())
            yield from ((at, int(other)) for other in left[found])
            left = left[~found]


def close_sizes(sizes: np.ndarray, at: int, others: np.ndarray, similarity: float) -> np.ndarray:
    """Whether sizes allow the similarity: the smaller set has at least that share of the larger."""
    low, high = np.minimum(sizes[at], sizes[others]), np.maximum(sizes[at], sizes[others])
    return low >= similarity * high - 1e-9 * high


def likely_links(sketches: np.ndarray, sizes: np.ndarray, similarity: float) -> Iterator[tuple[int, int]]:
    loose = similarity - 6 * math.sqrt(similarity * (1 - similarity) / REGISTERS)

    def near(at: int, others: np.ndarray) -> np.ndarray:
        found = close_sizes(sizes, at, others, similarity)
        some = others[found]
        found[found] = at_least(sketches[at], sketches[some], sizes[at], sizes[some], loose)
        return found

    return spanning_forest(len(sizes), near)


def confirmed_links(sets: list[np.ndarray], similarity: float) -> Iterator[tuple[int, int]]:
    """Spanning links between full sets; 100 x similarity is taken as a whole number."""
    percent = round(100 * similarity)
    sizes = np.array([len(s) for s in sets])
    distinct, codes = np.unique(np.concatenate(sets), return_inverse=True)
    marked = np.zeros(len(distinct), bool)
    ends = sizes.cumsum()
    starts = ends - sizes
    # Codes of the sets still to be reached, gathered anew when half of them are gone.
    held, flat, offsets = np.arange(len(sets)), codes, starts

    def near(at: int, others: np.ndarray) -> np.ndarray:
        nonlocal held, flat, offsets
        if 2 * len(others) < len(held):
            held = others
            flat = np.concatenate([codes[starts[k] : ends[k]] for k in held])
            offsets = np.r_[0, sizes[held].cumsum()[:-1]]
        own = codes[starts[at] : ends[at]]
        marked[own] = True
        shared = np.add.reduceat(marked[flat], offsets, dtype=np.int64)[np.searchsorted(held, others)]
        marked[own] = False
        return 100 * shared >= percent * (sizes[at] + sizes[others] - shared)

    return spanning_forest(len(sets), near)


def _linked(tasks: DataFrame, links: Callable[[pd.DataFrame], Iterator[tuple[int, int]]]) -> DataFrame:
    """Links (a, b) between nodes that `links` finds in the rows of each task."""

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: list[tuple[int, int]] = []
        for rows in task_runs(batches):
            nodes = rows["node"].tolist()
            found += [(nodes[i], nodes[j]) for i, j in links(rows)] if len(nodes) > 1 else []
            if len(found) > 50_000:
                yield pd.DataFrame(found, columns=["a", "b"])
                found = []
        if found:
            yield pd.DataFrame(found, columns=["a", "b"])

    ordered = tasks.repartition("task").sortWithinPartitions("task")
    return ordered.mapInPandas(compare, "a long, b long").distinct()


def loose_groups(nodes: DataFrame, similarity: float) -> DataFrame:
    """node and root of every node that may have a similar one (nodes: node, size, sketch)."""
    width = 2 * BAND_ROWS
    bands = F.array(*[F.substring("sketch", 1 + k * width, width) for k in range(BANDS)])
    cells = nodes.select("node", F.posexplode(bands).alias("band", "registers"))
    cells = cells.select("node", F.xxhash64("band", "registers").alias("cell")).repartition("cell")
    shared = cells.groupBy("cell").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("cell")
    met = stored(cells.join(shared, "cell"), "setsketch-cells").join(nodes, "node")
    tasks = meetings(met, "cell", "node", F.lit(1), SKETCHES_A_TASK).select("task", "node", "size", "sketch")

    def links(rows: pd.DataFrame) -> Iterator[tuple[int, int]]:
        sketches = np.frombuffer(b"".join(rows["sketch"]), "<u2").reshape(-1, REGISTERS)
        return likely_links(sketches, rows["size"].to_numpy(), similarity)

    return connected_components(stored(_linked(tasks, links), "setsketch-loose"))


def similar_documents(
    docs: DataFrame, similarity: float = SIMILARITY, shingle: int = SHINGLE_WORDS
) -> DataFrame:
    """doc_id, n_shingles, component_id and kept (whether it is the first of its component)."""

    def summed_up(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch:
                found = shingle_hashes(text, shingle)
                key = hashlib.blake2b(found.tobytes(), digest_size=16).digest()
                rows.append((len(found), key, sketch(found).astype("<u2").tobytes() if len(found) else None))
            yield pd.DataFrame(rows, columns=["size", "key", "sketch"])

    summary = F.pandas_udf(summed_up, "size long, key binary, sketch binary")
    marked = docs.select(F.col("doc_id").cast("long").alias("doc_id"), summary("text").alias("s"))
    marked = stored(marked.select("doc_id", "s.*"), "setsketch-documents")
    sets = stored(
        marked.where("size > 0")
        .groupBy("key")
        .agg(F.min("doc_id").alias("node"), F.first("size").alias("size"), F.first("sketch").alias("sketch"))
        .where("node IS NOT NULL"),
        "setsketch-sets",
    )
    groups = loose_groups(sets.select("node", "size", "sketch"), similarity)

    hashes = F.pandas_udf(
        lambda texts: pd.Series([shingle_hashes(t, shingle).tobytes() for t in texts], dtype=object), "binary"
    )
    # Joined by sorting at every size: the groups grow with the documents.
    texts = docs.select(F.col("doc_id").cast("long").alias("node"), "text").join(groups.hint("merge"), "node")
    full = stored(texts.select("root", "node", hashes("text").alias("hashes")).where("length(hashes) > 0"), "setsketch-full")
    tasks = meetings(full, "root", "node", F.length("hashes") / 8, HASHES_A_TASK).select("task", "node", "hashes")

    def links(rows: pd.DataFrame) -> Iterator[tuple[int, int]]:
        return confirmed_links([np.frombuffer(h, np.uint64) for h in rows["hashes"]], similarity)

    roots = connected_components(stored(_linked(tasks, links), "setsketch-links"))
    named = sets.select("key", "node").join(roots, "node", "left").select(
        "key", F.coalesce("root", "node").alias("component_id")
    )
    # Stored, so that a set shared by very many rows can be split in the join.
    found = marked.join(stored(named, "setsketch-components"), "key", "left")
    component = F.coalesce("component_id", F.when(F.col("size") == 0, F.col("doc_id")))
    return found.select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        component.alias("component_id"),
        (F.col("doc_id") == component).alias("kept"),
    )


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate component of every document, by shingle similarity."""
    return similar_documents(read_table(spark, data_dir, "documents"))
