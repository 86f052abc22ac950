"""The trie of conversation prefixes, built from sorted shards and a skeleton.

A node is a distinct sequence of first turns (role and text); the conversations
that start with it are its members.  Paths are written as chained hashes of
their turns, so conversations with a common beginning sort next to each other.

Splitter paths cut the sorted conversations into shards of bounded size.  A node
that no splitter passes through has all its members in one shard, where one pass
over the sorted paths finishes it.  The nodes on the splitter paths, the
skeleton, are few; shards give partial sums for them, which are added up, and
then summed along the skeleton.  Only the skeleton is sent to every executor.

Equal conversations are one path from the start, however many there are.  Their
ids are written out in ranges of ids, side by side, before one pass over those
pieces gives the checksum of a path's ids.

Null roles and texts are empty.  Turns are ordered by `turn`, null first, then by
role and text.  Rows without a conversation id are ignored.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterator
from itertools import groupby, takewhile

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lagscope.llm.common import stored

SHARD_PATHS = 50_000
# Paths looked at to place the splitters: each shard expects this many.
SAMPLES_PER_SHARD = 20
IDS_PER_PIECE = 1 << 14
NO_IDS = hashlib.sha256(b"").hexdigest()
NODE = (
    "key binary, parent_key binary, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, "
    "n_leaves long, saved_tokens long, length long, ends_sha256 string, skeleton boolean"
)


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """conv_id, path (hash of every prefix, 16 bytes each) and lengths of the turns' texts.

    `conversations` may name further ids: those of conversations without turns.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    # The length in front keeps ("ab", "c") apart from ("a", "bc").
    own = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)))
    rows = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.struct("turn", role.alias("role"), own.alias("hash"), F.length(text).cast("long").alias("length")).alias("t"),
    )
    if conversations is not None:
        ids = conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv_id"))
        rows = rows.unionByName(ids.distinct(), allowMissingColumns=True)
    gathered = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t"))

    def chain(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            paths = []
            for hashes in pdf["hashes"]:
                at, path = b"", []
                for own in hashes:
                    at = hashlib.md5(at + own).digest()
                    path.append(at)
                paths.append(path)
            yield pd.DataFrame({"conv_id": pdf["conv_id"], "path": paths, "lengths": pdf["lengths"]})

    return gathered.select(
        "conv_id", F.col("t.hash").alias("hashes"), F.col("t.length").alias("lengths")
    ).mapInPandas(chain, "conv_id long, path array<binary>, lengths array<long>")


def ids_checksums(members: DataFrame) -> DataFrame:
    """SHA-256 of the ascending, comma-joined conv_ids of every `end`."""
    piece = F.floor(F.col("conv_id") / IDS_PER_PIECE)
    pieces = members.groupBy("end", piece.alias("piece")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids")
    )

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        end, state = None, None
        for pdf in batches:
            done = []
            for own, ids in zip(pdf["end"], pdf["ids"]):
                if own != end:
                    if state is not None:
                        done.append((end, state.hexdigest()))
                    end, state = own, hashlib.sha256(ids.encode())
                else:
                    state.update(b"," + ids.encode())
            yield pd.DataFrame(done, columns=["end", "ends_sha256"])
        if state is not None:
            yield pd.DataFrame([(end, state.hexdigest())], columns=["end", "ends_sha256"])

    ordered = pieces.repartition("end").sortWithinPartitions("end", "piece").select("end", "ids")
    return ordered.mapInPandas(digest, "end binary, ends_sha256 string")


def distinct_paths(paths: DataFrame) -> DataFrame:
    """One row per distinct path: its conversations counted, the smallest, and their checksum."""
    members = paths.withColumn("end", F.coalesce(F.try_element_at("path", F.lit(-1)), F.lit(b"")))
    merged = members.groupBy("end").agg(
        F.first("path").alias("path"),
        F.first("lengths").alias("lengths"),
        F.count(F.lit(1)).alias("n_convs"),
        F.min("conv_id").alias("conv_id"),
    )
    return merged.join(ids_checksums(members.select("end", "conv_id")), "end")


def splitters(paths: DataFrame, shard_paths: int = SHARD_PATHS) -> list[tuple[bytes, ...]]:
    """Paths, in order, that cut `paths` into shards of about `shard_paths` each.

    They come from an evenly spread sample.  Each is cut after the first turn
    in which it differs from the one before, as more is not needed to tell
    the shards apart.
    """
    total = paths.count()
    shards = -(-total // shard_paths)
    if shards < 2:
        return []
    share = shards * SAMPLES_PER_SHARD / total
    chosen = F.pmod(F.xxhash64("end"), F.lit(1 << 20)) < int(min(share, 1.0) * (1 << 20))
    sample = sorted(tuple(map(bytes, row.path)) for row in paths.where(chosen).select("path").toLocalIterator())
    out, before = [], ()
    for k in range(1, shards):
        path = sample[len(sample) * k // shards] if sample else ()
        shared = sum(1 for _ in takewhile(lambda pair: pair[0] == pair[1], zip(path, before)))
        path = path[: shared + 1]
        if path > before:
            out.append(path)
            before = path
    return out


class OpenNode:
    """A node whose members are still being read."""

    def __init__(self, key: bytes, depth: int, length: int):
        self.key, self.depth, self.length = key, depth, length
        self.conv_id: int | None = None
        self.n_convs = self.n_children = self.n_leaves = self.saved = 0
        self.ends = NO_IDS
        self.children: list[tuple] = []

    def add(self, conv_id: int, n_convs: int) -> None:
        self.conv_id = conv_id if self.conv_id is None else min(self.conv_id, conv_id)
        self.n_convs += n_convs


def shard_nodes(rows: Iterator[tuple], skeleton: set[bytes]) -> Iterator[tuple]:
    """Nodes of one shard (columns of NODE) from its distinct paths in order.

    Nodes of the skeleton come out as partial sums, without those of their
    children in the skeleton.
    """
    stack = [OpenNode(b"", 0, 0)]

    def close() -> Iterator[tuple]:
        node = stack.pop()
        partial = node.key in skeleton
        for child in node.children:  # their parent's smallest member is known only now
            yield (*child[:4], None if partial else node.conv_id, *child[5:])
        node.children.clear()
        if not partial:
            node.n_leaves += not node.n_children
            node.saved += (node.n_convs - 1) * node.length
        out = (
            node.key, stack[-1].key if stack else None, node.conv_id, node.depth, None, node.n_convs,
            node.n_children, node.n_leaves, node.saved, node.length, node.ends, partial,
        )
        if partial or not stack:
            yield out
        else:
            parent = stack[-1]
            parent.children.append(out)
            parent.n_children += 1
            parent.n_leaves += node.n_leaves
            parent.saved += node.saved
        if stack:
            stack[-1].add(node.conv_id, node.n_convs)

    for path, lengths, n_convs, conv_id, ends in rows:
        shared = sum(1 for _ in takewhile(lambda pair: pair[0].key == pair[1], zip(stack[1:], path)))
        while len(stack) > shared + 1:
            yield from close()
        for depth in range(shared, len(path)):
            stack.append(OpenNode(path[depth], depth + 1, int(lengths[depth])))
        stack[-1].add(conv_id, n_convs)
        stack[-1].ends = ends
    while stack:
        if stack[-1].conv_id is None:  # a shard without rows
            break
        yield from close()


def _in_order(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[int, tuple]]:
    for pdf in batches:
        for shard, path, *rest in zip(*(pdf[column].tolist() for column in pdf.columns)):
            yield shard, ([bytes(key) for key in path], *rest)


def skeleton_sums(partial: DataFrame) -> DataFrame:
    """The finished nodes of the skeleton from the partial sums of all shards."""
    nodes = partial.groupBy("key").agg(
        F.first("parent_key").alias("parent_key"),
        F.min("conv_id").alias("conv_id"),
        F.first("depth").alias("depth"),
        F.sum("n_convs").alias("n_convs"),
        F.sum("n_children").alias("n_children"),
        F.sum("n_leaves").alias("n_leaves"),
        F.sum("saved_tokens").alias("saved_tokens"),
        F.first("length").alias("length"),
        F.min_by("ends_sha256", F.col("ends_sha256") == NO_IDS).alias("ends_sha256"),
    )
    found = nodes.toPandas().sort_values("depth", ascending=False)  # as many as the splitters have turns
    nodes = {row["key"]: row for row in found.to_dict("records")}
    for node in nodes.values():  # deepest first, so that sums are whole when they are handed on
        node["n_leaves"] += node["n_children"] == 0
        node["saved_tokens"] += (node["n_convs"] - 1) * node["length"]
        parent = nodes.get(node["parent_key"])
        if parent is not None:
            node["parent_conv_id"] = parent["conv_id"]
            parent["n_children"] += 1
            parent["n_leaves"] += node["n_leaves"]
            parent["saved_tokens"] += node["saved_tokens"]
    rows = [tuple(node.get(name) for name in partial.columns[:-1]) + (True,) for node in nodes.values()]
    return partial.sparkSession.createDataFrame(rows, partial.schema)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, shard_paths: int = SHARD_PATHS) -> DataFrame:
    """Every node of the trie of `turns` (conv_id, turn, role, text).

    Returns conv_id (smallest member), depth, parent_conv_id, n_convs,
    n_children, n_leaves, saved_tokens (characters that one copy of every
    shared text in the subtree saves) and ends_sha256 (checksum of the
    conversations that end here).  Without conversations there are no nodes.
    """
    spark = turns.sparkSession
    paths = stored(distinct_paths(stored(conversation_paths(turns, conversations), "trie-paths")), "trie-distinct")
    cuts = splitters(paths, shard_paths)
    skeleton = {b""} | {key for path in cuts for key in path}
    shared = spark.sparkContext.broadcast((cuts, skeleton))

    def place(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([bisect_right(shared.value[0], tuple(map(bytes, path))) for path in batch], dtype=np.int32)

    def finish(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [field.split()[0] for field in NODE.split(", ")]
        held = []
        for _, rows in groupby(_in_order(batches), key=lambda row: row[0]):
            for node in shard_nodes((row for _, row in rows), shared.value[1]):
                held.append(node)
                if len(held) == 10_000:
                    yield pd.DataFrame(held, columns=names).astype({"parent_conv_id": "Int64"})
                    held = []
        if held:
            yield pd.DataFrame(held, columns=names).astype({"parent_conv_id": "Int64"})

    sharded = paths.select(
        F.pandas_udf(place, "int")("path").alias("shard"), "path", "lengths", "n_convs", "conv_id", "ends_sha256"
    )
    ordered = sharded.repartition(max(len(cuts) + 1, 1), "shard").sortWithinPartitions("shard", "path")
    nodes = stored(ordered.mapInPandas(finish, NODE), "trie-nodes")
    top = skeleton_sums(nodes.where("skeleton"))
    # Finished nodes right under the skeleton still lack their parent's smallest member.
    parents = F.broadcast(top.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("above")))
    below = nodes.where("NOT skeleton").join(parents, "parent_key", "left")
    below = below.withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above")).select(nodes.columns)
    return below.unionByName(top).select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"
    )
