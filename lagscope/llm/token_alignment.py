"""How the tokens of two tokenizers line up over a corpus.

Both token sequences of a text cover the same bytes.  Offsets where a token of
each ends cut them into groups, and a link joins two tokens whose bytes overlap.

How many documents link a pair of token ids is counted by an inverted index.
Documents are dealt into blocks of numbered rows; a posting holds, for one
pair and one block, a compressed bitmap of the documents that link it.  Further
bitmaps, the planes, hold the binary digits of how much oftener than once a
document does.  Blocks share no document, so a pair's count is the number of
bits set in its bitmaps, and a pair found in every document costs no more than
a bitmap a block.  The postings then carry the counts back to their documents.

A text has no tokens, only zeros and an empty group string, if it is null or
empty, or if the tokens of either side do not spell a space and the text.
Rows are never merged: repeated ids and texts each get their own result.
"""

from __future__ import annotations

import hashlib
import json
import os
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lagscope.llm.byte_bpe import SPLIT
from lagscope.llm.common import read_table, stored

BYTE_VOCABULARY = "byte_bpe_50k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
SPACE = "▁"
# A block is closed once it has this many linked pairs or documents.
BLOCK_LINKS = 1_500_000
BLOCK_DOCUMENTS = 1 << 14
COUNTS = ["n_a", "n_b", "n_groups", "n_links"]


def byte_letters() -> dict[str, int]:
    """The printable characters that byte-level vocabularies write for bytes.

    Printable Latin-1 characters stand for themselves, the other bytes for the
    characters from U+0100 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(0x100 + k): b for k, b in enumerate(others)}


class Side:
    """Token ids of one tokenizer, and the bytes of each token."""

    def __init__(self, tokens: list[bytes]):
        self.tokens = tokens
        self.sizes = np.array([len(t) for t in tokens], np.int64)

    def spells(self, ids: list[int], text: bytes) -> bool:
        return b"".join(map(self.tokens.__getitem__, ids)) == text


class ByteSide(Side):
    """A byte-level BPE tokenizer; special tokens inside texts are plain text.

    Its file numbers the tokens in the order of their merges, so the ids serve
    as ranks.
    """

    def __init__(self, file: str):
        model = json.loads(file)
        special = {token["id"] for token in model["added_tokens"]}
        letters = byte_letters()
        ids = {
            bytes(map(letters.__getitem__, entry)): i for entry, i in model["model"]["vocab"].items() if i not in special
        }
        tokens = [b""] * (max(ids.values(), default=-1) + 1)
        for token, i in ids.items():
            tokens[i] = token
        super().__init__(tokens)
        self.tokenizer = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ids, special_tokens={})

    def encode(self, text: str) -> list[int]:
        return self.tokenizer.encode_ordinary(" " + text)

    def spells(self, ids: list[int], text: bytes) -> bool:
        return self.tokenizer.decode_bytes(ids) == text


class PieceSide(Side):
    """A SentencePiece tokenizer, which puts the space before the text by itself."""

    def __init__(self, model: bytes):
        self.tokenizer = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = map(self.tokenizer.id_to_piece, range(self.tokenizer.get_piece_size()))
        super().__init__(
            [
                bytes([int(piece[1:-1], 16)]) if self.tokenizer.is_byte(i) else piece.replace(SPACE, " ").encode()
                for i, piece in enumerate(pieces)
            ]
        )

    def encode(self, text: str) -> list[int]:
        return self.tokenizer.encode(text)


class Alignment:
    """Tokens of both sides (a and b) over the same bytes."""

    def __init__(self, a: np.ndarray, b: np.ndarray, ends_a: np.ndarray, ends_b: np.ndarray):
        self.a, self.b = a, b
        size = int(ends_a[-1]) + 1 if len(a) else 0
        at_a, at_b = np.zeros(size, bool), np.zeros(size, bool)
        at_a[ends_a] = True
        at_b[ends_b] = True
        # Whether a group ends with the token, by side.
        self.last_a, self.last_b = at_b[ends_a], at_a[ends_b]
        self.n_groups = int(self.last_a.sum())
        # Each stretch between neighbouring ends belongs to one token of either
        # side, and every link has exactly one stretch.
        ends = np.flatnonzero(at_a | at_b)
        closes_a, closes_b = at_a[ends], at_b[ends]
        self.links = a[closes_a.cumsum() - closes_a] << 32 | b[closes_b.cumsum() - closes_b]

    def written_groups(self, digits: np.ndarray) -> bytes:
        """The groups as text: ids of a and b, `a1,a2|b1;a3|b2`."""
        counts_a = np.diff(np.flatnonzero(self.last_a), prepend=-1)
        counts_b = np.diff(np.flatnonzero(self.last_b), prepend=-1)
        first_a = np.cumsum(counts_a + counts_b) - counts_a - counts_b
        first_b = first_a + counts_a
        is_b = np.repeat(np.tile([False, True], self.n_groups), np.column_stack([counts_a, counts_b]).ravel())
        ids = np.empty(len(is_b), np.int64)
        ids[~is_b], ids[is_b] = self.a, self.b
        letters = digits[ids]
        letters[first_a, 0] = ord(";")
        letters[first_b, 0] = ord("|")
        return letters[letters != 0].tobytes()[1:]


def written_ids(count: int) -> np.ndarray:
    """A row for every id: a comma, its decimal digits, and zeros where there is no digit."""
    width = len(str(count)) + 1
    return np.frombuffer(b"".join(f",{i}".encode().ljust(width, b"\0") for i in range(count)), np.uint8).reshape(-1, width)


def align(text: str | None, a: Side, b: Side) -> Alignment:
    """The alignment of one text; without tokens if a side does not spell the text."""
    if text:
        ids_a, ids_b = a.encode(text), b.encode(text)
        data = b" " + text.encode()
        if a.spells(ids_a, data) and b.spells(ids_b, data):
            found = np.frombuffer(array("q", ids_a), np.int64), np.frombuffer(array("q", ids_b), np.int64)
            return Alignment(*found, a.sizes[found[0]].cumsum(), b.sizes[found[1]].cumsum())
    return Alignment(*[np.zeros(0, np.int64)] * 4)


def bitmap(documents: np.ndarray) -> bytes:
    """A set of document numbers: a list of them, or one bit each where that is shorter."""
    if len(documents) * 16 <= documents[-1] + 1:
        return b"L" + documents.astype("<u2").tobytes()
    bits = np.zeros(documents[-1] + 1, np.uint8)
    bits[documents] = 1
    return b"B" + np.packbits(bits, bitorder="little").tobytes()


def members(bits: bytes) -> np.ndarray:
    """The document numbers of a bitmap."""
    if bits[:1] == b"L":
        return np.frombuffer(bits, "<u2", offset=1).astype(np.int64)
    return np.flatnonzero(np.unpackbits(np.frombuffer(bits, np.uint8, offset=1), bitorder="little"))


def postings(links: list[np.ndarray]) -> dict[str, list]:
    """Bitmaps of one block: `links` has the linked pairs of every document.

    plane 0 marks the documents that link a pair; plane 2^k those where bit k
    is set in the number of links beyond the first.
    """
    found = [np.unique(pairs, return_counts=True) for pairs in links]
    pairs = np.concatenate([p for p, _ in found])
    extra = np.concatenate([n - 1 for _, n in found])
    documents = np.repeat(np.arange(len(found)), [len(p) for p, _ in found])
    out: dict[str, list] = {"pair": [], "plane": [], "documents": [], "n": []}
    planes = [0] + [1 << k for k in range(int(extra.max(initial=0)).bit_length())]
    for plane in planes:
        here = slice(None) if plane == 0 else np.flatnonzero(extra & plane)
        order = np.argsort(pairs[here], kind="stable")
        own, rows = pairs[here][order], documents[here][order]
        cuts = np.flatnonzero(np.r_[True, own[1:] != own[:-1], True]) if len(own) else np.zeros(1, np.int64)
        out["pair"] += own[cuts[:-1]].tolist()
        out["plane"] += [plane] * (len(cuts) - 1)
        out["n"] += np.diff(cuts).tolist()
        out["documents"] += [bitmap(rows[s:e]) for s, e in zip(cuts.tolist(), cuts[1:].tolist())]
    return out


def alignment_index(docs: DataFrame, byte_file: str, piece_file: str, block_links: int = BLOCK_LINKS) -> DataFrame:
    """Documents (with doc_id, slot and counts) and postings (with pair), in blocks.

    block_links bounds the memory of a block, unless a single text has more.
    """
    spark = docs.sparkSession
    with open(byte_file, encoding="utf-8") as one, open(piece_file, "rb") as other:
        files = spark.sparkContext.broadcast((one.read(), other.read()))
    fields = [
        T.StructField("block", T.LongType()),
        T.StructField("doc_id", docs.schema["doc_id"].dataType),
        T.StructField("slot", T.IntegerType()),
        *[T.StructField(name, T.LongType()) for name in COUNTS],
        T.StructField("groups_sha256", T.StringType()),
        T.StructField("pair", T.LongType()),
        T.StructField("plane", T.LongType()),
        T.StructField("n", T.LongType()),
        T.StructField("documents", T.BinaryType()),
    ]

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = ByteSide(files.value[0]), PieceSide(files.value[1])
        digits = written_ids(max(len(a.tokens), len(b.tokens)))
        rows: dict[str, list] = {name: [] for name in ["block", "doc_id", *COUNTS, "groups_sha256"]}
        links: list[np.ndarray] = []

        def table(columns: dict[str, list]) -> pa.RecordBatch:
            size = len(columns["block"])
            arrays = [pa.array(columns.get(name, [None] * size), kind) for name, kind in zip(names, kinds)]
            return pa.RecordBatch.from_arrays(arrays, names=names)

        def close() -> Iterator[pa.RecordBatch]:
            yield table(rows | {"slot": list(range(len(links)))})
            found = postings(links)
            yield table(found | {"block": rows["block"][:1] * len(found["pair"])})
            links.clear()
            for column in rows.values():
                column.clear()

        names = [field.name for field in fields]
        kinds, size, block = None, 0, None
        for batch in batches:
            kinds = kinds or [pa.int64(), batch.schema.field("doc_id").type, pa.int32(), *[pa.int64()] * 4,
                              pa.string(), *[pa.int64()] * 3, pa.binary()]
            for row, doc_id, text in zip(*batch.columns):
                block = row.as_py() if block is None else block
                found = align(text.as_py(), a, b)
                links.append(found.links)
                rows["block"].append(block)
                rows["doc_id"].append(doc_id.as_py())
                for name, value in zip(COUNTS, (len(found.a), len(found.b), found.n_groups, len(found.links))):
                    rows[name].append(value)
                digest = hashlib.sha256(found.written_groups(digits)).hexdigest() if found.n_groups else ""
                rows["groups_sha256"].append(digest)
                size += len(links[-1])
                if size >= block_links or len(links) == BLOCK_DOCUMENTS:
                    yield from close()
                    size, block = 0, None
        if links:
            yield from close()

    numbered = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    return numbered.mapInArrow(index, T.StructType(fields))


def pair_counts(index: DataFrame) -> DataFrame:
    """pair, count (documents that link it) and best (none of its first id's pairs has more)."""
    counts = index.where("plane = 0").groupBy("pair").agg(F.sum("n").alias("count"))
    counts = counts.withColumn("a", F.shiftright("pair", 32))
    # One row per id of the first vocabulary, which bounds the broadcast.
    top = counts.groupBy("a").agg(F.max("count").alias("top"))
    return counts.join(F.broadcast(top), "a").select("pair", "count", (F.col("count") == F.col("top")).alias("best"))


def align_tokens(docs: DataFrame, byte_file: str, piece_file: str, block_links: int = BLOCK_LINKS) -> DataFrame:
    """Token, group and link counts of every row of `docs`, with how common its links are.

    n_best counts the links whose pair is found in most documents among the
    pairs of its first id, ties included; count_sum adds up, over all links, the
    number of documents with that pair.
    """
    index = stored(alignment_index(docs, byte_file, piece_file, block_links), "alignment-index")
    scored = (
        index.where("pair IS NOT NULL")
        .select("block", "pair", "plane", "documents")
        .join(pair_counts(index), "pair")
        .select("block", "plane", "documents", "count", "best")
    )

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Sums of every document; rows are sorted by block."""
        block, sums = None, np.zeros((2, BLOCK_DOCUMENTS), np.int64)

        def result() -> pd.DataFrame:
            slots = np.flatnonzero(sums[1])
            return pd.DataFrame({"block": block, "slot": slots, "n_best": sums[0][slots], "count_sum": sums[1][slots]})

        for pdf in batches:
            for own, plane, bits, count, best in zip(*(pdf[c].tolist() for c in pdf.columns)):
                if own != block:
                    if block is not None:
                        yield result()
                    block = own
                    sums[:] = 0
                slots = members(bits)
                links = max(plane, 1)
                sums[1][slots] += links * count
                if best:
                    sums[0][slots] += links
        if block is not None:
            yield result()

    sums = scored.repartition("block").sortWithinPartitions("block").mapInPandas(
        add_up, "block long, slot int, n_best long, count_sum long"
    )
    rows = index.where("slot IS NOT NULL").select("block", "slot", "doc_id", *COUNTS, "groups_sha256")
    return rows.join(sums, ["block", "slot"], "left").select(
        "doc_id",
        *COUNTS,
        F.coalesce("n_best", F.lit(0)).cast("long").alias("n_best"),
        F.coalesce("count_sum", F.lit(0)).cast("long").alias("count_sum"),
        "groups_sha256",
    )


def align_documents(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Alignment of every document; `tokenizers` is the folder of the vocabularies, by default $TOKENIZER_DIR."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return align_tokens(docs, os.path.join(folder, BYTE_VOCABULARY), os.path.join(folder, PIECE_VOCABULARY))
