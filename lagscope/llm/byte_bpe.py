"""Byte-level BPE encoding in linear time, and decoding.

A token sequence is the one that merging by rank produces exactly when every
two neighbours would come out of merging their own bytes alone.  So the
encoder takes the longest token at each position, keeps it if it suits the
token before, tries shorter ones if not, and steps back when none is left.
Whether two tokens suit each other is worked out once and remembered.

Token bytes are mapped to the 256 Latin-1 characters, so that the string
automaton of pyahocorasick finds the longest token at a position.

Texts are first cut by the vocabulary's split pattern.  Null texts are empty
and have no tokens.  Special tokens are never produced.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import cached_property
from itertools import accumulate

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lagscope.llm.common import fresh_name, read_table

VOCABULARY = "byte_bpe_multi_50k.tiktoken"
# The split pattern published with the vocabulary.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Token pairs whose fit a worker remembers; a full lookup starts afresh.
MEMO_SIZE = 250_000
# Memory of each of the two lookups of text pieces in a worker, and what an
# entry takes beside its contents.
PIECE_BYTES = 24 << 20
ENTRY_BYTES = 180
LONGEST_PIECE = 64
# Characters of text turned into one output batch, unless one text has more.
CHARS_AT_ONCE = 4 << 20


def load_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and ranks of a rank file (base64 token, blank, rank)."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def merged(data: bytes, ranks: dict[bytes, int], below: int) -> list[bytes]:
    """Short data after joining neighbours, lowest rank first, as long as ranks are `below`."""
    parts = [data[k : k + 1] for k in range(len(data))]
    while len(parts) > 1:
        rank, k = min((ranks.get(a + b, below), k) for k, (a, b) in enumerate(zip(parts, parts[1:])))
        if rank >= below:
            break
        parts[k : k + 2] = [parts[k] + parts[k + 1]]
    return parts


class Vocabulary:
    """A rank file's tokens, and the two parts each of them is merged from.

    Tokens that merging their own bytes does not give have no parts; they
    only stand for a whole piece.
    """

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        split = ((token, merged(token, ranks, rank)) for token, rank in ranks.items() if len(token) > 1)
        self.parts = {token: tuple(parts) for token, parts in split if len(parts) == 2}

    @cached_property
    def encoder(self) -> ByteBpe:
        """Made once in every worker, so that later tasks find its lookups filled."""
        return ByteBpe(self)


class Pieces(dict):
    """Token ids of text pieces as 32-bit integers, worked out when first asked for.

    Two generations: when the younger one is full it becomes the older one,
    from which pieces in use come back, so frequent pieces are never lost.
    """

    def __init__(self, encode: Callable[[str], bytes], room: int = PIECE_BYTES):
        self.encode, self.size, self.room = encode, room, room
        self.older: dict[str, bytes] = {}

    def __missing__(self, piece: str) -> bytes:
        found = self.older.get(piece) or self.encode(piece)
        if len(piece) <= LONGEST_PIECE:
            self.room -= ENTRY_BYTES + len(piece) + len(found)
            if self.room < 0:
                self.older = dict(self)
                self.clear()
                self.room = self.size
            self[piece] = found
        return found


class Nested(dict):
    """The tokens that a text starts with, longest first, and their lengths.

    It is only asked for tokens and their beginnings, so its size is bounded
    by the vocabulary.
    """

    def __init__(self, ids: dict[str, int]):
        self.ids = ids

    def __missing__(self, text: str) -> list[tuple[int, int]]:
        starts = (text[:size] for size in range(len(text), 0, -1))
        found = self[text] = [(self.ids[start], len(start)) for start in starts if start in self.ids]
        return found


class ByteBpe:
    """Encoder and decoder for one vocabulary; every single byte must be a token."""

    def __init__(self, vocabulary: Vocabulary):
        self.ranks = vocabulary.ranks
        self.parts = vocabulary.parts
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.reach = max(map(len, self.ranks))
        self.split = regex.compile(SPLIT)
        self.longest = ahocorasick.Automaton()
        self.ids: dict[str, int] = {}
        self.edges: tuple[dict, dict] = {}, {}
        self.suits: dict[int, bool] = {}
        self.nested = Nested(self.ids)
        self.pieces = Pieces(self.piece)
        for token, rank in self.ranks.items():
            if len(token) == 1 or token in self.parts:
                text = token.decode("latin-1")
                self.longest.add_word(text, rank)
                self.ids[text] = rank
        self.longest.make_automaton()

    def edge(self, rank: int, side: int) -> list[tuple[bytes, int, int]]:
        """What stands at one end of a token while it is being merged.

        side 0 is the first part, 1 the last.  Each entry has the rank that
        made it and the rank that makes it part of something larger.
        """
        known = self.edges[side].get(rank)
        if known:
            return known
        out = []
        token, until = self.tokens[rank], len(self.ranks)
        while token in self.parts:
            out.append((token, self.ranks[token], until))
            until = self.ranks[token]
            token = self.parts[token][side]
        out.append((token, -1, until))
        self.edges[side][rank] = out
        return out

    def suited(self, left: int, right: int) -> bool:
        """Whether merging the bytes of both tokens gives just these tokens.

        It does not if, at some time, the last part of the left one and the
        first of the right one would rather merge with each other.  Among
        equal merges the leftmost comes first.
        """
        ranks, starts = self.ranks, self.edge(right, 0)
        for last, made, until in self.edge(left, 1):
            for first, made_too, until_too in starts:
                if made < until_too and made_too < until:
                    rank = ranks.get(last + first)
                    if rank is not None and rank < until and rank <= until_too:
                        return False
        return True

    def fits(self, left: int, right: int) -> bool:
        """`suited`, remembered."""
        pair = left << 32 | right
        known = self.suits.get(pair)
        if known is None:
            if len(self.suits) >= MEMO_SIZE:
                self.suits.clear()
            known = self.suits[pair] = self.suited(left, right)
        return known

    def backtrack(self, text: str) -> array[int]:
        """Token ids of a piece whose bytes are written as Latin-1 characters.

        First the longest tokens from left to right; where two of those do not
        suit each other, shorter ones are tried from there.
        """
        suits, fits, chosen, ends = self.suits, self.fits, array("i"), [0]
        before = None
        for end, token in self.longest.iter_long(text):
            if before is not None and not (suits.get(before << 32 | token) or fits(before, token)):
                break
            chosen.append(token)
            before = token
            ends.append(end + 1)
        else:
            return chosen

        longest, nested, reach = self.longest.longest_prefix, self.nested, self.reach
        dead = set()  # positions from which no suitable sequence leads on
        at, size = ends[-1], len(text)
        limit = end - at  # shorter than the token that did not suit
        while at < size:
            first = text[at : at + (longest(text[at : at + reach]) if limit is None else limit)]
            for token, length in nested[first]:
                if at + length not in dead and (
                    not chosen or suits.get(chosen[-1] << 32 | token) or fits(chosen[-1], token)
                ):
                    chosen.append(token)
                    at, limit = at + length, None
                    ends.append(at)
                    break
            else:
                dead.add(at)
                ends.pop(), chosen.pop()
                limit = at - ends[-1] - 1
                at = ends[-1]
        return chosen

    def piece(self, piece: str) -> bytes:
        data = piece.encode()
        whole = self.ranks.get(data)
        return (self.backtrack(data.decode("latin-1")) if whole is None else array("i", [whole])).tobytes()

    def encode(self, text: str | None) -> bytes:
        """Token ids of a text, as 32-bit integers one after another."""
        return b"".join(map(self.pieces.__getitem__, self.split.findall(text or "")))

    def decode(self, ids: Iterable[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


def load_vocabulary(spark: SparkSession, folder: str | None = None, name: str = VOCABULARY) -> Broadcast:
    """The vocabulary on every executor; `folder` defaults to $TOKENIZER_DIR.

    A vocabulary is fixed (here under 1 MB), so it can be sent everywhere.
    """
    ranks = load_ranks(os.path.join(folder or os.environ["TOKENIZER_DIR"], name))
    return spark.sparkContext.broadcast(Vocabulary(ranks))


def in_portions(texts: pa.Array) -> Iterator[list[str | None]]:
    """The texts in lists of about CHARS_AT_ONCE characters."""
    portion, size = [], 0
    for text in texts:
        portion.append(text.as_py())
        size += len(portion[-1] or "")
        if size >= CHARS_AT_ONCE:
            yield portion
            portion, size = [], 0
    if portion:
        yield portion


def encoded(docs: DataFrame, vocabulary: Broadcast) -> DataFrame:
    """`docs` with token_ids of `text`, and `decoded`, the bytes these ids stand for.

    Columns of these names are replaced; all others pass unchanged.  Only the
    texts are sent to Python.
    """

    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        bpe = vocabulary.value.encoder
        for batch in batches:
            for texts in in_portions(batch):
                ids = [bpe.encode(text) for text in texts]
                sizes = pa.array([0, *accumulate(len(i) // 4 for i in ids)], pa.int32())
                flat = pa.array(np.frombuffer(b"".join(ids), np.int32))
                back = pa.array([bpe.decode(memoryview(i).cast("i")) for i in ids], pa.binary())
                yield pa.StructArray.from_arrays(
                    [pa.ListArray.from_arrays(sizes, flat), back], names=["token_ids", "decoded"]
                )

    both = F.arrow_udf(encode, "token_ids array<int>, decoded binary")
    name = fresh_name(docs, "encoded")
    docs = docs.select(*[c for c in docs.columns if c not in ("token_ids", "decoded")])
    return docs.withColumn(name, both(F.col("text"))).select(*docs.columns, f"{name}.token_ids", f"{name}.decoded")


def decoded(vocabulary: Broadcast):
    """Spark function giving the bytes of a stored column of token ids."""

    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tokens = {rank: token for token, rank in vocabulary.value.ranks.items()}
        for rows in batches:
            yield pd.Series([b"".join(map(tokens.__getitem__, ids.tolist())) for ids in rows], dtype=object)

    return F.pandas_udf(decode, "binary")


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checksums of every document's token ids and of the text decoded from them."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return encoded(docs, load_vocabulary(spark)).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("token_ids", ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
