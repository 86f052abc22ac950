"""Finding and cutting benchmark passages out of training documents.

The words of all benchmark items form one generalised suffix automaton.
Document words stream through it; at every word the automaton knows the
longest run of words, ending there, that some item contains.  A run of at
least `window` words is a leak.  Items shorter than the window count when
they occur whole.

Null and empty texts have no words.  Items without words never occur.  An
empty benchmark leaves every document clean.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lagscope.llm.common import fresh_name, read_table, stored, with_new_text

WINDOW = 10
# Documents with a larger share of leaked words are dropped whole.
MAX_COVERAGE = 0.5
# One automaton holds items of about this many bytes; larger benchmarks are
# matched in several passes over the documents.
BLOCK_BYTES = 1_000_000

HITS = "struct<n_words:long,spans:array<struct<first:long,last:long>>,items:array<string>,rest:string>"

# Words are runs of a-z, 0-9 and non-ASCII characters after lower-casing A-Z.
_SEPARATORS = bytes([*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)])
_WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
_BLANKS = bytes.maketrans(_SEPARATORS, b" " * len(_SEPARATORS))


def words_of(text: str | None) -> list[bytes]:
    return text.encode().lower().translate(_BLANKS).split() if text else []


class PassageAutomaton:
    """Suffix automaton over several word sequences."""

    def __init__(self, items: list[tuple[str, list[bytes]]], window: int = WINDOW):
        self.window = window
        self.next: list[dict[bytes, int]] = [{}]
        self.link = [-1]
        self.length = [0]
        for _, words in items:
            last = 0
            for word in words:
                last = self._extend(last, word)
        # Items found at a state: those holding its last `window` words, or
        # short items that end there.
        self.owners: dict[int, set[str]] = {}
        short_ends = set()
        for item, words in items:
            state = 0
            for n, word in enumerate(words, 1):
                state = self.next[state][word]
                if n >= window or n == len(words):
                    size = min(window, n)
                    while self.length[self.link[state]] >= size:
                        state = self.link[state]
                    self.owners.setdefault(state, set()).add(item)
                    if n < window:
                        short_ends.add(state)
        # Whether a short item ends somewhere on the way to the root.
        self.short = [False] * len(self.next)
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__):
            self.short[state] = state in short_ends or self.short[self.link[state]]
        self.short_ends = short_ends

    def _add(self, length: int, copied: int | None = None) -> int:
        self.next.append({} if copied is None else dict(self.next[copied]))
        self.link.append(0 if copied is None else self.link[copied])
        self.length.append(length)
        return len(self.next) - 1

    def _target(self, state: int, word: bytes) -> int:
        """The state after `word` whose longest run is exactly one longer."""
        found = self.next[state][word]
        size = self.length[state] + 1
        if self.length[found] == size:
            return found
        split = self._add(size, found)
        self.link[found] = split
        while state >= 0 and self.next[state].get(word) == found:
            self.next[state][word] = split
            state = self.link[state]
        return split

    def _extend(self, last: int, word: bytes) -> int:
        if word in self.next[last]:
            return self._target(last, word)
        added = self._add(self.length[last] + 1)
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = added
            last = self.link[last]
        self.link[added] = self._target(last, word) if last >= 0 else 0
        return added

    def find(self, words: list[bytes]) -> tuple[list[list[int]], set[str]]:
        """Spans [first, last] of leaked words, and the items they come from."""
        following, link, length, short = self.next, self.link, self.length, self.short
        window = self.window
        spans: list[list[int]] = []
        items: set[str] = set()
        state = size = 0
        for at, word in enumerate(words):
            after = following[state].get(word)
            while after is None and state:
                state = link[state]
                size = length[state]
                after = following[state].get(word)
            if after is None:
                continue
            state = after
            size += 1
            if size >= window:
                while length[link[state]] >= window:
                    state = link[state]
                    size = length[state]
                items |= self.owners[state]
                _mark(spans, at - window + 1, at)
            if short[state]:
                end = state
                while end > 0:
                    if end in self.short_ends and size >= length[end]:
                        items |= self.owners[end]
                        _mark(spans, at - length[end] + 1, at)
                    end = link[end]
        return spans, items


def _mark(spans: list[list[int]], first: int, last: int) -> None:
    """Add a span to a list of disjoint spans in order of their ends."""
    while spans and spans[-1][1] >= first - 1:
        first = min(first, spans.pop()[0])
    spans.append([first, last])


def merged(spans: list[list[int]]) -> list[list[int]]:
    out: list[list[int]] = []
    for first, last in sorted(spans):
        if out and first <= out[-1][1] + 1:
            out[-1][1] = max(last, out[-1][1])
        else:
            out.append([first, last])
    return out


def _find_in_block(items: list[tuple[str, str]], window: int):
    """Spark function (text, hits of earlier blocks) -> hits."""

    def find(batches: Iterator[tuple[pd.Series, pd.DataFrame]]) -> Iterator[pd.DataFrame]:
        automaton = PassageAutomaton([(i, words_of(t)) for i, t in items], window)
        for texts, earlier in batches:
            rows = []
            for text, old_spans, old_items in zip(texts, earlier["spans"], earlier["items"]):
                words = words_of(text)
                spans, found = automaton.find(words)
                if old_spans is not None and len(old_spans):
                    spans = merged(spans + [[s["first"], s["last"]] for s in old_spans])
                    found = found.union(old_items)
                rest = cut(text, spans) if spans else None
                rows.append((len(words), [{"first": a, "last": b} for a, b in spans], sorted(found), rest))
            yield pd.DataFrame(rows, columns=["n_words", "spans", "items", "rest"])

    return F.pandas_udf(find, HITS)


def benchmark_blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[list[tuple[str, str]]]:
    """The items as (id, text), in blocks of about `block_bytes`."""
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), "text")
    items = items.where("text IS NOT NULL")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = 1 + total // block_bytes
    for block in range(count):
        yield [tuple(r) for r in items.where(F.pmod(F.xxhash64("item", "text"), F.lit(count)) == block).collect()]


def with_hits(
    docs: DataFrame, benchmark: DataFrame, name: str, window: int = WINDOW, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """`docs` with a column `name` of leaks.

    Its fields: n_words; spans of leaked words (first, last); items; and rest,
    the text without the spans, null where there are none.
    """
    out = docs.withColumn(name, F.lit(None).cast(HITS))
    for number, items in enumerate(benchmark_blocks(benchmark, block_bytes)):
        if number:  # one automaton at a time in each worker's memory
            out = stored(out, "benchmark-pass")
        out = out.withColumn(name, _find_in_block(items, window)("text", name))
    return out


def n_hit(hits: str) -> Column:
    return F.aggregate(f"{hits}.spans", F.lit(0).cast("long"), lambda n, s: n + s["last"] - s["first"] + 1)


def leaked_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its words, those inside benchmark passages, and the items."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = with_hits(docs, read_table(spark, data_dir, "benchmark"), "hits")
    return found.select(
        "doc_id",
        F.col("hits.n_words").alias("n_words"),
        n_hit("hits").alias("n_hit"),
        F.size("hits.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("hits.items", ","), 256).alias("items_sha256"),
        (F.size("hits.spans") > 0).alias("contaminated"),
    )


def cut(text: str, spans: list[list[int]]) -> str:
    """The text without the given spans of words."""
    data = text.encode()
    places = [m.span() for m in _WORD.finditer(data.lower())]
    kept, at = [], 0
    for first, last in spans:
        kept.append(data[at : places[first][0]])
        at = places[last][1]
    return b"".join([*kept, data[at:]]).decode()


def remove_passages(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, max_coverage: float = MAX_COVERAGE
) -> DataFrame:
    """`docs` with leaked passages cut from `text`.

    Documents with more than `max_coverage` of their words leaked are dropped.
    All columns stay; n_chars, where present, is that of the new text.
    """
    name = fresh_name(docs, "hits")
    found = with_hits(docs, benchmark, name, window)
    found = found.where(n_hit(name) <= max_coverage * F.col(f"{name}.n_words"))
    return with_new_text(found, F.col(f"{name}.rest")).select(docs.columns)
