"""Judging URLs by many wildcard rules at once.

All patterns are laid side by side in the bits of a few 64-bit words.  Each
character of a URL moves every pattern one step with a shift and a mask
(Shift-And); a `*` is a bit that stays set.  The URLs of a batch take their
steps together as NumPy arrays, so the cost does not grow with the rules
until they need another word.

A URL is matched as ".host?path": the host with A-Z lower-cased, then the
path without query and fragment.  "?" cannot occur in either part.  A null
URL, or one without "://", has an empty host and path.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lagscope.llm.common import read_table

ALLOW = "allow"
BLOCK = "block"
STAR = None


@dataclass(frozen=True)
class SiteRule:
    """Verdict for a host, its subdomains and all paths that start so."""

    verdict: str
    host: str
    path: str

    @property
    def name(self) -> str:
        return self.host + self.path

    def pattern(self) -> list[int | None]:
        return [STAR, *f".{self.host}?{self.path}".encode(), STAR]


SITE_RULES = (
    SiteRule(ALLOW, "org", "/"),
    SiteRule(BLOCK, "example.org", "/es/"),
    SiteRule(BLOCK, "example.org", "/en/1"),
    SiteRule(ALLOW, "com", "/fr/"),
    SiteRule(BLOCK, "com", "/de/"),
)
# Hosts that no site rule covers are blocked when they match one of these.
BLOCKED_HOSTS = ("*casino*", "*cheap-pills*", "*free-bets*", "*porn*", "*xxx*", "*payday-loan*")


def host_pattern(glob: str) -> list[int | None]:
    """A glob over the whole host, for any path."""
    return [*b".", *(STAR if c == "*" else ord(c) for c in glob), *b"?", STAR]


class GlobSet:
    """Shift-And masks of several patterns (bytes, with STAR for any run)."""

    def __init__(self, patterns: list[list[int | None]]):
        chars: list[int] = []
        first, anywhere, stay, last = [], [], [], []
        for pattern in patterns:
            first.append(len(chars))
            leading = pattern[0] is STAR
            for item in pattern[leading:]:
                if item is STAR:
                    stay.append(len(chars) - 1)
                else:
                    chars.append(item)
            if first[-1] == len(chars):
                raise ValueError("a pattern needs at least one character")
            if leading:
                anywhere.append(first[-1])
            last.append(len(chars) - 1)
        self.words = -(-len(chars) // 64)
        self.first, self.anywhere, self.stay = map(self._bits, (first, anywhere, stay))
        self.last = last
        self.takes = np.zeros((256, self.words), np.uint64)
        for at, char in enumerate(chars):
            self.takes[char, at // 64] |= np.uint64(1 << (at % 64))

    def _bits(self, places: list[int]) -> np.ndarray:
        out = np.zeros(self.words, np.uint64)
        for at in places:
            out[at // 64] |= np.uint64(1 << (at % 64))
        return out

    def match(self, texts: list[bytes]) -> np.ndarray:
        """One row per text, one boolean per pattern."""
        sizes = np.array([len(t) for t in texts], np.int64)
        order = np.argsort(-sizes, kind="stable")
        flat = np.frombuffer(b"".join(texts), np.uint8)
        starts = (np.cumsum(sizes) - sizes)[order]
        state = np.zeros((len(texts), self.words), np.uint64)
        alive = len(texts)
        falling = -sizes[order]
        for step in range(int(sizes.max(initial=0))):
            alive = np.searchsorted(falling[:alive], -step, "left")  # texts longer than step
            now = state[:alive]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            moved = (moved & ~self.first) | (self.anywhere if step else self.first)
            state[:alive] = (moved & self.takes[flat[starts[:alive] + step]]) | (now & self.stay)
        out = np.zeros((len(texts), len(self.last)), bool)
        for k, at in enumerate(self.last):
            out[order, k] = (state[:, at // 64] >> np.uint64(at % 64)) & np.uint64(1) == 1
        return out


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL column; empty without '://'."""
    start = F.instr(url, "://")
    rest = F.when(start > 0, F.substring(url, start + 3, F.length(url)))
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.coalesce(F.translate(host, upper, upper.lower()), F.lit("")), F.coalesce(path, F.lit(""))


def judge_urls(
    pages: DataFrame, rules: tuple[SiteRule, ...] = SITE_RULES, blocked_hosts: tuple[str, ...] = BLOCKED_HOSTS
) -> DataFrame:
    """page_id, host, path, rule and verdict of every page.

    The longest fitting rule decides (the first listed among equally long
    ones); otherwise the verdict is block for blocked hosts, else allow, and
    `rule` is null.
    """
    ranked = sorted(rules, key=lambda r: -len(r.name))
    patterns = [r.pattern() for r in ranked] + [host_pattern(g) for g in blocked_hosts]

    def judge(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        globs = GlobSet(patterns)
        for hosts, paths in batches:
            fits = globs.match([f".{h}?{p}".encode() for h, p in zip(hosts, paths)])
            by_rule = fits[:, : len(ranked)]
            chosen = np.where(by_rule.any(axis=1), by_rule.argmax(axis=1), len(ranked)) if ranked else 0
            chosen = np.broadcast_to(chosen, len(fits))
            blocked = fits[:, len(ranked) :].any(axis=1)
            names = [r.name for r in ranked] + [None]
            verdicts = [r.verdict for r in ranked]
            verdict = [
                verdicts[k] if k < len(ranked) else BLOCK if b else ALLOW for k, b in zip(chosen, blocked)
            ]
            yield pd.DataFrame({"rule": [names[k] for k in chosen], "verdict": verdict}, dtype=object)

    judged = F.pandas_udf(judge, "rule string, verdict string")
    host, path = host_and_path(F.col("url"))
    parts = pages.select("page_id", "url").select("page_id", host.alias("host"), path.alias("path"))
    found = parts.withColumn("judged", judged("host", "path"))
    return found.select("page_id", "host", "path", "judged.rule", "judged.verdict")


def judge_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on the URL of every stored page."""
    return judge_urls(read_table(spark, data_dir, "pages"))
