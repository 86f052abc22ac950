"""The chain of derived tables of one data folder, each stored on first use.

Per venue: timing -> episode messages -> lag episodes -> stream metrics.
Across venues: pairs on both clocks -> clock comparison -> relative timing
-> deciles, dislocation and mismatch by episode.

AnalysisTables computes a table the first time it is asked for, stores it
partitioned by event hour, and hands out the stored table.  A table with
several readers is therefore computed once, every later stage starts from
stored data (a lost executor only redoes work since the last stored table),
and each stage's plan stays one level deep instead of repeating the whole
lineage of the tables below it.  Tables that do not depend on each other
(the two venues' timing, the two pairings) are built by concurrent Spark
jobs, so one job's narrow stages overlap with another's.
"""

from __future__ import annotations

import threading
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lagscope.config import DEFAULT_CONFIG, MID_PRICE, AnalysisConfig
from lagscope.operators import compare
from lagscope.operators import episodes as ep
from lagscope.operators.asof import EXTRACTION, PAIR_CLUSTER, RECEPTION, pairs
from lagscope.operators.timing import TIMING_CLUSTER, stream_timing
from lagscope.plans.inputs import cadence_limits, left_ticks, right_ticks, store_for
from lagscope.sources.store import TableStore


def stage(build: Callable[["AnalysisTables"], DataFrame]) -> property:
    """A stored table, built once even when several threads ask for it."""
    name = build.__name__

    def get(self: "AnalysisTables") -> DataFrame:
        with self._guard:
            lock = self._locks.setdefault(name, threading.Lock())
        with lock:
            if name not in self._built:
                self._built[name] = build(self)
            return self._built[name]

    return property(get, doc=build.__doc__)


class AnalysisTables:
    """Derived tables of one data folder, stored on first use."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        config: AnalysisConfig = DEFAULT_CONFIG,
        store: TableStore | None = None,
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.config = config
        self.store = store_for(spark, store, "analysis")
        self._guard = threading.Lock()
        self._locks: dict[str, threading.Lock] = {}
        self._built: dict[str, DataFrame] = {}

    def build(self, *tables: str) -> None:
        """Store the named tables (and what they depend on) now, concurrently."""
        if len(tables) == 1:
            getattr(self, tables[0])
            return
        with ThreadPoolExecutor(max_workers=len(tables)) as pool:
            for future in [pool.submit(getattr, self, t) for t in tables]:
                future.result()

    # Raw inputs.

    @cached_property
    def left_ticks(self) -> DataFrame:
        return left_ticks(self.spark, self.data_dir)

    @cached_property
    def right_ticks(self) -> DataFrame:
        return right_ticks(self.spark, self.data_dir)

    @cached_property
    def cadence(self) -> DataFrame:
        return cadence_limits(self.spark, self.data_dir)

    # Per venue.

    def stored_or(self, name: str, plan: Callable[[], DataFrame]) -> DataFrame:
        """The named table when a job has built it, else `plan()`.

        For a table's only reader: storing the table for it would write and
        read every row once more.
        """
        with self._guard:
            stored = self._built.get(name)
        return plan() if stored is None else stored

    def price_timing(self, venue: str, keep_minute: bool = False) -> DataFrame:
        """Timing of at least the mid prices, which are all that is compared across venues.

        Every stream is timed by itself, so the others can be left out.
        keep_minute (see classify_transitions) applies when no job has stored the timing.
        """
        ticks = self.right_ticks if venue == "right" else self.left_ticks
        prices = ticks.where(F.col("metric") == MID_PRICE)

        def derived() -> DataFrame:
            return stream_timing(prices, self.config, keep_minute=keep_minute)

        if venue == "right":
            return self.stored_or("right_timing", lambda: self.stored_or("right_price_gaps", derived))
        return self.stored_or("left_timing", derived)

    def price_messages(self) -> DataFrame:
        """Episode messages of at least the right venue's mid prices, stored."""
        timing = self.price_timing("right", keep_minute=True).where(F.col("metric") == MID_PRICE)
        messages = ep.episode_messages(timing, self.config)
        return self.store.keep(messages, "price_episode_messages")

    def messages_of(self, venue: str) -> DataFrame:
        """Stored episode messages when they were built, else derived from stored timing.

        Messages are only stored for jobs that read them twice; runs alone
        are computed from the timing table in one plan.
        """

        def derived() -> DataFrame:
            return ep.episode_messages(self.right_timing if venue == "right" else self.left_timing, self.config)

        return self.stored_or(f"{venue}_messages", derived)

    @stage
    def left_timing(self) -> DataFrame:
        df = stream_timing(self.left_ticks, self.config)
        return self.store.save(df, "left_stream_timing", TIMING_CLUSTER)

    @stage
    def right_timing(self) -> DataFrame:
        df = stream_timing(self.right_ticks, self.config)
        return self.store.save(df, "right_stream_timing", TIMING_CLUSTER)

    @stage
    def right_messages(self) -> DataFrame:
        df = ep.episode_messages(self.right_timing, self.config)
        return self.store.save(df, "episode_messages", ep.EPISODE_MESSAGE_CLUSTER)

    @stage
    def left_messages(self) -> DataFrame:
        df = ep.episode_messages(self.left_timing, self.config)
        return self.store.save(df, "left_episode_messages", ep.EPISODE_MESSAGE_CLUSTER)

    @stage
    def right_episodes(self) -> DataFrame:
        df = ep.collapse_runs(self.messages_of("right"))
        return self.store.save(df, "lag_episodes", ep.EPISODE_CLUSTER)

    @stage
    def left_episodes(self) -> DataFrame:
        df = ep.collapse_runs(self.messages_of("left"))
        return self.store.save(df, "left_lag_episodes", ep.EPISODE_CLUSTER)

    @stage
    def right_metrics(self) -> DataFrame:
        self.build("right_episodes")
        df = ep.stream_metrics(self.right_timing, self.right_episodes, self.config)
        return self.store.save(df, "stream_metrics", ep.STREAM_METRICS_CLUSTER)

    @stage
    def left_metrics(self) -> DataFrame:
        df = ep.stream_metrics(self.left_timing, self.left_episodes, self.config)
        return self.store.save(df, "left_stream_metrics", ep.STREAM_METRICS_CLUSTER)

    @stage
    def run_quantiles(self) -> DataFrame:
        df = ep.persistent_run_quantiles(self.right_episodes, self.config)
        return self.store.save(df, "persistent_run_quantiles", ep.RUN_QUANTILE_CLUSTER)

    # Across venues.

    @stage
    def pairs_re(self) -> DataFrame:
        df = pairs(self.left_ticks, self.right_ticks, RECEPTION, self.config)
        return self.store.save(df, "pairs_by_reception", PAIR_CLUSTER)

    @stage
    def pairs_ext(self) -> DataFrame:
        df = pairs(self.left_ticks, self.right_ticks, EXTRACTION, self.config)
        return self.store.save(df, "pairs_by_extraction", PAIR_CLUSTER)

    @stage
    def comparison(self) -> DataFrame:
        # Stored pairs would be shuffled once more for each clock, which moves more than the ticks.
        df = compare.clock_comparison_of_ticks(self.left_ticks, self.right_ticks, self.config)
        return self.store.save(df, "clock_comparison", compare.COMPARISON_CLUSTER)

    @stage
    def relative(self) -> DataFrame:
        df = compare.relative_timing(self.comparison, self.price_timing("left"), self.price_timing("right"))
        return self.store.save(df, "relative_timing", compare.RELATIVE_CLUSTER)

    @stage
    def deciles(self) -> DataFrame:
        df = compare.relative_deciles(self.relative, self.comparison, self.config, keep=self.store.keep)
        return self.store.save(df, "relative_deciles", compare.DECILE_CLUSTER)

    @stage
    def dislocation(self) -> DataFrame:
        df = compare.dislocation(self.comparison, self.relative, self.cadence, self.config)
        return self.store.save(df, "dislocation", compare.DISLOCATION_CLUSTER)

    @stage
    def mismatch_by_episode(self) -> DataFrame:
        messages = self.stored_or("right_messages", self.price_messages)
        runs = self.stored_or("right_episodes", lambda: ep.collapse_runs(messages))
        df = compare.mismatch_by_episode(self.comparison, messages, runs)
        return self.store.save(df, "mismatch_by_episode", compare.DISLOCATION_CLUSTER)

    @stage
    def right_gaps(self) -> DataFrame:
        """Right-venue timing with the gaps to each message's predecessor."""
        df = stream_timing(self.right_ticks, self.config, keep_gaps=True)
        df = df.select("event_time", "symbol", "metric", "regime", "d_status", "prev_reception_gap", "prev_extraction_gap")
        return self.store.save(df, "right_message_gaps", ["symbol", "metric", "regime"])

    @stage
    def right_price_gaps(self) -> DataFrame:
        """Timing of the right venue's mid prices with the gaps to each message's predecessor.

        Both the relative timing and the cadence of the prices are read from it.
        """
        df = stream_timing(self.right_ticks.where(F.col("metric") == MID_PRICE), self.config, keep_gaps=True)
        columns = ["event_time", "symbol", "metric", "regime", "reception_time_micro", "lag_micro", "d_micro"]
        df = df.select(*columns, "d_status", "prev_reception_gap", "prev_extraction_gap")
        return self.store.save(df, "right_price_gaps", ["symbol", "metric", "regime"])

    def price_cadence(self) -> DataFrame:
        """`measured_cadence` of the mid-price streams alone."""
        return compare.stream_cadence(self.right_price_gaps, exact=self.config.exact_quantiles)

    def measured_cadence(self) -> DataFrame:
        """Median message gaps per right-venue stream and regime, from the ticks."""
        return compare.stream_cadence(self.right_gaps, exact=self.config.exact_quantiles)
