"""Comparing the members of groups of any size in tasks of bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def meetings(members: DataFrame, group: str, member: str, weight: Column, limit: int) -> DataFrame:
    """`members` with a column task: every two members of a group meet in at least one task.

    A group whose weights add up to more than `limit` is dealt into blocks of
    about that weight, and there is a task for every two blocks; others are one
    task.  Tasks of different groups may share a number, which costs some
    comparisons and changes no result.
    """
    sizes = members.groupBy(group).agg(F.ceil(F.sum(weight) / limit).alias("_blocks"))
    split = members.join(sizes, group)
    own = F.pmod(F.xxhash64(member), F.col("_blocks"))
    split = split.withColumn("_own", own).withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
    task = F.xxhash64(group, F.least("_own", "_other"), F.greatest("_own", "_other"))
    return split.withColumn("task", task).drop("_blocks", "_own", "_other")


def task_runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The rows of each task together; batches are sorted by their first column, task."""
    held: list[pd.DataFrame] = []
    for pdf in batches:
        tasks = pdf["task"].to_numpy()
        start = 0
        for end in [*(tasks[1:] != tasks[:-1]).nonzero()[0] + 1, len(tasks)]:
            if start == end:
                continue
            if held and held[0]["task"].iloc[0] != tasks[start]:
                yield pd.concat(held) if len(held) > 1 else held[0]
                held = []
            held.append(pdf.iloc[start:end])
            start = end
    if held:
        yield pd.concat(held) if len(held) > 1 else held[0]
