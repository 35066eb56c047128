"""Rows dealt out by key before they are grouped."""

from __future__ import annotations

from pyspark.sql import DataFrame


# Rows that a task groups or sorts at most, where rows are dealt evenly.
ROWS_PER_TASK = 1 << 18


def shuffle_tasks(df: DataFrame) -> int:
    spark = df.sparkSession
    return max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))


def tasks_of(rows: int) -> int:
    """Tasks among which so many rows are dealt in parts of bounded size."""
    return max(1, -(-rows // ROWS_PER_TASK))


def tasks_for(df: DataFrame) -> int:
    """Tasks for the rows of ``df``, which are counted first: as many as a shuffle has, or more if their parts would grow too large."""
    return max(shuffle_tasks(df), tasks_of(df.count()))


def spread(df: DataFrame, *keys, tasks: int | None = None) -> DataFrame:
    """``df`` with rows of equal ``keys`` in one task, over ``tasks`` tasks or as many as a shuffle has.

    A grouping by these keys (and others) that follows needs no shuffle of its own.  It suits keys that
    hardly repeat: groups are not formed before the shuffle, where they would fill the memory of
    the tasks that read the files, and small parts are not joined into a few large ones after it.
    """
    return df.repartition(tasks or shuffle_tasks(df), *keys)
