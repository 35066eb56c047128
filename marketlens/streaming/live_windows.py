"""Sliding-window tables and ranking changes that stay right however records arrive.

A batch first finds which of its events are new: the ``seq`` of counted events are
kept in blocks, and only the blocks that the batch has numbers in are read.
It then keeps how many new events each key has in each pane, the stretch of time that windows
have in common.  Windows are worked out from panes, of the days that the batch touched
only, so their cost depends on keys and panes and not on the number of events.  The table has one row for
all windows in a row that share a key's count, and gives a row for each of them when it is read.

Nothing is added onto an earlier result: what a batch keeps lies apart from other batches'
rows and follows from them and its own records.  So a batch that runs again after a stop, at
whatever point, writes what it would have written, and a record delivered again in a later
batch changes nothing.  Now and then a batch also keeps the sums of its days' panes, and
later batches read these instead of all the small parts.
"""

from __future__ import annotations

import os
from dataclasses import dataclass
from functools import reduce
from math import gcd
from operator import or_

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.columns import floor_div
from marketlens.operators.ranking import ranking_changes, top_n
from marketlens.operators.spread import spread, tasks_of
from marketlens.operators.windows import DEFAULT_COPY_LIMIT, window_levels
from marketlens.sources.sinks import write_batch

DAY = 86_400
# Numbers in a block of known events, and batches after which panes are summed.
SEQ_BLOCK = 1 << 20
SUMMED_BATCHES = 32


@dataclass(frozen=True)
class LiveWindows:
    """Counts of ``key`` (of SQL type ``key_type``) per sliding window of at most a day, from what is kept under ``folder``."""

    spark: SparkSession
    folder: str
    key: str
    key_type: str
    size: int
    slide: int

    @property
    def pane_schema(self) -> str:
        return f"{self.key} {self.key_type}, pane bigint, cnt bigint, batch_id bigint, day bigint"

    def kept(self, name: str, schema: str) -> DataFrame:
        """A table under the folder, empty if nothing was written yet."""
        try:
            return self.spark.read.schema(schema).parquet(os.path.join(self.folder, name))
        except AnalysisException as error:
            if "PATH_NOT_FOUND" not in str(error):
                raise
            return self.spark.createDataFrame([], schema)

    def keep(self, rows: DataFrame, name: str, batch_id: int, partition: str) -> None:
        write_batch(rows, os.path.join(self.folder, name), batch_id, [partition])

    def pane_parts(self, days: list[int], upto: int, summed_before: int | None = None) -> DataFrame:
        """Parts of the events by key and pane on ``days``, of the batches up to ``upto``: the latest sums and what came after them."""
        summed = self.kept("sums", self.pane_schema).where(F.col("day").isin(days) & (F.col("batch_id") < (upto + 1 if summed_before is None else summed_before)))
        latest = dict.fromkeys(days, -1) | {r.day: r.last for r in summed.groupBy("day").agg(F.max("batch_id").alias("last")).collect()}
        of_day = lambda later: reduce(or_, ((F.col("day") == d) & (F.col("batch_id") > b if later else F.col("batch_id") == b) for d, b in latest.items()))
        parts = self.kept("panes", self.pane_schema).where((F.col("batch_id") <= upto) & of_day(True))
        return summed.where(of_day(False)).unionByName(parts)

    def add(self, events: DataFrame, batch_id: int) -> list[int]:
        """Keep the batch's new events (``seq``, key, ``ts``); gives the days of all windows they are in."""
        width = gcd(self.size, self.slide)
        rows = events.select("seq", self.key, floor_div("ts", width).alias("pane"), floor_div("seq", SEQ_BLOCK).alias("block"))
        # Numbers run on, so a batch has few blocks.
        blocks = {r["block"]: r["count"] for r in rows.groupBy("block").count().collect()}
        tasks = tasks_of(sum(blocks.values()))
        # Copies of an event meet where its pane is counted.
        batch = spread(rows, self.key, "pane", tasks=tasks).dropDuplicates(["seq", self.key, "pane"])
        known = self.kept("known", "seq bigint, batch_id bigint, block bigint").where(F.col("block").isin(list(blocks)) & (F.col("batch_id") < batch_id))
        new = batch.join(known.select("seq"), "seq", "left_anti").persist()
        try:
            counted = (new.groupBy(self.key, "pane").agg(F.count("*").alias("cnt"))
                       .withColumn("day", floor_div(F.col("pane") * width, DAY)).persist())
            first, last = floor_div(F.col("pane") * width, self.slide) + 1, floor_div(F.col("pane") * width + self.size, self.slide)
            ends = F.array(*(floor_div(k * self.slide, DAY) for k in (first, last)))
            # A few days for each batch, as a record is at most days late.
            touched = counted.select("day", F.explode(ends).alias("end")).distinct().collect()
            self.keep(spread(new.select("seq", "block"), "block", tasks=tasks), "known", batch_id, "block")
            self.keep(counted, "panes", batch_id, "day")
            counted.unpersist()
        finally:
            new.unpersist()
        if touched and batch_id % SUMMED_BATCHES == SUMMED_BATCHES - 1:
            parts = self.pane_parts(sorted({r.day for r in touched}), batch_id, batch_id)
            self.keep(parts.groupBy("day", self.key, "pane").agg(F.sum("cnt").alias("cnt")), "sums", batch_id, "day")
        return sorted({r.end for r in touched})

    def stretches(self, days: list[int], upto: int) -> DataFrame:
        """Key, ``first_end``, ``last_end``, ``cnt`` and ``end_day`` of windows in a row with equal counts that end on one of ``days``."""
        near = self.pane_parts(sorted({*days, *(d - 1 for d in days)}), upto).select(self.key, F.col("pane").alias("_pane"), "cnt")
        levels = window_levels(near, [self.key], ["cnt"], self.size, self.slide, tasks=tasks_of(near.count()))
        first, last = F.col("_k") * self.slide, (F.col("_next") - 1) * self.slide
        by_day = levels.select(self.key, "cnt", first.alias("first"), last.alias("last"),
                               F.explode(F.sequence(floor_div(first, DAY), floor_div(last, DAY))).alias("end_day")).where(F.col("end_day").isin(days))
        day_first = -floor_div(-F.col("end_day") * DAY, self.slide) * self.slide
        day_last = floor_div((F.col("end_day") + 1) * DAY - 1, self.slide) * self.slide
        return by_day.select(self.key, F.greatest("first", day_first).alias("first_end"), F.least("last", day_last).alias("last_end"), "cnt", "end_day")

    def windows(self, stretches: DataFrame) -> DataFrame:
        """Key, ``window_end`` and ``cnt`` of each window."""
        ends = F.sequence("first_end", "last_end", F.lit(self.slide).cast("bigint"))
        return stretches.where("first_end <= last_end").select(self.key, F.explode(ends).alias("window_end"), "cnt")

    def counts(self, days: list[int], upto: int) -> DataFrame:
        """Key, ``window_end`` and ``cnt`` of all windows that end on ``days``."""
        stretches = self.stretches(days, upto)
        # Long stretches of few keys are written out in many tasks.
        return self.windows(spread(stretches, self.key, "first_end") if self.size > DEFAULT_COPY_LIMIT * self.slide else stretches)

    def merge(self, events: DataFrame, batch_id: int) -> None:
        """Bring the table of window counts up to date with a batch."""
        days = self.add(events, batch_id)
        if days:
            (self.stretches(days, batch_id)
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("end_day")
             .parquet(os.path.join(self.folder, "stretches")))

    def table(self) -> DataFrame:
        """The table of window counts."""
        return self.windows(self.kept("stretches", f"{self.key} {self.key_type}, first_end bigint, last_end bigint, cnt bigint, end_day bigint"))

    def ranking(self, days: list[int], upto: int, n: int) -> DataFrame:
        ranked = top_n(self.counts(days, upto), ["window_end"], [F.desc("cnt"), F.asc(self.key)], n, "row_num")
        return ranked.select("window_end", F.col("row_num").cast("bigint").alias("row_num"), self.key, "cnt")

    def write_changes(self, events: DataFrame, batch_id: int, n: int, sink: str) -> None:
        """Write the rows to retract and to add for a batch, so that the top ``n`` of each window hold again."""
        days = self.add(events, batch_id)
        if days:
            write_batch(ranking_changes(self.ranking(days, batch_id - 1, n), self.ranking(days, batch_id, n)), sink, batch_id)
