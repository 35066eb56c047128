"""Sliding-window aggregation with pane pre-aggregation.

Windows are half-open ``[end - size, end)`` with ends at multiples of
``slide`` from the epoch, labelled by their end, and only non-empty windows
are produced.  Times are integer epoch values in any unit; ``size`` and
``slide`` use the same unit.

``F.window`` copies every row once per overlapping window (``size / slide``
copies), which is 720 copies for an hour sliding every 5 seconds and 17,280
for a day sliding every 5 seconds.  Instead rows are first counted per key
and *pane* (``gcd(size, slide)`` wide), with partial aggregation before the
shuffle, so the data volume after the first exchange depends on the number
of keys and panes, not on the number of rows (Li et al., "No Pane, No Gain",
SIGMOD Record 2005).  Then

each pane adds ``+count`` at its first window and ``-count`` after its last; a
running sum per key over the sorted change points gives the count of every
window, and only stretches with a positive count are expanded into output rows.
Work per key is bounded by the number of panes in the key's time span, whatever
the data volume.

* low overlap: the rows of a stretch are written where its key was summed, so
  only panes are shuffled and only change points sorted, never the windows themselves;
* high overlap: equal change points are summed first, and long stretches are
  cut and spread over many tasks before they are expanded.
"""

from __future__ import annotations

from math import gcd

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.columns import col_, floor_div
from marketlens.operators.spread import shuffle_tasks, spread

# Up to this many windows per pane, stretches are expanded in place.
DEFAULT_COPY_LIMIT = 24


def _ceil_div(c: Column, n: int) -> Column:
    return -floor_div(-c, n)


def sliding_aggregate(df: DataFrame, keys: list[str], time_col, size: int, slide: int,
                      sums: dict[str, Column] | None = None, count_name: str = "cnt",
                      copy_limit: int = DEFAULT_COPY_LIMIT, expand_chunk: int = 4096,
                      once: str | None = None, tasks: int | None = None) -> DataFrame:
    """Row count (and additive sums) per key and sliding window.

    Returns ``keys + [window_end, count_name, *sums]`` with ``window_end`` an
    integer epoch value in the unit of ``time_col``.  Rows with a null time
    are ignored.  ``sums`` maps output names to numeric columns summed per
    window (for example the sum of event times for a mean).  Rows that repeat
    a value of the column ``once`` must be copies, and count one time: they meet
    where their pane is counted, so finding them takes no shuffle of its own.
    ``tasks`` is how many tasks the rows are dealt to, by default as many as a shuffle has.
    """
    if size <= 0 or slide <= 0:
        raise ValueError("size and slide must be positive")
    sums = dict(sums or {})
    t = col_(time_col)
    rows = df.where(t.isNotNull())
    pane = floor_div(t, gcd(size, slide)).alias("_pane")
    if once:
        rows = spread(rows.select("*", pane), *keys, "_pane", tasks=tasks).dropDuplicates([once, *keys, "_pane"])
        pane = F.col("_pane")
    panes = rows.groupBy(*keys, pane).agg(F.count(F.lit(1)).alias(count_name),
                                          *[F.sum(c).alias(name) for name, c in sums.items()])
    measures = [count_name, *sums]
    levels = window_levels(panes, keys, measures, size, slide, copy_limit, tasks)
    if -(-size // slide) <= copy_limit:
        out = levels.select(*keys, F.explode(F.sequence("_k", F.col("_next") - 1)).alias("_k"), *measures)
    else:
        # Cut each constant stretch into chunks of at most `expand_chunk`
        # windows and spread the chunks over many tasks before expanding them,
        # so the output (which can be far larger than the input) is produced
        # in parallel and no task returns one huge block of rows.
        chunks = (levels.select(*keys, *measures, F.col("_next"),
                                F.explode(F.sequence(F.col("_k"), F.col("_next") - 1, F.lit(expand_chunk)))
                                .alias("_c"))
                  .repartition(shuffle_tasks(df), *keys, "_c"))
        out = chunks.select(
            *keys, F.explode(F.sequence(F.col("_c"), F.least(F.col("_c") + expand_chunk, F.col("_next")) - 1))
            .alias("_k"), *measures)
    return out.select(*keys, (F.col("_k") * F.lit(slide)).alias("window_end"), *measures)


def window_levels(panes: DataFrame, keys: list[str], measures: list[str], size: int, slide: int,
                  copy_limit: int = DEFAULT_COPY_LIMIT, tasks: int | None = None) -> DataFrame:
    """Stretches of windows with equal sums: ``keys + [_k, _next, *measures]`` for the windows that end at ``_k * slide`` up to before ``_next * slide``.

    ``panes`` has ``keys``, ``_pane`` and ``measures``, the first of which is a count.  A pane may
    come in several parts, which are added up.
    """
    pane_width = gcd(size, slide)
    pane = F.col("_pane")
    # Window index k (end = k * slide) covers pane p when
    # (p + 1) * w <= k * slide <= p * w + size.
    first_k = _ceil_div((pane + 1) * pane_width, slide)
    last_k = floor_div(pane * pane_width + size, slide)
    # When size < slide, windows leave gaps and a pane in a gap joins none
    # (sequence() would count downwards for such an empty range).  Otherwise
    # there is no gap, and a filter would only be pushed below the aggregation
    # and work the event time out again for each row.
    if size < slide:
        panes = panes.where(first_k <= last_k)
    by_key = Window.partitionBy(*keys).orderBy("_k")

    if -(-size // slide) <= copy_limit:
        change = F.array(F.struct(first_k.alias("_k"), *measures),
                         F.struct((last_k + 1).alias("_k"), *[(-F.col(m)).alias(m) for m in measures]))
        # Change points of one window share a sum, and only the last of them has a stretch.
        return (spread(panes.select(*keys, "_pane", *measures), *keys, tasks=tasks)
                .select(*keys, F.inline(change))
                .select(*keys, "_k", F.lead("_k").over(by_key).alias("_next"),
                        *[F.sum(m).over(by_key).alias(m) for m in measures])
                .where((F.col(measures[0]) > 0) & (F.col("_next") > F.col("_k"))))
    opens = panes.select(*keys, first_k.alias("_k"), *measures)
    closes = panes.select(*keys, (last_k + 1).alias("_k"),
                          *[(-F.col(m)).alias(m) for m in measures])
    changes = (opens.unionByName(closes)
               .groupBy(*keys, "_k")
               .agg(*[F.sum(m).alias(m) for m in measures]))
    running = by_key.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    levels = changes.select(
        *keys, "_k",
        F.lead("_k").over(by_key).alias("_next"),
        *[F.sum(m).over(running).alias(m) for m in measures])
    return levels.where(F.col(measures[0]) > 0)


def window_copies(df: DataFrame, time_col, size: int, slide: int) -> DataFrame:
    """Each row once per window containing it, with ``window_end`` added.

    The direct form of sliding windows; kept for small overlaps and as a
    cross-check of :func:`sliding_aggregate`.
    """
    t = col_(time_col)
    first_k = _ceil_div(t + 1, slide)
    last_k = floor_div(t + size, slide)
    return (df.where(t.isNotNull() & (first_k <= last_k))
            .withColumn("_k", F.explode(F.sequence(first_k, last_k)))
            .withColumn("window_end", F.col("_k") * F.lit(slide))
            .drop("_k"))


def windows_missed(event_time, watermark, size: int, slide: int) -> Column:
    """How many of an event's windows end at or before ``watermark``.

    The event at ``t`` belongs to windows with ends ``k * slide`` for
    ``ceil((t + 1) / slide) <= k <= floor((t + size) / slide)``; a window is
    missed (already closed) when its end is at most the watermark.
    """
    t, wm = col_(event_time), col_(watermark)
    first_k = _ceil_div(t + 1, slide)
    last_k = floor_div(t + size, slide)
    closed_upto = F.least(last_k, floor_div(wm, slide))
    return F.when(wm.isNotNull() & t.isNotNull(),
                  F.greatest(closed_upto - first_k + 1, F.lit(0)).cast("int"))


def windows_per_event(size: int, slide: int) -> int:
    """Number of windows that contain any one instant (when slide divides size)."""
    return -(-size // slide)
