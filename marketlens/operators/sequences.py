"""Per-key event sequences: adjacent pairs, failure bursts and followed-by matches.

All of them need each key's events in order.  The ordering work goes through
:mod:`marketlens.operators.scans`, which splits a key's rows into buckets of
the order and stitches them, so a single hot key does not end up in a
single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.operators.scans import Scan, scan_before


def with_previous(df: DataFrame, keys: list[str], order: list[str], bucket: Column,
                  values: dict[str, Column], prefix: str = "prev_") -> DataFrame:
    """Add ``prefix + name`` for each value, taken from the preceding row of the key."""
    return scan_before(df, keys, [F.col(c) for c in order], bucket,
                       [Scan(prefix + name, v, "prev") for name, v in values.items()])


def with_next(df: DataFrame, keys: list[str], order: list[str], bucket: Column,
              values: dict[str, Column], prefix: str = "next_") -> DataFrame:
    """Add ``prefix + name`` for each value, taken from the following row of the key.

    ``bucket`` must be non-decreasing along the *reversed* order (for
    example ``-ts div T``).
    """
    return scan_before(df, keys, [-F.col(c) for c in order], bucket,
                       [Scan(prefix + name, v, "prev") for name, v in values.items()])


def next_matching(df: DataFrame, keys: list[str], order: list[str], bucket: Column,
                  name: str, value: Column) -> DataFrame:
    """Add ``name``: ``value`` of the nearest *later* row where it is not null.

    ``value`` is typically ``when(condition, struct(...))``, which makes this
    the "first later event of some kind" lookup.  ``bucket`` follows the
    reversed order as in :func:`with_next`.
    """
    return scan_before(df, keys, [-F.col(c) for c in order], bucket,
                       [Scan(name, value, "last_nonnull")])


def burst_episodes(seg_seconds: Column, within: int, more_than: int) -> Column:
    """Greedy episodes over one segment's failures, in the JVM.

    ``seg_seconds`` is the segment's sorted array of ``struct(ts, n)``: each
    distinct failure time with its number of failures.  All failures of one
    second always share an episode, so this array is bounded by the
    segment's duration in seconds, however many failures it holds.

    An episode opens at a failure time ``t0`` and takes the following
    failures up to ``t0 + within``; the first time beyond opens the next one.
    Returns an array of ``struct(first_time, last_time, fail_count, is_last)``
    for episodes with more than ``more_than`` failures, plus the segment's
    final episode (marked ``is_last``) whatever its size, because whether it
    counts depends on the event after the segment.
    """
    ep = "struct<first_time:bigint,last_time:bigint,fail_count:bigint,is_last:boolean>"
    init = F.expr(f"named_struct('done', cast(array() as array<{ep}>), "
                  "'t0', cast(null as bigint), 'last', cast(null as bigint), 'n', cast(0 as bigint))")

    def step(acc, x):
        ts, n = x["ts"], x["n"]
        opens = acc["t0"].isNull() | (ts > acc["t0"] + F.lit(within))
        closed = F.struct(acc["t0"].alias("first_time"), acc["last"].alias("last_time"),
                          acc["n"].alias("fail_count"), F.lit(False).alias("is_last"))
        keep = acc["t0"].isNotNull() & (acc["n"] > more_than)
        done = F.when(opens & keep, F.concat(acc["done"], F.array(closed))).otherwise(acc["done"])
        return F.struct(done.alias("done"),
                        F.when(opens, ts).otherwise(acc["t0"]).alias("t0"),
                        ts.alias("last"),
                        F.when(opens, n).otherwise(acc["n"] + n).alias("n"))

    def finish(acc):
        final = F.struct(acc["t0"].alias("first_time"), acc["last"].alias("last_time"),
                         acc["n"].alias("fail_count"), F.lit(True).alias("is_last"))
        return F.concat(acc["done"], F.array(final))

    return F.aggregate(seg_seconds, init, step, finish)
