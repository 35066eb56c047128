"""Skew-safe ordered scans: "previous row" and running aggregates per key.

A window function ``partitionBy(key).orderBy(time)`` sends every row of a key
to one task; when one account or item holds a third of all rows that task
does a third of the job.  These scans split each key's ordered rows into
*buckets* of the order (a range of ``seq`` or of event time), compute the
scan inside each ``(key, bucket)`` in parallel, and then stitch the buckets
with a carry from a small per-bucket summary table (one row per non-empty
key and bucket, so its size depends on the span of the data, not its volume).
This is the two-level parallel prefix scan.

All scans look strictly *before* the current row in the order given by
ascending numeric ``order`` columns; to look ahead, pass negated columns.
Key columns must be non-null.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.columns import col_


@dataclass(frozen=True)
class Scan:
    """One scanned output column.

    ``kind`` is ``"prev"`` (value on the immediately preceding row),
    ``"max"`` / ``"min"`` (over all preceding rows) or ``"last_nonnull"``
    (latest non-null value among preceding rows).
    """
    name: str
    value: Column
    kind: str


def scan_before(df: DataFrame, keys: list[str], order: list[Column], bucket: Column,
                scans: list[Scan], has_prev: str | None = None) -> DataFrame:
    """Add one column per :class:`Scan`, computed over strictly earlier rows.

    ``bucket`` must be non-decreasing along ``order`` (for example
    ``seq div B`` for arrival order or ``ts div T`` for event-time order).
    ``has_prev`` optionally names a boolean column that is true when the row
    has any predecessor in its key.
    """
    for s in scans:
        if s.kind not in ("prev", "max", "min", "last_nonnull"):
            raise ValueError(f"unknown scan kind {s.kind!r}")
    order_struct = F.struct(*[c.alias(f"o{i}") for i, c in enumerate(order)])
    base = df.withColumn("_bucket", bucket)
    for s in scans:
        base = base.withColumn(f"_v_{s.name}", s.value)

    inside = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    before = inside.rowsBetween(Window.unboundedPreceding, -1)
    cols = [F.lag(F.lit(1)).over(inside).isNotNull().alias("_in_prev")]
    for s in scans:
        v = F.col(f"_v_{s.name}")
        if s.kind == "prev":
            cols.append(F.lag(v).over(inside).alias(f"_in_{s.name}"))
        elif s.kind == "max":
            cols.append(F.max(v).over(before).alias(f"_in_{s.name}"))
        elif s.kind == "min":
            cols.append(F.min(v).over(before).alias(f"_in_{s.name}"))
        else:
            cols.append(F.last(v, ignorenulls=True).over(before).alias(f"_in_{s.name}"))
    scanned = base.select("*", *cols)

    # One summary row per non-empty (key, bucket): what the bucket hands on.
    summary_aggs = []
    for s in scans:
        v = F.col(f"_v_{s.name}")
        if s.kind == "prev":
            summary_aggs.append(F.max_by(v, order_struct).alias(f"_s_{s.name}"))
        elif s.kind == "max":
            summary_aggs.append(F.max(v).alias(f"_s_{s.name}"))
        elif s.kind == "min":
            summary_aggs.append(F.min(v).alias(f"_s_{s.name}"))
        else:
            summary_aggs.append(
                F.max_by(v, F.when(v.isNotNull(), order_struct)).alias(f"_s_{s.name}"))
    summary = base.groupBy(*keys, "_bucket").agg(*summary_aggs)
    across = Window.partitionBy(*keys).orderBy("_bucket")
    earlier = across.rowsBetween(Window.unboundedPreceding, -1)
    carry_cols = [F.lag(F.lit(1)).over(across).isNotNull().alias("_c_prev")]
    for s in scans:
        sv = F.col(f"_s_{s.name}")
        if s.kind == "prev":
            carry_cols.append(F.lag(sv).over(across).alias(f"_c_{s.name}"))
        elif s.kind == "max":
            carry_cols.append(F.max(sv).over(earlier).alias(f"_c_{s.name}"))
        elif s.kind == "min":
            carry_cols.append(F.min(sv).over(earlier).alias(f"_c_{s.name}"))
        else:
            carry_cols.append(F.last(sv, ignorenulls=True).over(earlier).alias(f"_c_{s.name}"))
    carry = summary.select(*keys, "_bucket", *carry_cols)

    joined = scanned.join(carry, on=[*keys, "_bucket"], how="inner")
    out_cols = []
    for s in scans:
        inner, outer = F.col(f"_in_{s.name}"), F.col(f"_c_{s.name}")
        if s.kind == "prev":
            out_cols.append(F.when(F.col("_in_prev"), inner).otherwise(outer).alias(s.name))
        elif s.kind == "max":
            out_cols.append(F.greatest(inner, outer).alias(s.name))
        elif s.kind == "min":
            out_cols.append(F.least(inner, outer).alias(s.name))
        else:
            out_cols.append(F.coalesce(inner, outer).alias(s.name))
    if has_prev:
        out_cols.append((F.col("_in_prev") | F.col("_c_prev")).alias(has_prev))
    helper = ["_bucket", "_in_prev", "_c_prev"]
    for s in scans:
        helper += [f"_v_{s.name}", f"_in_{s.name}", f"_c_{s.name}"]
    return joined.select(*[c for c in df.columns], *out_cols)


def seq_bucket(seq="seq", rows_per_bucket: int = 1 << 18) -> Column:
    """Bucket of a dense arrival offset: ``rows_per_bucket`` offsets each."""
    return F.floor(col_(seq) / F.lit(rows_per_bucket)).cast("bigint")


def time_bucket(ts="ts", width: int = 3600) -> Column:
    """Bucket of an epoch time: ``width`` units each."""
    return F.floor(col_(ts) / F.lit(width)).cast("bigint")
