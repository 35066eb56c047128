"""Jobs over order events (``order_events``) and payment receipts (``receipts``).

Every order creation is matched to the first payment of its order that
comes after it in event order ``(ts, seq)``.  It is paid when that payment
is less than 15 minutes (900 s) later, and timed out otherwise, including
when no later payment exists.  Two creations may share one payment, and a
payment without a creation gives no result.  The match is a look-ahead
scan per order (bucketed, so a hot order id never lands in one task), not
a join of creations with payments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.functions.columns import business_day
from marketlens.operators.scans import Scan, scan_before, time_bucket
from marketlens.sources.tables import read_table

PAY_LIMIT = 900
# Result labels, spelled as the downstream consumers expect them.
PAID = "payed successfully"
TIMEOUT = "timeout"
DAY_BUCKET = 86400


def order_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "order_events")


def matched_creates(spark: SparkSession, data_dir: str, limit: int = PAY_LIMIT) -> DataFrame:
    """One row per creation with its matched payment and whether a cancel follows.

    Columns: ``order_id, create_seq, create_ts, pay (struct ts, seq, pay_id
    or null), cancelled, paid``.
    """
    ev = order_events(spark, data_dir)
    pay = F.when(F.col("event_type") == "pay",
                 F.struct(F.col("ts").alias("ts"), F.col("seq").alias("seq"), F.col("pay_id").alias("pay_id")))
    cancel = F.when(F.col("event_type") == "cancel", F.lit(True))
    scanned = scan_before(ev, ["order_id"], [-F.col("ts"), -F.col("seq")],
                          time_bucket(-F.col("ts"), DAY_BUCKET),
                          [Scan("pay", pay, "last_nonnull"), Scan("cancel_after", cancel, "last_nonnull")])
    creates = scanned.where(F.col("event_type") == "create")
    paid = F.coalesce(F.col("pay.ts") - F.col("ts") < limit, F.lit(False))
    return creates.select("order_id", F.col("seq").alias("create_seq"), F.col("ts").alias("create_ts"), "pay",
                          F.coalesce(F.col("cancel_after"), F.lit(False)).alias("cancelled"), paid.alias("paid"))


def order_pay_timeouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every creation, ``payed successfully`` or ``timeout``."""
    m = matched_creates(spark, data_dir)
    return m.select("order_id", "create_seq",
                    F.when(F.col("paid"), F.lit(PAID)).otherwise(F.lit(TIMEOUT)).alias("result"))


def paid_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Creations paid within 15 minutes, with the matched payment."""
    m = matched_creates(spark, data_dir).where("paid")
    return m.select("order_id", "create_seq", F.col("pay.seq").alias("pay_seq"), F.col("pay.pay_id").alias("pay_id"),
                    (F.col("pay.ts") - F.col("create_ts")).alias("latency_seconds"), F.lit(PAID).alias("result"))


def timed_out_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Creations without a payment within 15 minutes; a late payment is referenced."""
    m = matched_creates(spark, data_dir).where(~F.col("paid"))
    return m.select("order_id", "create_seq", "create_ts", F.col("pay.seq").alias("late_pay_seq"),
                    F.lit(TIMEOUT).alias("result"))


def order_outcomes_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per business day of creation: created, paid in time, paid late, never paid, cancelled."""
    m = matched_creates(spark, data_dir)
    return (m.groupBy(business_day("create_ts").alias("business_day"))
            .agg(F.count(F.lit(1)).alias("creates"), F.count_if("paid").alias("paid"),
                 F.count_if(F.col("pay").isNotNull() & ~F.col("paid")).alias("paid_late"),
                 F.count_if(F.col("pay").isNull()).alias("unpaid"),
                 F.count_if("cancelled").alias("cancelled")))


def _latencies(spark: SparkSession, data_dir: str) -> DataFrame:
    m = matched_creates(spark, data_dir).where(F.col("pay").isNotNull())
    return m.select(business_day("create_ts").alias("business_day"),
                    (F.col("pay.ts") - F.col("create_ts")).alias("latency"))


def order_pay_latency_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact latency statistics per business day, the median being the lower middle value.

    The median is found from counts per distinct latency (a small table per
    day) and a running total, never by gathering a day's latencies into one
    task.
    """
    lat = _latencies(spark, data_dir)
    stats = lat.groupBy("business_day").agg(
        F.count(F.lit(1)).alias("matched"), F.min("latency").alias("min_seconds"),
        F.max("latency").alias("max_seconds"), F.avg("latency").alias("mean_seconds"))
    hist = lat.groupBy("business_day", "latency").agg(F.count(F.lit(1)).alias("n"))
    running = Window.partitionBy("business_day").orderBy("latency").rowsBetween(Window.unboundedPreceding, 0)
    hist = hist.withColumn("upto", F.sum("n").over(running))
    median = (hist.join(stats.select("business_day", "matched"), "business_day")
              .where(F.col("upto") >= F.expr("(matched + 1) div 2"))
              .groupBy("business_day").agg(F.min("latency").alias("median_seconds")))
    return stats.join(median, "business_day").select(
        "business_day", "matched", "min_seconds", "max_seconds", "mean_seconds", "median_seconds")


def approx_pay_latency_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 latency per business day (rank error about 1/accuracy)."""
    lat = _latencies(spark, data_dir)
    agg = lat.groupBy("business_day").agg(
        F.count(F.lit(1)).alias("matched"),
        F.percentile_approx("latency", [0.5, 0.9, 0.99], accuracy).alias("q"))
    return agg.select("business_day", "matched", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                      F.col("q")[2].alias("p99"))


def duplicate_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders with two or more payment rows, with their distinct payment ids."""
    pays = order_events(spark, data_dir).where(F.col("event_type") == "pay")
    per_id = (pays.groupBy("order_id", "pay_id")
              .agg(F.count(F.lit(1)).alias("n"), F.min("ts").alias("a"), F.max("ts").alias("b")))
    agg = per_id.groupBy("order_id").agg(
        F.sum("n").alias("payments"), F.array_sort(F.collect_list("pay_id")).alias("pay_ids"),
        F.min("a").alias("first_ts"), F.max("b").alias("last_ts"))
    return agg.where(F.col("payments") >= 2).select("order_id", "payments", "pay_ids", "first_ts", "last_ts")


def orphan_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment rows whose order has no creation anywhere in the log."""
    ev = order_events(spark, data_dir)
    created = ev.where(F.col("event_type") == "create").select("order_id").distinct()
    pays = ev.where(F.col("event_type") == "pay")
    return pays.join(created, "order_id", "left_anti").select("seq", "order_id", "pay_id", "ts")


def distinct_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Receipts with exact repeats removed."""
    return read_table(spark, data_dir, "receipts").distinct()


def ingest_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment receipts with UTC event time, one copy of rows delivered twice."""
    return distinct_receipts(spark, data_dir).select("pay_id", "pay_channel",
                                                     F.timestamp_seconds("ts").alias("event_time"))


def receipts_by_channel_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct receipts and payment ids per payment channel and business day."""
    return (distinct_receipts(spark, data_dir)
            .groupBy(business_day("ts").alias("business_day"), "pay_channel")
            .agg(F.count(F.lit(1)).alias("receipts"), F.countDistinct("pay_id").alias("pay_ids")))


def payment_receipt_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments and provider receipts matched by payment id: matched, no_receipt, unknown_receipt.

    Both sides are first reduced to one row per payment id (partial
    aggregation), so the full outer join is between two per-id tables.
    """
    pays = (order_events(spark, data_dir)
            .where((F.col("event_type") == "pay") & F.col("pay_id").isNotNull() & (F.col("pay_id") != ""))
            .groupBy("pay_id").agg(F.min("ts").alias("pay_ts")))
    rec = (distinct_receipts(spark, data_dir).groupBy("pay_id")
           .agg(F.min(F.struct("ts", "pay_channel")).alias("r")))
    j = pays.join(rec, "pay_id", "full_outer")
    status = (F.when(F.col("pay_ts").isNotNull() & F.col("r").isNotNull(), F.lit("matched"))
              .when(F.col("pay_ts").isNotNull(), F.lit("no_receipt"))
              .otherwise(F.lit("unknown_receipt")))
    return j.select("pay_id", status.alias("status"), "pay_ts", F.col("r.ts").alias("receipt_ts"),
                    F.col("r.pay_channel").alias("pay_channel"),
                    (F.col("r.ts") - F.col("pay_ts")).alias("delay_seconds"))


def ingest_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed order events; an empty payment id stays empty."""
    valid, _ = split_orders(order_events(spark, data_dir))
    return valid


def split_orders(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    known = F.coalesce(F.col("event_type").isin("create", "pay", "cancel"), F.lit(False))
    reason = (F.when(~known, F.lit("unknown_event_type"))
              .when((F.col("event_type") == "pay") & (F.col("pay_id").isNull() | (F.col("pay_id") == "")),
                    F.lit("payment_without_id")))
    tagged = raw.withColumn("reason", reason)
    valid = tagged.where(F.col("reason").isNull()).select(
        "seq", "order_id", "event_type", "pay_id", F.timestamp_seconds("ts").alias("event_time"))
    return valid, tagged.where(F.col("reason").isNotNull())
