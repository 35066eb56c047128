"""Accounts with signs of fraud or attack, from clicks, logins and shared addresses together."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.plans import ads, behavior, logins

SIGNALS = ("ad_warnings", "burst_alerts", "attacked_days")


def account_risk_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per account with a click warning, a login-failure burst or a day under attack."""
    found = (ads.ad_blacklist_warnings(spark, data_dir), logins.bursts(spark, data_dir), logins.attacked_accounts_daily(spark, data_dir))
    marked = [df.select("user_id", *(F.lit(int(s == signal)).alias(s) for s in SIGNALS)) for signal, df in zip(SIGNALS, found)]
    accounts = reduce(DataFrame.unionByName, marked).groupBy("user_id").agg(*(F.sum(s).alias(s) for s in SIGNALS))
    grouped = accounts.join(logins.shared_ip_account_groups(spark, data_dir), "user_id", "left")
    flagged = grouped.where(F.col("group_id").isNotNull()).groupBy("group_id").agg(F.count(F.lit(1)).alias("flagged_in_group"))
    bought = (behavior.distinct_records(behavior.behavior_records(spark, data_dir).where(F.col("behavior") == "buy").select("seq", "user_id"))
              .groupBy("user_id").agg(F.count(F.lit(1)).alias("purchases")))
    return (grouped.join(flagged, "group_id", "left").join(bought, "user_id", "left")
            .select("user_id", *SIGNALS, "group_id", "group_size", "flagged_in_group", F.coalesce("purchases", F.lit(0)).alias("purchases")))
