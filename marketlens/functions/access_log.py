"""Parsing of raw web-server access-log lines.

A line is ``ip user_id - dd/MM/yyyy:HH:mm:ss zone method url [more...]``
separated by single spaces.  Parsing is one JVM expression per field (no
Python UDF), so it stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.columns import col_

LOG_DATETIME_PATTERN = "dd/MM/yyyy:HH:mm:ss Z"
_DATETIME_RE = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}$"
_ZONE_RE = r"^[+-][0-9]{4}$"


def log_epoch_seconds(local_text, zone) -> Column:
    """Epoch seconds of a ``dd/MM/yyyy:HH:mm:ss`` local time at a ``+HHMM`` zone.

    Null when either part is malformed or the date is impossible (such as the
    31st of February); the parser is strict.
    """
    local_text, zone = col_(local_text), col_(zone)
    ok = local_text.rlike(_DATETIME_RE) & zone.rlike(_ZONE_RE)
    parsed = F.try_to_timestamp(F.concat_ws(" ", local_text, zone), F.lit(LOG_DATETIME_PATTERN))
    return F.when(ok, F.unix_seconds(parsed))


def parse_access_log(df: DataFrame, line: str = "line") -> DataFrame:
    """Add the parsed fields of ``line`` and a ``reason`` (null when valid).

    Fields: ``ip`` (0), ``user_id`` (1), ``event_ts`` (3 at zone 4, epoch
    seconds UTC), ``method`` (5), ``url`` (6).  Splitting keeps empty pieces,
    so a doubled space shifts the fields and the line is judged as written.
    """
    parts = F.split(F.col(line), " ", -1)
    n = F.size(parts)
    epoch = log_epoch_seconds(F.get(parts, 3), F.get(parts, 4))
    reason = (F.when(F.col(line).isNull(), F.lit("null_line"))
              .when(n < 7, F.lit("too_few_fields"))
              .when(~F.get(parts, 4).rlike(_ZONE_RE), F.lit("bad_zone"))
              .when(epoch.isNull(), F.lit("bad_datetime")))
    return (df
            .withColumn("_parts", parts)
            .withColumn("reason", reason)
            .withColumn("ip", F.when(F.col("reason").isNull(), F.get(F.col("_parts"), 0)))
            .withColumn("user_id", F.when(F.col("reason").isNull(), F.get(F.col("_parts"), 1)))
            .withColumn("event_ts", F.when(F.col("reason").isNull(), epoch))
            .withColumn("method", F.when(F.col("reason").isNull(), F.get(F.col("_parts"), 5)))
            .withColumn("url", F.when(F.col("reason").isNull(), F.get(F.col("_parts"), 6)))
            .drop("_parts"))
