"""Top-N per group, text leaderboards and ranking change logs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n(df: DataFrame, partition_by: list[str], order_by: list[Column], n: int,
          rank_name: str = "rank") -> DataFrame:
    """Keep the first ``n`` rows per partition under a total order.

    ``row_number() <= n`` lets Spark insert a partial group limit before the
    shuffle (``WindowGroupLimit``), so each map task ships at most ``n`` rows
    per group and a hot group never floods one reducer.  Ties must be broken
    inside ``order_by``; exactly ``min(n, rows)`` rows survive per group.
    """
    w = Window.partitionBy(*partition_by).orderBy(*order_by)
    return (df.withColumn(rank_name, F.row_number().over(w))
            .where(F.col(rank_name) <= n)
            .withColumn(rank_name, F.col(rank_name).cast("int")))


def ranking_report(ranked: DataFrame, group_col: str, rank_col: str, line: Column,
                   header: Column, footer: str) -> DataFrame:
    """One text report per group: header, one line per rank in order, footer.

    ``line`` is a column expression rendering one ranked row; rows are
    gathered per group (at most N each, so the group stays small), sorted by
    rank and joined in the JVM.
    """
    return (ranked
            .groupBy(group_col)
            .agg(F.sort_array(F.collect_list(F.struct(F.col(rank_col).alias("r"), line.alias("s"))))
                 .alias("_lines"), F.first(header).alias("_header"))
            .select(group_col,
                    F.concat(F.col("_header"),
                             F.array_join(F.transform("_lines", lambda x: x["s"]), ""),
                             F.lit(footer)).alias("report")))


def ranking_changes(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Rows to retract (``is_add`` false) and add (true) to turn one ranking into the next.

    Multiset difference both ways, so repeated equal rows are handled; applying
    retracts then adds to ``previous`` yields ``current``.  Each ranking is worked out once.
    """
    both = previous.withColumn("_change", F.lit(-1)).unionByName(current.withColumn("_change", F.lit(1)))
    changed = both.groupBy(*previous.columns).agg(F.sum("_change").alias("_change")).where(F.col("_change") != 0)
    return (changed.withColumn("is_add", F.col("_change") > 0)
            .withColumn("_change", F.explode(F.array_repeat(F.lit(0), F.abs("_change").cast("int")))).drop("_change"))
