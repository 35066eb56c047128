"""Per-key daily caps: number events in arrival order and keep the first ``cap``.

Numbering uses ``row_number()`` over the key and day ordered by arrival
(``seq``) with a filter ``<= cap (+1)``.  Spark turns that filter into a
partial group limit before the shuffle, so a user who clicks one ad a
million times ships at most ``cap + 1`` rows per map task; the cap state is
never larger than the cap, however hot the key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def number_up_to(df: DataFrame, keys: list[str], order: list[str], limit: int,
                 number_col: str = "click_no") -> DataFrame:
    """Rows numbered ``1..limit`` per key in ``order``; later rows are dropped."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn(number_col, F.row_number().over(w))
            .where(F.col(number_col) <= limit)
            .withColumn(number_col, F.col(number_col).cast("bigint")))


def cap_daily(df: DataFrame, keys: list[str], max_count: int = 100, order: str = "seq",
              number_col: str = "click_no") -> DataFrame:
    """Events that pass a cap of ``max_count`` per key (keys include the day)."""
    return number_up_to(df, keys, [order], max_count, number_col)


def cap_overflow_marks(df: DataFrame, keys: list[str], max_count: int = 100,
                       order: str = "seq", number_col: str = "click_no") -> DataFrame:
    """The event numbered ``max_count + 1`` per key: the one that trips the cap."""
    return number_up_to(df, keys, [order], max_count + 1, number_col).where(
        F.col(number_col) == max_count + 1)
