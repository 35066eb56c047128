"""Items to recommend to each shopper, from their own history and everyone's.

An item's score is its popularity times how much the shopper is drawn to its
category, compared with all shoppers.  Within a category the most popular items come first for
everyone, so the best ``n`` new items lie in the ``n`` categories whose best new item scores highest,
and the one in place ``j`` gives at most ``n + 1 - j`` of them.  Only these are looked up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.functions.columns import business_day
from marketlens.operators.ranking import top_n
from marketlens.operators.spread import spread
from marketlens.plans.behavior import behavior_records
from marketlens.session import checkpoint_root

RECOMMENDED = 10
# Sightings of an average shopper that a shopper's own history is mixed with.
CAUTION = 5.0


def seen_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items of each shopper before the last business day, with the number of records and the largest category."""
    raw = (behavior_records(spark, data_dir)
           .where(F.col("user_id").isNotNull() & F.col("item_id").isNotNull() & F.col("ts").isNotNull())
           .select("seq", "user_id", "item_id", "category_id", business_day("ts").alias("day")))
    learned = raw.join(F.broadcast(raw.agg(F.max("day").alias("last_day"))), F.col("day") < F.col("last_day"))
    # Copies of a record agree in shopper and item, so they meet here.
    return (spread(learned.select("seq", "user_id", "item_id", "category_id"), "user_id", "item_id")
            .dropDuplicates(["user_id", "item_id", "seq"]).groupBy("user_id", "item_id")
            .agg(F.count(F.lit(1)).alias("times"), F.max(F.coalesce("category_id", F.lit(-1))).alias("category")))


def places_to_look_up(known: DataFrame, categories: DataFrame, n: int) -> DataFrame:
    """Where each shopper's ``n`` best new items can lie: at most ``n * (n + 1) / 2`` places, with the shopper's draw to the category.

    ``known`` has ``user_id, times, category, place`` of each known item and the item ``following`` it in its category;
    ``categories`` has ``category, number, first`` item and ``usual`` share.
    """
    # A shopper's rows stay together from here to the end.
    shelves = (spread(known, "user_id").groupBy("user_id", "category")
               .agg(F.sum("times").alias("own"), F.sort_array(F.collect_list(F.struct("place", "following"))).alias("places"))
               .join(F.broadcast(categories.select("category", "number")), "category"))
    # Known items without a gap from the first place on; the one after them is the best new item.
    run = F.size(F.filter("places", lambda p, i: p["place"] == i + 1))
    new_places = F.slice(F.array_except(F.sequence(F.lit(1), F.size("places") + n), F.col("places.place")), 1, n)
    shelf = F.struct("number", "own", (run > 0).alias("begun"), F.get("places", run - 1)["following"].alias("following"), new_places.alias("new_places"))
    shoppers = shelves.groupBy("user_id").agg(F.sum("own").alias("records"), F.collect_list(shelf).alias("mine"))
    # All other categories are alike to the shopper, so the first ``n`` of them are enough.
    others = F.slice(F.array_except(F.sequence(F.lit(1), F.size("mine") + n), F.col("mine.number")), 1, n)
    other = F.transform(others, lambda k: F.struct(
        k.alias("number"), F.lit(0).cast("bigint").alias("own"), F.lit(False).alias("begun"),
        F.lit(None).cast("struct<popularity:bigint,item_id:bigint>").alias("following"), F.sequence(F.lit(1), F.lit(n)).alias("new_places")))
    drawn = (F.col("own") / F.col("usual") + CAUTION) / (F.col("records") + CAUTION)
    open_shelves = (shoppers.select("user_id", "records", F.inline(F.concat("mine", other)))
                    .join(F.broadcast(categories), "number")
                    .withColumn("best", F.when(F.col("begun"), F.col("following")).otherwise(F.col("first")))
                    .where(F.col("best").isNotNull())
                    .select("user_id", "category", "new_places", "best", drawn.alias("drawn")))
    chosen = top_n(open_shelves, ["user_id"], [F.desc(F.col("best.popularity") * F.col("drawn")), F.asc("best.item_id")], n, "turn")
    return chosen.select("user_id", "category", "drawn", F.explode(F.slice("new_places", F.lit(1), n + 1 - F.col("turn"))).alias("place"))


def item_recommendations(spark: SparkSession, data_dir: str, n: int = RECOMMENDED) -> DataFrame:
    """For each shopper the ``n`` items, new to them, of highest score."""
    checkpoint_root(spark)
    seen = seen_items(spark, data_dir)
    # An item counts in one category, the largest it was ever recorded with.
    items = seen.groupBy("item_id").agg(F.sum("times").alias("popularity"), F.max("category").alias("category")).checkpoint()
    in_category = Window.partitionBy("category").orderBy(F.desc("popularity"), "item_id")
    item = F.struct("popularity", "item_id")
    placed = items.select("item_id", "popularity", "category", F.row_number().over(in_category).alias("place"),
                          F.lead(item).over(in_category).alias("following"))
    # Categories are numbered by their first items; there is one row for each.
    whole = items.agg(F.sum("popularity").alias("everything"))
    categories = (placed.groupBy("category").agg(F.sum("popularity").alias("in_category"), F.min_by(item, "place").alias("first"))
                  .join(F.broadcast(whole)).select(
                      "category", "first", (F.col("in_category") / F.col("everything")).alias("usual"),
                      F.row_number().over(Window.orderBy(F.desc("first.popularity"), "first.item_id")).alias("number"))).checkpoint()

    known = seen.select("user_id", "item_id", "times").join(placed.select("item_id", "category", "place", "following"), "item_id")
    candidates = places_to_look_up(known.drop("item_id"), categories, n)
    scored = (candidates.join(placed.select("category", "place", "item_id", "popularity"), ["category", "place"])
              .select("user_id", "item_id", (F.col("popularity") * F.col("drawn")).alias("score")))
    return top_n(scored, ["user_id"], [F.desc("score"), F.asc("item_id")], n).select("user_id", "rank", "item_id", "score")
