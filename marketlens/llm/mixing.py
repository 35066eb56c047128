"""Mix sources to target weights along a low-discrepancy schedule.

Each source's documents are shuffled onto one line of words and cut into equal
blocks.  The mix is a row of slots, one block each.  Slot ``i`` has the point
``frac(i / golden ratio)``, which the sources' cumulative shares map to a source,
so that every stretch of the mix holds all sources near their shares.  The slots
of a source take its blocks in turn, and start over once all are taken.

Defined cases: null texts have no words and are never taken; a null source is a
source of its own, last in order; repeated rows are separate documents; an
empty table gives an empty mix; other columns of the input are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.llm.corpus import WORD, numbered, saved, starts, table

WEIGHTS = (5, 2, 1)
MOST_REPEATS = 3
BLOCK_WORDS = 4096
# A source's target is met to within half a block, so to 1 part in twice this number.
LEAST_BLOCKS = 256
GOLDEN = 0.6180339887498949
# More slots for each source than the schedule can fall short of its share by.
SPARE_SLOTS = 64


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_repeats: int = MOST_REPEATS) -> DataFrame:
    """Targets of sources from ``source, source_size``: shares of all words by weight.

    Sources take the weights in turn, by code point with null last.  A target
    stops at ``most_repeats`` times the source's size and the rest is shared
    among the others.  The windows here see one row per source.
    """
    number = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    known = (sizes.withColumn("source_no", number)
             .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), F.col("source_no") % len(weights) + 1))
             .withColumn("most", F.col("source_size") * most_repeats))
    # By the level (words per weight) at which they fill up, sources leave the sharing one by one.
    before = Window.orderBy(F.col("most") / F.col("weight"), "source_no").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0))
    sharing = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    return (known.withColumn("level", left / sharing)
            .withColumn("target", F.least(F.col("most").cast("double"), F.max("level").over(everything) * F.col("weight")))
            .select("source", "source_no", "source_size", "target"))


def block_plan(targets: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """``block`` (words in each), ``blocks`` and ``takes`` (slots to fill) for each source with a target."""
    whole = F.floor(F.col("target") / F.col("source_size"))
    rest = F.col("target") - whole * F.col("source_size")
    return (targets.where("target > 0")
            .withColumn("block", F.greatest(F.lit(1), F.least(F.lit(block_words), F.floor(F.col("target") / LEAST_BLOCKS))).cast("long"))
            .withColumn("blocks", F.ceil(F.col("source_size") / F.col("block")))
            .withColumn("takes", (whole * F.col("blocks") + F.least(F.col("blocks"), F.round(rest / F.col("block")))).cast("long")))


def schedule(plan: DataFrame) -> DataFrame:
    """``slot, source_no, block_no, turn``: the order in which the mix takes the sources' blocks, and how often it had taken the block."""
    slots = plan.agg(F.coalesce(F.sum(F.col("takes") + SPARE_SLOTS), F.lit(0))).first()[0]
    before = Window.orderBy("source_no").rowsBetween(Window.unboundedPreceding, 0)
    shares = (plan.withColumn("upto", F.sum(F.col("takes") + SPARE_SLOTS).over(before) / F.lit(float(max(slots, 1))))
              .withColumn("start", F.col("upto") - (F.col("takes") + SPARE_SLOTS) / F.lit(float(max(slots, 1)))))
    # Cells of the unit interval make the search for a point's source a join on equal cells.
    cells = 1024
    cell = lambda c: F.floor(c * cells).cast("int")
    spans = shares.select("source_no", "takes", "blocks", "start", "upto",
                          F.explode(F.sequence(cell(F.col("start")), cell(F.col("upto")))).alias("cell"))
    points = (plan.sparkSession.range(slots).withColumnRenamed("id", "slot")
              .withColumn("point", F.col("slot") * F.lit(GOLDEN) % 1).withColumn("cell", cell(F.col("point"))))
    drawn = points.join(spans, "cell").where("point >= start and point < upto").select("slot", "source_no", "takes", "blocks")
    return (numbered(drawn, ["source_no"], "take", row="slot").where("take < takes")
            .select("slot", "source_no", (F.col("take") % F.col("blocks")).alias("block_no"), F.floor(F.col("take") / F.col("blocks")).alias("turn")))


def placed_documents(docs: DataFrame) -> DataFrame:
    """``docs`` (``source_no, size, shuffle``) with ``start``: the words before it on its source's shuffled line."""
    binned = docs.withColumn("bin", F.shiftright("shuffle", 52))
    before = Window.partitionBy("source_no", "bin").orderBy("shuffle").rowsBetween(Window.unboundedPreceding, -1)
    return (binned.withColumn("within", F.coalesce(F.sum("size").over(before), F.lit(0)))
            .join(starts(binned, ["source_no"], "bin", F.sum("size"), "first"), ["source_no", "bin"])
            .withColumn("start", F.col("first") + F.col("within")).drop("bin", "first", "within"))


def mix(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_repeats: int = MOST_REPEATS,
        block_words: int = BLOCK_WORDS, row: Column | None = None) -> tuple[DataFrame, DataFrame]:
    """The documents with their source's target, and the mix as spans of them.

    ``docs`` has ``doc_id, source, text``, and ``row`` is a distinct integer for
    each document, made here if not given.  The first result has a row per
    document: ``row, doc_id, source, size, source_size, target``; the second
    ``slot, turn, row, start, first_word, words``: read by slot, and within it by
    ``start``, it is the mix.  ``turn`` counts the passes over the source.
    """
    counted = saved(docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
                                F.xxhash64("doc_id", "text").alias("shuffle"),
                                (F.monotonically_increasing_id() if row is None else row).alias("row")))
    targets = saved(source_targets(counted.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most_repeats))
    plan = block_plan(targets, block_words)
    named = counted.join(targets.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name"))).drop("name")
    lines = placed_documents(named.where("size > 0 and target > 0").select("row", "source_no", "size", "shuffle"))
    end = F.col("start") + F.col("size")
    pieces = (lines.join(plan.select("source_no", "block"), "source_no")
              .withColumn("block_no", F.explode(F.sequence(F.floor(F.col("start") / F.col("block")), F.floor((end - 1) / F.col("block")))))
              .withColumn("from", F.greatest(F.col("start"), F.col("block_no") * F.col("block")))
              .withColumn("words", F.least(end, (F.col("block_no") + 1) * F.col("block")) - F.col("from")))
    spans = (schedule(plan).join(pieces, ["source_no", "block_no"])
             .select("slot", "turn", "row", "start", (F.col("from") - F.col("start")).alias("first_word"), "words"))
    return named.select("row", "doc_id", "source", "size", "source_size", "target"), spans


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document the mix takes, repeats counted, and the slot where it first does (null: never)."""
    docs, spans = mix(table(spark, data_dir, "documents"))
    taken = spans.groupBy("row").agg(F.sum("words").alias("taken"), F.min("slot").alias("first_slot"))
    return docs.join(taken, "row", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"), "source", "first_slot")


def mixed(docs: DataFrame) -> DataFrame:
    """``docs`` in the order of the mix, each row once for every pass over its source that takes at least half of it.

    Only where the mix ends does it take part of a source's documents.
    """
    rows = saved(docs.withColumn("_row", F.monotonically_increasing_id()))
    sizes, spans = mix(rows, row=F.col("_row"))
    passes = spans.groupBy("row", "turn").agg(F.sum("words").alias("taken"), F.min(F.struct("slot", "start")).alias("_place"))
    copies = passes.join(sizes, "row").where("2 * taken >= size").select(F.col("row").alias("_row"), "_place")
    return rows.join(copies, "_row").repartitionByRange("_place").sortWithinPartitions("_place").select(*docs.columns)
