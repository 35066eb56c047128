"""Score texts by cross-entropy difference between a target and a background language model.

Both models are n-gram models over the same vocabulary, the 256 bytes, with the
same order and smoothing; the target model counts the target texts only, the
background model all texts, scaled down to the size of the target.  A byte's loss under the background model minus its
loss under the target model tells how typical it is of the target, and the mean
over a text is its score (Moore and Lewis, "Intelligent Selection of Language
Model Training Data", 2010).

Both models leave out the n-grams of the text that they score, so a target text
has no advantage over an equally good one outside the target.

Counts cover every text.  They grow with the corpus, so no task holds them all:
texts lie in blocks of about ``BLOCK_BYTES``, each block receives the counts of its own n-grams,
and no others.  Defined cases: null and empty texts score 0; repeated rows count
and are scored each, and a row leaves out only itself, not its copies; without
target texts all scores are 0; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.corpus import table
from marketlens.llm.quality_classifier import held_out
from marketlens.llm.token_counts import small_batches
from marketlens.session import scratch_path

ORDER = 5
# An unseen continuation is as likely as under the bytes' own frequencies, weighed like this many sightings.
PRIOR = 16.0
BLOCK_BYTES = 32 << 20
BATCH_BYTES = 4 << 20
EDGE = b"\n"


def ngrams(texts: pa.Array, order: int = ORDER) -> tuple[np.ndarray, np.ndarray]:
    """The n-gram that ends at each byte of the texts, as one integer each, and the texts' sizes.

    Before its first byte, a text has line breaks.
    """
    edge = EDGE * (order - 1)
    raw = [edge + t.encode() for t in texts.to_pylist()]
    sizes = np.fromiter(map(len, raw), np.int64, len(raw)) - len(edge)
    joined = np.frombuffer(b"".join(raw), np.uint8)
    codes = np.zeros(max(0, len(joined) - order + 1), np.int64)
    for k in range(order):
        codes = (codes << 8) | joined[k:len(joined) - order + 1 + k]
    # N-grams that reach from one text into the next are no text's own.
    first = np.cumsum(sizes + len(edge)) - sizes - len(edge)
    own = np.ones(len(codes), bool)
    for k in range(len(edge)):
        at = first[1:] - 1 - k
        own[at[at >= 0]] = False
    return codes[own], sizes


def counted(blocks: DataFrame, order: int) -> DataFrame:
    """``block, gram, background, target``: how often each block's texts and target texts hold an n-gram."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block, is_target = batch.column("block").to_numpy(), batch.column("is_target").to_numpy(zero_copy_only=False)
            for b in np.unique(block):
                seen = [(np.zeros(0, np.int64),) * 3]
                rows = batch.filter(pa.array(block == b))
                flags, at = is_target[block == b], 0
                for part, texts in small_batches(rows, BATCH_BYTES):
                    codes, sizes = ngrams(texts, order)
                    of_target = np.repeat(flags[at:at + len(texts)], sizes)
                    at += len(texts)
                    grams, all_ = np.unique(codes, return_counts=True)
                    some, times = np.unique(codes[of_target], return_counts=True)
                    target = np.zeros(len(grams), np.int64)
                    target[np.searchsorted(grams, some)] = times
                    seen.append((grams, all_, target))
                codes, all_, target = (np.concatenate(c) for c in zip(*seen))
                grams, place = np.unique(codes, return_inverse=True)
                sums = [np.bincount(place, c, len(grams)).astype(np.int64) for c in (all_, target)]
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(grams), b)), *map(pa.array, (grams, *sums))],
                                                 names=["block", "gram", "background", "target"])

    return blocks.select("block", "text", "is_target").mapInArrow(count, "block long, gram long, background long, target long")


def in_blocks(docs: DataFrame) -> DataFrame:
    """``docs`` with the column ``block``: neighbouring texts of about ``BLOCK_BYTES`` together, or one longer text."""
    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, filled = TaskContext.get().partitionId() << 32, 0
        for batch in batches:
            upto = filled + np.cumsum(pc.fill_null(pc.binary_length(batch.column("text")), 0).to_numpy(), dtype=np.int64)
            filled = int(upto[-1]) if len(upto) else filled
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(first + upto // BLOCK_BYTES)], names=[*batch.schema.names, "block"])

    return docs.mapInArrow(dealt, docs.withColumn("block", F.lit(0).cast("long")).schema)


def byte_shares(model: DataFrame) -> dict[str, np.ndarray]:
    """How often each byte occurs in the background and in the target."""
    shares = {name: np.zeros(256) for name in ("background", "target")}
    # At most 256 rows, one for each byte.
    for row in model.groupBy(F.col("gram").bitwiseAND(255).alias("byte")).agg(*(F.sum(name).alias(name) for name in shares)).collect():
        for name in shares:
            shares[name][row["byte"]] = row[name]
    return shares


def text_scores(codes: np.ndarray, sizes: np.ndarray, of_target: np.ndarray, grams: pd.DataFrame, single: dict[str, np.ndarray],
                order: int) -> np.ndarray:
    """The mean loss difference of each text, given the counts of its n-grams in all texts (``grams``, sorted by ``gram``).

    ``single`` holds the counts of single bytes, which smooth the others and are the same for all texts.
    """
    # Texts in the high bits: sorted, a text's n-grams lie together, and those of one context too.
    own = np.sort(codes | np.repeat(np.arange(len(sizes)) << 8 * order, sizes))
    first = np.flatnonzero(np.diff(own, prepend=-1))
    times, own = np.diff(first, append=len(own)), own[first]
    opens = np.flatnonzero(np.diff(own >> 8, prepend=-1))
    in_context = np.repeat(np.add.reduceat(times, opens), np.diff(opens, append=len(own))) if len(own) else times
    text, at = own >> 8 * order, np.searchsorted(grams["gram"].to_numpy(), own & ((1 << 8 * order) - 1))
    loss = {}
    for name, counts in single.items():
        counted = of_target[text] if name == "target" else 1
        # As many sightings as the target has, whatever the size of the background.
        scale = single["target"].sum() / counts.sum()
        share = ((counts * scale + 1) / (single["target"].sum() + 256))[own & 255]
        seen = (grams[name].to_numpy()[at] - times * counted) * scale
        contexts = (grams[f"all_{name}"].to_numpy()[at] - in_context * counted) * scale
        loss[name] = -np.log((seen + PRIOR * share) / (contexts + PRIOR))
    return np.bincount(text, times * (loss["background"] - loss["target"]), len(sizes)) / np.maximum(sizes, 1)


def domain_scores(docs: DataFrame, is_target: Column, order: int = ORDER) -> DataFrame:
    """``doc_id, n_bytes, score`` of ``docs`` (``doc_id, text``); higher scores are more like the rows where ``is_target`` holds."""
    if not 1 <= order <= 5:
        raise ValueError("n-grams have 1 to 5 bytes")
    spark = docs.sparkSession

    def written(df: DataFrame, name: str) -> DataFrame:
        path = scratch_path(spark, name)
        df.write.option("compression", "zstd").parquet(path)
        return spark.read.parquet(path)

    blocks = written(in_blocks(docs.select("doc_id", "text", F.coalesce(is_target, F.lit(False)).alias("is_target"))), "text-blocks")
    counts = written(counted(blocks, order), "ngram-counts")
    model = counts.groupBy("gram").agg(F.sum("background").alias("background"), F.sum("target").alias("target"))
    single = byte_shares(model)
    if not single["target"].any():
        return blocks.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), F.lit(0.0).alias("score"))
    context = F.shiftright("gram", 8)
    contexts = model.groupBy(context.alias("context")).agg(F.sum("background").alias("all_background"), F.sum("target").alias("all_target"))
    known = model.withColumn("context", context).join(contexts, "context").drop("context")
    wanted = counts.select("block", "gram").join(known, "gram")

    def scored(texts: pd.DataFrame, grams: pd.DataFrame) -> pd.DataFrame:
        grams = grams.sort_values("gram")
        of_target, at = texts["is_target"].to_numpy(bool), 0
        sizes, scores = [np.zeros(0, np.int64)], [np.zeros(0)]
        batch = pa.RecordBatch.from_arrays([pa.array(texts["text"], pa.string())], names=["text"])
        for _, some in small_batches(batch, BATCH_BYTES):
            codes, size = ngrams(some, order)
            sizes.append(size)
            scores.append(text_scores(codes, size, of_target[at:at + len(size)], grams, single, order))
            at += len(size)
        return pd.DataFrame({"doc_id": texts["doc_id"], "n_bytes": np.concatenate(sizes), "score": np.concatenate(scores)})

    return (blocks.groupBy("block").cogroup(wanted.groupBy("block"))
            .applyInPandas(scored, "doc_id long, n_bytes long, score double"))


def document_domain_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much every document resembles those labelled as good, apart from the held-out ones."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    good = (table(spark, data_dir, "labels").where((F.col("quality") == 1) & ~held_out(F.col("doc_id")))
            .select(F.col("doc_id").alias("good_id")).distinct())
    # A merge join whatever the size of the labels: broadcast while they are few, the job's disk use would leap later.
    return domain_scores(docs.join(good.hint("merge"), F.col("doc_id") == F.col("good_id"), "left"), F.col("good_id").isNotNull())
