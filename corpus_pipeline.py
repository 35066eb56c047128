"""From raw documents to packed training sequences, in five stages.

Low-quality texts go first, by a learned and then by fixed rules; of each group
of near copies one document stays; the sources are mixed to their target
weights; and the mix is tokenised and packed.  Each stage reads what the one before it has written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import mixing, near_copies, packing, quality_classifier, quality_rules
from marketlens.llm.corpus import in_file_order, table
from marketlens.llm.token_counts import vocabulary_text
from marketlens.session import scratch_path


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    labels = table(spark, data_dir, "labels").where(~quality_classifier.held_out(F.col("doc_id")))
    model = quality_classifier.trained(docs, labels)
    return docs.where(quality_classifier.scorer(model)(F.col("text")) >= quality_classifier.ACCEPTED)


def keep_regular(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass all quality rules."""
    return quality_rules.judged(docs, name="_rules").where("_rules.kept").select(*docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_copies.one_of_each(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them, and in its order."""
    return mixing.mixed(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token pieces of the documents with their places in training sequences, filled in the order of the mix."""
    return packing.packed(in_file_order(docs), vocabulary_text())


STAGES = [
    ("quality classifier", keep_good),
    ("quality rules", keep_regular),
    ("near copies", keep_one_of_each),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The packed sequences made from the folder's documents."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
