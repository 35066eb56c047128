"""Text-line ingestion round trips and idempotent table writes."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from marketlens.plans import ads, ingest
from marketlens.sources.tables import read_lines, read_table
from tests.conftest import data_dir

D = data_dir("odd")


@pytest.mark.parametrize("name", ["user_behavior", "ad_clicks", "login_events", "order_events",
                                  "marketing_events", "receipts"])
def test_rendered_lines_parse_back_to_the_same_rows(spark, name):
    t = read_table(spark, D, name)
    if "seq" not in t.columns:
        t = t.withColumn("seq", F.monotonically_increasing_id())
    lines = ingest.render_csv_lines(t, name)
    back = ingest.parse_csv_lines(lines, name)
    assert back.where(F.col("reason").isNotNull()).count() == 0
    cols = ["seq", *ingest.CSV_FIELDS[name]]
    # text cannot tell an empty string from a missing value: compare with nulls as ""
    def norm(df):
        return df.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in cols])
    assert norm(back).exceptAll(norm(t)).count() == 0 and norm(t).exceptAll(norm(back)).count() == 0


def test_bad_lines_are_flagged_not_fatal(spark):
    lines = spark.createDataFrame([(0, "1,2,3,pv,1772409600"), (1, "1,x,3,pv,1772409600"), (2, "1,2"),
                                   (3, "1,2,3,pv,1772409600,extra")], "seq long, value string")
    got = {r.seq: r.reason for r in ingest.parse_csv_lines(lines, "user_behavior").collect()}
    assert got == {0: None, 1: "bad_number", 2: "too_few_fields", 3: None}


def test_read_lines_keeps_file_order(spark, tmp_root):
    path = os.path.join(tmp_root, "lines.txt")
    with open(path, "w") as fh:
        fh.write("b\na\nc\n")
    got = [r.value for r in read_lines(spark, path).orderBy("seq").collect()]
    assert got == ["b", "a", "c"]


@pytest.mark.parametrize("name", ["user_behavior", "access_log", "ad_clicks", "login_events", "order_events",
                                  "marketing_events", "receipts"])
def test_ingest_writes_are_idempotent(spark, name):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    ingest.write_ingested(spark, D, out, name)
    first = spark.read.parquet(os.path.join(out, name)).count()
    ingest.write_ingested(spark, D, out, name)
    assert spark.read.parquet(os.path.join(out, name)).count() == first
    assert spark.read.parquet(os.path.join(out, f"{name}_quarantine")).columns


def test_blacklist_merge_adds_nothing_on_rerun(spark):
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    warnings = ads.ad_blacklist_warnings(spark, D)
    n = warnings.count()
    ingest.merge_blacklist(spark, warnings, out, 0)
    ingest.merge_blacklist(spark, warnings, out, 1)
    t = ingest.VersionedTable(spark, out, warnings.schema)
    assert t.read().count() == n
