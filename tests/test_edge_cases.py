"""Inputs that are rare in the sample tables: folders, odd numbers, quotes, constant labels."""

import datetime
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from faultlens.functions.formatting import run_stamp_start
from faultlens.operators import drive, evaluation
from faultlens.plans import jobs
from faultlens.sources.tables import SCORED_ROWS_SCHEMA, read_table


@pytest.fixture(scope="module")
def folders(spark, data_root):
    """The tables as folders of part files, as Spark writes them."""
    out = tempfile.mkdtemp(prefix="folders-")
    for name in ("meter_samples", "meters", "drive_frames"):
        read_table(spark, os.path.join(data_root, "sf0.001"), name).repartition(3).write.parquet(f"{out}/{name}.parquet")
    return out


@pytest.mark.parametrize("job", [jobs.ingest_meter_samples, jobs.stream_meter_buckets, jobs.stream_failure_alerts])
def test_tables_stored_as_folders_give_the_same(spark, sf0001, folders, job):
    assert sorted(map(repr, job(spark, folders).collect())) == sorted(map(repr, job(spark, sf0001).collect()))


def test_each_frame_is_alerted_once(spark, sf001):
    found = jobs.stream_failure_alerts(spark, sf001)
    assert found.count() == found.select("serial", "frame").distinct().count() > 0


def test_tiny_numbers_stay_distinct_labels(spark):
    df = spark.createDataFrame([(1e-20,), (2e-20,), (0.5,), (1.0,)], "x double")
    assert [r[0] for r in df.select(drive.nominal_text(F.col("x"))).collect()] == ["1E-20", "2E-20", "0.5", "1"]


def test_second_sixty_is_no_stamp(spark):
    df = spark.createDataFrame([("20260101_120060",), ("20260101_120059",)], "r string")
    assert [r[0] for r in df.select(run_stamp_start(F.col("r"))).collect()] == [
        None, datetime.datetime(2026, 1, 1, 12, 0, 59)]


def test_constant_labels_have_no_relative_errors(spark):
    rows = [("r", "p", i, None, 0, 0.1, 0.1 * i, None) for i in range(3)]
    row = evaluation.regression_summary(spark.createDataFrame(rows, SCORED_ROWS_SCHEMA)).first()
    assert row["rae"] is None and row["rrse"] is None and row["correlation"] is None and row["mae"] > 0


def test_area_of_huge_counts(spark):
    counts = spark.createDataFrame([(4_000_000_000, 0, 4_000_000_000, 4_000_000_000, 0),
                                    (0, 4_000_000_000, 4_000_000_000, 4_000_000_000, 4_000_000_000)],
                                   "pos bigint, neg bigint, total_pos bigint, total_neg bigint, neg_ge bigint")
    assert evaluation._auc_from_cumulative(counts.withColumn("g", F.lit(1)), ["g"]).first()["auc"] == 1.0
