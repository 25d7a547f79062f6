"""Ingestion and streaming buckets: results independent of batching and of stops and restarts."""

import glob
import os
import shutil
import tempfile

from pyspark.sql import functions as F

from faultlens.plans import ingest
from faultlens.sources.tables import read_table
from faultlens.streaming import alerts, buckets


def split_exports(spark, data_dir, parts=4):
    """The sample table cut into several export files (copies may land in different files)."""
    stage = tempfile.mkdtemp(prefix="stage-")
    (read_table(spark, data_dir, "meter_samples").repartition(parts)
        .write.mode("overwrite").parquet(os.path.join(stage, "out")))
    return sorted(glob.glob(os.path.join(stage, "out", "*.parquet")))


def test_ingest_resumes_without_loss_or_duplicates(spark, sf001):
    from conftest import assert_same
    files = split_exports(spark, sf001)
    source = tempfile.mkdtemp(prefix="exports-")
    paths = ingest.IngestPaths.under(tempfile.mkdtemp(prefix="ingest-"))
    meters = read_table(spark, sf001, "meters")
    for f in files[:2]:
        shutil.copy(f, source)
    ingest.run_ingest(spark, source, meters, paths, max_files_per_trigger=1)
    for f in files[2:]:
        shutil.copy(f, source)
    ingest.run_ingest(spark, source, meters, paths, max_files_per_trigger=1)
    ingest.run_ingest(spark, source, meters, paths)  # nothing new: a no-op
    clean = ingest.read_clean(spark, paths)
    assert_same(clean, sf001, ingest.INGEST_METER_SAMPLES_SQL)
    bad = ingest.read_quarantine(spark, paths)
    assert bad.groupBy("sample_id").count().where("count > 1").count() == 0
    assert clean.join(bad, "sample_id").count() == 0
    total = read_table(spark, sf001, "meter_samples").select("sample_id").distinct().count()
    assert clean.count() + bad.count() == total


def test_replayed_batch_writes_nothing_twice(spark, odd):
    paths = ingest.IngestPaths.under(tempfile.mkdtemp(prefix="ingest-"))
    ingest._ensure_table(spark, paths.clean, ingest.CLEAN_SCHEMA, ["day"])
    ingest._ensure_table(spark, paths.quarantine, ingest.QUARANTINE_SCHEMA, [])
    batch = read_table(spark, odd, "meter_samples")
    meters = read_table(spark, odd, "meters")
    ingest.ingest_batch(batch, meters, paths)
    first = ingest.read_clean(spark, paths).count(), ingest.read_quarantine(spark, paths).count()
    ingest.ingest_batch(batch, meters, paths)
    assert (ingest.read_clean(spark, paths).count(), ingest.read_quarantine(spark, paths).count()) == first
    reasons = {r.reason for r in ingest.read_quarantine(spark, paths).select("reason").distinct().collect()}
    assert "null volume" in reasons


def test_buckets_independent_of_batching_and_restarts(spark, sf001):
    from conftest import assert_same
    files = split_exports(spark, sf001)
    source = tempfile.mkdtemp(prefix="exports-")
    root = tempfile.mkdtemp(prefix="buckets-")
    for f in files[:1]:
        shutil.copy(f, source)
    buckets.run_bucket_stream(spark, source, f"{root}/updates", f"{root}/cp", max_files_per_trigger=1)
    for f in files[1:]:
        shutil.copy(f, source)
    buckets.run_bucket_stream(spark, source, f"{root}/updates", f"{root}/cp", max_files_per_trigger=1)
    assert_same(buckets.current_buckets(spark, f"{root}/updates"), sf001, buckets.STREAM_METER_BUCKETS_SQL)


def test_alerts_are_positive_predictions(spark, sf001):
    frames = read_table(spark, sf001, "drive_frames")
    model = alerts.fit_failure_model(frames)
    batch = alerts.alerts(frames, model).collect()
    root = tempfile.mkdtemp(prefix="alerts-")
    alerts.run_alert_stream(spark, sf001, model, f"{root}/out", f"{root}/cp", pattern="drive_frames.parquet")
    streamed = spark.read.parquet(f"{root}/out")
    assert streamed.count() == len(batch)
    assert streamed.where(F.col("failure_probability") < 0.5).count() == 0 or len(batch) == 0
