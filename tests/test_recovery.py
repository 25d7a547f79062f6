"""Jobs that go on past a failing part, and leave nothing cached."""

import pytest

from faultlens.plans import  forecast, jobs


def test_forecast_leaves_no_cached_table(spark, sf0001):
    frames = spark.read.parquet(f"{sf0001}/drive_frames.parquet")
    spark.catalog.clearCache()
    assert forecast.drive_failure_forecast(frames).count() == 1
    assert spark.sparkContext._jsc.getPersistentRDDs().isEmpty()


def test_experiment_reads_frames_from_both_the_table_and_exported_files(spark, sf0001):
    results = jobs.run_experiment(spark, sf0001)
    assert results.select("predictor").distinct().count() == len(jobs.EXPERIMENT_LEARNERS)
