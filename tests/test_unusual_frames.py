"""Forecasts are defined for tables with one label, without rows and with negative readings."""

import pytest
from pyspark.sql import functions as F

from faultlens.plans import forecast as fc
from faultlens.sources.tables import read_table


@pytest.fixture(scope="module")
def frames(spark, sf001):
    return read_table(spark, sf001, "drive_frames")


def test_one_label_is_what_every_test_row_gets(frames):
    row = fc.drive_failure_forecast(frames, horizon=1e9).first()
    assert row.test_rows > 0 and (row.tp, row.fp, row.fn, row.tn) == (row.test_rows, 0, 0, 0)
    assert row.accuracy == row.recall == 1 and row.fpr is None


def test_no_rows_give_zero_counts(spark, sf001, frames):
    assert tuple(fc.drive_failure_forecast(frames.limit(0)).first()) == (0, 0, 0, 0, 0, None, None, None)
    events = spark.read.parquet(f"{sf001}/events.parquet")
    assert tuple(fc.events_error_forecast(events.limit(0)).first()) == (0, 0, 0, 0, 0, 0, None)


def test_a_negative_reading_stops_no_model(frames):
    column = fc.INDICATORS[0]
    changed = frames.withColumn(column, F.when(F.col("frame") % 7 == 0, -5.0).otherwise(F.col(column)))
    rows = fc.drive_failure_forecast(changed).first()
    assert rows.test_rows == rows.tp + rows.fp + rows.fn + rows.tn > 0


def test_models_that_cannot_be_fitted_are_reported(frames):
    rows = fc.holdout_comparison(frames.limit(0)).collect()
    assert len(rows) == 7 and {r.test_rows for r in rows} == {0}
    assert {r.model: r.tp for r in rows}["multinomial_nb"] == 0 and any(r.tp is None for r in rows)
