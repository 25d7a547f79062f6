"""Survival of drives, strength of single readings, and predictors compared in pairs."""

import pytest
from conftest import assert_same

from faultlens.operators.comparison import PREDICTOR_SIGNIFICANCE_SQL, predictor_significance
from faultlens.operators.fleet import (DRIVE_SURVIVAL_CURVE_SQL, INDICATOR_STRENGTH_SQL, drive_survival_curve,
                                       indicator_strength)
from faultlens.sources.tables import SCORED_ROWS_SCHEMA, read_table


@pytest.mark.parametrize("job,table,sql", [
    (drive_survival_curve, "drive_frames", DRIVE_SURVIVAL_CURVE_SQL),
    (indicator_strength, "drive_frames", INDICATOR_STRENGTH_SQL),
    (predictor_significance, "scored_rows", PREDICTOR_SIGNIFICANCE_SQL)])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_jobs_equal_plain_sql(spark, request, job, table, sql, folder):
    tables = request.getfixturevalue(folder)
    assert_same(job(read_table(spark, tables, table)), tables, sql)


def drives(spark, rows):
    return spark.createDataFrame(rows, "serial string, frame double, hours double, hours_before_fail double, a double, b double")


def test_survival_counts_running_and_late_drives(spark):
    frames = drives(spark, [("a", 1., 0., 10., 0., 0.), ("a", 2., 5., 5., 0., 0.), ("b", 1., 0., None, 0., 0.),
                            ("b", 2., 20.5, None, 0., 0.), ("c", 1., 15., 5.2, 0., 0.), ("d", 1., 2., None, 0., 0.)])
    found = [tuple(r) for r in drive_survival_curve(frames).orderBy("age_hours").collect()]
    assert found == [(10, 2, 1, 0.5), (20, 2, 1, 0.25)]
    assert drive_survival_curve(frames.where("hours_before_fail is null")).count() == 0


def test_strength_of_signs_ties_and_missing_readings(spark):
    rows = [("a", float(i), 0., 100. if i % 3 == 0 else 500., float(i % 7), 1.0) for i in range(60)]
    frames = drives(spark, rows + rows[:5]).selectExpr("*", "-a AS minus", "CAST(NULL AS DOUBLE) AS missing")
    found = {r[0]: tuple(r)[1:] for r in indicator_strength(frames, ["a", "b", "minus", "missing"]).collect()}
    high, low = [r[4] for r in rows if r[3] == 100], [r[4] for r in rows if r[3] == 500]
    want = sum((x > y) + (x == y) / 2 for x in high for y in low) / len(high) / len(low)
    assert found["a"] == (20, 40, pytest.approx(want)) and found["minus"][2] == pytest.approx(1 - want)
    assert found["b"] == (20, 40, 0.5) and found["missing"] == (0, 0, None)
    assert indicator_strength(frames.limit(0), ["a"]).collect()[0]["auc"] is None


def test_a_real_difference_has_a_winner(spark):
    rows = [("r", name, i, 0, 2, float(i % 2), float(i % 2) if i % share else 1.0 - i % 2, None)
            for name, share in [("good", 50), ("poor", 3)] for i in range(300)]
    rows += [("r", "once", 5, 0, 2, 1.0, 0.0, None), ("other", "good", 1, 0, 0, 1.0, 3.0, None)]
    found = {(r.predictor, r.other): r for r in predictor_significance(spark.createDataFrame(rows + rows, SCORED_ROWS_SCHEMA)).collect()}
    assert found["good", "poor"].better == "good" and found["good", "poor"]["rows"] == 300
    assert found["good", "once"].half_width == 0 and found["good", "once"].better is None
    assert len(found) == 3
