"""Forecast jobs: naive Bayes against its closed form in SQL, comparison laws, learner catalogue."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from faultlens.learners import registry
from faultlens.plans import forecast as fc
from faultlens.sources.tables import read_table


@pytest.mark.parametrize("folder", ["sf0001", "sf001", "odd"])
def test_drive_forecast_matches_closed_form(spark, request, folder):
    from conftest import assert_same
    d = request.getfixturevalue(folder)
    assert_same(fc.drive_failure_forecast(read_table(spark, d, "drive_frames")), d, fc.DRIVE_FAILURE_FORECAST_SQL)


@pytest.mark.parametrize("folder", ["sf0001", "sf001", "odd"])
def test_events_forecast_matches_closed_form(spark, request, folder):
    from conftest import assert_same
    d = request.getfixturevalue(folder)
    assert_same(fc.events_error_forecast(read_table(spark, d, "events")), d, fc.EVENTS_ERROR_FORECAST_SQL)


def test_next_error_is_strictly_later(spark):
    rows = [(1, "2024-01-01 00:00:00", 7, "view"), (2, "2024-01-01 00:00:00", 7, "error"),
            (3, "2024-01-01 01:00:00", 7, "error"), (4, "2024-01-02 03:00:00", 7, "view"),
            (5, "2024-01-05 03:00:00", 7, "error"), (6, "2024-01-05 03:00:00", 7, "click"),
            (7, "2024-01-01 00:00:00", 8, "view")]
    df = spark.createDataFrame(rows, "event_id long, ts string, user_id long, event_type string") \
              .withColumn("ts", F.col("ts").cast("timestamp_ntz"))
    got = {r.event_id: r.hours_to_target for r in
           fc.hours_to_next_event(df, "user_id", "ts", F.col("event_type") == "error").collect()}
    assert got == {1: 1.0, 2: 1.0, 3: 98.0, 4: 72.0, 5: None, 6: None, 7: None}


def test_holdout_comparison_laws(spark, sf001):
    out = fc.holdout_comparison(read_table(spark, sf001, "drive_frames")).collect()
    assert sorted(r.model for r in out) == sorted(registry.hold_out_models())
    sizes = {r.test_rows for r in out}
    assert len(sizes) == 1
    for r in out:
        assert r.tp + r.fp + r.fn + r.tn == r.test_rows


def test_train_predictors_statuses(spark, sf0001):
    out = {r.predictor: (r.status, r.train_rows) for r in
           fc.train_predictors(read_table(spark, sf0001, "drive_frames")).collect()}
    n = out["ZEROR"][1]
    assert n and n > 0
    assert out == {"ZEROR": ("trained", n), "NBC": ("trained", n), "J48": ("trained", n),
                   "M5P": ("failed", None), "nbc": ("unknown", None), "XYZ": ("unknown", None)}


def test_train_predictors_rejects_empty_requests(spark, sf0001):
    with pytest.raises(ValueError):
        fc.train_predictors(read_table(spark, sf0001, "drive_frames"), names=[])
    with pytest.raises(ValueError):
        fc.train_predictors(read_table(spark, sf0001, "drive_frames").limit(0))


def test_save_and_reload_score_identically(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="models-")
    out = fc.model_save_load(read_table(spark, sf0001, "drive_frames"), os.path.join(folder, "m")).collect()
    assert sorted(r.predictor for r in out) == sorted(fc.SAVE_LOAD_PREDICTORS)
    assert all(r.differing == 0 and r.rows_scored > 0 for r in out)


def planted(spark, n=3000):
    """Made-up rows with a planted linear signal: label = x1 + x2 > 1."""
    from faultlens.functions.hashing import unit_hash
    df = spark.range(n).select(
        "id", unit_hash(11, F.col("id")).alias("x1"), unit_hash(12, F.col("id")).alias("x2"),
        unit_hash(13, F.col("id")).alias("x3"), F.lit(1.0).alias("const"))
    df = df.withColumn("label", ((F.col("x1") + F.col("x2")) > 1).cast("double"))
    return fc.assemble(df, ["x1", "x2", "x3", "const"])


def test_learners_beat_majority_on_planted_signal(spark):
    table = planted(spark)
    train, test = table.where("id % 5 != 0"), table.where("id % 5 = 0")
    names = ["ZEROR", "NBC", "J48", "LOG", "RF", "SMO", "MP", "SL", "ONER", "SGD", "REPTREE", "RBFN"]
    trained = {t.name: t for t in fc.train_learners(train, names)}
    acc = {}
    for name, t in trained.items():
        assert t.status == "trained", (name, t.message)
        scored = t.model.transform(test)
        acc[name] = scored.where(F.col("label") == F.col("predicted")).count() / scored.count()
    for name in names:
        if name != "ZEROR":
            assert acc[name] > acc["ZEROR"] + 0.1, (name, acc)


def test_cost_table_shape(spark):
    table = planted(spark, 400)
    out = fc.predictor_cost(table, ["ZEROR", "NBC"], rounds=2, run_id="r").collect()
    assert len(out) == 8 and all(r.seconds is not None and r.seconds >= 0 for r in out)


def test_concurrent_fits_score_like_sequential_fits(spark):
    from faultlens.learners.registry import decided
    from pyspark.ml.classification import DecisionTreeClassifier, LogisticRegression, RandomForestClassifier
    table = planted(spark, 800).cache()
    estimators = {"tree": DecisionTreeClassifier(maxDepth=4, seed=3),
                  "forest": RandomForestClassifier(numTrees=5, seed=3),
                  "logistic": LogisticRegression(maxIter=50, regParam=0.01)}
    estimators = {name: decided(est) for name, est in estimators.items()}
    together = fc.fit_concurrently({n: (e, table) for n, e in estimators.items()}, parallelism=3)
    assert list(together) == list(estimators)
    for name, est in estimators.items():
        alone = est.fit(table).transform(table).select("id", F.col("predicted").alias("a"))
        both = together[name].transform(table).select("id", F.col("predicted").alias("b"))
        assert alone.join(both, "id").where(F.col("a") != F.col("b")).count() == 0
    table.unpersist()


def test_training_table_uses_the_cores_it_has_rows_for(spark):
    cores = spark.sparkContext.defaultParallelism
    for rows, wanted in ((5_000, 1), (40_000, min(4, cores)), (10_000 * cores * 3, cores)):
        with fc.persisted(spark.range(0, rows, numPartitions=64)) as table:
            assert table.rdd.getNumPartitions() == wanted
