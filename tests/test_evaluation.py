"""Evaluation operators against DuckDB statements of the same definitions, and small goldens."""

import pytest
from pyspark.sql import types as T

from faultlens.operators import evaluation as ev
from faultlens.sources.tables import SCORED_ROWS_SCHEMA, read_table

CASES = [
    (ev.binary_confusion, ev.BINARY_CONFUSION_SQL),
    (ev.binary_rates, ev.BINARY_RATES_SQL),
    (ev.confusion_matrix, ev.CONFUSION_MATRIX_SQL),
    (ev.classification_summary, ev.CLASSIFICATION_SUMMARY_SQL),
    (ev.regression_summary, ev.REGRESSION_SUMMARY_SQL),
    (ev.threshold_curve, ev.THRESHOLD_CURVE_SQL),
    (ev.roc_auc, ev.ROC_AUC_SQL),
    (ev.class_details, ev.CLASS_DETAILS_SQL),
    (ev.apply_threshold, ev.APPLY_THRESHOLD_SQL),
    (ev.value_formatting, ev.VALUE_FORMATTING_SQL),
]


@pytest.mark.parametrize("op,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_scored_row_operators_match_sql(spark, request, folder, op, sql):
    from conftest import assert_same
    d = request.getfixturevalue(folder)
    assert_same(op(read_table(spark, d, "scored_rows")), d, sql)


def test_mean_confidence_interval_matches_sql(spark, sf001, odd):
    from conftest import assert_same
    for d in (sf001, odd):
        assert_same(ev.mean_confidence_interval(read_table(spark, d, "timings")), d,
                    ev.MEAN_CONFIDENCE_INTERVAL_SQL)


GOLDEN = [(1, .9), (1, .8), (0, .8), (1, .45), (0, .45), (0, .4), (1, .3), (0, .1)]


def golden_rows(spark, threshold=0.5, copies=1):
    rows = []
    for i, (y, s) in enumerate(GOLDEN):
        pred = 1.0 if s > threshold else 0.0
        for _ in range(copies):
            rows.append(("r1", "p one", i, None, 2, float(y), pred, [round(1 - s, 2), s]))
    # A three-class run with a missing probability and one numeric-label run.
    rows.append(("r1", "tri", 0, 1, 3, 2.0, 2.0, None))
    rows.append(("r1", "tri", 1, 1, 3, 0.0, 1.0, [0.2, 0.5, 0.3]))
    rows.append(("r1", "reg", 0, None, 0, 2.0, 2.5, None))
    rows.append(("r1", "reg", 1, None, 0, 4.0, 3.5, None))
    return spark.createDataFrame(rows, SCORED_ROWS_SCHEMA)


def test_golden_kappa_and_errors(spark):
    out = {r.predictor: r for r in ev.classification_summary(golden_rows(spark, copies=2)).collect()}
    r = out["p one"]
    assert (r.total, r.correct, r.incorrect) == (8, 5, 3)
    assert r.kappa == pytest.approx(0.25)
    assert r.mae == pytest.approx(0.4125)
    assert r.rmse == pytest.approx(0.481534, abs=1e-6)


def test_golden_curve_and_auc(spark):
    df = golden_rows(spark, copies=3)
    curve = sorted((r.threshold, r.tp, r.fp) for r in ev.threshold_curve(df).collect())
    assert curve == sorted([(.9, 1, 0), (.8, 2, 1), (.45, 3, 2), (.4, 3, 3), (.3, 4, 3), (.1, 4, 4)])
    auc = ev.roc_auc(df).collect()
    assert len(auc) == 1 and auc[0].auc == pytest.approx(0.6875)
    # A single bucket and many buckets give the same running sums.
    one = sorted(tuple(r) for r in ev.threshold_curve(df, buckets=1).collect())
    assert one == sorted(tuple(r) for r in ev.threshold_curve(df).collect())


def test_golden_threshold_decisions(spark):
    df = golden_rows(spark)
    for t, expected in ((0.45, (2, 1, 2, 3)), (0.40, (3, 2, 1, 2))):
        d = ev.apply_threshold(df, t).join(df.select("row_id", "label", "predictor"),
                                          ["predictor", "row_id"])
        rows = [(r.label, r.decision) for r in d.collect()]
        tp = sum(1 for y, p in rows if y == 1 and p == 1)
        fp = sum(1 for y, p in rows if y == 0 and p == 1)
        fn = sum(1 for y, p in rows if y == 1 and p == 0)
        tn = sum(1 for y, p in rows if y == 0 and p == 0)
        assert (tp, fp, fn, tn) == expected


def test_rates_and_format(spark):
    df = golden_rows(spark, threshold=0.45)
    r = ev.binary_rates(df).collect()[0]
    assert (r.rows, r.accuracy, r.recall, r.fpr) == (8, 0.625, 0.5, 0.25)
    f = ev.value_formatting(df).collect()[0]
    assert (f.rows_text, f.accuracy_text, f.curve_file) == ("8", "0.6250", "p_one_ROC.arff")


def test_regression_and_three_class(spark):
    df = golden_rows(spark)
    reg = ev.regression_summary(df).collect()[0]
    assert reg.n == 2 and reg.mae == pytest.approx(0.5) and reg.correlation == pytest.approx(1.0)
    cm = {(r.actual, r.predicted): r.rows for r in ev.confusion_matrix(df).collect()
          if r.predictor == "tri"}
    assert len(cm) == 9 and cm[(2, 2)] == 1 and cm[(0, 1)] == 1 and sum(cm.values()) == 2


def test_interval_golden(spark):
    schema = T.StructType([T.StructField(c, t) for c, t in [
        ("run_id", T.StringType()), ("predictor", T.StringType()), ("round", T.IntegerType()),
        ("phase", T.StringType()), ("seconds", T.DoubleType())]])
    df = spark.createDataFrame([("r", "a", 1, "train", 1.0), ("r", "a", 2, "train", 3.0),
                                ("r", "a", 1, "score", 5.0), ("r", "b", 1, "train", None)], schema)
    out = {(r.predictor, r.phase): r for r in ev.mean_confidence_interval(df).collect()}
    assert out[("a", "train")].mean == 2 and out[("a", "train")].half_width == pytest.approx(1.959964, abs=1e-6)
    assert out[("a", "score")].half_width == 0.0
    assert out[("b", "train")].n == 0 and out[("b", "train")].mean is None
