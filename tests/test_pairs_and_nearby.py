"""Learners for several classes and closeness-weighted learners, on planted rows and against plain versions."""

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector

from faultlens.learners import registry


def table(spark, x, y):
    rows = spark.createDataFrame([(p.tolist(), float(label)) for p, label in zip(x, y)], "x array<double>, label double")
    return rows.select(array_to_vector("x").alias("features"), "label", "x").persist()


def planted(seed, count):
    rng = np.random.default_rng(seed)
    y = rng.choice(3, count, p=[0.5, 0.3, 0.2])
    centres = np.array([[0.0, 0, 5], [4, 0, 5], [0, 4, 5]])
    return np.column_stack([centres[y] + rng.normal(0, 1, (count, 3)), np.full(count, 7.0)]), y


@pytest.mark.parametrize("name, least", [("SMO", 0.93), ("SVM", 0.93), ("VP", 0.9), ("IBK", 0.9), ("LWL", 0.7), ("KSTAR", 0.55)])
def test_three_classes_are_learned(spark, name, least):
    train, test = planted(1, 900), planted(2, 300)
    model = registry.build(name, registry.Context(features=4, classes=3, rows=900)).fit(table(spark, *train))
    scored = model.transform(table(spark, *test)).select("label", "predicted", "probability").collect()
    assert len(scored) == 300
    assert np.mean([r.label == r.predicted for r in scored]) > least
    assert all(abs(sum(r.probability) - 1) < 1e-9 for r in scored)


def test_voted_perceptron_differs_from_a_support_vector_machine(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(0, 1, (600, 3))
    y = (x[:, 0] + 0.5 * x[:, 1] + rng.normal(0, 0.7, 600) > 0.8).astype(int)
    ctx, rows = registry.Context(features=3, classes=2, rows=600), table(spark, x, y)
    found = {}
    for name in ("VP", "SMO"):
        scored = registry.build(name, ctx).fit(rows).transform(rows).select("x", "label", "predicted").collect()
        found[name] = {tuple(r.x): (r.label, r.predicted) for r in scored}
        assert np.mean([a == b for a, b in found[name].values()]) > 1 - y.mean()
    assert found["VP"] != found["SMO"]
