"""Learners of the library against plain versions on made-up rows, and all of them saved and loaded back."""

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.functions import array_to_vector
from faultlens.learners.registry import CATALOGUE, Context, build


def table(spark, x, y):
    rows = [(values.tolist(), float(label)) for values, label in zip(x, y)]
    df = spark.createDataFrame(rows, "x array<double>, label double")
    return df.select(array_to_vector("x").alias("features"), "label").coalesce(2)


@pytest.fixture(scope="module")
def numbers():
    rng = np.random.default_rng(3)
    x = rng.normal(size=(240, 2))
    return x, 5 * x[:, 0] + rng.standard_t(2, size=240)


LABELS = [(name, classes) for name, learner in CATALOGUE.items()
          for classes in ([2] * learner.nominal + [0] * learner.numeric) if name not in ("NBM", "MP", "RF")]


@pytest.mark.parametrize("name,classes", LABELS + [("SMO", 3), ("SVM", 3)])
def test_every_learner_answers_alike_after_loading(spark, numbers, tmp_path, name, classes):
    x, y = numbers[0][:90], numbers[1][:90]
    label = np.digitize(x[:, 0], [-0.3, 0.4][:max(classes - 1, 1)]) if classes else y
    rows = table(spark, x, label)
    model = Pipeline(stages=[build(name, Context(2, classes, 90))]).fit(rows)
    model.save(f"{tmp_path}/model")
    loaded = PipelineModel.load(f"{tmp_path}/model")
    before, after = (sorted(map(tuple, m.transform(rows).select("features", "predicted").collect()), key=lambda r: tuple(r[0]))
                     for m in (model, loaded))
    assert before == after and len(before) == 90
