"""Tree, rule, line and kernel learners on planted patterns, and the drive reports built on them."""

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from faultlens.learners import registry
from faultlens.operators.drive import INDICATORS

SIZE = 600


def table(spark, label, size=SIZE):
    """Made-up rows: three random attributes, a constant one, and the label that ``label`` gives them."""
    x = np.column_stack([np.random.default_rng(5).random((size, 3)), np.ones(size)])
    data = list(zip(x.tolist(), np.asarray(label(x), float).tolist()))
    rows = spark.createDataFrame(data, "x array<double>, label double")
    return rows.select(array_to_vector("x").alias("features"), "label").coalesce(2).cache()


def share_right(name, rows, classes=2):
    model = registry.build(name, registry.Context(features=4, classes=classes, rows=SIZE)).fit(rows)
    return model.transform(rows).agg(F.avg((F.col("label") == F.col("predicted")).cast("int"))).first()[0]


def test_one_attribute_rule_has_several_intervals(spark):
    assert share_right("ONER", table(spark, lambda x: (x[:, 1] > 0.3) & (x[:, 1] < 0.6))) > 0.95


@pytest.mark.parametrize("name", ["J48", "REPTREE", "DT", "JRIP", "PART"])
def test_rules_over_two_attributes(spark, name):
    assert share_right(name, table(spark, lambda x: (x[:, 0] > 0.5) & (x[:, 2] < 0.4))) > 0.95


def test_kernel_machine_finds_a_ball(spark):
    rows = table(spark, lambda x: ((x[:, :3] - 0.5) ** 2).sum(axis=1) < 0.2)
    assert share_right("SVM", rows) > 0.9 > share_right("SMO", rows)


def test_forest_remembers_each_rows_nodes_instead_of_sending_its_trees():
    forest = registry.build("RF", registry.Context(features=25, classes=2, rows=50_000))
    # Without this, every level of all 100 trees starts with the whole forest being sent to each task.
    assert forest.getCacheNodeIds()
    assert (forest.getNumTrees(), forest.getMaxDepth(), forest.getMaxBins()) == (100, 20, 64)
