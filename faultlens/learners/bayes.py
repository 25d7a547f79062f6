"""Multinomial naive Bayes decisions that are defined for every training table."""

from __future__ import annotations

import numpy as np
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def naive_bayes_decisions(train: DataFrame, rows: DataFrame, smoothing: float = 0.7) -> DataFrame:
    """Add ``predicted``: the class, 0 or 1, with the larger posterior; ties give 0.

    The ``features`` are counts. A count that adds up to less than zero over a class, as negative readings can, is taken
    as zero there. If all training rows have one label, that label is predicted; without training rows it is 0.
    """
    labels = [r[0] for r in train.select("label").distinct().collect()]
    if len(labels) < 2:
        return rows.withColumn("predicted", F.lit(int(labels[0]) if labels else 0))
    found = train.groupBy("label").agg(F.count("*").alias("rows"), Summarizer.sum(F.col("features")).alias("sums"))
    classes = {int(r["label"]): r for r in found.collect()}
    scores = []
    for label in (0, 1):
        sums = np.maximum(classes[label]["sums"].toArray(), 0)
        scores.append(np.append(np.log(sums + smoothing) - np.log(sums.sum() + len(sums) * smoothing),
                                np.log(classes[label]["rows"] + smoothing)))
    weights = (scores[1] - scores[0]).tolist()
    products = F.zip_with(vector_to_array("features"), F.lit(weights[:-1]), lambda x, w: x * w)
    return rows.withColumn("predicted", (F.aggregate(products, F.lit(weights[-1]), lambda a, b: a + b) > 0).cast("int"))
