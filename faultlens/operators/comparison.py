"""Predictors of a run compared in pairs over the rows that both scored."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Z_95 = 1.959963984540054


def predictor_significance(scored: DataFrame, z: float = Z_95) -> DataFrame:
    """For every two predictors of a run, the mean difference of their losses, and the better one if it isn't chance.

    The loss of a row is whether its class is wrong, or the absolute error of a number. Both predictors are
    compared on the same rows, so that hard rows don't blur the difference. The pairs formed for a row are
    those of its predictors; they are summed up before the shuffle.
    """
    miss = F.when(F.col("num_classes") == 0, F.abs(F.col("predicted") - F.col("label"))).otherwise(
        F.when(F.col("predicted") == F.col("label"), 0.0).otherwise(1.0))
    rows = scored.select("run_id", "row_id", F.struct("predictor", miss.alias("loss")).alias("entry"))
    by_row = rows.groupBy("run_id", "row_id").agg(F.array_sort(F.collect_set("entry")).alias("entries"))
    pairs = by_row.select("run_id", "entries", F.posexplode("entries").alias("at", "a")).select(
        "run_id", "a", F.explode(F.expr("slice(entries, at + 2, size(entries))")).alias("b")).select(
        "run_id", F.col("a.predictor").alias("predictor"), F.col("b.predictor").alias("other"),
        (F.col("a.loss") - F.col("b.loss")).alias("difference"))
    found = pairs.groupBy("run_id", "predictor", "other").agg(
        F.count("*").alias("rows"), F.avg("difference").alias("mean_difference"),
        F.coalesce(z * F.stddev_samp("difference") / F.sqrt(F.count("*")), F.lit(0.0)).alias("half_width"))
    real = (F.col("rows") > 1) & (F.abs("mean_difference") > F.col("half_width"))
    return found.withColumn("better", F.when(
        real, F.when(F.col("mean_difference") < 0, F.col("predictor")).otherwise(F.col("other"))))


PREDICTOR_SIGNIFICANCE_SQL = f"""
WITH s AS (SELECT DISTINCT run_id, predictor, row_id,
                  CASE WHEN num_classes = 0 THEN abs(predicted - label) ELSE CAST(predicted <> label AS INT) END AS loss
           FROM scored_rows),
d AS (SELECT a.run_id, a.predictor, b.predictor AS other, count(*) AS rows, avg(a.loss - b.loss) AS mean_difference,
             coalesce({Z_95} * stddev_samp(a.loss - b.loss) / sqrt(count(*)), 0) AS half_width
      FROM s a JOIN s b ON a.run_id = b.run_id AND a.row_id = b.row_id AND a.predictor < b.predictor GROUP BY ALL)
SELECT *, CASE WHEN rows > 1 AND abs(mean_difference) > half_width
               THEN CASE WHEN mean_difference < 0 THEN predictor ELSE other END END AS better FROM d
"""
