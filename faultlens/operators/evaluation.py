"""Evaluation of scored rows: confusion counts, rates, summaries, curves and ROC areas.

Every operator takes a scored-rows DataFrame (``run_id, predictor, row_id, fold,
num_classes, label, predicted, probability``) and evaluates all runs and
predictors in one job, grouped by ``(run_id, predictor)``. Redelivered rows are
removed by their key first. Aggregations are partial (map-side) before the
shuffle, so a run that holds most rows does not put them all in one task;
running sums over scores are computed in two levels (score buckets, then within
a bucket) so no window ever spans a whole run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultlens.functions.formatting import file_safe, fixed4_ratio

GROUP = ["run_id", "predictor"]
ROW_KEY = ["run_id", "predictor", "row_id"]
SCORE_BUCKETS = 1024
NORMAL_Z_975 = 1.959963984540054  # two-sided 95% quantile of the standard normal


SCORED_COLUMNS = ["fold", "num_classes", "label", "predicted", "probability"]


def distinct_scored(scored: DataFrame, where: Column | None = None,
                    columns: list[str | Column] | None = None) -> DataFrame:
    """Scored rows, filtered and projected to ``columns``, with redelivered copies removed.

    Copies share (run, predictor, row) and are identical rows, so removing them
    is a hash ``distinct`` over the projected columns: one shuffle with no
    per-key buffers, and only the needed columns travel.
    """
    if where is not None:
        scored = scored.where(where)
    return scored.select(*ROW_KEY, *(columns if columns is not None else SCORED_COLUMNS)).distinct()


def _ratio(num: Column, den: Column) -> Column:
    return F.try_divide(num.cast("double"), den.cast("double"))


def _is(col: str, value: float) -> Column:
    return F.col(col) == F.lit(value)


# --------------------------------------------------------------------------- binary

def binary_confusion(scored: DataFrame) -> DataFrame:
    """TP, FP, FN and TN per run and predictor for two-class rows, class 1 positive."""
    rows = distinct_scored(scored, F.col("num_classes") == 2, ["label", "predicted"])
    return rows.groupBy(*GROUP).agg(
        F.count_if(_is("label", 1) & _is("predicted", 1)).alias("tp"),
        F.count_if(_is("label", 0) & _is("predicted", 1)).alias("fp"),
        F.count_if(_is("label", 1) & _is("predicted", 0)).alias("fn"),
        F.count_if(_is("label", 0) & _is("predicted", 0)).alias("tn"),
    )


def rates_from_counts(counts: DataFrame, rows_name: str = "rows") -> DataFrame:
    """Accuracy, recall and false-positive rate from tp/fp/fn/tn columns; 0 denominators give null."""
    n = F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn")
    return counts.select(
        "*",
        n.alias(rows_name),
        _ratio(F.col("tp") + F.col("tn"), n).alias("accuracy"),
        _ratio(F.col("tp"), F.col("tp") + F.col("fn")).alias("recall"),
        _ratio(F.col("fp"), F.col("fp") + F.col("tn")).alias("fpr"),
    )


def binary_rates(scored: DataFrame) -> DataFrame:
    return rates_from_counts(binary_confusion(scored)).select(
        *GROUP, "rows", "accuracy", "recall", "fpr")


BINARY_CONFUSION_SQL = """
SELECT run_id, predictor,
       CAST(count(*) FILTER (WHERE label = 1 AND predicted = 1) AS BIGINT) AS tp,
       CAST(count(*) FILTER (WHERE label = 0 AND predicted = 1) AS BIGINT) AS fp,
       CAST(count(*) FILTER (WHERE label = 1 AND predicted = 0) AS BIGINT) AS fn,
       CAST(count(*) FILTER (WHERE label = 0 AND predicted = 0) AS BIGINT) AS tn
FROM (SELECT DISTINCT * FROM scored_rows WHERE num_classes = 2)
GROUP BY run_id, predictor
"""

BINARY_RATES_SQL = f"""
WITH c AS ({BINARY_CONFUSION_SQL})
SELECT run_id, predictor, tp + fp + fn + tn AS rows,
       CASE WHEN tp + fp + fn + tn > 0 THEN (tp + tn) / (tp + fp + fn + tn) END AS accuracy,
       CASE WHEN tp + fn > 0 THEN tp / (tp + fn) END AS recall,
       CASE WHEN fp + tn > 0 THEN fp / (fp + tn) END AS fpr
FROM c
"""


# --------------------------------------------------------------------------- multi-class

def _class_grid(rows: DataFrame) -> DataFrame:
    """Every (run, predictor, actual, predicted) class pair of each classification run."""
    k = rows.groupBy(*GROUP).agg(F.max("num_classes").alias("k"))
    classes = F.sequence(F.lit(0), F.col("k") - 1)
    return (k.select(*GROUP, F.explode(classes).alias("actual"), "k")
             .select(*GROUP, "actual", F.explode(classes).alias("predicted_class")))


def _pair_counts(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*GROUP, F.col("label").cast("int").alias("actual"),
                        F.col("predicted").cast("int").alias("predicted_class")).count()


def confusion_matrix(scored: DataFrame) -> DataFrame:
    """K x K counts of actual by predicted class per run and predictor, zero-filled."""
    rows = distinct_scored(scored, F.col("num_classes") >= 2, ["num_classes", "label", "predicted"])
    grid = _class_grid(rows)
    counts = _pair_counts(rows)
    return (grid.join(counts, GROUP + ["actual", "predicted_class"], "left")
                .select(*GROUP, F.col("actual").cast("int"),
                        F.col("predicted_class").cast("int").alias("predicted"),
                        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("rows")))


CONFUSION_MATRIX_SQL = """
WITH r AS (SELECT DISTINCT * FROM scored_rows WHERE num_classes >= 2),
k AS (SELECT run_id, predictor, max(num_classes) AS k FROM r GROUP BY ALL),
g AS (SELECT run_id, predictor, a.i AS actual, p.i AS predicted
      FROM k, LATERAL (SELECT unnest(range(k)) AS i) a, LATERAL (SELECT unnest(range(k)) AS i) p),
c AS (SELECT run_id, predictor, CAST(label AS INT) AS actual, CAST(predicted AS INT) AS predicted,
             count(*) AS n FROM r GROUP BY ALL)
SELECT g.run_id, g.predictor, CAST(g.actual AS INT) AS actual, CAST(g.predicted AS INT) AS predicted,
       CAST(coalesce(c.n, 0) AS BIGINT) AS rows
FROM g LEFT JOIN c USING (run_id, predictor, actual, predicted)
"""


def _one_hot_error(power: int) -> Column:
    """Per-row sum over classes of |p_k - y_k|^power / K, p = probability or one-hot decision."""
    k = F.col("num_classes")
    probs = F.coalesce(
        F.col("probability"),
        F.transform(F.sequence(F.lit(0), k - 1),
                    lambda i: F.when(i == F.col("predicted").cast("int"), 1.0).otherwise(0.0)),
    )

    def term(i):
        p = F.coalesce(F.try_element_at(probs, i + 1), F.lit(0.0))
        y = F.when(i == F.col("label").cast("int"), 1.0).otherwise(0.0)
        return F.pow(F.abs(p - y), F.lit(power)) if power != 1 else F.abs(p - y)

    total = F.aggregate(F.sequence(F.lit(0), k - 1), F.lit(0.0), lambda acc, i: acc + term(i))
    return total / k


def classification_summary(scored: DataFrame) -> DataFrame:
    """Total, correct, incorrect, kappa, and probability MAE and RMSE per run and predictor."""
    rows = distinct_scored(scored, F.col("num_classes") >= 2)
    per_row = rows.groupBy(*GROUP).agg(
        F.count("*").alias("total"),
        F.count_if(F.col("label") == F.col("predicted")).alias("correct"),
        F.avg(_one_hot_error(1)).alias("mae"),
        F.sqrt(F.avg(_one_hot_error(2))).alias("rmse"),
    )
    pairs = _pair_counts(rows)
    by_actual = pairs.groupBy(*GROUP, F.col("actual").alias("cls")).agg(F.sum("count").alias("n_label"))
    by_pred = pairs.groupBy(*GROUP, F.col("predicted_class").alias("cls")).agg(
        F.sum("count").alias("n_pred"))
    chance = (by_actual.join(by_pred, GROUP + ["cls"])
              .groupBy(*GROUP).agg(F.sum(F.col("n_label").cast("double") * F.col("n_pred")).alias("agree_pairs")))
    out = per_row.join(chance, GROUP, "left")
    total = F.col("total").cast("double")
    po = F.col("correct") / total
    pe = F.coalesce(F.col("agree_pairs"), F.lit(0.0)) / (total * total)
    return out.select(
        *GROUP, "total", "correct", (F.col("total") - F.col("correct")).alias("incorrect"),
        F.when(pe != 1.0, (po - pe) / (1.0 - pe)).alias("kappa"), "mae", "rmse",
    )


CLASSIFICATION_SUMMARY_SQL = """
WITH r AS (SELECT DISTINCT * FROM scored_rows WHERE num_classes >= 2),
e AS (
  SELECT run_id, predictor, label, predicted, num_classes AS k,
         coalesce(probability,
                  list_transform(range(num_classes), lambda i: CASE WHEN i = CAST(predicted AS INT) THEN 1.0 ELSE 0.0 END)) AS p
  FROM r),
row_err AS (
  SELECT run_id, predictor, label, predicted,
         list_sum(list_transform(range(k), lambda i: abs(coalesce(p[i + 1], 0) - CASE WHEN i = CAST(label AS INT) THEN 1.0 ELSE 0.0 END))) / k AS ae,
         list_sum(list_transform(range(k), lambda i: pow(coalesce(p[i + 1], 0) - CASE WHEN i = CAST(label AS INT) THEN 1.0 ELSE 0.0 END, 2))) / k AS se
  FROM e),
s AS (SELECT run_id, predictor, count(*) AS total, count(*) FILTER (WHERE label = predicted) AS correct,
             avg(ae) AS mae, sqrt(avg(se)) AS rmse FROM row_err GROUP BY ALL),
la AS (SELECT run_id, predictor, CAST(label AS INT) AS c, count(*) AS n FROM r GROUP BY ALL),
pr AS (SELECT run_id, predictor, CAST(predicted AS INT) AS c, count(*) AS n FROM r GROUP BY ALL),
pe AS (SELECT run_id, predictor, sum(la.n * pr.n) AS agree FROM la JOIN pr USING (run_id, predictor, c) GROUP BY ALL)
SELECT s.run_id, s.predictor, CAST(total AS BIGINT) AS total, CAST(correct AS BIGINT) AS correct,
       CAST(total - correct AS BIGINT) AS incorrect,
       CASE WHEN coalesce(agree, 0) / (total * total) <> 1
            THEN (correct / total - coalesce(agree, 0) / (total * total)) / (1 - coalesce(agree, 0) / (total * total)) END AS kappa,
       mae, rmse
FROM s LEFT JOIN pe USING (run_id, predictor)
"""


# --------------------------------------------------------------------------- regression

def regression_summary(scored: DataFrame) -> DataFrame:
    """Correlation, MAE, RMSE and errors relative to the mean label, for numeric labels."""
    rows = distinct_scored(scored, F.col("num_classes") == 0, ["label", "predicted"])
    e = F.col("predicted") - F.col("label")
    moments = rows.groupBy(*GROUP).agg(
        F.count("*").alias("n"),
        F.avg("label").alias("mean_label"),
        F.covar_pop("predicted", "label").alias("cov"),
        F.var_pop("predicted").alias("var_p"),
        F.var_pop("label").alias("var_l"),
        F.avg(F.abs(e)).alias("mae"),
        F.sum(F.abs(e)).alias("sum_abs"),
        F.sum(e * e).alias("sum_sq"),
        (F.min("label") < F.max("label")).alias("varies"),
    )
    # The absolute deviation from the mean needs the mean first: a second pass
    # joined on the group key (one row per group), not a window over whole runs.
    spread = (rows.join(moments.select(*GROUP, "mean_label"), GROUP)
                  .groupBy(*GROUP)
                  .agg(F.sum(F.abs(F.col("label") - F.col("mean_label"))).alias("sum_abs_dev")))
    m = moments.join(spread, GROUP)
    # Rounding leaves a constant label with a tiny deviation, which is none.
    sum_sq_dev = F.when(F.col("varies"), F.col("var_l") * F.col("n"))
    return m.select(
        *GROUP, "n",
        F.when((F.col("var_p") > 0) & (F.col("var_l") > 0) & F.col("varies"),
               F.col("cov") / F.sqrt(F.col("var_p") * F.col("var_l"))).alias("correlation"),
        "mae",
        F.sqrt(F.col("sum_sq") / F.col("n")).alias("rmse"),
        _ratio(F.col("sum_abs"), F.when(F.col("varies"), F.col("sum_abs_dev"))).alias("rae"),
        F.sqrt(_ratio(F.col("sum_sq"), sum_sq_dev)).alias("rrse"),
    )


REGRESSION_SUMMARY_SQL = """
WITH r AS (SELECT DISTINCT * FROM scored_rows WHERE num_classes = 0),
m AS (SELECT run_id, predictor, avg(label) AS ml FROM r GROUP BY ALL)
SELECT run_id, predictor, CAST(count(*) AS BIGINT) AS n,
       CASE WHEN var_pop(predicted) > 0 AND var_pop(label) > 0
            THEN covar_pop(predicted, label) / sqrt(var_pop(predicted) * var_pop(label)) END AS correlation,
       avg(abs(predicted - label)) AS mae,
       sqrt(avg((predicted - label) * (predicted - label))) AS rmse,
       CASE WHEN sum(abs(label - ml)) <> 0 THEN sum(abs(predicted - label)) / sum(abs(label - ml)) END AS rae,
       CASE WHEN sum((label - ml) * (label - ml)) <> 0
            THEN sqrt(sum((predicted - label) * (predicted - label)) / sum((label - ml) * (label - ml))) END AS rrse
FROM r JOIN m USING (run_id, predictor)
GROUP BY run_id, predictor
"""


# --------------------------------------------------------------------------- score curves

def cumulative_by_score(points: DataFrame, group: list[str], buckets: int = SCORE_BUCKETS) -> DataFrame:
    """Per (group, distinct score): positives and negatives at that score and at or above it.

    ``points`` has the group columns, ``score`` and ``positive`` (boolean). The
    running sums are two-level: totals of score buckets get an offset from a
    window over at most ``buckets`` rows per group, and the window over distinct
    scores runs within one bucket, so no task holds a whole group.
    """
    per_score = (points.groupBy(*group, "score")
                 .agg(F.count_if(F.col("positive")).alias("pos"),
                      F.count_if(~F.col("positive")).alias("neg")))
    bucket = F.least(F.greatest(F.floor(F.col("score") * buckets), F.lit(0)), F.lit(buckets - 1))
    per_score = per_score.withColumn("bucket", bucket.cast("int"))
    per_bucket = per_score.groupBy(*group, "bucket").agg(F.sum("pos").alias("bpos"),
                                                         F.sum("neg").alias("bneg"))
    above = Window.partitionBy(*group).orderBy(F.desc("bucket")).rowsBetween(
        Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*group)
    offsets = per_bucket.select(
        *group, "bucket",
        F.coalesce(F.sum("bpos").over(above), F.lit(0)).alias("off_pos"),
        F.coalesce(F.sum("bneg").over(above), F.lit(0)).alias("off_neg"),
        F.sum("bpos").over(whole).alias("total_pos"),
        F.sum("bneg").over(whole).alias("total_neg"),
    )
    within = Window.partitionBy(*group, "bucket").orderBy(F.desc("score")).rowsBetween(
        Window.unboundedPreceding, 0)
    return (per_score.join(offsets, group + ["bucket"])
            .select(*group, "score", "pos", "neg", "total_pos", "total_neg",
                    (F.col("off_pos") + F.sum("pos").over(within)).cast("bigint").alias("pos_ge"),
                    (F.col("off_neg") + F.sum("neg").over(within)).cast("bigint").alias("neg_ge")))


def _class1_points(scored: DataFrame) -> DataFrame:
    rows = distinct_scored(scored, (F.col("num_classes") == 2) & F.col("probability").isNotNull(),
                           ["label", F.try_element_at("probability", F.lit(2)).alias("score")])
    return (rows.where(F.col("label").isin(0.0, 1.0) & F.col("score").isNotNull())
                .select(*GROUP, "score", (F.col("label") == 1).alias("positive")))


def threshold_curve(scored: DataFrame, buckets: int = SCORE_BUCKETS) -> DataFrame:
    """Counts and rates at every distinct class-1 score, counting score >= threshold as positive."""
    c = cumulative_by_score(_class1_points(scored), GROUP, buckets)
    tp, fp = F.col("pos_ge"), F.col("neg_ge")
    fn, tn = F.col("total_pos") - tp, F.col("total_neg") - fp
    n = (F.col("total_pos") + F.col("total_neg")).cast("double")
    precision = _ratio(tp, tp + fp)
    recall = _ratio(tp, tp + fn)
    return c.select(
        *GROUP, F.col("score").alias("threshold"),
        tp.alias("tp"), fp.alias("fp"), fn.cast("bigint").alias("fn"), tn.cast("bigint").alias("tn"),
        recall.alias("tpr"), _ratio(fp, fp + tn).alias("fpr"), precision.alias("precision"),
        recall.alias("recall"), _ratio(fp, tp + fp).alias("fallout"),
        F.try_divide(2 * precision * recall, precision + recall).alias("f_measure"),
        ((tp + fp) / n).alias("sample_size"),
        F.try_divide(precision, F.col("total_pos") / n).alias("lift"),
    )


THRESHOLD_CURVE_SQL = """
WITH r AS (SELECT DISTINCT * FROM scored_rows WHERE num_classes = 2 AND probability IS NOT NULL),
p AS (SELECT run_id, predictor, probability[2] AS score, label FROM r WHERE probability[2] IS NOT NULL AND label IN (0, 1)),
s AS (SELECT DISTINCT run_id, predictor, score FROM p),
t AS (SELECT run_id, predictor, count(*) FILTER (WHERE label = 1) AS P, count(*) FILTER (WHERE label = 0) AS N FROM p GROUP BY ALL),
c AS (SELECT s.run_id, s.predictor, s.score AS threshold,
             count(*) FILTER (WHERE p.label = 1 AND p.score >= s.score) AS tp,
             count(*) FILTER (WHERE p.label = 0 AND p.score >= s.score) AS fp
      FROM s JOIN p USING (run_id, predictor) GROUP BY ALL)
SELECT run_id, predictor, threshold, CAST(tp AS BIGINT) AS tp, CAST(fp AS BIGINT) AS fp,
       CAST(P - tp AS BIGINT) AS fn, CAST(N - fp AS BIGINT) AS tn,
       CASE WHEN P > 0 THEN tp / P END AS tpr,
       CASE WHEN N > 0 THEN fp / N END AS fpr,
       CASE WHEN tp + fp > 0 THEN tp / (tp + fp) END AS precision,
       CASE WHEN P > 0 THEN tp / P END AS recall,
       CASE WHEN tp + fp > 0 THEN fp / (tp + fp) END AS fallout,
       CASE WHEN tp + fp > 0 AND P > 0 AND tp > 0 THEN 2 * (tp / (tp + fp)) * (tp / P) / ((tp / (tp + fp)) + (tp / P)) END AS f_measure,
       (tp + fp) / (P + N) AS sample_size,
       CASE WHEN tp + fp > 0 AND P > 0 THEN (tp / (tp + fp)) / (P / (P + N)) END AS lift
FROM c JOIN t USING (run_id, predictor)
"""


def _auc_from_cumulative(c: DataFrame, group: list[str]) -> DataFrame:
    """Area under ROC with ties counting half, from per-score cumulative counts."""
    neg_below = F.col("total_neg") - F.col("neg_ge")
    pos = F.col("pos").cast("double")
    wins = pos * neg_below + pos * F.col("neg") * 0.5
    return (c.groupBy(*group)
             .agg(F.first("total_pos").alias("positives"), F.first("total_neg").alias("negatives"),
                  F.sum(wins).alias("wins"))
             .select(*group, F.col("positives").cast("bigint"), F.col("negatives").cast("bigint"),
                     F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
                            F.col("wins") / (F.col("positives").cast("double") * F.col("negatives"))).alias("auc")))


def roc_auc(scored: DataFrame, buckets: int = SCORE_BUCKETS) -> DataFrame:
    """Area under the class-1 ROC curve per run and predictor (Mann-Whitney, ties half)."""
    return _auc_from_cumulative(cumulative_by_score(_class1_points(scored), GROUP, buckets), GROUP)


ROC_AUC_SQL = """
WITH r AS (SELECT DISTINCT * FROM scored_rows WHERE num_classes = 2 AND probability IS NOT NULL),
p AS (SELECT run_id, predictor, probability[2] AS score, label FROM r WHERE probability[2] IS NOT NULL AND label IN (0, 1)),
ranked AS (SELECT *, rank() OVER (PARTITION BY run_id, predictor ORDER BY score)
                     + (count(*) OVER (PARTITION BY run_id, predictor, score) - 1) / 2.0 AS mid_rank FROM p),
agg AS (SELECT run_id, predictor, count(*) FILTER (WHERE label = 1) AS P, count(*) FILTER (WHERE label = 0) AS N,
               sum(mid_rank) FILTER (WHERE label = 1) AS rank_sum FROM ranked GROUP BY ALL)
SELECT run_id, predictor, CAST(P AS BIGINT) AS positives, CAST(N AS BIGINT) AS negatives,
       CASE WHEN P > 0 AND N > 0 THEN (rank_sum - P * (P + 1) / 2.0) / (P * N) END AS auc
FROM agg
"""


CLASS_METRICS = ["tp_rate", "fp_rate", "precision", "recall", "f_measure", "roc_area"]


def class_details(scored: DataFrame, buckets: int = SCORE_BUCKETS) -> DataFrame:
    """One-vs-rest rates, precision, F-measure and ROC area per class, plus a weighted row (-1)."""
    rows = distinct_scored(scored, F.col("num_classes") >= 2)
    pairs = _pair_counts(rows)
    classes = (rows.groupBy(*GROUP).agg(F.max("num_classes").alias("k"))
                   .select(*GROUP, F.explode(F.sequence(F.lit(0), F.col("k") - 1)).alias("class_index")))
    support = pairs.groupBy(*GROUP, F.col("actual").alias("class_index")).agg(
        F.sum("count").alias("support"))
    predicted = pairs.groupBy(*GROUP, F.col("predicted_class").alias("class_index")).agg(
        F.sum("count").alias("predicted_n"))
    hits = pairs.where(F.col("actual") == F.col("predicted_class")).select(
        *GROUP, F.col("actual").alias("class_index"), F.col("count").alias("tp"))
    totals = pairs.groupBy(*GROUP).agg(F.sum("count").alias("total"))

    points = (rows.where(F.col("probability").isNotNull())
                  .select(*GROUP, "label", "num_classes",
                          F.posexplode("probability").alias("class_index", "score"))
                  .where((F.col("class_index") < F.col("num_classes")) & F.col("score").isNotNull())
                  .select(*GROUP, "class_index", "score",
                          (F.col("label") == F.col("class_index")).alias("positive")))
    auc = _auc_from_cumulative(cumulative_by_score(points, GROUP + ["class_index"], buckets),
                               GROUP + ["class_index"]).select(*GROUP, "class_index",
                                                                F.col("auc").alias("roc_area"))
    keys = GROUP + ["class_index"]
    z = F.lit(0)
    t = (classes.join(support, keys, "left").join(predicted, keys, "left").join(hits, keys, "left")
                .join(totals, GROUP, "left").join(auc, keys, "left")
                .select(*keys, F.coalesce("support", z).alias("support"),
                        F.coalesce("predicted_n", z).alias("predicted_n"),
                        F.coalesce("tp", z).alias("tp"), F.coalesce("total", z).alias("total"),
                        "roc_area"))
    tp, sup, pn, tot = F.col("tp"), F.col("support"), F.col("predicted_n"), F.col("total")
    fp = pn - tp
    negatives = tot - sup
    precision = _ratio(tp, pn)
    recall = _ratio(tp, sup)
    per_class = t.select(
        *GROUP, F.col("class_index").cast("int").alias("class_index"),
        F.col("support").cast("bigint").alias("support"), recall.alias("tp_rate"),
        _ratio(fp, negatives).alias("fp_rate"), precision.alias("precision"), recall.alias("recall"),
        F.try_divide(2 * precision * recall, precision + recall).alias("f_measure"), "roc_area",
        tot.cast("bigint").alias("total"))
    weighted = per_class.groupBy(*GROUP).agg(
        F.first("total").alias("support"),
        *[F.try_divide(F.sum(F.col(m) * F.col("support")),
                       F.sum(F.when(F.col(m).isNotNull(), F.col("support")))).alias(m)
          for m in CLASS_METRICS])
    weighted = weighted.select(*GROUP, F.lit(-1).cast("int").alias("class_index"),
                               F.col("support").cast("bigint"), *CLASS_METRICS)
    return per_class.drop("total").unionByName(weighted)


CLASS_DETAILS_SQL = """
WITH r AS (SELECT DISTINCT * FROM scored_rows WHERE num_classes >= 2),
k AS (SELECT run_id, predictor, max(num_classes) AS k, count(*) AS total FROM r GROUP BY ALL),
cls AS (SELECT run_id, predictor, total, unnest(range(k)) AS c FROM k),
cnt AS (SELECT cls.run_id, cls.predictor, c, total,
               count(r.row_id) FILTER (WHERE CAST(r.label AS INT) = c) AS support,
               count(r.row_id) FILTER (WHERE CAST(r.predicted AS INT) = c) AS pred_n,
               count(r.row_id) FILTER (WHERE CAST(r.label AS INT) = c AND CAST(r.predicted AS INT) = c) AS tp
        FROM cls LEFT JOIN r USING (run_id, predictor) GROUP BY ALL),
pts AS (SELECT run_id, predictor, i - 1 AS c, probability[i] AS score, CAST(label AS INT) = i - 1 AS pos
        FROM (SELECT *, unnest(range(1, len(probability) + 1)) AS i FROM r WHERE probability IS NOT NULL)
        WHERE i - 1 < num_classes AND probability[i] IS NOT NULL),
rk AS (SELECT *, rank() OVER (PARTITION BY run_id, predictor, c ORDER BY score)
                 + (count(*) OVER (PARTITION BY run_id, predictor, c, score) - 1) / 2.0 AS mr FROM pts),
auc AS (SELECT run_id, predictor, c, count(*) FILTER (WHERE pos) AS P, count(*) FILTER (WHERE NOT pos) AS N,
               sum(mr) FILTER (WHERE pos) AS rs FROM rk GROUP BY ALL),
m AS (SELECT cnt.run_id, cnt.predictor, cnt.c, support, total,
             CASE WHEN support > 0 THEN tp / support END AS tp_rate,
             CASE WHEN total - support > 0 THEN (pred_n - tp) / (total - support) END AS fp_rate,
             CASE WHEN pred_n > 0 THEN tp / pred_n END AS precision,
             CASE WHEN support > 0 THEN tp / support END AS recall,
             CASE WHEN P > 0 AND N > 0 THEN (rs - P * (P + 1) / 2.0) / (P * N) END AS roc_area
      FROM cnt LEFT JOIN auc USING (run_id, predictor, c)),
f AS (SELECT *, CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) END AS f_measure FROM m)
SELECT run_id, predictor, CAST(c AS INT) AS class_index, CAST(support AS BIGINT) AS support,
       tp_rate, fp_rate, precision, recall, f_measure, roc_area FROM f
UNION ALL
SELECT run_id, predictor, CAST(-1 AS INT), CAST(any_value(total) AS BIGINT),
       sum(tp_rate * support) / sum(support) FILTER (WHERE tp_rate IS NOT NULL),
       sum(fp_rate * support) / sum(support) FILTER (WHERE fp_rate IS NOT NULL),
       sum(precision * support) / sum(support) FILTER (WHERE precision IS NOT NULL),
       sum(recall * support) / sum(support) FILTER (WHERE recall IS NOT NULL),
       sum(f_measure * support) / sum(support) FILTER (WHERE f_measure IS NOT NULL),
       sum(roc_area * support) / sum(support) FILTER (WHERE roc_area IS NOT NULL)
FROM f GROUP BY run_id, predictor
"""


def apply_threshold(scored: DataFrame, threshold: float = 0.45) -> DataFrame:
    """Class-1 decision per row: 1 when probability[1] is strictly above the threshold."""
    pts = distinct_scored(scored, (F.col("num_classes") == 2) & F.col("probability").isNotNull(),
                          [F.try_element_at("probability", F.lit(2)).alias("score")])
    return (pts.where(F.col("score").isNotNull())
               .select(*ROW_KEY, "score",
                       F.when(F.col("score") > F.lit(threshold), 1).otherwise(0).cast("int").alias("decision")))


APPLY_THRESHOLD_SQL = """
SELECT run_id, predictor, row_id, probability[2] AS score,
       CAST(CASE WHEN probability[2] > 0.45 THEN 1 ELSE 0 END AS INT) AS decision
FROM (SELECT DISTINCT * FROM scored_rows WHERE num_classes = 2 AND probability IS NOT NULL)
WHERE probability[2] IS NOT NULL
"""


def value_formatting(scored: DataFrame) -> DataFrame:
    """Report text per run and predictor: row count, accuracy to 4 places, curve file name."""
    rows = distinct_scored(scored, F.col("num_classes") == 2, ["label", "predicted"])
    agg = rows.groupBy(*GROUP).agg(F.count("*").alias("n"),
                                   F.count_if(F.col("label") == F.col("predicted")).alias("correct"))
    return agg.select(*GROUP, F.col("n").cast("string").alias("rows_text"),
                      fixed4_ratio(F.col("correct"), F.col("n")).alias("accuracy_text"),
                      F.concat(file_safe(F.col("predictor")), F.lit("_ROC.arff")).alias("curve_file"))


VALUE_FORMATTING_SQL = """
WITH a AS (SELECT run_id, predictor, count(*) AS n, count(*) FILTER (WHERE label = predicted) AS correct
           FROM (SELECT DISTINCT * FROM scored_rows WHERE num_classes = 2) GROUP BY ALL),
s AS (SELECT *, (correct * 20000 + n) // (2 * n) AS scaled FROM a)
SELECT run_id, predictor, CAST(n AS VARCHAR) AS rows_text,
       CAST(scaled // 10000 AS VARCHAR) || '.' || lpad(CAST(scaled % 10000 AS VARCHAR), 4, '0') AS accuracy_text,
       replace(predictor, ' ', '_') || '_ROC.arff' AS curve_file
FROM s
"""


# --------------------------------------------------------------------------- timings

def mean_confidence_interval(timings: DataFrame, keys: list[str] | None = None,
                             z: float = NORMAL_Z_975) -> DataFrame:
    """Mean and normal error bar (z x sample sd / sqrt(n)) of non-null seconds per key."""
    keys = keys or ["run_id", "predictor", "phase"]
    agg = timings.groupBy(*keys).agg(F.count("seconds").alias("n"), F.avg("seconds").alias("mean"),
                                     F.stddev_samp("seconds").alias("sd"))
    half = (F.when(F.col("n") == 1, F.lit(0.0))
             .when(F.col("n") > 1, F.lit(z) * F.col("sd") / F.sqrt(F.col("n"))))
    return agg.select(*keys, "n", "mean", half.alias("half_width")).select(
        *keys, "n", "mean", "half_width",
        (F.col("mean") - F.col("half_width")).alias("lower"),
        (F.col("mean") + F.col("half_width")).alias("upper"))


MEAN_CONFIDENCE_INTERVAL_SQL = """
WITH a AS (SELECT run_id, predictor, phase, count(seconds) AS n, avg(seconds) AS mean, stddev_samp(seconds) AS sd
           FROM timings GROUP BY ALL),
h AS (SELECT *, CASE WHEN n = 1 THEN 0.0 WHEN n > 1 THEN 1.959963984540054 * sd / sqrt(n) END AS half_width FROM a)
SELECT run_id, predictor, phase, CAST(n AS BIGINT) AS n, mean, half_width,
       mean - half_width AS lower, mean + half_width AS upper
FROM h
"""
