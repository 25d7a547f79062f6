"""Failure forecasting jobs: label, split, train, score and evaluate on Spark.

Every job keeps rows on the executors: the split is a seeded hash column (no
shuffle), the training table is persisted once for all learners, fitting uses
``pyspark.ml`` estimators (tree-aggregated statistics, model-sized results on
the driver), scoring is ``transform``, and the confusion counts of all models
come from one grouped aggregation over the union of their scored rows.
"""

from __future__ import annotations

import logging
import time
import uuid
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.ml import Estimator, PipelineModel, Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultlens.functions.hashing import unit_hash
from faultlens.learners import registry
from faultlens.learners.bayes import naive_bayes_decisions
from faultlens.operators.drive import INDICATORS, training_rows
from faultlens.operators.evaluation import rates_from_counts

FEATURES = "features"

log = logging.getLogger(__name__)


def assemble(df: DataFrame, columns: list[str]) -> DataFrame:
    return VectorAssembler(inputCols=columns, outputCol=FEATURES).transform(df)


def confusion_counts(scored: DataFrame, group: list[str], label: str = "label",
                     predicted: str = "predicted") -> DataFrame:
    """tp/fp/fn/tn with class 1 positive, per group (one row overall when no group), in one aggregation."""
    y, p = F.col(label), F.col(predicted)
    return scored.groupBy(*group).agg(
        F.count("*").alias("test_rows"),
        F.count_if((y == 1) & (p == 1)).alias("tp"), F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"), F.count_if((y == 0) & (p == 0)).alias("tn"))


def _forecast_report(counts: DataFrame, keys: list[str]) -> DataFrame:
    rated = rates_from_counts(counts)
    return rated.select(*keys, "test_rows", "tp", "fp", "fn", "tn", "accuracy", "recall", "fpr")


ROWS_PER_PARTITION = 500_000
ROWS_PER_CORE = 10_000


@contextmanager
def persisted(df: DataFrame, rows_per_partition: int = ROWS_PER_PARTITION) -> Iterator[DataFrame]:
    """A training table, cached in partitions sized by its row count until the block ends.

    Iterative learners run one or more jobs per iteration over the cached
    table; tiny partitions multiply the task overhead of every pass, so the
    table is coalesced to about ``rows_per_partition`` rows per partition
    (never more partitions than it has). Smaller partitions of ``ROWS_PER_CORE``
    rows or more are kept while there are cores for them. The table is built
    once: its rows are counted in the cache, and the coalesced view reads from there.
    """
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rows = cached.count()
        for_cores = min(df.sparkSession.sparkContext.defaultParallelism, -(-rows // ROWS_PER_CORE))
        yield cached.coalesce(max(1, for_cores, -(-rows // rows_per_partition)))
    finally:
        cached.unpersist()


def finished(report: DataFrame) -> DataFrame:
    """A report of a few rows, computed now so that the tables behind it can be released."""
    return report.sparkSession.createDataFrame(report.collect(), report.schema)


# --------------------------------------------------------------------------- drives

def drive_training_table(frames: DataFrame, horizon: float = 168.0, seed: int = 0,
                         train_share: float = 0.8) -> DataFrame:
    """Labelled drive rows with the indicator vector and a split side keyed by drive serial."""
    rows = training_rows(frames, horizon)
    side = F.when(unit_hash(seed, F.col("serial")) < F.lit(train_share), "train").otherwise("test")
    rows = rows.withColumn("side", side).withColumn("label", F.col("label").cast("double"))
    return assemble(rows, INDICATORS).select("serial", "frame", "label", "side", FEATURES)


def drive_failure_forecast(frames: DataFrame, horizon: float = 168.0, smoothing: float = 0.7) -> DataFrame:
    """Multinomial naive Bayes on the 25 indicators, hold-out by drive; one row of counts and rates."""
    with persisted(drive_training_table(frames, horizon)) as table:
        scored = naive_bayes_decisions(table.where("side = 'train'"), table.where("side = 'test'"), smoothing)
        counts = confusion_counts(scored, [])
        return finished(_forecast_report(counts, []).select(
            F.col("test_rows").cast("bigint"), "tp", "fp", "fn", "tn", "accuracy", "recall", "fpr"))


def naive_bayes_sql(rows_sql: str, features: list[str], test_when: str, smoothing: float = 0.7,
                    keep: list[str] | None = None) -> str:
    """DuckDB statement of multinomial naive Bayes (additive smoothing) over a labelled table.

    ``pred`` has a row per test row: its label ``y``, the decision ``p``, the features ``xs`` and the ``keep`` columns.
    """
    d, kept = len(features), "".join(f"{c}, " for c in keep or [])
    return f"""
WITH s AS (SELECT *, CASE WHEN {test_when} THEN 'test' ELSE 'train' END AS side FROM ({rows_sql})),
tr AS (SELECT * FROM s WHERE side = 'train'),
long AS (SELECT label, unnest([{', '.join(features)}]::DOUBLE[]) AS x, unnest(range({d})) AS j FROM tr),
sums AS (SELECT label, j, sum(x) AS sx FROM long GROUP BY ALL),
tot AS (SELECT label, sum(sx) AS st FROM sums GROUP BY ALL),
theta AS (SELECT s.label, s.j, ln(s.sx + {smoothing}) - ln(t.st + {d} * {smoothing}) AS th
          FROM sums s JOIN tot t USING (label)),
prior AS (SELECT label, ln(count(*) + {smoothing}) - ln((SELECT count(*) FROM tr) + (SELECT count(DISTINCT label) FROM tr) * {smoothing}) AS pi
          FROM tr GROUP BY label),
te AS (SELECT row_number() OVER () AS rid, label AS y, {kept}[{', '.join(features)}]::DOUBLE[] AS xs FROM s WHERE side = 'test'),
tl AS (SELECT rid, y, unnest(xs) AS x, unnest(range({d})) AS j FROM te),
sc AS (SELECT tl.rid, th.label AS c, sum(tl.x * th.th) AS dot FROM tl JOIN theta th USING (j) GROUP BY ALL),
post AS (SELECT sc.rid, sc.c, sc.dot + p.pi AS score FROM sc JOIN prior p ON p.label = sc.c),
pred AS (SELECT rid, te.y, {kept}xs,
                CASE WHEN max(score) FILTER (WHERE c = 1) > max(score) FILTER (WHERE c = 0) THEN 1
                     WHEN max(score) FILTER (WHERE c = 0) IS NULL AND max(score) FILTER (WHERE c = 1) IS NOT NULL THEN 1
                     ELSE 0 END AS p
         FROM te LEFT JOIN post USING (rid) GROUP BY ALL)
"""


DRIVE_FAILURE_FORECAST_SQL = naive_bayes_sql(
    f"""SELECT DISTINCT * EXCLUDE (label), CASE WHEN hours_before_fail <= 168 THEN 1 ELSE 0 END AS label
        FROM (SELECT *, 0 AS label FROM drive_frames)
        WHERE hours_before_fail IS NOT NULL AND {' AND '.join(f'{c} IS NOT NULL' for c in INDICATORS)}""",
    INDICATORS, "('0x' || substr(md5('0:' || serial), 1, 8))::BIGINT / 4294967296.0 >= 0.8") + """
SELECT CAST(count(*) AS BIGINT) AS test_rows,
       CAST(count(*) FILTER (WHERE y = 1 AND p = 1) AS BIGINT) AS tp, CAST(count(*) FILTER (WHERE y = 0 AND p = 1) AS BIGINT) AS fp,
       CAST(count(*) FILTER (WHERE y = 1 AND p = 0) AS BIGINT) AS fn, CAST(count(*) FILTER (WHERE y = 0 AND p = 0) AS BIGINT) AS tn,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE y = p) / count(*) END AS accuracy,
       CASE WHEN count(*) FILTER (WHERE y = 1) > 0 THEN count(*) FILTER (WHERE y = 1 AND p = 1) / count(*) FILTER (WHERE y = 1) END AS recall,
       CASE WHEN count(*) FILTER (WHERE y = 0) > 0 THEN count(*) FILTER (WHERE y = 0 AND p = 1) / count(*) FILTER (WHERE y = 0) END AS fpr
FROM pred
"""


# --------------------------------------------------------------------------- events

def _epoch_micros(ts: Column) -> Column:
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"),
                            ts.cast("timestamp_ntz"))


DAY_MICROS = 86_400_000_000
HOUR_MICROS = 3_600_000_000


def hours_to_next_event(events: DataFrame, key: str, ts: str, is_target: Column) -> DataFrame:
    """Add ``hours_to_target``: hours from each row to the earliest target row of the same key
    with a strictly later time (null when there is none).

    Two levels, so one very active key is never ordered in a single task: within
    a (key, day) the next target is a running minimum over the day's distinct
    times, and across days it is a running minimum over one row per (key, day).
    """
    base = events.withColumn("_us", _epoch_micros(F.col(ts))).withColumn("_day", F.floor(F.col("_us") / DAY_MICROS))
    base = base.withColumn("_target", is_target)
    times = base.groupBy(key, "_day", "_us").agg(F.bool_or("_target").alias("_has"))
    later_same_day = Window.partitionBy(key, "_day").orderBy(F.desc("_us")).rowsBetween(Window.unboundedPreceding, -1)
    times = times.withColumn("_next_same", F.min(F.when(F.col("_has"), F.col("_us"))).over(later_same_day))
    days = times.groupBy(key, "_day").agg(F.min(F.when(F.col("_has"), F.col("_us"))).alias("_first"))
    later_days = Window.partitionBy(key).orderBy(F.desc("_day")).rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumn("_next_day", F.min("_first").over(later_days)).select(key, "_day", "_next_day")
    nxt = (times.join(days, [key, "_day"])
                .select(key, "_day", "_us", F.coalesce("_next_same", "_next_day").alias("_next")))
    return (base.join(nxt, [key, "_day", "_us"], "left")
                .withColumn("hours_to_target", (F.col("_next") - F.col("_us")) / F.lit(float(HOUR_MICROS)))
                .drop("_us", "_day", "_target", "_next"))


def events_training_table(events: DataFrame, horizon_hours: float = 24.0, seed: int = 0,
                          train_share: float = 0.8) -> DataFrame:
    """Events read as samples, labelled by an error of the same resource within the horizon."""
    ev = events.dropDuplicates().where(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
    ev = hours_to_next_event(ev, "user_id", "ts", F.col("event_type") == "error")
    k_text = F.get_json_object("props", "$.k")
    ev = (ev.where(F.col("hours_to_target").isNotNull() & F.col("value").isNotNull() & (F.col("value") >= 0)
                   & k_text.rlike(r"^[0-9]+$"))
            .withColumn("k", k_text.cast("double"))
            .withColumn("label", F.when(F.col("hours_to_target") <= horizon_hours, 1.0).otherwise(0.0))
            .withColumn("side", F.when(unit_hash(seed, F.col("event_id")) < F.lit(train_share), "train")
                                 .otherwise("test")))
    return assemble(ev, ["value", "k"]).select("event_id", "label", "side", FEATURES)


def events_error_forecast(events: DataFrame, horizon_hours: float = 24.0, smoothing: float = 0.7) -> DataFrame:
    """Multinomial naive Bayes on (value, k) with a hashed hold-out split; counts and accuracy."""
    with persisted(events_training_table(events, horizon_hours)) as table:
        # Both sides are scored so that the training-row count and the test confusion
        # counts come from one aggregation (scoring naive Bayes is a dot product).
        scored = naive_bayes_decisions(table.where("side = 'train'"), table, smoothing)
        test, y, p = F.col("side") == "test", F.col("label"), F.col("predicted")
        counts = scored.agg(
            F.count_if(~test).alias("train_rows"), F.count_if(test).alias("test_rows"),
            F.count_if(test & (y == 1) & (p == 1)).alias("tp"), F.count_if(test & (y == 0) & (p == 1)).alias("fp"),
            F.count_if(test & (y == 1) & (p == 0)).alias("fn"), F.count_if(test & (y == 0) & (p == 0)).alias("tn"))
        return finished(counts.select(
            F.col("train_rows").cast("bigint"), F.col("test_rows").cast("bigint"), "tp", "fp", "fn", "tn",
            F.try_divide((F.col("tp") + F.col("tn")).cast("double"), F.col("test_rows").cast("double")).alias("accuracy")))


EVENTS_ROWS_SQL = """
WITH e AS (SELECT DISTINCT * FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
n AS (SELECT a.*, (SELECT min(b.ts) FROM e b WHERE b.user_id = a.user_id AND b.event_type = 'error' AND b.ts > a.ts) AS next_err FROM e a)
SELECT event_id, value, CAST(json_extract_string(props, '$.k') AS DOUBLE) AS k,
       CASE WHEN epoch_us(next_err) - epoch_us(ts) <= 24 * 3600000000 THEN 1 ELSE 0 END AS label
FROM n
WHERE next_err IS NOT NULL AND value IS NOT NULL AND value >= 0
  AND regexp_matches(coalesce(json_extract_string(props, '$.k'), ''), '^[0-9]+$')
"""

EVENTS_ERROR_FORECAST_SQL = naive_bayes_sql(
    EVENTS_ROWS_SQL, ["value", "k"],
    "('0x' || substr(md5('0:' || CAST(event_id AS VARCHAR)), 1, 8))::BIGINT / 4294967296.0 >= 0.8") + """
SELECT CAST((SELECT count(*) FROM tr) AS BIGINT) AS train_rows, CAST(count(*) AS BIGINT) AS test_rows,
       CAST(count(*) FILTER (WHERE y = 1 AND p = 1) AS BIGINT) AS tp, CAST(count(*) FILTER (WHERE y = 0 AND p = 1) AS BIGINT) AS fp,
       CAST(count(*) FILTER (WHERE y = 1 AND p = 0) AS BIGINT) AS fn, CAST(count(*) FILTER (WHERE y = 0 AND p = 0) AS BIGINT) AS tn,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE y = p) / count(*) END AS accuracy
FROM pred
"""


# --------------------------------------------------------------------------- model comparison

MAX_CONCURRENT_FITS = 16
BAYES = "multinomial_nb"  # fitted from sums, so that it is defined for every table


def fit_concurrently(fits: dict[object, tuple[Estimator, DataFrame]], parallelism: int | None = None,
                     failures: dict[object, Exception] | None = None) -> dict[object, object]:
    """Fit several estimators, each on its own (cached) table, from concurrent driver threads.

    Each fit is a sequence of small Spark jobs (one or more per iteration or
    tree level); run one after another, the cluster idles between them. Like
    ``pyspark.ml.tuning``'s ``parallelism``, the fits are submitted from a
    thread pool so their jobs interleave on the executors. Results keep the
    order and keys of ``fits``. A failing fit raises its error, or with ``failures``
    is noted there while the others go on.
    """
    keys = list(fits)
    if not keys:
        return {}
    workers = max(1, min(parallelism or MAX_CONCURRENT_FITS, len(keys)))
    inherit = inheritable_thread_target(fits[keys[0]][1].sparkSession)
    with ThreadPoolExecutor(max_workers=workers) as pool:
        futures = {key: pool.submit(inherit(fits[key][0].fit), fits[key][1]) for key in keys}
        if failures is not None:
            failures.update({key: futures[key].exception() for key in keys if futures[key].exception()})
        return {key: futures[key].result() for key in keys if key not in (failures or ())}


def holdout_comparison(frames: DataFrame, horizon: float = 168.0, parallelism: int | None = None) -> DataFrame:
    """The seven hold-out classifiers on one drive split; one row of counts and rates per model.

    A model that can't be fitted, for instance because all training rows have one label, is logged and has a row
    with the number of test rows and no counts.
    """
    with persisted(drive_training_table(frames, horizon)) as table:
        train, test = table.where("side = 'train'"), table.where("side = 'test'")
        estimators, failures = registry.hold_out_models(), {}
        bayes = estimators.pop(BAYES)
        parts = {BAYES: naive_bayes_decisions(train, test, bayes.getSmoothing())}
        for name, model in fit_concurrently({name: (est, train) for name, est in estimators.items()},
                                            parallelism, failures).items():
            parts[name] = model.transform(test)
        scored = [part.select(F.lit(name).alias("model"), "label", F.col("predicted").cast("double")) for name, part in parts.items()]
        counts = confusion_counts(reduce(DataFrame.unionByName, scored), ["model"])
        names = table.sparkSession.createDataFrame([(name, name in failures) for name in registry.hold_out_models()],
                                                   "model string, failed boolean")
        for name, reason in failures.items():
            log.warning("%s failed: %s", name, reason)
        size = F.lit(test.count())
        filled = names.join(counts, "model", "left").select(
            "model", size.alias("test_rows"), *[F.when(~F.col("failed"), F.coalesce(c, F.lit(0))).alias(c) for c in ("tp", "fp", "fn", "tn")])
        return finished(_forecast_report(filled, ["model"]).select(
            "model", F.col("test_rows").cast("bigint"), "tp", "fp", "fn", "tn", "accuracy", "recall", "fpr"))


@dataclass
class TrainedLearner:
    name: str
    status: str
    train_rows: int | None
    model: object | None = None
    message: str | None = None


def train_learners(table: DataFrame, names: list[str], num_classes: int = 2) -> list[TrainedLearner]:
    """Fit every named learner on one persisted table; a failing learner does not stop the rest.

    ``table`` has ``features`` and ``label``. Unknown names are reported, not raised.
    """
    if not names:
        raise ValueError("no learners requested")
    with persisted(table.select(FEATURES, "label")) as cached:
        rows = cached.count()
        if rows == 0:
            raise ValueError("the training table is empty")
        width = len(cached.first()[FEATURES])
        ctx = registry.Context(features=width, classes=num_classes, rows=rows)

        def train(name: str) -> TrainedLearner:
            if name not in registry.CATALOGUE:
                return TrainedLearner(name, "unknown", None, message="not a known learner name")
            try:
                return TrainedLearner(name, "trained", rows, registry.build(name, ctx).fit(cached))
            except Exception as exc:  # one learner's failure is reported and the others go on
                return TrainedLearner(name, "failed", None, message=f"{type(exc).__name__}: {exc}")

        # Learners are fitted from concurrent driver threads, as in ``fit_concurrently``.
        inherit = inheritable_thread_target(cached.sparkSession)
        with ThreadPoolExecutor(max_workers=max(1, min(MAX_CONCURRENT_FITS, len(names)))) as pool:
            futures = [pool.submit(inherit(train), name) for name in names]
            return [f.result() for f in futures]


TRAIN_REQUEST = ["ZEROR", "NBC", "J48", "M5P", "nbc", "XYZ"]


def train_predictors(frames: DataFrame, names: list[str] | None = None) -> DataFrame:
    """Status of each requested learner trained on the labelled drive table."""
    table = drive_training_table(frames)
    results = train_learners(table, TRAIN_REQUEST if names is None else names)
    spark = frames.sparkSession
    return spark.createDataFrame([(r.name, r.status, r.train_rows) for r in results],
                                 "predictor string, status string, train_rows bigint")


SAVE_LOAD_PREDICTORS = ["multinomial_nb", "decision_tree", "random_forest", "logistic_lbfgs"]


def model_save_load(frames: DataFrame, folder: str, predictors: list[str] | None = None) -> DataFrame:
    """Fit, save, reload and re-score each model; count rows whose scores differ after reload."""
    with persisted(drive_training_table(frames)) as table:
        models = registry.hold_out_models()
        scored = None
        for name in predictors or SAVE_LOAD_PREDICTORS:
            fitted = Pipeline(stages=[models[name]]).fit(table)
            path = f"{folder}/{name}"
            fitted.write().save(path)
            loaded = PipelineModel.load(path)
            both = fitted.transform(table).select(FEATURES, F.col("predicted").alias("p1"),
                                                  vector_to_array("probability").alias("q1"))
            # The loaded model scores the same rows, so nothing has to be joined.
            both = loaded.transform(both).select("p1", "q1", F.col("predicted").alias("p2"),
                                                 vector_to_array("probability").alias("q2"))
            differs = ~(F.col("p1").eqNullSafe(F.col("p2")) & F.col("q1").eqNullSafe(F.col("q2")))
            part = both.groupBy().agg(F.count("*").alias("rows_scored"), F.count_if(differs).alias("differing"))
            part = part.select(F.lit(name).alias("predictor"), "rows_scored", "differing")
            scored = part if scored is None else scored.unionByName(part)
        return finished(scored)


COST_LEARNERS = ["ZEROR", "NBC", "NBM", "J48", "LOG", "RF"]


def predictor_cost(table: DataFrame, names: list[str] | None = None, rounds: int = 2,
                   run_id: str | None = None) -> DataFrame:
    """Seconds to train and to score the whole table, per learner and round.

    Scoring is forced with the ``noop`` sink, so it is timed end to end without
    collecting anything. The result has the timings-table shape and feeds
    ``mean_confidence_interval``.
    """
    names = names or COST_LEARNERS
    run_id = run_id or time.strftime("%Y%m%d_%H%M%S_") + uuid.uuid4().hex[:6]
    with persisted(table.select(FEATURES, "label")) as cached:
        rows = cached.count()
        width = len(cached.first()[FEATURES])
        ctx = registry.Context(features=width, classes=2, rows=rows)
        records = []
        for rnd in range(1, rounds + 1):
            for name in names:
                try:
                    est = registry.build(name, ctx)
                    t0 = time.perf_counter()
                    model = est.fit(cached)
                    t1 = time.perf_counter()
                    model.transform(cached).write.format("noop").mode("overwrite").save()
                    t2 = time.perf_counter()
                    records += [(run_id, name, rnd, "train", t1 - t0), (run_id, name, rnd, "score", t2 - t1)]
                except Exception:  # a failed round is recorded as a missing time
                    records += [(run_id, name, rnd, "train", None), (run_id, name, rnd, "score", None)]
    return table.sparkSession.createDataFrame(
        records, "run_id string, predictor string, round int, phase string, seconds double")
