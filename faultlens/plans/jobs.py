"""Runnable jobs over a folder of Parquet tables, one function per report.

Each job takes a SparkSession and the folder holding the tables
(``meter_samples``, ``resources``, ``meters``, ``collection_requests``,
``drive_frames``, ``arff_lines``, ``scored_rows``, ``timings``,
``experiment_steps``, ``events``) and returns a DataFrame. Jobs that write
(sinks, ingestion, streams, saved models) write under a fresh folder in the
session's shared checkpoint root and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultlens.operators import comparison, fleet
from faultlens.operators import drive as dr
from faultlens.operators import evaluation as ev
from faultlens.operators import profile as pf
from faultlens.operators import telemetry as tm
from faultlens.plans import filter_chain as fch
from faultlens.plans import forecast as fc
from faultlens.session import fresh_dir
from faultlens.sources import arff
from faultlens.sources.tables import read_table, table_path


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


# ------------------------------------------------------------------ scored-row evaluation

def binary_confusion(spark, tables_dir):
    return ev.binary_confusion(_t(spark, tables_dir, "scored_rows"))


def binary_rates(spark, tables_dir):
    return ev.binary_rates(_t(spark, tables_dir, "scored_rows"))


def confusion_matrix(spark, tables_dir):
    return ev.confusion_matrix(_t(spark, tables_dir, "scored_rows"))


def classification_summary(spark, tables_dir):
    return ev.classification_summary(_t(spark, tables_dir, "scored_rows"))


def regression_summary(spark, tables_dir):
    return ev.regression_summary(_t(spark, tables_dir, "scored_rows"))


def class_details(spark, tables_dir):
    return ev.class_details(_t(spark, tables_dir, "scored_rows"))


def threshold_curve(spark, tables_dir):
    return ev.threshold_curve(_t(spark, tables_dir, "scored_rows"))


def roc_auc(spark, tables_dir):
    return ev.roc_auc(_t(spark, tables_dir, "scored_rows"))


def apply_threshold(spark, tables_dir):
    return ev.apply_threshold(_t(spark, tables_dir, "scored_rows"), 0.45)


def value_formatting(spark, tables_dir):
    return ev.value_formatting(_t(spark, tables_dir, "scored_rows"))


def mean_confidence_interval(spark, tables_dir):
    return ev.mean_confidence_interval(_t(spark, tables_dir, "timings"))


def timestamp_formats(spark, tables_dir):
    from faultlens.functions.formatting import iso_text, run_stamp_start
    runs = (_t(spark, tables_dir, "scored_rows").select("run_id")
            .union(_t(spark, tables_dir, "timings").select("run_id")).distinct())
    return runs.select("run_id", run_stamp_start(F.col("run_id")).alias("started_at")) \
               .select("run_id", "started_at", iso_text(F.col("started_at")).alias("started_text"))


TIMESTAMP_FORMATS_SQL = """
WITH r AS (SELECT run_id FROM scored_rows UNION SELECT run_id FROM timings),
p AS (SELECT run_id, CASE WHEN regexp_matches(substr(run_id, 1, 15), '^[0-9]{8}_[0-9]{6}$')
                          THEN try_strptime(substr(run_id, 1, 15), '%Y%m%d_%H%M%S') END AS started_at FROM r)
SELECT run_id, started_at, strftime(started_at, '%Y-%m-%dT%H:%M:%S') AS started_text FROM p
"""


# ------------------------------------------------------------------ telemetry

def meter_sample_scan(spark, tables_dir):
    return tm.meter_sample_scan(_t(spark, tables_dir, "meter_samples"))


def meters_for_resource(spark, tables_dir):
    return tm.meters_for_resource(_t(spark, tables_dir, "meter_samples"))


def list_resources(spark, tables_dir):
    return tm.list_resources(_t(spark, tables_dir, "meter_samples"), _t(spark, tables_dir, "resources"))


def resource_meter_coverage(spark, tables_dir):
    return tm.resource_meter_coverage(_t(spark, tables_dir, "meter_samples"), _t(spark, tables_dir, "resources"))


def meter_counter_rates(spark, tables_dir):
    from faultlens.operators.counters import counter_rates
    return counter_rates(_t(spark, tables_dir, "meter_samples"))


def meter_list_split(spark, tables_dir):
    return tm.meter_list_split(_t(spark, tables_dir, "collection_requests"))


def sample_filter(spark, tables_dir):
    return tm.sample_filter(_t(spark, tables_dir, "collection_requests"), _t(spark, tables_dir, "meter_samples"))


def latest_samples(spark, tables_dir):
    return tm.latest_samples(_t(spark, tables_dir, "meter_samples"), 1000)


def collected_row_count(spark, tables_dir):
    return tm.collected_row_count(_t(spark, tables_dir, "collection_requests"),
                                  _t(spark, tables_dir, "meter_samples"))


def collect_meter_matrix(spark, tables_dir):
    from faultlens.plans.collect import collect_and_write
    result = collect_and_write(_t(spark, tables_dir, "collection_requests"),
                               _t(spark, tables_dir, "meter_samples"), fresh_dir(spark, "meter_matrices"))
    return result.matrix


def approx_table_profile(spark, tables_dir):
    return pf.approx_table_profile(_t(spark, tables_dir, "meter_samples"))


# ------------------------------------------------------------------ drive health

def select_indicators(spark, tables_dir):
    return dr.select_indicators(_t(spark, tables_dir, "drive_frames"))


def remove_columns(spark, tables_dir):
    return dr.remove_columns(_t(spark, tables_dir, "drive_frames"), "1-4")


def labeled_points(spark, tables_dir):
    return dr.labeled_points(_t(spark, tables_dir, "drive_frames"))


def horizon_label(spark, tables_dir):
    return dr.horizon_label(_t(spark, tables_dir, "drive_frames"), 168.0)


def relabel_early_rows(spark, tables_dir):
    return dr.relabel_early_rows(_t(spark, tables_dir, "drive_frames"), 360.0)


def add_expression(spark, tables_dir):
    return dr.add_expression(_t(spark, tables_dir, "drive_frames"), "a22 / (a23 + 1)", "read_write_ratio") \
             .select("serial", "frame", "reads", "writes", "read_write_ratio")


def expression_math(spark, tables_dir):
    return dr.expression_math(_t(spark, tables_dir, "drive_frames"))


def expression_conditional(spark, tables_dir):
    return dr.expression_conditional(_t(spark, tables_dir, "drive_frames"))


def numeric_to_nominal(spark, tables_dir):
    return dr.nominal_domains(_t(spark, tables_dir, "drive_frames"), ["p_list", "servo3", "servo9"])


def train_test_split(spark, tables_dir):
    return dr.train_test_split(_t(spark, tables_dir, "drive_frames"), "serial", 0, 0.8)


def stratified_folds(spark, tables_dir):
    rows = dr.training_rows(_t(spark, tables_dir, "drive_frames"))
    return dr.stratified_folds(rows, k=10, seed=1).select("serial", "frame", "label", "fold")


def drive_frames_validation(spark, tables_dir):
    return dr.drive_frames_validation(_t(spark, tables_dir, "drive_frames"))


def table_profile(spark, tables_dir):
    return pf.table_profile(_t(spark, tables_dir, "drive_frames"))


def feature_bin_edges(spark, tables_dir):
    return pf.feature_bin_edges(_t(spark, tables_dir, "drive_frames"))


def filter_chain(spark, tables_dir):
    return fch.filter_chain(_t(spark, tables_dir, "drive_frames"), _t(spark, tables_dir, "experiment_steps"),
                            "horizon_72h")


# ------------------------------------------------------------------ ARFF and raw text

def arff_header(spark, tables_dir):
    return arff.arff_header(_t(spark, tables_dir, "arff_lines"))


def arff_scan(spark, tables_dir):
    rows, _ = arff.arff_scan(_t(spark, tables_dir, "arff_lines"))
    return rows


def raw_log_head(spark, tables_dir):
    return arff.raw_log_head(_t(spark, tables_dir, "arff_lines"))


# ------------------------------------------------------------------ forecasting and learners

def drive_failure_forecast(spark, tables_dir):
    return fc.drive_failure_forecast(_t(spark, tables_dir, "drive_frames"))


def events_error_forecast(spark, tables_dir):
    return fc.events_error_forecast(_t(spark, tables_dir, "events"))


def device_error_forecast(spark, tables_dir):
    from faultlens.plans import early_warning
    return early_warning.device_error_forecast(_t(spark, tables_dir, "meter_samples"))


def alert_lead_time(spark, tables_dir):
    from faultlens.plans import early_warning
    return early_warning.alert_lead_time(_t(spark, tables_dir, "drive_frames"))


def failure_trees(spark, tables_dir):
    from faultlens.plans import explain
    return explain.failure_trees(_t(spark, tables_dir, "drive_frames"))


def failure_rules(spark, tables_dir):
    from faultlens.plans import explain
    return explain.failure_rules(_t(spark, tables_dir, "drive_frames"))


def failure_window_scores(spark, tables_dir):
    from faultlens.plans import drive_learning
    return drive_learning.failure_window_scores(_t(spark, tables_dir, "drive_frames"), fresh_dir(spark, "window_scores"))


def nearest_neighbor_scores(spark, tables_dir):
    from faultlens.plans import drive_learning
    return drive_learning.nearest_neighbor_scores(_t(spark, tables_dir, "drive_frames"))


def arff_save_load(spark, tables_dir):
    """The resources, with their free text and times, after being saved as ARFF files and loaded from them."""
    return arff.save_and_load(_t(spark, tables_dir, "resources"), fresh_dir(spark, "arff_tables"), "resources")


def remaining_life_forecast(spark, tables_dir):
    from faultlens.plans import drive_learning
    return drive_learning.remaining_life_forecast(_t(spark, tables_dir, "drive_frames"))


def cross_validated_scores(spark, tables_dir):
    from faultlens.plans import drive_learning
    return drive_learning.cross_validated_scores(_t(spark, tables_dir, "drive_frames"), fresh_dir(spark, "drive_scores"))


def holdout_comparison(spark, tables_dir):
    return fc.holdout_comparison(_t(spark, tables_dir, "drive_frames"))


def train_predictors(spark, tables_dir):
    return fc.train_predictors(_t(spark, tables_dir, "drive_frames"))


def model_save_load(spark, tables_dir):
    return fc.model_save_load(_t(spark, tables_dir, "drive_frames"), fresh_dir(spark, "models"))


def predictor_cost(spark, tables_dir):
    return fc.predictor_cost(fc.drive_training_table(_t(spark, tables_dir, "drive_frames")))


# ------------------------------------------------------------------ sinks

def roc_sink(spark, tables_dir):
    from faultlens.plans import sinks
    path = fresh_dir(spark, "roc_curves")
    sinks.write_roc_curves(_t(spark, tables_dir, "scored_rows"), path)
    return sinks.read_roc_curves(spark, path)


def results_sink(spark, tables_dir):
    from faultlens.plans import sinks
    path = fresh_dir(spark, "results")
    scored = _t(spark, tables_dir, "scored_rows")
    sinks.store_results(scored, path)
    # Storing the same runs again replaces their rows instead of adding copies.
    sinks.store_results(scored, path)
    return sinks.read_results(spark, path)


def settings_sink(spark, tables_dir):
    from faultlens.plans import sinks
    path = fresh_dir(spark, "settings")
    raw = _t(spark, tables_dir, "drive_frames")
    prepared = fch.filter_chain(raw, _t(spark, tables_dir, "experiment_steps"), "indicators")
    rows = sinks.settings_rows("settings", table_path(tables_dir, "drive_frames"), raw, prepared,
                               ["ZEROR", "NBC", "J48", "LOG", "RF"])
    sinks.append_settings(rows, path)
    return spark.read.schema(sinks.SETTINGS_SCHEMA).parquet(path)


def timing_table_sink(spark, tables_dir):
    from faultlens.plans import sinks
    return sinks.write_timing_tables(_t(spark, tables_dir, "timings"), fresh_dir(spark, "timing_tables"))


# ------------------------------------------------------------------ ingestion and streams

def _arrivals(tables_dir, name):
    """A table's files for a stream: the pattern matches both a single file and a folder of part files."""
    return table_path(tables_dir, name) + "*"


def ingest_meter_samples(spark, tables_dir):
    from faultlens.plans import ingest
    paths = ingest.IngestPaths.under(fresh_dir(spark, "ingest"))
    ingest.run_ingest(spark, _arrivals(tables_dir, "meter_samples"), _t(spark, tables_dir, "meters"), paths)
    return ingest.read_clean(spark, paths)


def stream_meter_buckets(spark, tables_dir):
    from faultlens.streaming import buckets
    root = fresh_dir(spark, "meter_buckets")
    buckets.run_bucket_stream(spark, _arrivals(tables_dir, "meter_samples"), f"{root}/updates", f"{root}/_checkpoint")
    return buckets.current_buckets(spark, f"{root}/updates")


def stream_failure_alerts(spark, tables_dir):
    from faultlens.streaming import alerts
    root = fresh_dir(spark, "failure_alerts")
    model = alerts.fit_failure_model(_t(spark, tables_dir, "drive_frames"))
    alerts.run_alert_stream(spark, _arrivals(tables_dir, "drive_frames"), model, f"{root}/alerts", f"{root}/_checkpoint")
    return spark.read.parquet(f"{root}/alerts")


def failure_notifications(spark, tables_dir):
    from faultlens.streaming import incidents
    root = fresh_dir(spark, "incidents")
    incidents.run_notification_stream(spark, _arrivals(tables_dir, "meter_samples"), _t(spark, tables_dir, "resources"),
                                      f"{root}/notifications", f"{root}/_checkpoint")
    return incidents.current_incidents(spark, f"{root}/notifications")


# ------------------------------------------------------------------ fleets and predictors compared

def drive_replacement_list(spark, tables_dir):
    from faultlens.plans import drive_learning
    return drive_learning.drive_replacement_list(_t(spark, tables_dir, "drive_frames"), fresh_dir(spark, "replacements"))


def drive_survival_curve(spark, tables_dir):
    return fleet.drive_survival_curve(_t(spark, tables_dir, "drive_frames"))


def indicator_strength(spark, tables_dir):
    return fleet.indicator_strength(_t(spark, tables_dir, "drive_frames"))


def predictor_significance(spark, tables_dir):
    return comparison.predictor_significance(_t(spark, tables_dir, "scored_rows"))


# ------------------------------------------------------------------ experiments

EXPERIMENT_LEARNERS = ["ZEROR", "NBC", "J48", "LOG"]


def run_experiment(spark, tables_dir):
    from faultlens.plans import experiment
    from faultlens.sources.loader import drive_frames_of_lines
    folder = fresh_dir(spark, "experiments")
    # Frames come from the table and from exported files; they are parsed once and written.
    frames = _t(spark, tables_dir, "drive_frames")
    frames.unionByName(drive_frames_of_lines(_t(spark, tables_dir, "arff_lines"))).write.parquet(f"{folder}/loaded")
    result = experiment.run_experiment(
        spark.read.schema(frames.schema).parquet(f"{folder}/loaded"), _t(spark, tables_dir, "experiment_steps"),
        "indicators", EXPERIMENT_LEARNERS, folder, data_path=table_path(tables_dir, "drive_frames"))
    return result.results


# ------------------------------------------------------------------ reports of validation steps

def filter_chain_report(spark, tables_dir):
    """Every configured experiment: whether its filter chain is valid, and the failing step."""
    return fch.chain_report(_t(spark, tables_dir, "experiment_steps"), _t(spark, tables_dir, "drive_frames").columns)


def arff_rejected_files(spark, tables_dir):
    """ARFF files the reader rejects, with the first bad line and the reason."""
    _, rejected = arff.arff_scan(_t(spark, tables_dir, "arff_lines"))
    return rejected


def collection_report(spark, tables_dir):
    """Per collection request: matrix rows written, ok/failed, and why a request was rejected."""
    from faultlens.plans.collect import collect_and_write
    result = collect_and_write(_t(spark, tables_dir, "collection_requests"),
                               _t(spark, tables_dir, "meter_samples"), fresh_dir(spark, "meter_matrices"))
    return result.report


COLLECTION_REPORT_SQL = f"""
WITH c AS ({tm.COLLECTED_ROW_COUNT_SQL})
SELECT c.request_id, c.rows, c.status,
       CASE WHEN r.end_at <= r.begin_at THEN 'end_at is not after begin_at'
            WHEN len({tm.MERGED_NAMES_SQL}) = 0 THEN 'no meter names' END AS reason
FROM c JOIN collection_requests r USING (request_id)
"""
