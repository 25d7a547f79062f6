"""Forecasts that an operator acts on: disk errors within a day, and how early a failing drive is noticed."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faultlens.functions.hashing import unit_hash
from faultlens.learners.bayes import naive_bayes_decisions
from faultlens.operators.drive import INDICATORS
from faultlens.operators.telemetry import distinct_samples
from faultlens.plans.forecast import FEATURES, assemble, naive_bayes_sql

ERRORS = "disk.device.errors"
DISK_METERS = ["disk.device.latency", "disk.device.temperature", "disk.device.read.bytes.rate",
               "disk.device.write.bytes.rate"]


def error_cases(samples: DataFrame, hours: int = 24) -> DataFrame:
    """Each error reading of a disk with its newest other readings, and whether errors follow.

    A reading is a case if the disk reports its errors again ``hours`` later or
    after that, so the outcome is known, and if every meter of ``DISK_METERS`` has
    a reading by then. ``label`` is 1 if an error count above 0 follows within
    ``hours``.

    Newest and next readings are running values within each day, joined by
    running values over one row per day, so a busy resource is split over its days.
    """
    valid = F.col("volume").isNotNull() & ~F.isnan("volume") & (F.col("volume") >= 0) & (F.col("volume") != float("inf"))
    readings = samples.where(valid & F.col("meter").isin(ERRORS, *DISK_METERS))
    is_error = F.col("meter") == ERRORS
    newest = [f"m{i}" for i in range(len(DISK_METERS))]
    times = readings.groupBy("resource_id", "timestamp").agg(
        *[F.max_by(F.when(F.col("meter") == m, F.col("volume")), F.when(F.col("meter") == m, F.col("sample_id"))).alias(c)
          for m, c in zip(DISK_METERS, newest)],
        F.max(F.when(is_error, F.col("timestamp"))).alias("reported"),
        F.max(F.when(is_error & (F.col("volume") > 0), F.col("timestamp"))).alias("failed"))
    times = times.withColumn("day", F.to_date("timestamp"))

    days = times.groupBy("resource_id", "day").agg(
        *[F.max_by(c, F.when(F.col(c).isNotNull(), F.col("timestamp"))).alias(c) for c in newest],
        F.max("reported").alias("reported"), F.min("failed").alias("failed"))
    by_day = Window.partitionBy("resource_id").orderBy("day")
    earlier_days, later_days = by_day.rowsBetween(Window.unboundedPreceding, -1), by_day.rowsBetween(1, Window.unboundedFollowing)
    days = days.select(
        "resource_id", "day", *[F.last(c, ignorenulls=True).over(earlier_days).alias(f"{c}_before") for c in newest],
        F.max("reported").over(Window.partitionBy("resource_id")).alias("last_report"),
        F.min("failed").over(later_days).alias("failed_later"))

    in_day = Window.partitionBy("resource_id", "day").orderBy("timestamp")
    so_far, after = in_day.rowsBetween(Window.unboundedPreceding, 0), in_day.rowsBetween(1, Window.unboundedFollowing)
    times = times.join(days, ["resource_id", "day"]).select(
        "resource_id", "timestamp", "reported", "last_report",
        *[F.coalesce(F.last(c, ignorenulls=True).over(so_far), F.col(f"{c}_before")).alias(c) for c in newest],
        F.coalesce(F.min("failed").over(after), F.col("failed_later")).alias("next_failed"))

    end = F.col("timestamp") + F.expr(f"INTERVAL '{hours}' HOUR")
    known = F.col("reported").isNotNull() & (F.col("last_report") >= end)
    for c in newest:
        known = known & F.col(c).isNotNull()
    outcome = times.where(known).select(
        "resource_id", "timestamp", *newest,
        F.when(F.col("next_failed") <= end, 1.0).otherwise(0.0).alias("label"))
    cases = distinct_samples(readings.where(is_error)).select("sample_id", "resource_id", "timestamp")
    return assemble(cases.join(outcome, ["resource_id", "timestamp"]), newest).drop(*newest)


def device_error_forecast(samples: DataFrame, seed: int = 0, train_share: float = 0.8) -> DataFrame:
    """Whether each disk of the held-out resources will report errors within 24 hours, by naive Bayes."""
    cases = error_cases(samples).withColumn("held_out", unit_hash(seed, F.col("resource_id")) >= train_share)
    scored = naive_bayes_decisions(cases.where(~F.col("held_out")), cases.where("held_out"))
    return scored.select("sample_id", "resource_id", "timestamp", vector_to_array(FEATURES).alias(FEATURES),
                         F.col("label").cast("int").alias("label"), "predicted")


def _newest_sql(meter: str) -> str:
    return (f"(SELECT arg_max(v.volume, (v.timestamp, v.sample_id)) FROM s v WHERE v.resource_id = c.resource_id "
            f"AND v.meter = '{meter}' AND v.timestamp <= c.timestamp)")


DEVICE_ERROR_FORECAST_SQL = naive_bayes_sql(f"""
    WITH s AS (SELECT DISTINCT sample_id, resource_id, meter, timestamp, volume FROM meter_samples
               WHERE isfinite(volume) AND volume >= 0),
    e AS (SELECT * FROM s WHERE meter = '{ERRORS}'),
    f AS (SELECT c.sample_id, c.resource_id, c.timestamp,
                 {', '.join(f'{_newest_sql(m)} AS m{i}' for i, m in enumerate(DISK_METERS))},
                 CAST(EXISTS (SELECT 1 FROM e n WHERE n.resource_id = c.resource_id AND n.volume > 0
                              AND n.timestamp > c.timestamp AND n.timestamp <= c.timestamp + INTERVAL 24 HOUR) AS INT) AS label
          FROM e c WHERE EXISTS (SELECT 1 FROM e n WHERE n.resource_id = c.resource_id
                                 AND n.timestamp >= c.timestamp + INTERVAL 24 HOUR))
    SELECT * FROM f WHERE m0 IS NOT NULL AND m1 IS NOT NULL AND m2 IS NOT NULL AND m3 IS NOT NULL""",
    ["m0", "m1", "m2", "m3"], "('0x' || substr(md5('0:' || resource_id), 1, 8))::BIGINT / 4294967296.0 >= 0.8",
    keep=["sample_id", "resource_id", "timestamp"]) + """
SELECT sample_id, resource_id, timestamp, xs AS features, y AS label, p AS predicted FROM pred
"""


def alert_lead_time(frames: DataFrame, horizon: float = 168.0, seed: int = 0, train_share: float = 0.8) -> DataFrame:
    """Per held-out drive: how many hours before its failure the first right alert came, and its false alarms.

    Drives that have not failed are scored too; each alert on them is a false one.
    Frames with a missing or negative indicator take no part.
    """
    usable = F.lit(True)
    for c in INDICATORS:
        usable = usable & F.col(c).isNotNull() & (F.col(c) >= 0)
    left = F.col("hours_before_fail")
    rows = (frames.where(usable).dropDuplicates(["serial", "frame"])
            .withColumn("held_out", unit_hash(seed, F.col("serial")) >= train_share)
            .withColumn("label", F.when(left <= horizon, 1.0).when(left.isNotNull(), 0.0)))
    rows = assemble(rows, INDICATORS).select("serial", "hours_before_fail", "held_out", "label", FEATURES)
    scored = naive_bayes_decisions(rows.where(~F.col("held_out") & F.col("label").isNotNull()), rows.where("held_out"))
    alert, right = F.col("predicted") == 1, F.coalesce(left <= horizon, F.lit(False))
    return scored.groupBy("serial").agg(
        (F.count("hours_before_fail") > 0).alias("failed"), F.count("*").alias("frames"),
        F.count_if(alert).alias("alerts"), F.count_if(alert & ~right).alias("false_alerts"),
        F.max(F.when(alert & right, left)).alias("lead_hours"))


_HELD_OUT_SQL = "('0x' || substr(md5('0:' || serial), 1, 8))::BIGINT / 4294967296.0 >= 0.8"

ALERT_LEAD_TIME_SQL = naive_bayes_sql(
    f"""SELECT DISTINCT *, CASE WHEN hours_before_fail <= 168 THEN 1 ELSE 0 END AS label FROM drive_frames
        WHERE (hours_before_fail IS NOT NULL OR {_HELD_OUT_SQL}) AND {' AND '.join(f'{c} >= 0' for c in INDICATORS)}""",
    INDICATORS, _HELD_OUT_SQL, keep=["serial", "hours_before_fail"]) + """
SELECT serial, count(hours_before_fail) > 0 AS failed, count(*) AS frames, count(*) FILTER (WHERE p = 1) AS alerts,
       count(*) FILTER (WHERE p = 1 AND (hours_before_fail IS NULL OR hours_before_fail > 168)) AS false_alerts,
       max(hours_before_fail) FILTER (WHERE p = 1 AND hours_before_fail <= 168) AS lead_hours
FROM pred GROUP BY serial
"""
