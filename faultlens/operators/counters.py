"""Cumulative meters as per-second rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def counter_rates(samples: DataFrame) -> DataFrame:
    """Growth per second between neighbouring samples of each cumulative meter.

    Samples without a finite volume are left out. Of several samples at one
    time, the latest recorded (then the largest ``sample_id``) counts, which also
    removes redelivered copies. A volume below the one before means that the
    counter restarted, so the whole volume is growth.

    Neighbours are found within each day; only a day's first sample looks back to
    the last sample of an earlier day, through one row per day. So the history of
    a busy resource is never ordered in one task.
    """
    series = ["resource_id", "meter"]
    finite = F.col("volume").isNotNull() & ~F.isnan("volume") & (F.abs("volume") != float("inf"))
    points = (samples.where((F.col("counter_type") == "cumulative") & finite)
              .groupBy(*series, "timestamp")
              .agg(F.max_by("volume", F.struct("recorded_at", "sample_id")).alias("volume"))
              .withColumn("day", F.to_date("timestamp"))
              .withColumn("point", F.struct("timestamp", "volume")))
    days = points.groupBy(*series, "day").agg(F.max("point").alias("last"))
    days = days.select(*series, "day", F.lag("last").over(Window.partitionBy(*series).orderBy("day")).alias("earlier"))
    within = Window.partitionBy(*series, "day").orderBy("timestamp")
    before = F.coalesce(F.lag("point").over(within), F.col("earlier"))
    pairs = points.join(days, [*series, "day"]).withColumn("before", before).where(F.col("before").isNotNull())
    restarted = F.col("volume") < F.col("before.volume")
    growth = F.when(restarted, F.col("volume")).otherwise(F.col("volume") - F.col("before.volume"))
    seconds = F.timestamp_diff("MICROSECOND", F.col("before.timestamp"), F.col("timestamp")) / F.lit(1e6)
    return pairs.select(*series, "timestamp", seconds.alias("seconds"), restarted.alias("restarted"),
                        (growth / seconds).alias("rate"))


COUNTER_RATES_SQL = """
WITH s AS (SELECT DISTINCT resource_id, meter, timestamp, recorded_at, sample_id, volume FROM meter_samples
           WHERE counter_type = 'cumulative' AND volume IS NOT NULL AND isfinite(volume)),
p AS (SELECT * FROM s QUALIFY row_number() OVER (
          PARTITION BY resource_id, meter, timestamp ORDER BY recorded_at DESC, sample_id DESC) = 1),
l AS (SELECT *, lag(volume) OVER w AS v0, epoch_us(timestamp) - epoch_us(lag(timestamp) OVER w) AS us
      FROM p WINDOW w AS (PARTITION BY resource_id, meter ORDER BY timestamp))
SELECT resource_id, meter, timestamp, us / 1e6 AS seconds, volume < v0 AS restarted,
       (CASE WHEN volume < v0 THEN volume ELSE volume - v0 END) / (us / 1e6) AS rate
FROM l WHERE v0 IS NOT NULL
"""
