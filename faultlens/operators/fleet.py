"""What the history of a whole fleet of drives says: how long drives last, and which readings warn of failure."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faultlens.operators.drive import DEFAULT_HORIZON_HOURS, horizon_label_column
from faultlens.sources.tables import DRIVE_COLUMNS

READINGS = DRIVE_COLUMNS[4:63]
BUCKETS = 256


def drive_survival_curve(frames: DataFrame) -> DataFrame:
    """The share of drives that lasts beyond each age at which a drive failed, counting drives that still run.

    Drives count from their first reading on, so that a drive first seen at a high age doesn't raise the
    share at lower ones. Running totals are taken over one row per hour of age, never over drives.
    """
    hours, left = F.col("hours"), F.col("hours_before_fail")
    drives = frames.groupBy("serial").agg(
        F.floor(F.min(hours)).alias("start"), F.floor(F.coalesce(F.max(hours + left), F.max(hours))).alias("end"),
        (F.count(left) > 0).alias("failed"))
    known = drives.where("start <= end")
    changes = known.select(F.explode(F.array(
        F.struct(F.col("start").alias("age"), F.lit(1).alias("come"), F.lit(0).alias("gone"), F.lit(0).alias("failed")),
        F.struct(F.col("end").alias("age"), F.lit(0).alias("come"), F.lit(1).alias("gone"),
                 F.col("failed").cast("int").alias("failed")))).alias("c")).select("c.*")
    ages = changes.groupBy("age").agg(F.sum("come").alias("come"), F.sum("gone").alias("gone"),
                                      F.sum("failed").alias("failures"))
    so_far = Window.orderBy("age").rowsBetween(Window.unboundedPreceding, 0)
    # Those whose end is this age are still at risk in it.
    at_risk = F.sum("come").over(so_far) - F.sum("gone").over(so_far) + F.col("gone")
    failing = ages.withColumn("at_risk", at_risk).where("failures > 0")
    return failing.select(F.col("age").alias("age_hours"), "at_risk", "failures",
                          F.product(1 - F.col("failures") / F.col("at_risk")).over(so_far).alias("survival"))


DRIVE_SURVIVAL_CURVE_SQL = """
WITH d AS (SELECT serial, floor(min(hours)) AS s, floor(coalesce(max(hours + hours_before_fail), max(hours))) AS e,
                  count(hours_before_fail) > 0 AS failed FROM drive_frames GROUP BY serial),
a AS (SELECT DISTINCT e AS age FROM d WHERE failed),
t AS (SELECT age, count(*) FILTER (WHERE s <= age AND e >= age) AS at_risk, count(*) FILTER (WHERE failed AND e = age) AS failures
      FROM a CROSS JOIN d GROUP BY age)
SELECT CAST(age AS BIGINT) AS age_hours, at_risk, failures, product(1 - failures / at_risk) OVER (ORDER BY age) AS survival
FROM t
"""


def indicator_strength(frames: DataFrame, readings: list[str] | None = None,
                       horizon: float = DEFAULT_HORIZON_HOURS) -> DataFrame:
    """How well each reading alone tells frames within ``horizon`` hours of a failure from earlier ones.

    ``auc`` is the share of pairs of a warning and an earlier frame in which the warning one reads higher,
    equal readings counting half. Frames are first counted by value, so a common value is one row. Values lie
    in ordered buckets, so that the running count of a reading is not taken in a single task.
    """
    readings = readings or READINGS
    known = frames.where(F.col("hours_before_fail").isNotNull()).dropDuplicates(["serial", "frame"])
    labelled = known.select(horizon_label_column(F.col("hours_before_fail"), horizon).alias("label"),
                            *[F.col(c).cast("double").alias(c) for c in readings])
    values = (labelled.unpivot("label", readings, "column_name", "value").where(F.col("value").isNotNull())
              .groupBy("column_name", "value").agg(F.count_if(F.col("label") == 1).alias("p"),
                                                   F.count_if(F.col("label") == 0).alias("n")))
    ends = values.groupBy("column_name").agg(
        F.percentile_approx("value", [i / BUCKETS for i in range(1, BUCKETS)]).alias("ends"))
    # One row of ends per reading.
    bucketed = values.join(F.broadcast(ends), "column_name").select(
        "column_name", "value", "p", "n", F.size(F.filter("ends", lambda e: e < F.col("value"))).alias("bucket"))
    within = Window.partitionBy("column_name", "bucket").orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    lower = F.coalesce(F.sum("n").over(within), F.lit(0)) + F.col("n") / 2
    buckets = bucketed.withColumn("lower", lower).groupBy("column_name", "bucket").agg(
        F.sum("p").alias("p"), F.sum("n").alias("n"), F.sum(F.col("p") * F.col("lower")).alias("won"))
    before = Window.partitionBy("column_name").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    won = F.col("won") + F.col("p") * F.coalesce(F.sum("n").over(before), F.lit(0))
    found = buckets.withColumn("won", won).groupBy("column_name").agg(
        F.sum("p").alias("positives"), F.sum("n").alias("negatives"), F.sum("won").alias("won"))
    names = frames.sparkSession.createDataFrame([(c,) for c in readings], "column_name string")
    pairs = F.col("positives").cast("double") * F.col("negatives")
    return names.join(found, "column_name", "left").select(
        "column_name", F.coalesce("positives", F.lit(0)).alias("positives"),
        F.coalesce("negatives", F.lit(0)).alias("negatives"), F.try_divide("won", pairs).alias("auc"))


INDICATOR_STRENGTH_SQL = f"""
WITH f AS (SELECT DISTINCT * FROM drive_frames WHERE hours_before_fail IS NOT NULL),
names AS (SELECT unnest([{', '.join(f"'{c}'" for c in READINGS)}]) AS column_name),
v AS (SELECT unnest([{', '.join(f"'{c}'" for c in READINGS)}]) AS column_name,
             unnest([{', '.join(READINGS)}]::DOUBLE[]) AS x, hours_before_fail <= 168 AS warns FROM f),
r AS (SELECT column_name, warns, rank() OVER w + (count(*) OVER (PARTITION BY column_name, x) - 1) / 2 AS place
      FROM v WHERE x IS NOT NULL WINDOW w AS (PARTITION BY column_name ORDER BY x)),
s AS (SELECT column_name, count(*) FILTER (WHERE warns) AS p, count(*) FILTER (WHERE NOT warns) AS n,
             sum(place) FILTER (WHERE warns) AS places FROM r GROUP BY column_name)
SELECT column_name, coalesce(p, 0) AS positives, coalesce(n, 0) AS negatives,
       CASE WHEN p > 0 AND n > 0 THEN (places - p * (p + 1) / 2) / (p * n) END AS auc
FROM names LEFT JOIN s USING (column_name)
"""
