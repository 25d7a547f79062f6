"""Streaming ten-minute meter averages per resource and meter, with late samples counted apart.

Samples arrive as a file stream. A sample id seen before (a redelivery, in the
same or an earlier micro-batch) is ignored through streaming deduplication
state keyed by ``sample_id``. A sample is late when it was recorded more than
the lateness bound after it was measured; it is counted in ``late_samples`` and
left out of the average. Buckets are ``[start, start + 10 minutes)`` aligned to
midnight.

The aggregation runs in update mode; each micro-batch writes the buckets it
changed, tagged with the batch id, under a folder of that batch (rewritten
whole if the batch is replayed after a stop). The current result is the latest
version of every bucket, so it does not depend on how the input was cut into
batches or on restarts.

State: one row per bucket for the aggregation, and one key per distinct
sample for exact deduplication. To bound the latter on an endless stream, pass
``dedupe_horizon`` (for example ``"3 days"``): deduplication then only spans
copies whose ``recorded_at`` values lie within that horizon of the newest seen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faultlens.sources.tables import METER_SAMPLES_SCHEMA

KEYS = ["resource_id", "meter", "bucket_start"]
RESULT_SCHEMA = T.StructType([
    T.StructField("resource_id", T.StringType()), T.StructField("meter", T.StringType()),
    T.StructField("bucket_start", T.TimestampNTZType()), T.StructField("samples", T.LongType()),
    T.StructField("avg_volume", T.DoubleType()), T.StructField("late_samples", T.LongType()),
    T.StructField("batch_id", T.LongType())])


def bucket_aggregate(samples: DataFrame, bucket: str = "10 minutes", late_after_hours: float = 2.0,
                     dedupe_horizon: str | None = None) -> DataFrame:
    """The streaming (or batch) aggregation itself."""
    if dedupe_horizon:
        deduped = samples.withWatermark("recorded_at", dedupe_horizon).dropDuplicatesWithinWatermark(["sample_id"])
    else:
        deduped = samples.dropDuplicates(["sample_id"])
    late = F.col("recorded_at") > F.col("timestamp") + F.expr(f"INTERVAL {int(late_after_hours * 3600)} SECONDS")
    on_time_volume = F.when(~late, F.col("volume"))
    return (deduped.withColumn("bucket_start", F.window("timestamp", bucket).start)
                   .groupBy(*KEYS)
                   .agg(F.count(on_time_volume).alias("samples"), F.avg(on_time_volume).alias("avg_volume"),
                        F.count_if(late).alias("late_samples")))


def _write_batch(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
              .write.mode("overwrite").parquet(f"{path}/batch={batch_id}"))
    return write


def run_bucket_stream(spark: SparkSession, source: str, out: str, checkpoint: str, fmt: str = "parquet",
                      max_files_per_trigger: int | None = None, dedupe_horizon: str | None = None,
                      pattern: str | None = None) -> None:
    """Process the available sample files of the ``source`` folder into bucket updates, then stop."""
    reader = spark.readStream.schema(METER_SAMPLES_SCHEMA).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    agg = bucket_aggregate(reader.load(source), dedupe_horizon=dedupe_horizon)
    query = (agg.writeStream.outputMode("update").foreachBatch(_write_batch(out))
                .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def current_buckets(spark: SparkSession, out: str) -> DataFrame:
    """The latest version of every bucket written so far."""
    updates = spark.read.schema(RESULT_SCHEMA).parquet(f"{out}/batch=*")
    latest = Window.partitionBy(*KEYS).orderBy(F.desc("batch_id"))
    return (updates.withColumn("_r", F.row_number().over(latest)).where("_r = 1")
                   .select(*KEYS, "samples", "avg_volume", "late_samples"))


STREAM_METER_BUCKETS_SQL = """
WITH s AS (SELECT DISTINCT sample_id, resource_id, meter, timestamp, volume, recorded_at FROM meter_samples),
f AS (SELECT *, recorded_at > timestamp + INTERVAL 2 HOUR AS late,
             time_bucket(INTERVAL 10 MINUTE, timestamp, TIMESTAMP '2000-01-01 00:00:00') AS bucket_start FROM s)
SELECT resource_id, meter, bucket_start,
       CAST(count(volume) FILTER (WHERE NOT late) AS BIGINT) AS samples,
       avg(volume) FILTER (WHERE NOT late) AS avg_volume,
       CAST(count(*) FILTER (WHERE late) AS BIGINT) AS late_samples
FROM f GROUP BY ALL
"""
