"""Incremental ingestion of raw sample exports into a clean, deduplicated table by day.

Raw export files are read as a file stream with the declared sample schema
(no inference) and processed with ``trigger(availableNow=True)``: every run
takes the files not yet processed, as recorded in the checkpoint. Each
micro-batch:

1. flags bad rows (null, NaN or infinite volume; meter not in the catalogue)
   and appends them once per sample to a quarantine table with the reason;
2. drops redelivered copies inside the batch (copies share ``sample_id``);
3. drops samples already stored by an earlier batch. Copies are identical rows,
   so a copy lies in the same ``day`` partition as its original: the anti-join
   reads only the days the batch touches;
4. appends the rest to the clean table partitioned by ``day``.

Because step 3 also removes what a replayed batch already wrote, restarting
after a stop at any point leaves the table without losses or duplicates. The
meter catalogue is broadcast only after checking its size.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faultlens.sources.tables import METER_SAMPLES_SCHEMA

CLEAN_COLUMNS = ["sample_id", "resource_id", "meter", "timestamp", "volume", "recorded_at", "day"]
CLEAN_SCHEMA = T.StructType([
    T.StructField("sample_id", T.LongType()), T.StructField("resource_id", T.StringType()),
    T.StructField("meter", T.StringType()), T.StructField("timestamp", T.TimestampNTZType()),
    T.StructField("volume", T.DoubleType()), T.StructField("recorded_at", T.TimestampNTZType()),
    T.StructField("day", T.DateType())])
QUARANTINE_SCHEMA = T.StructType(METER_SAMPLES_SCHEMA.fields + [T.StructField("reason", T.StringType())])
BROADCAST_LIMIT_ROWS = 1_000_000


@dataclass
class IngestPaths:
    clean: str
    quarantine: str
    checkpoint: str

    @classmethod
    def under(cls, root: str) -> "IngestPaths":
        return cls(f"{root}/clean", f"{root}/quarantine", f"{root}/_checkpoint")


def flag_rows(samples: DataFrame, meters: DataFrame) -> DataFrame:
    """Samples with a ``reason`` column, null for good rows."""
    known = meters.select("meter").distinct().withColumn("_known", F.lit(True))
    if known.count() <= BROADCAST_LIMIT_ROWS:
        known = F.broadcast(known)
    v = F.col("volume")
    reason = (F.when(v.isNull(), "null volume")
               .when(F.isnan(v), "volume is NaN")
               .when(v.isin(float("inf"), float("-inf")), "volume is infinite")
               .when(F.col("_known").isNull(), "unknown meter"))
    return samples.join(known, "meter", "left").withColumn("reason", reason).drop("_known")


def _ensure_table(spark: SparkSession, path: str, schema: T.StructType, partition: list[str]) -> None:
    empty = spark.createDataFrame([], schema)
    writer = empty.write.mode("append")
    if partition:
        writer = writer.partitionBy(*partition)
    writer.parquet(path)


def ingest_batch(batch: DataFrame, meters: DataFrame, paths: IngestPaths) -> None:
    spark = batch.sparkSession
    flagged = flag_rows(batch, meters).persist()
    good = (flagged.where(F.col("reason").isNull()).dropDuplicates(["sample_id"])
                   .withColumn("day", F.to_date("timestamp")).select(*CLEAN_COLUMNS))
    stored = spark.read.schema(CLEAN_SCHEMA).parquet(paths.clean)
    # A batch spans few days; as literals they prune the stored partitions that are read.
    days = [row["day"] for row in good.select("day").distinct().collect()]
    already = stored.where(F.col("day").isin(days) | F.col("day").isNull()).select("day", "sample_id")
    good.join(already, ["day", "sample_id"], "left_anti") \
        .write.mode("append").partitionBy("day").parquet(paths.clean)
    bad = flagged.where(F.col("reason").isNotNull()).dropDuplicates(["sample_id"])
    seen_bad = spark.read.schema(QUARANTINE_SCHEMA).parquet(paths.quarantine).select("sample_id")
    bad.join(seen_bad, "sample_id", "left_anti").select(*[f.name for f in QUARANTINE_SCHEMA.fields]) \
       .write.mode("append").parquet(paths.quarantine)
    flagged.unpersist()


def run_ingest(spark: SparkSession, source: str, meters: DataFrame, paths: IngestPaths,
               fmt: str = "parquet", max_files_per_trigger: int | None = None, pattern: str | None = None) -> None:
    """Process every export file in the ``source`` folder (matching ``pattern``) not yet ingested, then stop."""
    _ensure_table(spark, paths.clean, CLEAN_SCHEMA, ["day"])
    _ensure_table(spark, paths.quarantine, QUARANTINE_SCHEMA, [])
    reader = spark.readStream.schema(METER_SAMPLES_SCHEMA).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    query = (reader.load(source).writeStream
             .foreachBatch(lambda df, _: ingest_batch(df, meters, paths))
             .option("checkpointLocation", paths.checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def read_clean(spark: SparkSession, paths: IngestPaths) -> DataFrame:
    return spark.read.schema(CLEAN_SCHEMA).parquet(paths.clean).select(*CLEAN_COLUMNS)


def read_quarantine(spark: SparkSession, paths: IngestPaths) -> DataFrame:
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(paths.quarantine)


INGEST_METER_SAMPLES_SQL = """
SELECT DISTINCT sample_id, resource_id, meter, timestamp, volume, recorded_at, CAST(timestamp AS DATE) AS day
FROM meter_samples
WHERE volume IS NOT NULL AND NOT isnan(volume) AND NOT isinf(volume) AND meter IN (SELECT meter FROM meters)
"""
