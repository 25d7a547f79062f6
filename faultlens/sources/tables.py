"""Declared schemas of the telemetry and experiment tables, and readers for them.

Every reader takes the folder that holds the tables; nothing here names a
location of its own. Parquet is read with its stored schema (pushdown and
pruning come from the scan); raw exports in CSV or JSON are read with the
declared schemas below, never by inference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Drive-health columns in their fixed order; positions (1-based) matter to the
# column-range filters and the indicator preset.
DRIVE_COLUMNS = (
    ["serial", "frame", "hours", "hours_before_fail"]
    + [f"temp{i}" for i in range(1, 5)]
    + [f"fly_height{i}" for i in range(1, 5)]
    + ["g_list1", "p_list", "servo1", "servo2", "servo3", "css", "servo4", "servo5", "servo6",
       "reads", "writes"]
    + [f"read_error{i}" for i in range(1, 17)]
    + [f"fly_height{i}" for i in range(5, 17)]
    + ["temp5", "temp6", "write_error", "read_error18", "read_error19", "servo7", "servo8",
       "read_error20", "g_list2", "g_list3", "servo9", "servo10", "class_label"]
)

DRIVE_FRAMES_SCHEMA = T.StructType(
    [T.StructField("serial", T.StringType())]
    + [T.StructField(c, T.DoubleType()) for c in DRIVE_COLUMNS[1:-1]]
    + [T.StructField("class_label", T.StringType())]
)

METER_SAMPLES_SCHEMA = T.StructType([
    T.StructField("sample_id", T.LongType()),
    T.StructField("resource_id", T.StringType()),
    T.StructField("meter", T.StringType()),
    T.StructField("counter_type", T.StringType()),
    T.StructField("unit", T.StringType()),
    T.StructField("volume", T.DoubleType()),
    T.StructField("timestamp", T.TimestampNTZType()),
    T.StructField("recorded_at", T.TimestampNTZType()),
    T.StructField("source", T.StringType()),
    T.StructField("resource_metadata", T.StringType()),
])

SCORED_ROWS_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("predictor", T.StringType()),
    T.StructField("row_id", T.LongType()),
    T.StructField("fold", T.IntegerType()),
    T.StructField("num_classes", T.IntegerType()),
    T.StructField("label", T.DoubleType()),
    T.StructField("predicted", T.DoubleType()),
    T.StructField("probability", T.ArrayType(T.DoubleType())),
])

SCHEMAS = {
    "drive_frames": DRIVE_FRAMES_SCHEMA,
    "meter_samples": METER_SAMPLES_SCHEMA,
    "scored_rows": SCORED_ROWS_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of the data folder."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_export(spark: SparkSession, path: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read a raw export of a known table with its declared schema (no inference)."""
    schema = SCHEMAS[name]
    reader = spark.read.schema(schema)
    if fmt == "csv":
        return reader.option("header", "true").option("mode", "PERMISSIVE").csv(path)
    return reader.format(fmt).load(path)
