"""Collection job: validate requests, align their meters into matrices, write them, report counts.

For every valid request the meter matrix (newest samples first, the first
listed meter setting the rows) is computed for all requests at once, stored
as a Parquet table (which also cuts the lineage for the reports), and written
as one text file per request: a header line naming ``timestamp``,
``resource_id`` and the meters, then one line per matrix row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultlens.operators.telemetry import collect_meter_matrix, validate_requests


@dataclass
class CollectionResult:
    matrix: DataFrame      # request_id, pos, resource_id, timestamp, meter_names, values
    report: DataFrame      # request_id, rows, status ('ok' or 'failed'), reason
    rejected: DataFrame    # request_id, reason
    matrix_path: str
    text_path: str


def _csv_cell(c):
    text = c.cast("string")
    return F.when(c.isNull(), F.lit("")).when(text.rlike('[,"\n]'),
                                               F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')),
                                                        F.lit('"'))).otherwise(text)


def matrix_lines(matrix: DataFrame) -> DataFrame:
    """Text lines of every request's matrix: (request_id, order, line), the header at order 0."""
    header = (matrix.groupBy("request_id").agg(F.first("meter_names").alias("meter_names"))
                    .select("request_id", F.lit(0).alias("order"),
                            F.concat_ws(",", F.lit("timestamp"), F.lit("resource_id"),
                                        F.concat_ws(",", F.transform("meter_names", _csv_cell))).alias("line")))
    body = matrix.select(
        "request_id", F.col("pos").alias("order"),
        F.concat_ws(",", F.date_format("timestamp", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"), _csv_cell(F.col("resource_id")),
                    F.concat_ws(",", F.transform("values", lambda v: F.coalesce(v.cast("string"), F.lit(""))))
                    ).alias("line"))
    return header.unionByName(body)


def collect_and_write(requests: DataFrame, samples: DataFrame, out_dir: str) -> CollectionResult:
    spark = requests.sparkSession
    matrix_path, text_path = f"{out_dir}/matrix", f"{out_dir}/text"
    collect_meter_matrix(requests, samples).write.mode("error").parquet(matrix_path)
    matrix = spark.read.parquet(matrix_path)
    (matrix_lines(matrix).repartition("request_id").sortWithinPartitions("request_id", "order")
         .select("request_id", "line").write.mode("error").partitionBy("request_id").text(text_path))
    checked = validate_requests(requests).select("request_id", "reason")
    counts = matrix.groupBy("request_id").agg(F.count("*").alias("n"))
    report = (checked.join(counts, "request_id", "left")
                     .select("request_id", F.coalesce("n", F.lit(0)).cast("bigint").alias("rows"), "reason")
                     .withColumn("status", F.when(F.col("rows") > 0, "ok").otherwise("failed"))
                     .select("request_id", "rows", "status", "reason"))
    rejected = checked.where(F.col("reason").isNotNull())
    return CollectionResult(matrix, report, rejected, matrix_path, text_path)
