"""Helpers shared by the corpus operators: Arrow batches in, Arrow batches out, and saved tables."""

from __future__ import annotations

from collections.abc import Callable
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from faultlens.session import fresh_dir


PART_BYTES = 8 << 20


def share_package(spark: SparkSession) -> None:
    """Let Python workers on this machine import the library from where the driver has it.

    Workers on other machines need it installed, or passed to spark-submit with ``--py-files``.
    """
    spark.sparkContext.environment.setdefault("PYTHONPATH", str(Path(__file__).resolve().parents[2]))


def parts(batch: pa.RecordBatch):
    """Slices of about ``PART_BYTES``, so that long texts don't add up in a worker's memory."""
    rows = max(1, int(batch.num_rows * PART_BYTES / max(PART_BYTES, batch.nbytes)))
    for at in range(0, batch.num_rows, rows):
        yield batch.slice(at, rows)


def map_columns(df: DataFrame, columns: list[str], schema: str, make: Callable[[], Callable]) -> DataFrame:
    """Apply a function to the values of ``columns``, one Arrow batch at a time.

    ``make`` runs once in each task and returns the function, which gets one list per column and
    returns one list or array per field of ``schema``. Other columns of ``df`` are never read.
    """
    share_package(df.sparkSession)
    fields = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches):
        work = make()
        for batch in batches:
            for part in parts(batch):
                out = work(*(column.to_pylist() for column in part.columns))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(values, type=field.type) for values, field in zip(out, fields)], schema=fields)

    return df.select(*columns).mapInArrow(run, schema)


def keep_rows(df: DataFrame, column: str, make: Callable[[], Callable]) -> DataFrame:
    """All columns of the rows for which a function of the list of ``column``'s values returns true."""
    share_package(df.sparkSession)
    place = df.columns.index(column)

    def run(batches):
        test = make()
        for batch in batches:
            for part in parts(batch):
                yield part.filter(pa.array(test(part.column(place).to_pylist()), pa.bool_()))

    return df.mapInArrow(run, df.schema)


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` under the shared checkpoint root and read it back, which cuts its lineage."""
    path = fresh_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def held_out(column: str, folds: int, fold: int):
    """True for rows whose id, hashed as text, falls in the given fold."""
    return F.coalesce(F.crc32(F.col(column).cast("string").cast("binary")) % folds == fold, F.lit(False))


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")
