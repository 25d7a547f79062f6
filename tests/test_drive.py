"""Drive-health operators against DuckDB statements, boundaries and split/fold laws."""

import pytest
from pyspark.sql import functions as F

from faultlens.operators import drive as dr
from faultlens.sources.tables import DRIVE_FRAMES_SCHEMA, read_table


def frames(spark, d):
    return read_table(spark, d, "drive_frames")


def test_label_boundaries(spark):
    rows = [("d1", float(i), 100.0, h, "1") for i, h in enumerate([0.0, 168.0, 168.001, None, 359.999, 360.0])]
    schema = "serial string, frame double, hours double, hours_before_fail double, class_label string"
    df = spark.createDataFrame(rows, schema)
    assert [r.label for r in dr.horizon_label(df).orderBy("frame").collect()] == [1, 1, 0, None, 0, 0]
    assert [r.label for r in dr.relabel_early_rows(df).orderBy("frame").collect()] == [1, 1, 1, 1, 1, 0]


def test_nominal_text(spark):
    df = spark.createDataFrame([(1.0,), (0.5,), (-2.0,), (1e13,), (0.0001,), (None,)], "v double")
    got = [r.t for r in df.select(dr.nominal_text(F.col("v")).alias("t")).collect()]
    assert got == ["1", "0.5", "-2", "10000000000000", "0.0001", None]


def test_many_distinct_values_rank_in_buckets(spark):
    df = spark.range(5000).select((F.col("id") * 0.5).alias("x"))
    dom = dr.nominal_domains(df, ["x"]).orderBy("class_index").collect()
    assert [r.class_index for r in dom] == list(range(5000))
    assert dom[3].value == "1.5"


def test_split_law_and_partitioning(spark, sf001):
    f = frames(spark, sf001)
    a = dr.train_test_split(f)
    b = dr.train_test_split(f.repartition(7, "frame"))
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    sides = a.groupBy("serial").agg(F.count_distinct("side").alias("n")).where("n > 1").count()
    assert sides == 0


def test_fold_sizes_balanced(spark, sf001):
    folds = dr.stratified_folds(dr.training_rows(frames(spark, sf001)), bucket_bits=4)
    sizes = folds.groupBy("label", "fold").count().groupBy("label").agg(
        (F.max("count") - F.min("count")).alias("spread")).collect()
    assert all(r.spread <= 1 for r in sizes)
