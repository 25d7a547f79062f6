"""Telemetry operators against DuckDB statements, and the ragged-meter golden."""

import datetime as dt

import pytest
from pyspark.sql import types as T

from faultlens.operators import telemetry as tm
from faultlens.sources.tables import METER_SAMPLES_SCHEMA, read_table


def _samples(spark, d):
    return read_table(spark, d, "meter_samples")


CASES = [
    ("scan", lambda s, d: tm.meter_sample_scan(_samples(s, d)), tm.METER_SAMPLE_SCAN_SQL),
    ("meters", lambda s, d: tm.meters_for_resource(_samples(s, d)), tm.METERS_FOR_RESOURCE_SQL),
    ("resources", lambda s, d: tm.list_resources(_samples(s, d), read_table(s, d, "resources")),
     tm.LIST_RESOURCES_SQL),
    ("coverage", lambda s, d: tm.resource_meter_coverage(_samples(s, d), read_table(s, d, "resources")),
     tm.RESOURCE_METER_COVERAGE_SQL),
    ("split", lambda s, d: tm.meter_list_split(read_table(s, d, "collection_requests")),
     tm.METER_LIST_SPLIT_SQL),
    ("filter", lambda s, d: tm.sample_filter(read_table(s, d, "collection_requests"), _samples(s, d)),
     tm.SAMPLE_FILTER_SQL),
    ("latest", lambda s, d: tm.latest_samples(_samples(s, d)), tm.LATEST_SAMPLES_SQL),
    ("rowcount", lambda s, d: tm.collected_row_count(read_table(s, d, "collection_requests"), _samples(s, d)),
     tm.COLLECTED_ROW_COUNT_SQL),
    ("matrix", lambda s, d: tm.collect_meter_matrix(read_table(s, d, "collection_requests"), _samples(s, d)),
     tm.COLLECT_METER_MATRIX_SQL),
]


@pytest.mark.parametrize("name,build,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_telemetry_matches_sql(spark, request, folder, name, build, sql):
    from conftest import assert_same
    d = request.getfixturevalue(folder)
    assert_same(build(spark, d), d, sql)


REQ_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()), T.StructField("resource_id", T.StringType()),
    T.StructField("meters", T.StringType()), T.StructField("begin_at", T.TimestampNTZType()),
    T.StructField("end_at", T.TimestampNTZType()), T.StructField("sample_limit", T.IntegerType()),
    T.StructField("requested_at", T.TimestampNTZType())])


def ragged(spark, limit=1000):
    day = dt.datetime(2026, 3, 2)
    t = lambda m: day + dt.timedelta(minutes=m)
    series = {"cpu_util": [(0, 10), (10, 20), (20, 30), (30, 40)],
              "disk.read.bytes.rate": [(1, 1), (11, 2)],
              "disk.write.bytes.rate": [(2, 5), (8, 6), (14, 7), (22, 8)]}
    rows, sid = [], 0
    for meter, pts in series.items():
        for m, v in pts:
            sid += 1
            row = (sid, "res-1", meter, "gauge", "u", float(v), t(m), t(m), "p", None)
            rows.append(row)
            if sid == 3:
                rows.append(row)  # a redelivered copy
    samples = spark.createDataFrame(rows, METER_SAMPLES_SCHEMA)
    reqs = spark.createDataFrame([
        (1, "res-1", " cpu_util, disk.read.bytes.rate ,disk.write.bytes.rate,cpu_util,", t(0), t(30), limit, t(40)),
        (2, "res-1", " , ", t(0), t(30), limit, t(40)),
        (3, "res-1", "cpu_util", t(30), t(0), limit, t(40)),
    ], REQ_SCHEMA)
    return reqs, samples


def test_ragged_meter_golden(spark):
    reqs, samples = ragged(spark)
    rows = sorted(tm.collect_meter_matrix(reqs, samples).collect(), key=lambda r: r.pos)
    got = [(r.timestamp.minute, *r["values"]) for r in rows]
    assert got == [(20, 30.0, 2.0, 8.0), (10, 20.0, 1.0, 7.0), (0, 10.0, None, 6.0)]
    assert rows[0].meter_names == ["cpu_util", "disk.read.bytes.rate", "disk.write.bytes.rate"]
    status = {r.request_id: (r.rows, r.status) for r in tm.collected_row_count(reqs, samples).collect()}
    assert status == {1: (3, "ok"), 2: (0, "failed"), 3: (0, "failed")}
    reasons = {r.request_id: r.reason for r in tm.validate_requests(reqs).collect()}
    assert reasons[1] is None and reasons[2] and reasons[3]


def test_caps_apply_per_meter(spark):
    reqs, samples = ragged(spark, limit=2)
    rows = sorted(tm.collect_meter_matrix(reqs, samples).collect(), key=lambda r: r.pos)
    assert [(r.timestamp.minute, *r["values"]) for r in rows] == [(20, 30.0, 2.0, 8.0), (10, 20.0, 1.0, 7.0)]
    latest = tm.latest_samples(samples, n=2).collect()
    assert sorted((r.meter, r.rank, r.sample_id) for r in latest) == [
        ("cpu_util", 1, 4), ("cpu_util", 2, 3), ("disk.read.bytes.rate", 1, 6), ("disk.read.bytes.rate", 2, 5),
        ("disk.write.bytes.rate", 1, 10), ("disk.write.bytes.rate", 2, 9)]


def test_half_open_range(spark):
    reqs, samples = ragged(spark)
    got = sorted((r.meter, r.timestamp.minute) for r in tm.sample_filter(reqs, samples).collect())
    assert ("cpu_util", 30) not in got and ("cpu_util", 0) in got and len(got) == 9


def test_latest_samples_keep_no_table_of_all_rows_in_memory(spark, capsys):
    _, samples = ragged(spark)
    latest = tm.latest_samples(samples, n=3)
    latest.explain()
    plan = capsys.readouterr().out
    assert "Aggregate" not in plan and plan.count("Exchange") == 1 and "WindowGroupLimit" in plan
    assert sorted((r.rank, r.sample_id) for r in latest.collect() if r.meter == "cpu_util") == [(1, 4), (2, 3), (3, 2)]


@pytest.mark.parametrize("build", [tm.sample_filter, tm.collect_meter_matrix])
def test_matches_are_not_shuffled(spark, sf0001, capsys, build):
    build(read_table(spark, sf0001, "collection_requests"), _samples(spark, sf0001)).explain()
    exchanges = [line for line in capsys.readouterr().out.splitlines() if "Exchange hashpartitioning" in line]
    assert exchanges and not any("sample_id" in line or "_salt" in line for line in exchanges)


def test_overlapping_ranges_of_one_request_give_a_sample_once(spark, sf0001):
    samples = _samples(spark, sf0001)
    one = samples.where("volume IS NOT NULL").first()
    start, hour = one.timestamp, dt.timedelta(hours=1)
    requests = spark.createDataFrame(
        [(1, one.resource_id, one.meter, start - hour, start + hour, 10), (1, one.resource_id, one.meter, start, start + 2 * hour, 10)],
        "request_id bigint, resource_id string, meters string, begin_at timestamp_ntz, end_at timestamp_ntz, sample_limit int")
    found = [r.sample_id for r in tm.sample_filter(requests, samples).collect()]
    assert one.sample_id in found and len(found) == len(set(found))
