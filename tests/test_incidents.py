"""Incidents of a stream of error readings: arrival order, batches and restarts don't matter."""

import random
from datetime import datetime, timedelta

import pytest
from conftest import assert_same

from faultlens.plans import jobs
from faultlens.sources.tables import METER_SAMPLES_SCHEMA
from faultlens.streaming import incidents


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_equals_plain_sql(spark, request, folder):
    tables = request.getfixturevalue(folder)
    assert_same(jobs.failure_notifications(spark, tables), tables, incidents.FAILURE_NOTIFICATIONS_SQL)


def test_without_readings_there_are_no_incidents(spark, tmp_path):
    spark.createDataFrame([], METER_SAMPLES_SCHEMA).write.parquet(f"{tmp_path}/samples")
    resources = spark.createDataFrame([], "resource_id string, resource_type string, project_id string, user_id string, host string")
    incidents.run_notification_stream(spark, f"{tmp_path}/samples", resources, f"{tmp_path}/out", f"{tmp_path}/checkpoint")
    assert incidents.current_incidents(spark, f"{tmp_path}/out").collect() == []


def test_late_readings_join_incidents_across_restarts(spark, tmp_path):
    start = datetime(2024, 1, 1)
    hours = [0, 24, 48, 100, 120, 140, 200, 220]  # made-up error readings: 0-48, 100-140 and 200-220 belong together
    rows = [(i, "disk", "disk.device.errors", None, None, 2.0, start + timedelta(hours=h), start, None, None)
            for i, h in enumerate(hours)]
    bridge = (99, "disk", "network.incoming.errors", None, None, 1.0, start + timedelta(hours=163), start, None, None)
    bridge2 = (98, "disk", "network.incoming.errors", None, None, 1.0, start + timedelta(hours=180), start, None, None)
    random.Random(4).shuffle(rows)
    resources = spark.createDataFrame([("other", "disk", "p", "u", "h")], "resource_id string, resource_type string, "
                                      "project_id string, user_id string, host string")
    source, out = f"{tmp_path}/samples", f"{tmp_path}/notifications"

    def arrive(part):
        spark.createDataFrame(part, METER_SAMPLES_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        incidents.run_notification_stream(spark, source, resources, out, f"{tmp_path}/checkpoint", 1)
        return sorted(((r.started_at - start).total_seconds() / 3600, (r.ended_at - start).total_seconds() / 3600, r.readings, r.errors)
                      for r in incidents.current_incidents(spark, out).collect())

    arrive(rows[:3])
    arrive(rows[2:6])
    assert arrive(rows[5:]) == [(0, 48, 3, 6.0), (100, 140, 3, 6.0), (200, 220, 2, 4.0)]
    told = spark.read.parquet(out).count()
    assert arrive(rows) == [(0, 48, 3, 6.0), (100, 140, 3, 6.0), (200, 220, 2, 4.0)]
    assert spark.read.parquet(out).count() == told  # nothing is told twice
    assert arrive([bridge, bridge2]) == [(0, 48, 3, 6.0), (100, 220, 7, 12.0)]
