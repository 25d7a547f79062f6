"""One notification per incident: error readings as a stream, joined to incidents that late readings can still change.

An incident is a stretch of error readings of one resource, each at most a day after the one before. The state of a
resource is its list of incidents, at most one a day, however many readings it sends. Each batch writes the incidents that it
changed to a folder of its own; a batch that is repeated after a stop writes the same folder again, so nothing is sent twice.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from faultlens.sources.tables import METER_SAMPLES_SCHEMA

ERROR_METERS = ["disk.device.errors", "network.incoming.errors"]
DAY = 24 * 3600 * 1_000_000  # microseconds

_CHANGES = "resource_id string, started timestamp_ntz, ended timestamp_ntz, readings bigint, errors double, change bigint"
_STATE = "starts array<bigint>, ends array<bigint>, readings array<bigint>, errors array<double>, changes bigint"
OWNER = ["resource_type", "project_id", "user_id", "host"]


def joined(incidents: np.ndarray, gap: int = DAY) -> np.ndarray:
    """Stretches (start, end, readings, errors) with those at most ``gap`` apart made one, by start."""
    incidents = incidents[np.argsort(incidents["start"], kind="stable")]
    reached = np.maximum.accumulate(incidents["end"])
    firsts = np.flatnonzero(np.concatenate(([True], incidents["start"][1:] - reached[:-1] > gap)))
    out = incidents[firsts]
    out["end"] = np.maximum.reduceat(incidents["end"], firsts)
    for name in ("readings", "errors"):
        out[name] = np.add.reduceat(incidents[name], firsts)
    return out


_STRETCH = np.dtype([("start", "i8"), ("end", "i8"), ("readings", "i8"), ("errors", "f8")])


def _stretches(starts, ends, readings, errors) -> np.ndarray:
    out = np.empty(len(starts), _STRETCH)
    out["start"], out["end"], out["readings"], out["errors"] = starts, ends, readings, errors
    return out


def _update(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Add readings to a resource's incidents; give out those that changed, and with 0 readings those that are gone."""
    *old, changes = state.get if state.exists else ([], [], [], [], 0)
    before = now = _stretches(*old)
    for batch in batches:
        at = batch["at"].to_numpy("datetime64[us]").astype("int64")
        now = joined(np.concatenate([now, _stretches(at, at, 1, batch["volume"].to_numpy())]))
    state.update((*(now[name].tolist() for name in _STRETCH.names), changes + 1))
    known = {row["start"]: row for row in before}
    changed = [row for row in now if row["start"] not in known or known[row["start"]] != row]
    gone = [(start, row["end"], 0, 0.0) for start, row in known.items() if start not in set(now["start"])]
    out = pd.DataFrame([tuple(row) for row in [*changed, *gone]], columns=["started", "ended", "readings", "errors"])
    out["started"], out["ended"] = (pd.to_datetime(out[c].astype("int64"), unit="us") for c in ("started", "ended"))
    out.insert(0, "resource_id", key[0])
    yield out.assign(change=changes + 1)


def incident_changes(samples: DataFrame) -> DataFrame:
    """The incidents that each batch of a stream of samples starts, changes or takes back."""
    volume = F.col("volume")
    errors = samples.where(F.col("meter").isin(ERROR_METERS) & (volume > 0) & (volume < float("inf")))
    readings = errors.dropDuplicates(["sample_id"]).select(
        "resource_id", F.col("timestamp").alias("at"), "volume")
    return readings.groupBy("resource_id").applyInPandasWithState(
        _update, _CHANGES, _STATE, "append", GroupStateTimeout.NoTimeout)


def run_notification_stream(spark: SparkSession, source: str, resources: DataFrame, out: str, checkpoint: str,
                            max_files_per_trigger: int | None = None, pattern: str | None = None) -> None:
    """Notify of the incidents in the available sample files of ``source`` under ``out``, then stop.

    A notification with ``readings`` 0 takes back an incident that a late reading made part of another one.
    """
    reader = spark.readStream.schema(METER_SAMPLES_SCHEMA).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    owners = resources.select("resource_id", *OWNER).dropDuplicates(["resource_id"])

    def notify(changes: DataFrame, batch: int) -> None:
        changes.join(owners, "resource_id", "left").select(
            "resource_id", F.col("started").alias("started_at"), F.col("ended").alias("ended_at"), "readings", "errors",
            *OWNER, "change").write.mode("overwrite").parquet(f"{out}/batch={batch}")

    notify(spark.createDataFrame([], _CHANGES), -1)  # so that the folder can be read before the first incident

    (incident_changes(reader.load(source)).writeStream.foreachBatch(notify).outputMode("append")
     .option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination())


def current_incidents(spark: SparkSession, out: str) -> DataFrame:
    """Every incident as the last notification about it says."""
    newest = Window.partitionBy("resource_id", "started_at").orderBy(F.desc("change"))
    told = spark.read.parquet(out).withColumn("place", F.row_number().over(newest))
    return told.where("place = 1 AND readings > 0").drop("place", "change", "batch")


FAILURE_NOTIFICATIONS_SQL = """
WITH e AS (SELECT DISTINCT sample_id, resource_id, timestamp, volume FROM meter_samples
           WHERE meter IN ('disk.device.errors', 'network.incoming.errors') AND isfinite(volume) AND volume > 0),
f AS (SELECT *, coalesce(timestamp > lag(timestamp) OVER w + INTERVAL 24 HOUR, true) AS starts
      FROM e WINDOW w AS (PARTITION BY resource_id ORDER BY timestamp, sample_id)),
g AS (SELECT *, count(*) FILTER (WHERE starts) OVER (PARTITION BY resource_id ORDER BY timestamp, sample_id) AS incident FROM f),
i AS (SELECT resource_id, min(timestamp) AS started_at, max(timestamp) AS ended_at, count(*) AS readings, sum(volume) AS errors
      FROM g GROUP BY resource_id, incident)
SELECT i.*, r.resource_type, r.project_id, r.user_id, r.host
FROM i LEFT JOIN (SELECT DISTINCT resource_id, resource_type, project_id, user_id, host FROM resources) r USING (resource_id)
"""
