"""Telemetry collection: resources, meters, sample selection, per-meter caps and alignment.

Samples are a long table ``(sample_id, resource_id, meter, timestamp, volume)``.
A redelivered sample repeats its whole row, so copies are removed by
``sample_id``. Identifiers are compared exactly as stored.

Collection requests name one resource, a comma-separated meter list and a
half-open range ``begin_at <= timestamp < end_at``. Requests are joined to
samples on ``(resource_id, meter, day)``: each request is expanded to the days
its range touches, so a busy resource (a shared gateway can hold a tenth of all
samples) is spread over many join keys instead of one, and the range test runs
on the few candidate rows of each day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SAMPLE_COLUMNS = ["sample_id", "resource_id", "meter", "timestamp", "volume"]
DAY_KEY = ["resource_id", "meter", "day"]
IN_RANGE = "timestamp >= begin_at AND timestamp < end_at"


def _strip(c: Column) -> Column:
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def meter_names(meters_text: Column) -> Column:
    """The comma-separated list as an array: every piece trimmed, empty pieces dropped."""
    pieces = F.transform(F.split(meters_text, ","), _strip)
    return F.filter(pieces, lambda m: m != F.lit(""))


def meter_sample_scan(samples: DataFrame) -> DataFrame:
    """Samples projected into the long sample schema, values unchanged."""
    return samples.select(*SAMPLE_COLUMNS)


METER_SAMPLE_SCAN_SQL = "SELECT sample_id, resource_id, meter, timestamp, volume FROM meter_samples"


def distinct_samples(samples: DataFrame) -> DataFrame:
    """One row per sample_id (redelivered copies are identical rows)."""
    return samples.dropDuplicates(["sample_id"])


def meters_for_resource(samples: DataFrame, resource_id: str | None = None) -> DataFrame:
    """Distinct (resource_id, meter) pairs, for all resources or one."""
    s = samples if resource_id is None else samples.where(F.col("resource_id") == resource_id)
    return s.select("resource_id", "meter").distinct()


METERS_FOR_RESOURCE_SQL = "SELECT DISTINCT resource_id, meter FROM meter_samples"


def list_resources(samples: DataFrame, resources: DataFrame) -> DataFrame:
    """Resources with at least one sample, with their type (null when not catalogued)."""
    seen = samples.select("resource_id").distinct()
    return seen.join(resources.select("resource_id", "resource_type"), "resource_id", "left")


LIST_RESOURCES_SQL = """
SELECT s.resource_id, r.resource_type
FROM (SELECT DISTINCT resource_id FROM meter_samples) s
LEFT JOIN resources r USING (resource_id)
"""


def resource_meter_coverage(samples: DataFrame, resources: DataFrame) -> DataFrame:
    """Per resource and meter: distinct samples, null readings and first and last sample time."""
    cov = (distinct_samples(samples.select(*SAMPLE_COLUMNS))
           .groupBy("resource_id", "meter")
           .agg(F.count("*").alias("samples"),
                F.count_if(F.col("volume").isNull()).alias("null_volumes"),
                F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts")))
    return (cov.join(resources.select("resource_id", "resource_type"), "resource_id", "left")
               .select("resource_id", "meter", "resource_type", "samples", "null_volumes",
                       "first_ts", "last_ts"))


RESOURCE_METER_COVERAGE_SQL = """
WITH s AS (SELECT DISTINCT sample_id, resource_id, meter, timestamp, volume FROM meter_samples)
SELECT s.resource_id, s.meter, r.resource_type, CAST(count(*) AS BIGINT) AS samples,
       CAST(count(*) FILTER (WHERE volume IS NULL) AS BIGINT) AS null_volumes,
       min(timestamp) AS first_ts, max(timestamp) AS last_ts
FROM s LEFT JOIN resources r USING (resource_id)
GROUP BY s.resource_id, s.meter, r.resource_type
"""


def meter_list_split(requests: DataFrame) -> DataFrame:
    """One row per kept meter name of each request, with its 1-based position."""
    return (requests.select("request_id", F.posexplode(meter_names(F.col("meters"))).alias("p", "meter"))
                    .select("request_id", (F.col("p") + 1).cast("int").alias("position"), "meter"))


MERGED_NAMES_SQL = ("list_filter(list_transform(string_split(meters, ','), "
                    "lambda m: regexp_replace(m, '^\\s+|\\s+$', '', 'g')), lambda m: m <> '')")

METER_LIST_SPLIT_SQL = f"""
WITH n AS (SELECT request_id, {MERGED_NAMES_SQL} AS names FROM collection_requests)
SELECT request_id, CAST(unnest(range(1, len(names) + 1)) AS INT) AS position, unnest(names) AS meter
FROM n
"""


# --------------------------------------------------------------------------- request matching

def _request_days(requests: DataFrame) -> DataFrame:
    """Each valid request once per calendar day its half-open range touches."""
    last_instant = F.col("end_at") - F.expr("INTERVAL 1 MICROSECOND")
    days = F.sequence(F.to_date("begin_at"), F.to_date(last_instant))
    return (requests.where(F.col("end_at") > F.col("begin_at"))
                    .withColumn("day", F.explode(days)))


def _samples_by_day(samples: DataFrame) -> DataFrame:
    """One row per sample, with those of the same resource, meter and day in the same partition.

    Copies of a sample agree in all columns, so they meet there.
    """
    dated = samples.select(*SAMPLE_COLUMNS).withColumn("day", F.to_date("timestamp"))
    return dated.repartition(*DAY_KEY).dropDuplicates([*DAY_KEY, "sample_id"])


def match_samples(request_meters: DataFrame, samples: DataFrame) -> DataFrame:
    """Join (request, meter) rows to the samples of that resource and meter inside the range.

    ``request_meters`` carries request_id, resource_id, meter, begin_at and end_at
    (plus any other columns to keep). A request gets a sample once: copies are removed
    before the join and overlapping ranges of one request are cut to follow each other. The
    matches of busy resources grow faster than the samples, so they are never shuffled.
    """
    earlier = (Window.partitionBy("request_id", "resource_id", "meter").orderBy("begin_at", "end_at")
                     .rowsBetween(Window.unboundedPreceding, -1))
    apart = request_meters.withColumn("begin_at", F.greatest("begin_at", F.max("end_at").over(earlier)))
    return _request_days(apart).join(_samples_by_day(samples), DAY_KEY).where(IN_RANGE).drop("day")


def sample_filter(requests: DataFrame, samples: DataFrame) -> DataFrame:
    """Samples each request asks for: its resource, listed meters and half-open time range."""
    listed = (requests.select("request_id", "resource_id", "begin_at", "end_at",
                              F.explode(F.array_distinct(meter_names(F.col("meters")))).alias("meter")))
    return (match_samples(listed, samples)
            .select("request_id", "sample_id", "meter", "timestamp", "volume"))


SAMPLE_FILTER_SQL = f"""
WITH m AS (SELECT DISTINCT request_id, resource_id, begin_at, end_at, unnest({MERGED_NAMES_SQL}) AS meter
           FROM collection_requests WHERE end_at > begin_at)
SELECT DISTINCT m.request_id, s.sample_id, s.meter, s.timestamp, s.volume
FROM m JOIN meter_samples s ON s.resource_id = m.resource_id AND s.meter = m.meter
 AND s.timestamp >= m.begin_at AND s.timestamp < m.end_at
"""


def latest_samples(samples: DataFrame, n: int = 1000) -> DataFrame:
    """At most the n newest samples per (resource_id, meter); rank 1 is the newest.

    Copies of a sample are identical rows, so they tie on (timestamp, sample_id)
    and share one ``dense_rank``: the rank counts distinct samples without a
    separate deduplication shuffle of the whole table. The limit is a literal,
    so Spark plans a partial per-partition top-n before the shuffle
    (``WindowGroupLimit``): a hot resource sends at most n ranks per task to the
    final ranking, whatever its size. Copies left among the kept ranks follow
    each other in this order, so they are dropped by a look at the row before,
    without a table of all kept rows in memory.
    """
    w = Window.partitionBy("resource_id", "meter").orderBy(F.desc("timestamp"), F.desc("sample_id"))
    return (samples.select(*SAMPLE_COLUMNS)
            .withColumn("rank", F.dense_rank().over(w))
            .where(F.col("rank") <= n)
            .withColumn("rank_before", F.lag("rank", 1, 0).over(w))
            .where(F.col("rank") > F.col("rank_before"))
            .select("resource_id", "meter", F.col("rank").cast("int"), "sample_id", "timestamp", "volume"))


LATEST_SAMPLES_SQL = """
WITH s AS (SELECT DISTINCT sample_id, resource_id, meter, timestamp, volume FROM meter_samples),
r AS (SELECT *, row_number() OVER (PARTITION BY resource_id, meter ORDER BY timestamp DESC, sample_id DESC) AS rk FROM s)
SELECT resource_id, meter, CAST(rk AS INT) AS rank, sample_id, timestamp, volume FROM r WHERE rk <= 1000
"""


def collected_row_count(requests: DataFrame, samples: DataFrame) -> DataFrame:
    """Matrix rows each request yields (its leading meter's samples, capped) and ok/failed."""
    lead = (requests.select("request_id", "resource_id", "begin_at", "end_at", "sample_limit",
                            F.get(meter_names(F.col("meters")), 0).alias("meter"))
                    .where(F.col("meter").isNotNull()))
    counts = (match_samples(lead, samples)
              .groupBy("request_id").agg(F.count("*").alias("n"), F.first("sample_limit").alias("cap")))
    rows = F.coalesce(F.least(F.coalesce(F.col("n"), F.lit(0)), F.greatest(F.col("cap").cast("bigint"), F.lit(0))),
                      F.lit(0))
    return (requests.select("request_id").join(counts, "request_id", "left")
                    .select("request_id", rows.cast("bigint").alias("rows"))
                    .withColumn("status", F.when(F.col("rows") > 0, "ok").otherwise("failed")))


COLLECTED_ROW_COUNT_SQL = f"""
WITH l AS (SELECT request_id, resource_id, begin_at, end_at, sample_limit, {MERGED_NAMES_SQL}[1] AS meter
           FROM collection_requests),
c AS (SELECT l.request_id, count(DISTINCT s.sample_id) AS n FROM l JOIN meter_samples s
        ON s.resource_id = l.resource_id AND s.meter = l.meter AND s.timestamp >= l.begin_at AND s.timestamp < l.end_at
      WHERE l.end_at > l.begin_at GROUP BY l.request_id)
SELECT r.request_id, CAST(least(coalesce(c.n, 0), greatest(r.sample_limit, 0)) AS BIGINT) AS rows,
       CASE WHEN least(coalesce(c.n, 0), greatest(r.sample_limit, 0)) > 0 THEN 'ok' ELSE 'failed' END AS status
FROM collection_requests r LEFT JOIN c USING (request_id)
"""


# --------------------------------------------------------------------------- meter matrix

def validate_requests(requests: DataFrame) -> DataFrame:
    """Requests with their kept meter list (trimmed, empties and later repeats dropped) and
    a rejection reason, null for valid requests."""
    names = F.array_distinct(meter_names(F.col("meters")))
    reason = (F.when(F.col("end_at") <= F.col("begin_at"), "end_at is not after begin_at")
               .when(F.size("meter_names") == 0, "no meter names"))
    return (requests.withColumn("meter_names", names)
                    .withColumn("reason", reason))


def newest_samples(request_meters: DataFrame, samples: DataFrame) -> DataFrame:
    """The newest ``sample_limit`` samples of each (request, meter_idx) row, numbered from 1 in ``pos``.

    Samples are numbered once per resource, meter and day. A sample's position in a request
    follows from that number and two counts: the day's samples after the range, and the samples of later
    days in it. So only the samples that are kept leave the join, however many lie in the range.
    """
    days, dated = _request_days(request_meters), _samples_by_day(samples)
    request_day = ["request_id", "meter_idx", "day"]
    counts = days.join(dated, DAY_KEY).groupBy(*request_day).agg(
        F.count_if(F.expr(IN_RANGE)).alias("inside"), F.count_if(F.col("timestamp") >= F.col("end_at")).alias("after"))
    later = Window.partitionBy("request_id", "meter_idx").orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    shifts = counts.select(*request_day, (F.coalesce(F.sum("inside").over(later), F.lit(0)) - F.col("after")).alias("shift"))
    newest_first = Window.partitionBy(*DAY_KEY).orderBy(F.desc("timestamp"), F.desc("sample_id"))
    numbered = dated.withColumn("nth", F.row_number().over(newest_first))
    return (days.join(shifts, request_day).join(numbered, DAY_KEY).withColumn("pos", F.col("nth") + F.col("shift"))
                .where(IN_RANGE).where("pos <= sample_limit").drop("day", "nth", "shift"))


def collect_meter_matrix(requests: DataFrame, samples: DataFrame) -> DataFrame:
    """Align each valid request's newest samples of its meters by position into matrix rows.

    Position 1 is the newest sample of a meter. The first listed meter sets the
    rows and timestamps; ``values`` holds every listed meter's volume at the same
    position (null when the meter has fewer samples). Each request keeps at most
    ``sample_limit`` samples per meter.
    """
    valid = validate_requests(requests).where(F.col("reason").isNull())
    listed = valid.select("request_id", "resource_id", "begin_at", "end_at", "sample_limit",
                          "meter_names",
                          F.posexplode("meter_names").alias("meter_idx", "meter")).dropDuplicates(["request_id", "meter_idx"])
    first_meter = F.when(F.col("meter_idx") == 0, F.struct("resource_id", "timestamp", "meter_names"))
    cells = newest_samples(listed, samples).select(
        "request_id", "pos", first_meter.alias("lead"), F.struct("meter_idx", "volume").alias("cell"))
    grouped = cells.groupBy("request_id", "pos").agg(F.first("lead", ignorenulls=True).alias("lead"),
                                                     F.collect_list("cell").alias("cells"))
    values = F.transform(
        F.col("lead.meter_names"),
        lambda _, i: F.get(F.filter("cells", lambda c: c["meter_idx"] == i), 0)["volume"])
    return (grouped.where(F.col("lead").isNotNull())
                   .select("request_id", F.col("pos").cast("int").alias("pos"), "lead.resource_id",
                           "lead.timestamp", "lead.meter_names", values.alias("values")))


COLLECT_METER_MATRIX_SQL = f"""
WITH v AS (SELECT *, list_distinct_ordered AS meter_names FROM (
             SELECT *, list_filter({MERGED_NAMES_SQL}, lambda m, i: list_position({MERGED_NAMES_SQL}, m) = i) AS list_distinct_ordered
             FROM collection_requests) WHERE end_at > begin_at AND len(list_distinct_ordered) > 0),
m AS (SELECT request_id, resource_id, begin_at, end_at, sample_limit, meter_names,
             unnest(meter_names) AS meter, unnest(range(len(meter_names))) AS meter_idx FROM v),
j AS (SELECT DISTINCT m.request_id, m.resource_id, m.meter_names, m.sample_limit, m.meter_idx,
             s.sample_id, s.timestamp, s.volume
      FROM m JOIN meter_samples s ON s.resource_id = m.resource_id AND s.meter = m.meter
       AND s.timestamp >= m.begin_at AND s.timestamp < m.end_at),
r AS (SELECT *, row_number() OVER (PARTITION BY request_id, meter_idx ORDER BY timestamp DESC, sample_id DESC) AS pos FROM j),
k AS (SELECT * FROM r WHERE pos <= sample_limit),
g AS (SELECT request_id, pos, any_value(resource_id) AS resource_id, any_value(meter_names) AS meter_names,
             max(timestamp) FILTER (WHERE meter_idx = 0) AS timestamp, bool_or(meter_idx = 0) AS has_lead,
             list(struct_pack(i := meter_idx, v := volume)) AS cells
      FROM k GROUP BY request_id, pos)
SELECT request_id, CAST(pos AS INT) AS pos, resource_id, timestamp, meter_names,
       list_transform(range(len(meter_names)), lambda x: list_filter(cells, lambda c: c.i = x)[1].v) AS "values"
FROM g WHERE has_lead
"""
