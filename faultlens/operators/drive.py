"""Drive-health preprocessing: indicator selection, labels, column filters, splits and checks.

Drive frames have 64 columns in a fixed order (see ``sources.tables.DRIVE_COLUMNS``);
several filters address columns by 1-based position. All operators are row-wise
column expressions (one fused projection) except the split and fold ranks,
the nominal domains and the history check, which aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultlens.functions.columns import parse_range, select_positions
from faultlens.functions.expressions import quote, to_spark_sql
from faultlens.functions.hashing import md5_prefix32, unit_hash
from faultlens.functions.ranking import bucketed_row_number
from faultlens.sources.tables import DRIVE_COLUMNS

# The 25 drive-health indicators used for failure forecasting, by 1-based position.
INDICATOR_RANGE = "13-17,20,24-26,40-47,55-61,63"
INDICATORS = [DRIVE_COLUMNS[p - 1] for p in parse_range(INDICATOR_RANGE, len(DRIVE_COLUMNS))]
DEFAULT_HORIZON_HOURS = 168.0
DEFAULT_RELABEL_CUTOFF_HOURS = 360.0


def indicator_sql_list() -> str:
    return ", ".join(INDICATORS)


def select_indicators(frames: DataFrame) -> DataFrame:
    """The 25 indicators and the label column (positions 13-17, 20, 24-26, 40-47, 55-61, 63-last)."""
    return frames.select(*select_positions(frames.columns, INDICATOR_RANGE + ",64-last"))


SELECT_INDICATORS_SQL = f"SELECT {indicator_sql_list()}, class_label FROM drive_frames"


def remove_columns(frames: DataFrame, spec: str, invert: bool = False) -> DataFrame:
    """Drop the columns in a 1-based range list, or keep only them when inverted."""
    return frames.select(*[quote(c) for c in select_positions(frames.columns, spec, invert=not invert)])


REMOVE_COLUMNS_SQL = "SELECT * EXCLUDE (serial, frame, hours, hours_before_fail) FROM drive_frames"


def labeled_points(frames: DataFrame) -> DataFrame:
    """serial, frame, numeric label and the 25 indicator values as a dense array."""
    complete = F.col("class_label").isNotNull()
    for c in INDICATORS:
        complete = complete & F.col(c).isNotNull()
    return frames.where(complete).select(
        "serial", "frame", F.col("class_label").cast("double").alias("label"),
        F.array(*INDICATORS).alias("features"))


LABELED_POINTS_SQL = f"""
SELECT serial, frame, CAST(class_label AS DOUBLE) AS label, [{indicator_sql_list()}]::DOUBLE[] AS features
FROM drive_frames
WHERE class_label IS NOT NULL AND {' AND '.join(f'{c} IS NOT NULL' for c in INDICATORS)}
"""


def horizon_label_column(hours_to_failure: Column, horizon: float = DEFAULT_HORIZON_HOURS) -> Column:
    """1 when failure is within the horizon (inclusive), 0 when later, null when unknown."""
    return (F.when(hours_to_failure <= F.lit(horizon), 1)
             .when(hours_to_failure > F.lit(horizon), 0)).cast("int")


def horizon_label(frames: DataFrame, horizon: float = DEFAULT_HORIZON_HOURS) -> DataFrame:
    return frames.select("serial", "frame", "hours_before_fail",
                         horizon_label_column(F.col("hours_before_fail"), horizon).alias("label"))


HORIZON_LABEL_SQL = """
SELECT serial, frame, hours_before_fail,
       CAST(CASE WHEN hours_before_fail <= 168 THEN 1 WHEN hours_before_fail > 168 THEN 0 END AS INT) AS label
FROM drive_frames
"""


def relabel_early_rows(frames: DataFrame, cutoff: float = DEFAULT_RELABEL_CUTOFF_HOURS) -> DataFrame:
    """A failed drive's frames at or beyond ``cutoff`` hours before failure count as healthy."""
    base = F.col("class_label").try_cast("int")
    early = (F.col("class_label") == "1") & (F.col("hours_before_fail") >= F.lit(cutoff))
    return frames.select("serial", "frame", "hours_before_fail",
                         F.when(early, F.lit(0)).otherwise(base).cast("int").alias("label"))


RELABEL_EARLY_ROWS_SQL = """
SELECT serial, frame, hours_before_fail,
       CAST(CASE WHEN class_label = '1' AND hours_before_fail >= 360 THEN 0 ELSE TRY_CAST(class_label AS INT) END AS INT) AS label
FROM drive_frames
"""


# --------------------------------------------------------------------------- expressions

def add_expression(frames: DataFrame, expression: str, name: str) -> DataFrame:
    """Append a column computed from a filter expression over ``a1..aN``; a zero divisor gives null."""
    sql = to_spark_sql(expression, frames.columns)
    return frames.withColumn(name, F.expr(sql).cast("double"))


def evaluate_expressions(frames: DataFrame, expressions: dict[str, str], keep: list[str]) -> DataFrame:
    """Evaluate named filter expressions (Spark SQL after translation) next to ``keep`` columns."""
    cols = frames.columns
    return frames.select(*keep, *[F.expr(to_spark_sql(e, cols)).alias(n) for n, e in expressions.items()])


# Arithmetic and elementary functions as written in filter expressions.
MATH_EXPRESSIONS = {
    "sq": "servo2^2",
    "root": "sqrt(servo2)",
    "ln_reads": "log(reads)",
    "e_neg": "exp(-servo1)",
    "sine": "sin(servo3)",
    "floor_h": "floor(hours)",
    "ceil_h": "ceil(hours)",
    "rint_h": "rint(hours)",
}


def expression_math(frames: DataFrame) -> DataFrame:
    out = evaluate_expressions(frames, MATH_EXPRESSIONS, ["serial", "frame"])
    return out.select("serial", "frame", *[F.col(n).cast("double").alias(n) for n in MATH_EXPRESSIONS])


EXPRESSION_MATH_SQL = """
SELECT serial, frame, pow(servo2, 2) AS sq, sqrt(servo2) AS root,
       CASE WHEN reads > 0 THEN ln(reads) END AS ln_reads, exp(-servo1) AS e_neg, sin(servo3) AS sine,
       CAST(floor(hours) AS DOUBLE) AS floor_h, CAST(ceil(hours) AS DOUBLE) AS ceil_h,
       CAST(round_even(hours, 0) AS DOUBLE) AS rint_h
FROM drive_frames
"""

# Comparisons, connectives and if-else choices as written in filter expressions.
CONDITIONAL_EXPRESSIONS = {
    "flag": "ifelse(a4 > 168, 0, 1)",
    "hot": "ifelse(temp1 >= 50 & (read_error18 > 100 | !(servo9 = 0)), 1, 0)",
}


def expression_conditional(frames: DataFrame) -> DataFrame:
    out = evaluate_expressions(frames, CONDITIONAL_EXPRESSIONS, ["serial", "frame"])
    return out.select("serial", "frame", *[F.col(n).cast("int").alias(n) for n in CONDITIONAL_EXPRESSIONS])


EXPRESSION_CONDITIONAL_SQL = """
SELECT serial, frame,
       CAST(CASE WHEN hours_before_fail > 168 THEN 0 WHEN NOT (hours_before_fail > 168) THEN 1 END AS INT) AS flag,
       CAST(CASE WHEN (temp1 >= 50 AND (read_error18 > 100 OR NOT (servo9 = 0))) THEN 1
                 WHEN NOT (temp1 >= 50 AND (read_error18 > 100 OR NOT (servo9 = 0))) THEN 0 END AS INT) AS hot
FROM drive_frames
"""

ADD_EXPRESSION_SQL = """
SELECT serial, frame, reads, writes, CASE WHEN writes + 1 <> 0 THEN reads / (writes + 1) END AS read_write_ratio
FROM drive_frames
"""


# --------------------------------------------------------------------------- nominal domains

def nominal_text(value: Column) -> Column:
    """A number as its shortest decimal text without a trailing '.0' (1.0 -> '1', 0.5 -> '0.5')."""
    whole = ((value % 1) == 0) & (F.abs(value) < F.lit(1e38))
    as_int = value.cast("decimal(38,0)").cast("string")
    plain = F.regexp_replace(F.regexp_replace(
        value.cast("string").try_cast("decimal(38,18)").cast("string"), r"0+$", ""), r"\.$", "")
    exact = plain.try_cast("double") == value  # else too many decimals: keep the exponent
    shortest = F.regexp_replace(value.cast("string"), r"\.0E", "E")
    return (F.when(value.isNull(), F.lit(None).cast("string")).when(whole, as_int)
             .when(exact, plain).otherwise(shortest))


def nominal_domains(frames: DataFrame, columns: list[str]) -> DataFrame:
    """Per chosen column, each distinct non-null number with its 0-based numeric rank and row count.

    Ranks come from ``bucketed_row_number``: distinct values are cut into
    approximate-quantile buckets, so a column with many distinct values is not
    ranked inside one task.
    """
    long = frames.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v")) for c in columns
    ])).alias("cell")).select("cell.*").where(F.col("v").isNotNull())
    counts = long.groupBy("column_name", "v").agg(F.count("*").alias("rows"))
    edges = counts.groupBy("column_name").agg(
        F.percentile_approx("v", [i / 64 for i in range(1, 64)], 1000).alias("edges"))
    with_edges = counts.join(edges, "column_name")
    bucket = F.size(F.filter("edges", lambda e: e < F.col("v")))
    ranked = bucketed_row_number(with_edges, ["column_name"], bucket, [F.col("v")], name="rank")
    return ranked.select("column_name", nominal_text(F.col("v")).alias("value"),
                         (F.col("rank") - 1).cast("int").alias("class_index"), "rows")


NUMERIC_TO_NOMINAL_SQL = """
WITH l AS (SELECT 'p_list' AS column_name, p_list AS v FROM drive_frames
           UNION ALL SELECT 'servo3', servo3 FROM drive_frames
           UNION ALL SELECT 'servo9', servo9 FROM drive_frames),
c AS (SELECT column_name, v, count(*) AS rows FROM l WHERE v IS NOT NULL GROUP BY ALL)
SELECT column_name,
       CASE WHEN v = floor(v) THEN CAST(CAST(v AS HUGEINT) AS VARCHAR) ELSE CAST(v AS VARCHAR) END AS value,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY v) - 1 AS INT) AS class_index,
       CAST(rows AS BIGINT) AS rows
FROM c
"""


def numeric_to_nominal(frames: DataFrame, columns: list[str]) -> DataFrame:
    """Replace numeric columns by their nominal text (domains come from ``nominal_domains``)."""
    return frames.select(*[nominal_text(F.col(quote(c))).alias(c) if c in columns else F.col(quote(c))
                           for c in frames.columns])


# --------------------------------------------------------------------------- training rows

def training_rows(frames: DataFrame, horizon: float = DEFAULT_HORIZON_HOURS) -> DataFrame:
    """Frames ready for learning: copies once, complete indicators, label by the horizon.

    Copies of a frame share (serial, frame), so they are removed by that key.
    """
    complete = F.col("hours_before_fail").isNotNull()
    for c in INDICATORS:
        complete = complete & F.col(c).isNotNull()
    return (frames.where(complete).dropDuplicates(["serial", "frame"])
                  .withColumn("label", horizon_label_column(F.col("hours_before_fail"), horizon)))


TRAINING_ROWS_SQL = f"""
SELECT DISTINCT * EXCLUDE (label), CASE WHEN hours_before_fail <= 168 THEN 1 ELSE 0 END AS label
FROM (SELECT *, 0 AS label FROM drive_frames)
WHERE hours_before_fail IS NOT NULL AND {' AND '.join(f'{c} IS NOT NULL' for c in INDICATORS)}
"""


def split_side(key: Column, seed: int = 0, train_share: float = 0.8) -> Column:
    """'train' when the seeded key hash is below the training share, else 'test'."""
    return F.when(unit_hash(seed, key) < F.lit(train_share), "train").otherwise("test")


def train_test_split(frames: DataFrame, key: str = "serial", seed: int = 0,
                     train_share: float = 0.8) -> DataFrame:
    """Seeded hash split by drive: all frames of a drive fall on one side."""
    return frames.select("serial", "frame", split_side(F.col(key), seed, train_share).alias("side"))


TRAIN_TEST_SPLIT_SQL = """
SELECT serial, frame,
       CASE WHEN ('0x' || substr(md5('0:' || serial), 1, 8))::BIGINT / 4294967296.0 < 0.8 THEN 'train' ELSE 'test' END AS side
FROM drive_frames
"""


def stratified_folds(rows: DataFrame, k: int = 10, seed: int = 1, bucket_bits: int = 12) -> DataFrame:
    """Assign rows to k folds by a seeded shuffle, stratified by label."""
    return dealt_folds(rows, ["label"], k, seed, bucket_bits)


def dealt_folds(rows: DataFrame, within: list[str], k: int, seed: int, bucket_bits: int = 12) -> DataFrame:
    """Add ``fold``, from 1 to k, dealt round-robin within each group of equal ``within`` columns.

    Rows are ranked by the md5 prefix of ``seed:serial:frame`` (then serial,
    frame), so fold sizes within a group differ by at most one. The rank is
    computed in hash-prefix buckets.
    """
    h = md5_prefix32(F.concat_ws(":", F.lit(str(seed)), F.col("serial"),
                                 F.col("frame").cast("bigint").cast("string")))
    keyed = rows.withColumn("_h", h)
    bucket = F.shiftright(F.col("_h"), 32 - bucket_bits)
    ranked = bucketed_row_number(keyed, within, bucket, [F.col("_h"), F.col("serial"), F.col("frame")])
    return ranked.withColumn("fold", (((F.col("rank") - 1) % k) + 1).cast("int")).drop("_h", "rank")


STRATIFIED_FOLDS_SQL = f"""
WITH t AS ({TRAINING_ROWS_SQL}),
h AS (SELECT serial, frame, label,
             ('0x' || substr(md5('1:' || serial || ':' || CAST(CAST(frame AS BIGINT) AS VARCHAR)), 1, 8))::BIGINT AS h FROM t)
SELECT serial, frame, CAST(label AS INT) AS label,
       CAST((row_number() OVER (PARTITION BY label ORDER BY h, serial, frame) - 1) % 10 + 1 AS INT) AS fold
FROM h
"""


# --------------------------------------------------------------------------- history check

def drive_frames_validation(frames: DataFrame, tolerance: float = 0.01, gap_bucket: int = 1024) -> DataFrame:
    """Per drive: repeated rows, frame gaps, repeated hours, failure-time spread, and validity.

    Adjacent-frame gaps are found in two levels (frames cut into numeric buckets
    of ``gap_bucket``), so a drive with a very long history is not ordered in one task.
    """
    distinct_frames = frames.select("serial", "frame").distinct()
    b = F.floor(F.col("frame") / gap_bucket)
    fb = distinct_frames.withColumn("b", b)
    within = Window.partitionBy("serial", "b").orderBy("frame")
    inner_gaps = (fb.withColumn("prev", F.lag("frame").over(within))
                    .groupBy("serial").agg(F.count_if(F.col("frame") - F.col("prev") > 1).alias("g1")))
    ends = fb.groupBy("serial", "b").agg(F.min("frame").alias("lo"), F.max("frame").alias("hi"))
    across = Window.partitionBy("serial").orderBy("b")
    edge_gaps = (ends.withColumn("prev_hi", F.lag("hi").over(across))
                     .groupBy("serial").agg(F.count_if(F.col("lo") - F.col("prev_hi") > 1).alias("g2")))
    fail_at = F.col("hours") + F.col("hours_before_fail")
    per_drive = frames.groupBy("serial").agg(
        F.count("*").alias("rows"),
        F.count_distinct("frame").alias("frames"),
        F.count_distinct("hours").alias("hour_values"),
        F.bool_or(F.col("class_label") == "1").alias("failed_any"),
        F.count("hours_before_fail").alias("with_fail_time"),
        (F.max(fail_at) - F.min(fail_at)).alias("fail_spread"),
    )
    out = per_drive.join(inner_gaps, "serial", "left").join(edge_gaps, "serial", "left")
    failed = F.coalesce(F.col("failed_any"), F.lit(False))
    valid = ((F.col("fail_spread").isNull() | (F.col("fail_spread") <= F.lit(tolerance)))
             & (failed == (F.col("with_fail_time") > 0)))
    return out.select(
        "serial", "rows", (F.col("rows") - F.col("frames")).alias("repeated_rows"), "frames",
        (F.coalesce("g1", F.lit(0)) + F.coalesce("g2", F.lit(0))).cast("bigint").alias("frame_gaps"),
        (F.col("frames") - F.col("hour_values")).alias("repeated_hours"),
        failed.alias("failed"), "fail_spread", valid.alias("valid"))


DRIVE_FRAMES_VALIDATION_SQL = """
WITH f AS (SELECT DISTINCT serial, frame FROM drive_frames),
g AS (SELECT serial, count(*) FILTER (WHERE frame - prev > 1) AS gaps
      FROM (SELECT serial, frame, lag(frame) OVER (PARTITION BY serial ORDER BY frame) AS prev FROM f) GROUP BY serial),
d AS (SELECT serial, count(*) AS rows, count(DISTINCT frame) AS frames, count(DISTINCT hours) AS hv,
             coalesce(bool_or(class_label = '1'), false) AS failed, count(hours_before_fail) AS wf,
             max(hours + hours_before_fail) - min(hours + hours_before_fail) AS fail_spread
      FROM drive_frames GROUP BY serial)
SELECT serial, CAST(rows AS BIGINT) AS rows, CAST(rows - frames AS BIGINT) AS repeated_rows, CAST(frames AS BIGINT) AS frames,
       CAST(coalesce(gaps, 0) AS BIGINT) AS frame_gaps, CAST(frames - hv AS BIGINT) AS repeated_hours, failed, fail_spread,
       (fail_spread IS NULL OR fail_spread <= 0.01) AND (failed = (wf > 0)) AS valid
FROM d LEFT JOIN g USING (serial)
"""
