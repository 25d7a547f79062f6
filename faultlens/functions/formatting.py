"""Report text: fixed-point rates, file-safe names and run stamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

RUN_STAMP_LENGTH = 15  # yyyyMMdd_HHmmss


def fixed4_ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as text with exactly four decimals, halves away from zero.

    Works on non-negative integer counts with exact integer arithmetic, so no
    binary rounding of doubles can move a half down. Null when the denominator is 0.
    """
    num = numerator.cast("bigint")
    den = denominator.cast("bigint")
    scaled = F.floor((num * 20000 + den) / (den * 2)).cast("bigint")
    text = F.concat(
        (scaled / 10000).cast("bigint").cast("string"), F.lit("."),
        F.lpad((scaled % 10000).cast("string"), 4, "0"),
    )
    return F.when(den > 0, text)


def file_safe(name: Column) -> Column:
    """Spaces become underscores, as in curve file names."""
    return F.replace(name, F.lit(" "), F.lit("_"))


def run_stamp_start(run_id: Column) -> Column:
    """The leading ``yyyyMMdd_HHmmss`` of a run id as a zone-less timestamp, null if invalid."""
    stamp = F.substring(run_id, 1, RUN_STAMP_LENGTH)
    ok = stamp.rlike(r"^[0-9]{8}_[0-9]{6}$")

    def part(pos: int, length: int) -> Column:
        return F.substring(stamp, pos, length).cast("int")

    made = F.try_make_timestamp_ntz(
        years=part(1, 4), months=part(5, 2), days=part(7, 2),
        hours=part(10, 2), mins=part(12, 2), secs=part(14, 2).cast("decimal(16,6)"),
    )
    return F.when(ok & (part(14, 2) < 60), made)


def iso_text(ts: Column) -> Column:
    """A timestamp written as yyyy-MM-ddTHH:mm:ss."""
    return F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss")
