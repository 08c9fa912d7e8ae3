"""Sweeps over time intervals that stay parallel under skew.

A running count or running maximum over time is a prefix scan. Done as one
window per day or per viewer, a busy day or a heavy viewer lands in one task.
Both operators here split the time line into fixed buckets and scan in two
levels: a window inside each small (group, bucket) cell, then a window over
the per-cell summaries, whose number per group is bounded by the length of the
time span, not by the data volume. Results equal the one-window scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.functions.time import MICROS_PER_DAY, epoch_micros

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE


def _day_number(micros):
    return F.floor(micros / F.lit(MICROS_PER_DAY))


def peak_concurrency_by_day(
    sessions: DataFrame,
    start: str = "start_at",
    end: str = "end_at",
    bucket_micros: int = MICROS_PER_MINUTE,
    keys: list[str] | None = None,
) -> DataFrame:
    """Per UTC day (and per ``keys`` when given, a null key value being a
    group), the largest number of closed intervals [start, end] that contain
    one instant of that day.

    Intervals with a null bound or ``end < start`` are ignored. An interval
    spanning midnight is clipped to each day it touches (a day ends at its last
    microsecond). At one instant, intervals starting there are counted before
    those ending there, so touching intervals overlap.

    Returns the ``keys``, ``day`` (date) and ``peak`` (bigint).
    """
    keys = list(keys or [])
    s, e = epoch_micros(start), epoch_micros(end)
    valid = sessions.where(F.col(start).isNotNull() & F.col(end).isNotNull() & (F.col(end) >= F.col(start)))
    spans = valid.select(*keys, s.alias("s"), e.alias("e"))
    per_day = spans.select(
        *keys, "s", "e", F.explode(F.sequence(_day_number(F.col("s")), _day_number(F.col("e")))).alias("day")
    )
    day_first = F.col("day") * F.lit(MICROS_PER_DAY)
    clipped_s = F.greatest(F.col("s"), day_first)
    clipped_e = F.least(F.col("e"), day_first + F.lit(MICROS_PER_DAY - 1))
    events = per_day.select(
        *keys,
        "day",
        F.explode(
            F.array(
                F.struct(clipped_s.alias("t"), F.lit(1).alias("starts"), F.lit(0).alias("ends")),
                F.struct(clipped_e.alias("t"), F.lit(0).alias("starts"), F.lit(1).alias("ends")),
            )
        ).alias("ev"),
    ).select(*keys, "day", "ev.*")
    instants = events.groupBy(*keys, "day", "t").agg(
        F.sum("starts").cast("long").alias("starts"), F.sum("ends").cast("long").alias("ends")
    )
    cell = instants.withColumn("bucket", F.floor(F.col("t") / F.lit(bucket_micros)))
    in_cell = Window.partitionBy(*keys, "day", "bucket").orderBy("t").rowsBetween(Window.unboundedPreceding, 0)
    running = F.sum(F.col("starts") - F.col("ends")).over(in_cell)
    cells = (
        cell.withColumn("at_instant", running + F.col("ends"))
        .groupBy(*keys, "day", "bucket")
        .agg(F.max("at_instant").alias("cell_peak"), F.sum(F.col("starts") - F.col("ends")).alias("net"))
    )
    before = Window.partitionBy(*keys, "day").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = cells.withColumn("carry", F.coalesce(F.sum("net").over(before), F.lit(0)))
    peaks = carried.groupBy(*keys, "day").agg(F.max(F.col("carry") + F.col("cell_peak")).cast("long").alias("peak"))
    return peaks.select(*keys, F.date_from_unix_date(F.col("day").cast("int")).alias("day"), "peak")


def sessionize(
    sessions: DataFrame,
    key: str,
    gap_seconds: int,
    start: str = "start_at",
    end: str = "end_at",
    bucket_micros: int = MICROS_PER_HOUR,
) -> DataFrame:
    """Group each key's intervals into visits: a maximal run, in start order,
    where every interval starts no later than ``gap_seconds`` after the latest
    end of the earlier intervals of the run.

    Expects non-null key and bounds. Returns one row per visit: ``key``,
    ``visit_start``, ``visit_end`` and ``sessions``. Ties in start do not change
    the result: of tied intervals only the first can open a visit.
    """
    gap = F.lit(gap_seconds * 1_000_000)
    rows = sessions.select(
        F.col(key).alias("k"),
        F.col(start).alias("vs"),
        F.col(end).alias("ve"),
        epoch_micros(start).alias("s"),
        epoch_micros(end).alias("e"),
    ).withColumn("bucket", F.floor(F.col("s") / F.lit(bucket_micros)))
    # One shuffle by cell feeds both the cell summaries and the in-cell scans.
    rows = rows.repartition("k", "bucket")

    # Latest end over all earlier buckets of the key.
    earlier_buckets = Window.partitionBy("k").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    bucket_ends = (
        rows.groupBy("k", "bucket")
        .agg(F.max("e").alias("bucket_end"))
        .withColumn("carry_end", F.max("bucket_end").over(earlier_buckets))
        .drop("bucket_end")
    )
    in_bucket = Window.partitionBy("k", "bucket").orderBy("s", "e")
    before_in_bucket = in_bucket.rowsBetween(Window.unboundedPreceding, -1)
    upto_in_bucket = in_bucket.rowsBetween(Window.unboundedPreceding, 0)
    latest_end = F.greatest(F.col("carry_end"), F.max("e").over(before_in_bucket))
    flagged = (
        rows.join(bucket_ends, ["k", "bucket"])
        .withColumn("opens", F.when(latest_end.isNull() | (F.col("s") > latest_end + gap), 1).otherwise(0))
        .withColumn("local_visit", F.sum("opens").over(upto_in_bucket))
    )
    # Visits opened in earlier buckets of the key.
    bucket_opens = (
        flagged.groupBy("k", "bucket")
        .agg(F.sum("opens").alias("bucket_opens"))
        .withColumn("carry_visits", F.coalesce(F.sum("bucket_opens").over(earlier_buckets), F.lit(0)))
        .drop("bucket_opens")
    )
    numbered = flagged.join(bucket_opens, ["k", "bucket"]).withColumn(
        "visit", F.col("carry_visits") + F.col("local_visit")
    )
    return numbered.groupBy("k", "visit").agg(
        F.min("vs").alias("visit_start"),
        F.max("ve").alias("visit_end"),
        F.count(F.lit(1)).cast("long").alias("sessions"),
    ).select(F.col("k").alias(key), "visit_start", "visit_end", "sessions")
