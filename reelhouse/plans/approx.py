"""Approximate answers with stated error bounds, for very large session volumes.

* medians use ``percentile_approx``, whose rank error is at most n / accuracy;
* distinct viewers per month use HyperLogLog++ (``approx_count_distinct``),
  with an exact recount, reading only their time ranges, of the months whose
  estimate is small;
* the most-streamed titles use a Misra-Gries summary per partition (bounded
  memory, one pass), merged by summing: every estimate is low by at most
  n / (capacity + 1).
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.functions import decimal_text, elapsed_seconds, round_half_up, utc_month
from reelhouse.plans.questions import month_bounds

MEDIAN_ACCURACY = 10_000
DISTINCT_RSD = 0.01
EXACT_BELOW = 1_000
SUMMARY_CAPACITY = 1_000
REPORT_SHARE = 0.015


def median_session_gb_approx(streams: DataFrame, accuracy: int = MEDIAN_ACCURACY) -> DataFrame:
    """Approximate median of readable sizes, in GB of 1000 MB, rounded."""
    size = decimal_text("size_mb")
    return streams.agg(
        round_half_up(F.percentile_approx(size, 0.5, accuracy) / F.lit(1000.0), 2).alias("median_gb")
    )


def approx_monthly_viewers(
    streams: DataFrame, rsd: float = DISTINCT_RSD, exact_below: int = EXACT_BELOW
) -> DataFrame:
    """Estimated distinct viewers per UTC month of start.

    One pass estimates every month with HyperLogLog++. Months whose estimate
    is below ``exact_below`` are then recounted exactly, reading only sessions
    whose start falls in those months: the months become time ranges on
    ``start_at``, which reach the scan as pushed filters, so a stored session
    table skips the row groups of the other months. One row per month (a
    calendar-bounded list) reaches the driver between the two passes.
    """
    active = streams.where(F.col("user_email").isNotNull() & F.col("start_at").isNotNull())
    month = utc_month("start_at").alias("month")
    estimates = {
        r["month"]: r["estimate"]
        for r in active.groupBy(month).agg(F.approx_count_distinct("user_email", rsd).alias("estimate")).collect()
    }
    small = sorted(m for m, estimate in estimates.items() if estimate < exact_below)
    exact: dict[str, int] = {}
    if small:
        in_small_months = None
        for m in small:
            first, after = month_bounds(m)
            window = (F.col("start_at") >= first) & (F.col("start_at") < after)
            in_small_months = window if in_small_months is None else in_small_months | window
        recount = active.where(in_small_months).groupBy(month).agg(F.count_distinct("user_email").alias("exact"))
        exact = {r["month"]: r["exact"] for r in recount.collect()}
    rows = [(m, int(exact.get(m, estimate))) for m, estimate in sorted(estimates.items())]
    return streams.sparkSession.createDataFrame(rows, "month string, viewers_approx bigint")


def _misra_gries(capacity: int):
    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters = pd.Series(dtype="int64")
        seen = 0
        for batch in batches:
            seen += len(batch)
            titles = batch["movie_title"].dropna()
            counters = counters.add(titles.value_counts(), fill_value=0)
            if len(counters) > capacity:
                cut = counters.nlargest(capacity + 1).iloc[-1]
                counters = counters - cut
                counters = counters[counters > 0]
        out = pd.DataFrame({"movie_title": counters.index.astype(object), "count": counters.values.astype("int64")})
        total = pd.DataFrame({"movie_title": [None], "count": [seen]})
        yield pd.concat([out, total], ignore_index=True)

    return summarise


def approx_top_titles(
    streams: DataFrame, capacity: int = SUMMARY_CAPACITY, report_share: float = REPORT_SHARE
) -> DataFrame:
    """Titles whose estimated share of all sessions is at least ``report_share``.

    Each partition keeps at most ``capacity`` counters (Misra-Gries) over its
    non-null titles; the partition's session count (null titles included)
    travels as a row with a null title. Summed
    counters undercount by at most n / (capacity + 1), so with the defaults
    every title above 2% is reported, none below 1% is, and each count is
    within 0.1% of n.
    """
    summaries = streams.select("movie_title").mapInPandas(
        _misra_gries(capacity), "movie_title string, count long"
    )
    merged = summaries.groupBy("movie_title").agg(F.sum("count").alias("sessions_approx"))
    total = merged.where(F.col("movie_title").isNull()).select("sessions_approx").scalar()
    return merged.where(
        F.col("movie_title").isNotNull() & (F.col("sessions_approx") >= F.lit(report_share) * total)
    ).select("movie_title", F.col("sessions_approx").cast("long"))


def approx_title_median_minutes(streams: DataFrame, accuracy: int = MEDIAN_ACCURACY) -> DataFrame:
    """Approximate median session minutes per title, with exact session counts."""
    minutes = elapsed_seconds("start_at", "end_at") / F.lit(60.0)
    return (
        streams.where(F.col("start_at").isNotNull() & F.col("end_at").isNotNull())
        .groupBy("movie_title")
        .agg(
            F.count(F.lit(1)).cast("long").alias("sessions"),
            F.percentile_approx(minutes, 0.5, accuracy).alias("median_minutes_approx"),
        )
    )
