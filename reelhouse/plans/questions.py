"""The six business questions, each as written and, where the written query
misses its question, as asked.

All take normalised DataFrames (see :mod:`reelhouse.plans.inputs`) and return
a lazy DataFrame. Titles, windows, labels and thresholds are parameters.

* ``adaptation_share``: catalogue rows with and without a same-named book, in %.
  Every (movie, book) pair is a row, so repeated book names add rows.
* ``adaptation_share_streamed``: the same over streamed catalogue movies only,
  each counted once.
* ``outage_impact``: sessions of a title starting or ending inside a window.
* ``outage_impact_users``: sessions of a title in progress at any moment of the
  window (closed-interval overlap) and their distinct viewers.
* ``adaptations_by_nationality``: (streamed title, book, author) combinations in a
  month for authors holding a label.
* ``mean_session_minutes``: mean session length, each session rounded first.
* ``median_session_gb``: exact median session size in GB of 1000 MB.
* ``users_over_completion``: viewers in the trailing week passing the inverted
  test ``movie minutes / watched minutes > 0.5``.
* ``users_over_completion_watched``: viewers in the trailing week who watched at
  least half of the movie in one session.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.functions import (
    decimal_text,
    distinct_count_with_null,
    elapsed_whole_seconds,
    minus_days,
    round_half_up,
    utc_timestamp,
)
from reelhouse.operators.quantiles import exact_median

OUTAGE_TITLE = "lanterns of ostmere"
OUTAGE_FROM = "2021-12-25 07:00:00"
OUTAGE_TO = "2021-12-25 12:00:00"
NATIONALITY_LABEL = "singaporeans"
NATIONALITY_MONTH = "2021-12"
TRAILING_DAYS = 7
COMPLETION_THRESHOLD = 0.5


def _percent_of_rows(grouped: DataFrame, key: str) -> DataFrame:
    """``grouped`` holds one row per ``key`` with a count ``n``; adds its share
    of all rows in percent, rounded. The window has no partition, which is
    fine because ``grouped`` has one row per key value (two here)."""
    total = F.sum("n").over(Window.partitionBy())
    return grouped.select(key, round_half_up(F.col("n") / total * F.lit(100.0), 2).alias("percentage"))


def adaptation_share(movies: DataFrame, books: DataFrame) -> DataFrame:
    """Share of catalogue rows based on a book; a movie with k same-named
    books is k true rows."""
    names = books.select(F.col("name").alias("__book")).where(F.col("__book").isNotNull())
    paired = movies.join(names, movies["title"] == names["__book"], "left")
    grouped = paired.groupBy(F.col("__book").isNotNull().alias("based_on_book")).agg(F.count(F.lit(1)).alias("n"))
    return _percent_of_rows(grouped, "based_on_book")


def adaptation_share_streamed(movies: DataFrame, books: DataFrame, streams: DataFrame) -> DataFrame:
    """Share of streamed catalogue rows that have a same-named book, each
    catalogue row counted once."""
    streamed = streams.select(F.col("movie_title").alias("title")).where(F.col("title").isNotNull()).distinct()
    kept = movies.join(streamed, "title", "left_semi")
    names = books.select(F.col("name").alias("title")).where(F.col("title").isNotNull()).distinct()
    flagged = kept.join(names.withColumn("__has_book", F.lit(True)), "title", "left")
    grouped = flagged.groupBy(F.coalesce("__has_book", F.lit(False)).alias("based_on_book")).agg(
        F.count(F.lit(1)).alias("n")
    )
    return _percent_of_rows(grouped, "based_on_book")


def outage_impact(
    streams: DataFrame, title: str = OUTAGE_TITLE, start: str = OUTAGE_FROM, end: str = OUTAGE_TO
) -> DataFrame:
    """Sessions of ``title`` whose start or end lies in [start, end] (UTC)."""
    lo, hi = utc_timestamp(start), utc_timestamp(end)
    hit = (F.col("start_at").between(lo, hi)) | (F.col("end_at").between(lo, hi))
    return streams.where((F.col("movie_title") == F.lit(title)) & hit).agg(
        F.count(F.lit(1)).cast("long").alias("quantity")
    )


def in_progress(lo_text: str, hi_text: str):
    """Closed-interval overlap of a session with [lo, hi]; null bounds fail."""
    lo, hi = utc_timestamp(lo_text), utc_timestamp(hi_text)
    return (
        F.col("start_at").isNotNull()
        & F.col("end_at").isNotNull()
        & (F.col("start_at") <= hi)
        & (F.col("end_at") >= lo)
    )


def outage_impact_users(
    streams: DataFrame, title: str = OUTAGE_TITLE, start: str = OUTAGE_FROM, end: str = OUTAGE_TO
) -> DataFrame:
    """Sessions of ``title`` in progress during [start, end] and their viewers."""
    hit = streams.where((F.col("movie_title") == F.lit(title)) & in_progress(start, end))
    return hit.agg(
        F.count(F.lit(1)).cast("long").alias("sessions"),
        F.count_distinct("user_email").cast("long").alias("users"),
    )


def month_bounds(month: str) -> tuple:
    """Half-open [first instant, first instant of next month) for 'YYYY-MM', UTC."""
    year, mon = (int(p) for p in month.split("-"))
    nxt = f"{year + (mon == 12):04d}-{mon % 12 + 1:02d}"
    return utc_timestamp(f"{month}-01 00:00:00"), utc_timestamp(f"{nxt}-01 00:00:00")


def adaptations_by_nationality(
    streams: DataFrame,
    books: DataFrame,
    authors: DataFrame,
    label: str = NATIONALITY_LABEL,
    month: str = NATIONALITY_MONTH,
) -> DataFrame:
    """Count of (title streamed in ``month``, book, author-with-``label``)
    combinations joined on exact names."""
    first, after = month_bounds(month)
    in_month = ((F.col("start_at") >= first) & (F.col("start_at") < after)) | (
        (F.col("end_at") >= first) & (F.col("end_at") < after)
    )
    titles = streams.where(in_month).select(F.col("movie_title").alias("title")).distinct()
    holders = authors.where(F.array_contains("nationality_labels", F.lit(label))).select(
        F.col("name").alias("author")
    )
    pairs = books.select(F.col("name").alias("title"), "author").join(holders, "author")
    return titles.join(pairs, "title").agg(F.count(F.lit(1)).cast("long").alias("quantity"))


def mean_session_minutes(streams: DataFrame) -> DataFrame:
    """Mean of per-session minutes rounded to 2 places, rounded again.
    Sessions with a null bound have null minutes, which ``avg`` skips."""
    minutes = round_half_up(elapsed_whole_seconds("start_at", "end_at") / F.lit(60.0), 2)
    return streams.agg(round_half_up(F.avg(minutes), 2).alias("minutes"))


def median_session_gb(streams: DataFrame) -> DataFrame:
    """Exact median of readable sizes, in GB of 1000 MB, rounded to 2 places.

    Sizes are located through 1 MB buckets (:func:`exact_median`), so no task
    holds more than the distinct sizes of one bucket; the one-row answer is
    null when no size is readable."""
    medians = exact_median(streams, decimal_text("size_mb"), bucket_width=1.0)
    return medians.agg(round_half_up(F.max("median") / F.lit(1000.0), 2).alias("median_gb"))


def _trailing_week_pairs(streams: DataFrame, movies: DataFrame, days: int) -> DataFrame:
    """Sessions starting at most ``days`` before the latest end, paired with
    every catalogue row of their title. The anchor is a scalar subquery, so
    the session scan is filtered against a single value, not joined."""
    anchor = streams.agg(F.max("end_at")).scalar()
    recent = streams.where(F.col("start_at") >= minus_days(anchor, days))
    catalogue = movies.select(F.col("title").alias("movie_title"), decimal_text("duration_mins").alias("__duration"))
    return recent.join(catalogue, "movie_title")


def users_over_completion(
    streams: DataFrame, movies: DataFrame, days: int = TRAILING_DAYS, threshold: float = COMPLETION_THRESHOLD
) -> DataFrame:
    """Distinct viewers (null is one) with a trailing-week session where
    movie minutes / rounded watched minutes exceeds ``threshold``."""
    pairs = _trailing_week_pairs(streams, movies, days)
    watched = round_half_up(elapsed_whole_seconds("start_at", "end_at") / F.lit(60.0), 2)
    passing = pairs.where(F.try_divide(F.col("__duration"), watched) > F.lit(threshold))
    return passing.agg(distinct_count_with_null("user_email").alias("quantity"))


def users_over_completion_watched(
    streams: DataFrame, movies: DataFrame, days: int = TRAILING_DAYS, threshold: float = COMPLETION_THRESHOLD
) -> DataFrame:
    """Distinct viewers (null is one) with a trailing-week session covering at
    least ``threshold`` of the movie's length."""
    pairs = _trailing_week_pairs(streams, movies, days)
    watched = elapsed_whole_seconds("start_at", "end_at") / F.lit(60.0)
    passing = pairs.where(
        (F.col("__duration") > F.lit(0.0)) & (F.try_divide(watched, F.col("__duration")) >= F.lit(threshold))
    )
    return passing.agg(distinct_count_with_null("user_email").alias("quantity"))
