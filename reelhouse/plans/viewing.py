"""Viewing analytics over the session table (and the catalogue where noted).

Sessions are as the session loader stores them: ``start_at``/``end_at``
timestamps (null when unparsable), lower-cased untrimmed ``movie_title``, and
``user_email``/``size_mb`` as delivered. Repeated rows count as sessions.
E-mails and titles compare exactly. Calendar fields are UTC.

Skew: about a tenth of sessions share one title and a few viewers appear
throughout. Distinct counts per title are planned by Spark as an aggregation
on (title, viewer) first, so a hot title is spread over tasks; per-viewer
scans use the two-level operators of :mod:`reelhouse.operators.intervals`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.functions import (
    decimal_text,
    elapsed_seconds,
    monday_on_or_before,
    parse_utc_instant,
    utc_date,
    utc_hour_start,
    utc_month,
)
from reelhouse.functions.time import epoch_micros
from reelhouse.operators.common_members import ITEMS_PER_TASK, common_members, numbered
from reelhouse.operators.intervals import peak_concurrency_by_day, sessionize
from reelhouse.operators.quantiles import exact_median
from reelhouse.operators.ranking import percent_of_total, top_n_per_group
from reelhouse.plans.questions import OUTAGE_FROM, OUTAGE_TO, in_progress

VISIT_GAP_SECONDS = 30 * 60
CO_VIEW_MIN_VIEWERS = 3
TOP_TITLES_PER_MONTH = 10


def _count() -> F.Column:
    return F.count(F.lit(1)).cast("long")


def _both_bounds(df: DataFrame) -> DataFrame:
    return df.where(F.col("start_at").isNotNull() & F.col("end_at").isNotNull())


def _minutes() -> F.Column:
    return elapsed_seconds("start_at", "end_at") / F.lit(60.0)


def title_session_counts(streams: DataFrame) -> DataFrame:
    """Sessions and distinct non-null viewers per title (null title is a group)."""
    return streams.groupBy("movie_title").agg(
        _count().alias("sessions"), F.count_distinct("user_email").cast("long").alias("viewers")
    )


def top_titles_by_month(streams: DataFrame, n: int = TOP_TITLES_PER_MONTH) -> DataFrame:
    """The ``n`` most-streamed titles of each UTC month of start, ties by title."""
    counts = (
        streams.where(F.col("start_at").isNotNull())
        .groupBy(utc_month("start_at").alias("month"), "movie_title")
        .agg(_count().alias("sessions"))
    )
    ranked = top_n_per_group(
        counts, ["month"], [F.col("sessions").desc(), F.col("movie_title").asc_nulls_last()], n
    )
    return ranked.select("month", F.col("rank").cast("int"), "movie_title", "sessions")


def daily_viewing_minutes(streams: DataFrame) -> DataFrame:
    """Sessions started per UTC day and minutes watched by them (fractions
    kept, only sessions with an end not before the start)."""
    ok = F.col("end_at").isNotNull() & (F.col("end_at") >= F.col("start_at"))
    return (
        streams.where(F.col("start_at").isNotNull())
        .groupBy(utc_date("start_at").alias("day"))
        .agg(
            _count().alias("sessions"),
            F.coalesce(F.sum(F.when(ok, _minutes())), F.lit(0.0)).alias("watched_minutes"),
        )
    )


def monthly_active_viewers(streams: DataFrame) -> DataFrame:
    """Distinct viewers and sessions per UTC month of start."""
    return (
        streams.where(F.col("start_at").isNotNull() & F.col("user_email").isNotNull())
        .groupBy(utc_month("start_at").alias("month"))
        .agg(F.count_distinct("user_email").cast("long").alias("viewers"), _count().alias("sessions"))
    )


def peak_concurrent_sessions(streams: DataFrame) -> DataFrame:
    """Per UTC day, the most sessions in progress at one instant."""
    return peak_concurrency_by_day(streams)


def title_peak_concurrency(streams: DataFrame) -> DataFrame:
    """Per title and UTC day, the most sessions of that title in progress at one
    instant, to size delivery capacity per title (a null title is a group)."""
    return peak_concurrency_by_day(streams, keys=["movie_title"])


def _title_durations(movies: DataFrame, pick) -> DataFrame:
    duration = decimal_text("duration_mins")
    return (
        movies.select(F.col("title").alias("movie_title"), duration.alias("duration"))
        .where(F.col("duration") > 0)
        .groupBy("movie_title")
        .agg(pick("duration").alias("duration"))
    )


def title_completion_rates(streams: DataFrame, movies: DataFrame) -> DataFrame:
    """Per catalogue title, share of its timed sessions lasting at least half of
    the title's largest positive duration."""
    durations = _title_durations(movies, F.max)
    counted = _both_bounds(streams).join(durations, "movie_title")
    done = F.when(elapsed_seconds("start_at", "end_at") >= F.lit(30.0) * F.col("duration"), 1).otherwise(0)
    return (
        counted.groupBy("movie_title")
        .agg(_count().alias("sessions"), F.sum(done).cast("long").alias("completed"))
        .withColumn("completion_rate", F.col("completed") / F.col("sessions"))
    )


def title_median_minutes(streams: DataFrame) -> DataFrame:
    """Exact median session minutes per title (fractions kept, negative included).

    Lengths are taken in microseconds and located through one-minute buckets
    (:func:`reelhouse.operators.quantiles.exact_median`), so a hot title's
    lengths are never gathered in one task."""
    micros = epoch_micros("end_at") - epoch_micros("start_at")
    medians = exact_median(streams, micros, ["movie_title"], bucket_width=60_000_000)
    return medians.select(
        "movie_title", F.col("n").alias("sessions"), (F.col("median") / F.lit(60_000_000.0)).alias("median_minutes")
    )


def minutes_by_language(streams: DataFrame, movies: DataFrame) -> DataFrame:
    """Sessions paired with catalogue rows of their title, per language:
    pairs, minutes watched and share of all pairs."""
    languages = movies.select(F.col("title").alias("movie_title"), "original_language")
    pairs = streams.join(languages, "movie_title")
    ok = F.col("start_at").isNotNull() & F.col("end_at").isNotNull() & (F.col("end_at") >= F.col("start_at"))
    grouped = pairs.groupBy("original_language").agg(
        _count().alias("sessions"),
        F.coalesce(F.sum(F.when(ok, _minutes())), F.lit(0.0)).alias("watched_minutes"),
    )
    return grouped.withColumn("share", percent_of_total(grouped, "sessions"))


def language_completion_by_month(streams: DataFrame, movies: DataFrame) -> DataFrame:
    """Per original language and UTC month of start, sessions paired with catalogue rows of their
    title and the share of pairs that reach half of the movie. A null language is a group.

    Sessions are counted per title, month and needed length first, so that the
    catalogue meets few rows."""
    catalogue = movies.select(
        F.col("title").alias("movie_title"), "original_language", decimal_text("duration_mins").alias("duration")
    ).where(F.col("duration") > 0)
    lengths = catalogue.select("movie_title", "duration").distinct()
    done = elapsed_seconds("start_at", "end_at") >= F.lit(30.0) * F.col("duration")
    per_title = (
        _both_bounds(streams)
        .join(lengths, "movie_title")
        .groupBy("movie_title", "duration", utc_month("start_at").alias("month"))
        .agg(_count().alias("sessions"), F.count_if(done).alias("completed"))
    )
    return (
        per_title.join(catalogue, ["movie_title", "duration"])
        .groupBy("original_language", "month")
        .agg(F.sum("sessions").alias("sessions"), F.sum("completed").alias("completed"))
        .withColumn("completed_share", F.col("completed") / F.col("sessions"))
    )


def viewer_data_usage(streams: DataFrame) -> DataFrame:
    """Sessions, readable sizes and megabytes per e-mail as delivered."""
    size = decimal_text("size_mb")
    return streams.groupBy("user_email").agg(
        _count().alias("sessions"),
        F.count(size).cast("long").alias("sized_sessions"),
        F.sum(size).alias("total_mb"),
    )


def repeat_viewings(streams: DataFrame) -> DataFrame:
    """(viewer, title) pairs with two or more sessions, with first and last start."""
    return (
        streams.where(F.col("user_email").isNotNull() & F.col("movie_title").isNotNull())
        .groupBy("user_email", "movie_title")
        .agg(
            _count().alias("sessions"),
            F.min("start_at").alias("first_start"),
            F.max("start_at").alias("last_start"),
        )
        .where(F.col("sessions") >= 2)
    )


def duplicate_session_rows(raw_streams: DataFrame) -> DataFrame:
    """Raw export rows occurring more than once (null equals null), with copies."""
    cols = ["movie_title", "user_email", "size_mb", "start_at", "end_at"]
    return raw_streams.groupBy(*cols).agg(_count().alias("copies")).where(F.col("copies") >= 2)


def unmatched_session_titles(streams: DataFrame, movies: DataFrame) -> DataFrame:
    """Non-null session titles matching no catalogue title, with session counts.
    Sessions are counted per title first, so only distinct titles meet the
    catalogue."""
    counts = streams.where(F.col("movie_title").isNotNull()).groupBy("movie_title").agg(_count().alias("sessions"))
    titles = movies.select(F.col("title").alias("movie_title")).where(F.col("movie_title").isNotNull())
    return counts.join(titles, "movie_title", "left_anti")


def viewing_visits(streams: DataFrame, gap_seconds: int = VISIT_GAP_SECONDS) -> DataFrame:
    """Per viewer, visits: runs of sessions separated by more than ``gap_seconds``
    from the latest end of the run so far."""
    valid = _both_bounds(streams).where(
        F.col("user_email").isNotNull() & (F.col("end_at") >= F.col("start_at"))
    )
    return sessionize(valid, "user_email", gap_seconds)


def outage_impact_by_title(streams: DataFrame, start: str = OUTAGE_FROM, end: str = OUTAGE_TO) -> DataFrame:
    """Per title, sessions in progress during [start, end] and their viewers."""
    return (
        streams.where(in_progress(start, end))
        .groupBy("movie_title")
        .agg(_count().alias("sessions"), F.count_distinct("user_email").cast("long").alias("viewers"))
    )


def viewer_retention_cohorts(streams: DataFrame) -> DataFrame:
    """Viewers by month of first session, and how many are active in each
    later month (the cohort's own month holds its size)."""
    active = (
        streams.where(F.col("user_email").isNotNull() & F.col("start_at").isNotNull())
        .select("user_email", utc_month("start_at").alias("activity_month"))
        .distinct()
    )
    cohorts = active.groupBy("user_email").agg(F.min("activity_month").alias("cohort_month"))
    return (
        active.join(cohorts, "user_email")
        .groupBy("cohort_month", "activity_month")
        .agg(_count().alias("viewers"))
    )


def viewers_without_sessions(users: DataFrame, streams: DataFrame) -> DataFrame:
    """Viewer rows whose e-mail never appears exactly in the session export."""
    seen = streams.select(F.col("user_email").alias("email")).where(F.col("email").isNotNull()).distinct()
    return users.join(seen, "email", "left_anti").select("email", "first_name", "last_name")


def rolling_weekly_active_viewers(streams: DataFrame, days: int = 7) -> DataFrame:
    """For every day from the first to the last start date, distinct viewers
    with a session starting that day or the ``days - 1`` days before.

    An active day counts its viewer in for ``days`` days, or until the viewer's
    next active day counts in again. These stretches never overlap, so adding
    up where they begin and end gives the distinct viewers of every day, from
    one row per viewer and active day."""
    active = (
        streams.where(F.col("user_email").isNotNull() & F.col("start_at").isNotNull())
        .select("user_email", utc_date("start_at").alias("active_day"))
        .distinct()
    )
    next_day = F.lead("active_day").over(Window.partitionBy("user_email").orderBy("active_day"))
    changes = active.select("active_day", F.least(F.date_add("active_day", days), next_day).alias("until")).select(
        "active_day", F.explode(F.create_map("active_day", F.lit(1), "until", F.lit(-1))).alias("day", "change")
    )
    per_day = changes.groupBy("day").agg(F.sum("change").alias("change"), F.max("active_day").alias("active_day"))
    # One row per calendar day from here on.
    calendar = per_day.agg(F.min("day").alias("first"), F.max("active_day").alias("last")).select(
        F.explode(F.sequence("first", "last")).alias("day")
    )
    running = F.sum(F.coalesce("change", F.lit(0))).over(Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0))
    return calendar.join(per_day, "day", "left").select("day", running.cast("long").alias("viewers"))


LENGTH_BANDS = [(None, 0.0, "negative"), (0.0, 10.0, "0-10"), (10.0, 30.0, "10-30"), (30.0, 60.0, "30-60"),
                (60.0, 120.0, "60-120"), (120.0, 240.0, "120-240"), (240.0, None, "240+")]


def session_length_histogram(streams: DataFrame) -> DataFrame:
    """Timed sessions per length band in minutes (bands are half-open)."""
    minutes = _minutes()
    band = None
    for lo, hi, name in LENGTH_BANDS:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (minutes >= F.lit(lo))
        if hi is not None:
            cond = cond & (minutes < F.lit(hi))
        band = F.when(cond, F.lit(name)) if band is None else band.when(cond, F.lit(name))
    return _both_bounds(streams).groupBy(band.alias("band")).agg(_count().alias("sessions"))


def hourly_session_counts(streams: DataFrame) -> DataFrame:
    """Sessions and distinct viewers per UTC hour of start."""
    return (
        streams.where(F.col("start_at").isNotNull())
        .groupBy(utc_hour_start("start_at").alias("hour"))
        .agg(_count().alias("sessions"), F.count_distinct("user_email").cast("long").alias("viewers"))
    )


def weekly_completion_trend(streams: DataFrame, movies: DataFrame) -> DataFrame:
    """Per week (Monday, UTC), distinct viewers with a session lasting at least
    half of some positive catalogue duration of its title (the smallest one
    decides)."""
    durations = _title_durations(movies, F.min)
    timed = _both_bounds(streams).where(F.col("user_email").isNotNull())
    qualifying = timed.join(durations, "movie_title").where(
        elapsed_seconds("start_at", "end_at") >= F.lit(30.0) * F.col("duration")
    )
    return qualifying.groupBy(monday_on_or_before(utc_date("start_at")).alias("week_start")).agg(
        F.count_distinct("user_email").cast("long").alias("viewers")
    )


def co_viewed_titles(
    streams: DataFrame, min_viewers: int = CO_VIEW_MIN_VIEWERS, titles_per_task: int = ITEMS_PER_TASK
) -> DataFrame:
    """Unordered pairs of different titles watched by at least ``min_viewers``
    common viewers.

    Titles with fewer than ``min_viewers`` sessions are dropped first, since no
    pair holding them can qualify. The others are numbered, and
    :func:`reelhouse.operators.common_members.common_members` counts by number
    without shuffling pairs. The list of titles is small and is broadcast.
    """
    sessions = streams.where(F.col("user_email").isNotNull() & F.col("movie_title").isNotNull())
    often = sessions.groupBy("movie_title").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_viewers)
    titles = numbered(often, "movie_title")
    watched = sessions.join(F.broadcast(titles), "movie_title").select("user_email", "item")
    pairs = common_members(watched, "user_email", titles, min_viewers, titles_per_task)
    one = F.broadcast(titles.select("item", F.col("movie_title").alias("one")))
    two = F.broadcast(titles.select(F.col("item").alias("other"), F.col("movie_title").alias("two")))
    return pairs.join(one, "item").join(two, "other").select(
        F.least("one", "two").alias("title_a"), F.greatest("one", "two").alias("title_b"), F.col("common").alias("viewers")
    )


def viewer_session_streaks(streams: DataFrame) -> DataFrame:
    """Per viewer, the longest run of consecutive UTC days with a session start,
    and the first day of that run (the earliest such run on ties).

    Viewing is reduced to distinct (viewer, day) first, so the window per
    viewer holds at most one row per day of the period; consecutive days share
    ``day - row_number``, which names each run."""
    days = (
        streams.where(F.col("user_email").isNotNull() & F.col("start_at").isNotNull())
        .select("user_email", utc_date("start_at").alias("day"))
        .distinct()
    )
    order = F.row_number().over(Window.partitionBy("user_email").orderBy("day"))
    runs = (
        days.withColumn("run", F.date_sub("day", order))
        .groupBy("user_email", "run")
        .agg(F.count(F.lit(1)).cast("long").alias("days"), F.min("day").alias("first_day"))
    )
    best = Window.partitionBy("user_email").orderBy(F.col("days").desc(), F.col("first_day").asc())
    return (
        runs.withColumn("pick", F.row_number().over(best))
        .where(F.col("pick") == 1)
        .select("user_email", F.col("days").alias("longest_streak_days"), F.col("first_day").alias("streak_start"))
    )


def title_rewatch_gap(streams: DataFrame, bucket_micros: int = 3_600_000_000) -> DataFrame:
    """Per title, how long viewers wait before streaming it again: for every
    session of a (viewer, title) after its first, the days since the previous
    start; ``repeat_gaps`` counts them and ``median_gap_days`` is their exact
    median. Sessions without viewer, title or start are left out.

    The previous start is found in two levels, like visits: inside hour cells
    of each (viewer, title), then across the cells' latest starts, so one
    heavy (viewer, title) never lands in one task; the median uses value
    buckets of one hour."""
    rows = streams.where(
        F.col("user_email").isNotNull() & F.col("movie_title").isNotNull() & F.col("start_at").isNotNull()
    ).select("user_email", "movie_title", epoch_micros("start_at").alias("s"))
    rows = rows.withColumn("cell", F.floor(F.col("s") / F.lit(bucket_micros))).repartition(
        "user_email", "movie_title", "cell"
    )
    pair = ["user_email", "movie_title"]
    earlier_cells = Window.partitionBy(*pair).orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    carries = (
        rows.groupBy(*pair, "cell")
        .agg(F.max("s").alias("cell_last"))
        .withColumn("carry", F.max("cell_last").over(earlier_cells))
        .drop("cell_last")
    )
    in_cell = Window.partitionBy(*pair, "cell").orderBy("s")
    previous = F.coalesce(F.lag("s").over(in_cell), F.col("carry"))
    gaps = rows.join(carries, [*pair, "cell"]).select("movie_title", (F.col("s") - previous).alias("gap"))
    medians = exact_median(gaps.where(F.col("gap").isNotNull()), F.col("gap"), ["movie_title"], bucket_micros)
    return medians.select(
        "movie_title",
        F.col("n").alias("repeat_gaps"),
        (F.col("median") / F.lit(86_400_000_000.0)).alias("median_gap_days"),
    )


# Validation failures of the session export, in the order the rules are tried.
QUARANTINE_REASONS = ("bad_start", "bad_end", "negative_length", "bad_size")


def quarantine_reason(raw_streams: DataFrame, start: F.Column | None = None, end: F.Column | None = None) -> DataFrame:
    """Raw export rows with the first failing validation rule, or null when
    the row passes: ``bad_start`` (missing or unparsable start), ``bad_end``
    (end text that does not parse; a null end is a session still playing),
    ``negative_length`` (end before start), ``bad_size`` (size text that is not
    a decimal number). ``start`` and ``end`` may pass times already parsed;
    extra input columns are kept."""
    start = parse_utc_instant("start_at") if start is None else start
    end = parse_utc_instant("end_at") if end is None else end
    bad_start, bad_end, negative_length, bad_size = QUARANTINE_REASONS
    reason = (
        F.when(start.isNull(), F.lit(bad_start))
        .when(F.col("end_at").isNotNull() & end.isNull(), F.lit(bad_end))
        .when(end < start, F.lit(negative_length))
        .when(F.col("size_mb").isNotNull() & decimal_text("size_mb").isNull(), F.lit(bad_size))
    )
    return raw_streams.select("*", reason.alias("reason"))


def quarantine_bad_sessions(raw_streams: DataFrame) -> DataFrame:
    """Raw export rows that fail validation, with their reason."""
    export = raw_streams.select("movie_title", "user_email", "size_mb", "start_at", "end_at")
    return quarantine_reason(export).where(F.col("reason").isNotNull())


HOUR_MICROS = 3_600_000_000


def hourly_traffic(streams: DataFrame) -> DataFrame:
    """Sessions running in each UTC clock hour and the megabytes they deliver in it.

    A session delivers its megabytes evenly between its bounds; one of zero length
    delivers everything in the hour of its start. A session that ends on the hour does
    not run in the next one. Sessions without both bounds, with an end before the start
    or without a readable size are left out.
    """
    sessions = streams.select(
        F.unix_micros("start_at").alias("start"), F.unix_micros("end_at").alias("end"), decimal_text("size_mb").alias("mb")
    ).where("end >= start AND mb IS NOT NULL")
    first, last = F.expr(f"floor(start / {HOUR_MICROS})"), F.expr(f"floor(greatest(start, end - 1) / {HOUR_MICROS})")
    hours = sessions.select("start", "end", "mb", F.explode(F.sequence(first, last)).alias("hour"))
    opens = F.col("hour") * HOUR_MICROS
    within = F.least("end", opens + HOUR_MICROS) - F.greatest("start", opens)
    share = F.when(F.col("end") > F.col("start"), within / (F.col("end") - F.col("start"))).otherwise(1.0)
    return hours.groupBy(F.timestamp_micros(opens).alias("hour")).agg(
        F.count(F.lit(1)).alias("sessions"), F.sum(F.col("mb") * share).alias("delivered_mb")
    )
