"""Hand-worked cases for the six questions and their variants."""

import datetime as dt

import pytest
from pyspark.sql import types as T

from reelhouse.plans import questions
from reelhouse.plans.normalize import normalize_streams

# Sessions, titles and addresses below are made up for the tests.
RAW_STREAMS = T.StructType(
    [T.StructField(c, T.StringType()) for c in ("movie_title", "user_email", "size_mb", "start_at", "end_at")]
)
MOVIES = "title string, duration_mins string, original_language string, size_mb string"
BOOKS = "name string, pages bigint, author string, publisher string"
AUTHORS = "name string, birth_date timestamp, died_at timestamp, nationality_labels array<string>"


def sessions(spark, rows):
    return normalize_streams(spark.createDataFrame(rows, RAW_STREAMS))


def one(df):
    rows = df.collect()
    assert len(rows) == 1
    return tuple(rows[0])


def test_adaptation_share_counts_pairs_and_streamed_counts_movies(spark):
    movies = spark.createDataFrame([("a", "90", "en", "1"), ("b", "90", "en", "1")], MOVIES)
    books = spark.createDataFrame([("a", 1, "x", "p"), ("a", 2, "y", "p")], BOOKS)
    shares = {r[0]: r[1] for r in questions.adaptation_share(movies, books).collect()}
    assert shares == {True: 66.67, False: 33.33}
    streams = sessions(spark, [("A", "u@x", "1", "2021-12-01 10:00:00", "2021-12-01 11:00:00")])
    streamed = {r[0]: r[1] for r in questions.adaptation_share_streamed(movies, books, streams).collect()}
    assert streamed == {True: 100.0}


def test_adaptation_share_empty_catalogue_has_no_rows(spark):
    movies = spark.createDataFrame([], MOVIES)
    books = spark.createDataFrame([("a", 1, "x", "p")], BOOKS)
    assert questions.adaptation_share(movies, books).collect() == []


def test_outage_endpoint_rule_and_overlap_rule(spark):
    rows = [
        ("T", "u1", "1", "2021-12-25 06:00:00", "2021-12-25 07:00:00"),
        ("T", "u2", "1", "2021-12-25 12:00:00", "2021-12-25 13:00:00"),
        ("T", "u3", "1", "2021-12-25 06:00:00", "2021-12-25 13:00:00"),
        ("T", "u4", "1", "2021-12-25 13:00:00", "2021-12-25 14:00:00"),
    ]
    df = sessions(spark, rows)
    assert one(questions.outage_impact(df, title="t")) == (2,)
    assert one(questions.outage_impact_users(df, title="t")) == (3, 3)


def test_outage_users_counts_distinct_viewers(spark):
    rows = [
        ("T", "u1", "1", "2021-12-25 08:00:00", "2021-12-25 09:00:00"),
        ("T", "u1", "1", "2021-12-25 10:00:00", "2021-12-25 11:00:00"),
    ]
    df = sessions(spark, rows)
    assert one(questions.outage_impact(df, title="t")) == (2,)
    assert one(questions.outage_impact_users(df, title="t")) == (2, 1)


def test_outage_offsets_are_applied(spark):
    # 12:30+01:00 is 11:30 UTC, inside the window; 07:30+01:00 is 06:30 UTC, outside.
    rows = [
        ("T", "u1", "1", "2021-12-25T12:30:00+01:00", None),
        ("T", "u2", "1", "2021-12-25T07:30:00+01:00", None),
    ]
    assert one(questions.outage_impact(sessions(spark, rows), title="t")) == (1,)


def test_nationality_month_and_labels(spark):
    streams = sessions(
        spark,
        [
            ("A", "u", "1", "2021-11-30 23:00:00", "2021-12-01 01:00:00"),
            ("B", "u", "1", "2021-11-30 10:00:00", "2022-01-01 10:00:00"),
        ],
    )
    books = spark.createDataFrame([("a", 1, "x", "p"), ("b", 1, "x", "p")], BOOKS)
    authors = spark.createDataFrame([("x", None, None, ["kenyans", "singaporeans"])], AUTHORS)
    assert one(questions.adaptations_by_nationality(streams, books, authors, month="2021-12")) == (1,)
    odd_labels = spark.createDataFrame(
        [("x", None, None, None), ("x", None, None, []), ("x", None, None, [None]), ("x", None, None, ["singaporean"])],
        AUTHORS,
    )
    assert one(questions.adaptations_by_nationality(streams, books, odd_labels, month="2021-12")) == (0,)


def test_mean_minutes_ignores_unparsable_bounds(spark):
    rows = [
        ("t", "u", "1", "2021-12-01 00:00:00", "2021-12-01 00:01:00.9"),
        ("t", "u", "1", "2021-12-01 00:00:00", "2021-12-01 00:02:00"),
        ("t", "u", "1", "2021-12-01 00:00:00", "01/12/2021 00:03"),
    ]
    assert one(questions.mean_session_minutes(sessions(spark, rows))) == (1.5,)


def test_median_reads_numbers_only(spark):
    rows = [("t", "u", s, None, None) for s in ("900", "1000", "10000", "200", "x")]
    assert one(questions.median_session_gb(sessions(spark, rows))) == (0.95,)
    blanks = [("t", "u", s, None, None) for s in (" 812", "n/a", "-", None)]
    assert one(questions.median_session_gb(sessions(spark, blanks))) == (0.81,)


def test_completion_readings_differ(spark):
    start = dt.datetime(2021, 12, 1, 0, 0, 0)
    rows = []
    for i, minutes in enumerate([0, 1, 50, 200, 300]):
        end = start + dt.timedelta(minutes=minutes)
        rows.append(("M", f"u{i}", "1", start.isoformat(sep=" "), end.isoformat(sep=" ")))
    df = sessions(spark, rows)
    movies = spark.createDataFrame([("m", "100", "en", "1")], MOVIES)
    assert one(questions.users_over_completion(df, movies)) == (2,)
    assert one(questions.users_over_completion_watched(df, movies)) == (3,)


def test_trailing_week_bound_is_inclusive(spark):
    rows = [
        ("m", "late", "1", "2021-12-31 00:00:00", "2021-12-31 01:00:00"),
        ("m", "edge", "1", "2021-12-24 01:00:00", "2021-12-24 02:00:00"),
        ("m", "early", "1", "2021-12-24 00:59:59", "2021-12-24 02:00:00"),
    ]
    movies = spark.createDataFrame([("m", "100", "en", "1")], MOVIES)
    df = sessions(spark, rows)
    assert one(questions.users_over_completion_watched(df, movies)) == (2,)


def test_null_email_counts_as_one_viewer(spark):
    rows = [
        ("m", None, "1", "2021-12-31 00:00:00", "2021-12-31 01:00:00"),
        ("m", None, "1", "2021-12-31 02:00:00", "2021-12-31 03:00:00"),
        ("m", "a@x", "1", "2021-12-31 02:00:00", "2021-12-31 03:00:00"),
    ]
    movies = spark.createDataFrame([("m", "100", "en", "1")], MOVIES)
    assert one(questions.users_over_completion(sessions(spark, rows), movies)) == (2,)


@pytest.mark.parametrize(
    "fn", [questions.outage_impact, questions.mean_session_minutes, questions.median_session_gb]
)
def test_empty_sessions(spark, fn):
    result = one(fn(sessions(spark, [])))
    assert result in ((0,), (None,))


def test_empty_inputs_for_joins(spark):
    empty = sessions(spark, [])
    movies = spark.createDataFrame([], MOVIES)
    books = spark.createDataFrame([], BOOKS)
    authors = spark.createDataFrame([], AUTHORS)
    assert one(questions.users_over_completion(empty, movies)) == (0,)
    assert one(questions.adaptations_by_nationality(empty, books, authors)) == (0,)
    assert one(questions.outage_impact_users(empty)) == (0, 0)
