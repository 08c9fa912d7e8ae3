"""Recommendations, wide tables, near matches and vendor conflicts, worked out by hand on small made-up rows."""

import datetime as dt
import hashlib
import hmac

import pytest

from reelhouse.operators.merge import delivery_conflicts
from reelhouse.plans.matching import near_title_matches
from reelhouse.plans.publishing import session_facts, title_scorecard
from reelhouse.plans.snapshots import viewer_history
from reelhouse.plans.viewing import language_completion_by_month

STREAMS = "start_at timestamp, end_at timestamp, movie_title string, user_email string, size_mb string"
MOVIES = "title string, duration_mins string, original_language string, size_mb string"
BOOKS = "name string, pages long, author string, publisher string"
AS_OF = "2022-01-01 00:00:00"


def at(day, hour=0, minute=0):
    return dt.datetime(2021, 12, day, hour, minute)


def watched(viewer, *titles, day=1):
    return [(at(day), at(day, 1), title, viewer, "1") for title in titles]


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_viewer_history_follows_runs_of_snapshots(spark):
    rows = [
        ("Ann", "Lee", "a@x", "1"), ("ANN", "lee", "a@x", "2"), ("Ann", "Ray", "a@x", "3"), ("ann", "lee", "a@x", "4"),
        (None, "B", "b@x", "1"), (None, "b", "b@x", "2"), (None, "b", "b@x", "4"), (None, "b", "b@x", "4"), ("C ", "c", "c@x", "4"),
    ]
    got = viewer_history(spark.createDataFrame(rows, "first_name string, last_name string, email string, ingest_id string"))
    assert rows_of(got) == sorted([
        ("a@x", "ann", "lee", "1", "3"), ("a@x", "ann", "ray", "3", "4"), ("a@x", "ann", "lee", "4", None),
        ("b@x", None, "b", "1", "3"), ("b@x", None, "b", "4", None), ("c@x", "c ", "c", "4", None),
    ], key=repr)


def test_near_matches_ignore_signs_blanks_and_remarks(spark):
    movies = spark.createDataFrame([(t, "1", None, None) for t in ("dune", "up!", "up", "l’été", "...", "1984")], MOVIES)
    streams = spark.createDataFrame([r for t in ("dune ", "dune ", "dune", "u-p", "???", "l'été", None) for r in watched("v", t)], STREAMS)
    books = spark.createDataFrame([(n, 1, "x", "p") for n in ("dune (a (b) novel) ", "dune (novel) ", "(1984)", "1984(", "up")], BOOKS)
    assert rows_of(near_title_matches(streams, books, movies)) == sorted([
        ("streams", "dune ", "dune", 2), ("streams", "u-p", "up", 1), ("streams", "u-p", "up!", 1), ("streams", "l'été", "l’été", 1),
        ("books", "dune (novel) ", "dune", 1), ("books", "1984(", "1984", 1),
    ], key=repr)


def test_scorecard_counts_are_not_multiplied(spark):
    movies = spark.createDataFrame([("a", "1", "x", "1"), ("a", "2", "y", "1"), ("b", "1", "x", "1")], MOVIES)
    streams = spark.createDataFrame(watched("v", "a", "a") + watched("V", "a") + watched(None, "a", None), STREAMS)
    books = spark.createDataFrame([("a", 1, "ann", "p"), ("a", 1, "ann", "q"), ("a", 1, "bob", "q"), (None, 1, "ann", "p")], BOOKS)
    authors = spark.createDataFrame([("ann", ["z", "é", None]), ("ann", ["z"]), ("bob", ["b"]), ("bob", None)], "name string, nationality_labels array<string>")
    reviews = spark.createDataFrame([(["a", "a", None], 4), (["a"], None), (["a", "b"], 1), (None, 5)], "movie_titles array<string>, rate_value long")
    assert rows_of(title_scorecard(movies, streams, books, authors, reviews)) == [
        ("a", 4, 2, 3, ["b", "z", "é"], 3, 2.5), ("b", 0, 0, 0, [], 1, 1.0),
    ]


def test_session_facts_hide_addresses(spark):
    movies = spark.createDataFrame([("a", "90", "french", "1"), ("a", "100", "english", "1"), ("b", "0", None, "1")], MOVIES)
    rows = [(at(1), at(1, 1, 30), "a", "Ann@x", " 12.5 "), (at(1), None, "b", "ann@x", "n/a"), (at(2), at(1), "c", None, None)]
    secret = "made up for the test " * 5
    facts = session_facts(spark.createDataFrame(rows * 2, STREAMS), movies, secret)
    keys = [hmac.new(secret.encode(), address.encode(), hashlib.sha256).hexdigest() for address in ("Ann@x", "ann@x")]
    assert rows_of(facts) == sorted([
        (keys[0], "a", "english", at(1), at(1, 1, 30), 90.0, 100.0, 12.5), (keys[1], "b", None, at(1), None, None, None, None),
        (None, "c", None, at(2), at(1), -1440.0, None, None),
    ] * 2, key=repr)
    assert secret[:20].encode().hex() not in facts._jdf.queryExecution().toString().lower()
    with pytest.raises(ValueError):
        session_facts(spark.createDataFrame(rows, STREAMS), movies, "")


def test_conflicts_name_ambiguous_repeated_and_missing_keys(spark):
    rows = [("1", "a"), ("1", "b"), ("1", "b"), ("1", None), ("2", "a"), ("2", "a"), ("2", "b"), ("3", "c"), ("3", "c"), ("3", "c"), ("3", None), ("3", None)]
    assert rows_of(delivery_conflicts(spark.createDataFrame(rows, "ingest_id string, name string"), "name")) == sorted([
        ("1", "b", "repeated", 2), ("1", None, "no_key", 1), ("2", "a", "ambiguous", 2), ("3", "c", "repeated", 3), ("3", None, "no_key", 2),
    ], key=repr)


def test_completion_by_language_and_month(spark):
    movies = spark.createDataFrame([("a", "60", "french", "1"), ("a", "60", "french", "1"), ("b", "60", None, "1"), ("c", "?", "x", "1")], MOVIES)
    rows = [(at(31, 23, 50), dt.datetime(2022, 1, 1, 0, 20), "a", "v", "1"), (at(1, 1), at(1, 0), "a", "v", "1"), (at(1), at(1, 0, 29), "b", "v", "1"), (at(1), None, "b", "v", "1"), (at(1), at(2), "c", "v", "1")]
    assert rows_of(language_completion_by_month(spark.createDataFrame(rows, STREAMS), movies)) == sorted(
        [("french", "2021-12", 4, 2, 0.5), (None, "2021-12", 1, 0, 0.0)], key=repr
    )
