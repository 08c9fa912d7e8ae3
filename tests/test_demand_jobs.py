"""Review keywords, adaptation candidates and hourly traffic, worked out by hand on small made-up rows."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from reelhouse.plans.vendor import adaptation_candidates, title_review_keywords
from reelhouse.plans.viewing import hourly_traffic

STREAMS = "start_at timestamp, end_at timestamp, movie_title string, user_email string, size_mb string"
BOOKS = "name string, author string"
REVIEWS = "text string, rate_value long, book_titles array<string>, movie_titles array<string>"


def at(day, hour=0, minute=0):
    return dt.datetime(2021, 12, day, hour, minute)


def test_keywords_set_a_title_apart(spark):
    rows = [
        ("dull dull plot, été", 1, [], ["a", "a", None]),
        ("plot 7 twist", 2, [], ["a", "b"]),
        ("the plot", 3, None, None),
        (None, 4, [], ["a"]),
        ("plot", 5, [], ["c"]),
    ]
    got = [tuple(r) for r in title_review_keywords(spark.createDataFrame(rows, REVIEWS)).orderBy("movie_title", "rank").collect()]
    rare = round(math.log(4), 6)
    # "plot" is in every review, so it scores 0 and title c has no word left.
    assert got == [("a", 1, "dull", 1, rare), ("a", 2, "twist", 1, rare), ("a", 3, "été", 1, rare), ("b", 1, "twist", 1, rare)]
    assert title_review_keywords(spark.createDataFrame(rows, REVIEWS), n=1).count() == 2
    assert title_review_keywords(spark.createDataFrame([], REVIEWS)).count() == 0


def test_candidates_come_from_authors_with_viewers(spark):
    books = [("filmed", "ann"), ("filmed", "ann"), ("filmed too", "ann"), ("next", "ann"), ("next", "ann"), ("next", "bob"),
             ("filmed (novel)", "ann"), (None, "ann"), ("other", None), ("unseen", "cy"), ("more", "cy")]
    movies = [("filmed",), ("filmed",), ("filmed too",), ("unseen",), (None,)]
    streams = [(None, None, t, v, None) for t, v in
               [("filmed", "x"), ("filmed", "x"), ("filmed too", "x"), ("filmed too", "X"), ("filmed", None), ("next", "y")]]
    reviews = [("t", 4, ["next", "next"], []), ("t", None, ["next"], []), ("t", 1, None, [])]
    got = adaptation_candidates(spark.createDataFrame(books, BOOKS), spark.createDataFrame(movies, "title string"),
                                spark.createDataFrame(streams, STREAMS), spark.createDataFrame(reviews, REVIEWS))
    assert [tuple(r) for r in got.collect()] == [("next", "ann", 2, 2, 4.0)]


def test_traffic_is_spread_over_the_hours_of_a_session(spark):
    rows = [
        (at(1, 19, 30), at(1, 21, 0), " 90 "),
        (at(1, 20, 0), at(1, 20, 0), "5"),
        (at(2, 23, 45), at(3, 0, 15), "10"), (at(2, 23, 45), at(3, 0, 15), "10"),
        (at(4, 1), at(4, 0), "1"), (at(4), None, "1"), (None, at(4), "1"), (at(4), at(5), "n/a"), (at(4), at(5), None),
    ]
    sessions = spark.createDataFrame([(a, b, "t", "v", mb) for a, b, mb in rows], STREAMS)
    got = hourly_traffic(sessions).select(F.date_format("hour", "dd HH:mm"), "sessions", "delivered_mb").collect()
    assert sorted((h, n, pytest.approx(mb)) for h, n, mb in got) == [
        ("01 19:00", 1, 30.0), ("01 20:00", 2, 65.0), ("02 23:00", 2, 10.0), ("03 00:00", 2, 10.0),
    ]


def test_traffic_of_days_loses_nothing(spark):
    sessions = spark.createDataFrame([(at(1, 0, 7), at(9, 5, 3), "t", "v", "1000.5")], STREAMS)
    hours = hourly_traffic(sessions)
    assert hours.count() == 8 * 24 + 6
    assert hours.agg(F.sum("delivered_mb")).first()[0] == pytest.approx(1000.5)
