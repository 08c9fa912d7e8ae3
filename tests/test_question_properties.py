"""Properties of the questions over generated sessions and catalogues."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reelhouse.plans import questions

SESSIONS = "movie_title string, user_email string, size_mb string, start_at timestamp, end_at timestamp"
BASE = dt.datetime(2021, 12, 25, 5, 0, 0)

# Generated sessions around a made-up outage window, some with missing or reversed bounds.
session = st.tuples(
    st.sampled_from(["t", "u"]),
    st.sampled_from(["a", "b", "c", None]),
    st.integers(0, 10 * 3600),
    st.one_of(st.none(), st.integers(-3600, 10 * 3600)),
)


def as_rows(drawn):
    rows = []
    for title, user, offset, length in drawn:
        start = BASE + dt.timedelta(seconds=offset)
        end = None if length is None else start + dt.timedelta(seconds=length)
        rows.append((title, user, "1", start, end))
    return rows


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(session, max_size=25))
def test_overlap_keeps_every_session_the_endpoint_rule_keeps(spark, drawn):
    df = spark.createDataFrame(as_rows(drawn), SESSIONS)
    ordered = df.where(F.col("end_at").isNotNull() & (F.col("start_at") <= F.col("end_at")))
    endpoint = questions.outage_impact(ordered, title="t").first()["quantity"]
    overlap = questions.outage_impact_users(ordered, title="t").first()
    assert overlap["sessions"] >= endpoint
    assert overlap["users"] <= overlap["sessions"]


titles = st.lists(st.sampled_from(["a", "b", "c", "d", None]), min_size=1, max_size=12)


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(titles, st.lists(st.sampled_from(["a", "b", "x", None]), max_size=8))
def test_shares_sum_to_one_hundred(spark, movie_titles, book_names):
    movies = spark.createDataFrame(
        [(t, "90", "en", "1") for t in movie_titles],
        "title string, duration_mins string, original_language string, size_mb string",
    )
    books = spark.createDataFrame(
        [(n, 1, "x", "p") for n in book_names], "name string, pages bigint, author string, publisher string"
    )
    shares = [r["percentage"] for r in questions.adaptation_share(movies, books).collect()]
    assert abs(sum(shares) - 100.0) <= 0.01 + 1e-9
