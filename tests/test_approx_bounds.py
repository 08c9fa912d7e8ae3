"""The approximate jobs stay within their stated error on whole tables."""

import bisect

import pytest
from pyspark.sql import functions as F

import reelhouse.queries as queries
from reelhouse.functions import decimal_text, elapsed_seconds
from reelhouse.plans.inputs import RawFolder


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_top_titles_within_bounds(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    streams = RawFolder(spark, folder).streams()
    n = streams.count()
    exact = {r["movie_title"]: r["sessions"] for r in queries.title_session_counts(spark, folder).collect()}
    got = {r["movie_title"]: r["sessions_approx"] for r in queries.approx_top_titles(spark, folder).collect()}
    for title, count in exact.items():
        if title is None:
            continue
        if count >= 0.02 * n:
            assert title in got
        if count < 0.01 * n:
            assert title not in got
    for title, estimate in got.items():
        assert abs(estimate - exact[title]) <= 0.005 * n


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_monthly_viewers_within_bounds(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    exact = {r["month"]: r["viewers"] for r in queries.monthly_active_viewers(spark, folder).collect()}
    got = {r["month"]: r["viewers_approx"] for r in queries.approx_monthly_viewers(spark, folder).collect()}
    assert set(got) == set(exact)
    for month, count in exact.items():
        if count < 100:
            assert got[month] == count
        else:
            assert abs(got[month] - count) <= 0.05 * count


def rank_window(values, x):
    """Ranks (1-based) that value x occupies in sorted values."""
    return bisect.bisect_left(values, x) + 1, bisect.bisect_right(values, x)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_median_size_within_rank_error(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    sizes = sorted(
        r[0] for r in RawFolder(spark, folder).streams().select(decimal_text("size_mb")).collect() if r[0] is not None
    )
    n = len(sizes)
    got = queries.median_session_gb_approx(spark, folder).first()["median_gb"]
    # Some size that rounds to the answer must sit within 1% of n ranks of the middle.
    allowed = range(max(1, int(n / 2 - 0.01 * n)), int(n / 2 + 0.01 * n) + 2)
    assert any(abs(round(sizes[r - 1] / 1000, 2) - got) < 1e-9 for r in allowed if r <= n)


@pytest.mark.parametrize("scale", ["sf0.01"])
def test_title_median_minutes_within_rank_error(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    streams = RawFolder(spark, folder).streams().where(F.col("start_at").isNotNull() & F.col("end_at").isNotNull())
    minutes = streams.select("movie_title", (elapsed_seconds("start_at", "end_at") / 60.0).alias("m")).collect()
    by_title = {}
    for title, m in minutes:
        by_title.setdefault(title, []).append(m)
    got = queries.approx_title_median_minutes(spark, folder).collect()
    assert len(got) == len(by_title)
    for row in got:
        values = sorted(by_title[row["movie_title"]])
        k = len(values)
        assert row["sessions"] == k
        first, last = rank_window(values, row["median_minutes_approx"])
        assert first <= last, "the estimate is one of the title's values"
        nearest = min(abs(r - k / 2) for r in range(first, last + 1))
        assert nearest <= 0.01 * k + 1
