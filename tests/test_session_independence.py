"""Answers do not depend on the session time zone or on ANSI mode."""

import pytest

import reelhouse.queries as queries
from tests.compare import assert_same_rows

CALENDAR_QUERIES = [
    "outage_impact",
    "adaptations_by_nationality",
    "users_over_completion",
    "top_titles_by_month",
    "daily_viewing_minutes",
    "hourly_session_counts",
    "peak_concurrent_sessions",
    "weekly_completion_trend",
    "rolling_weekly_active_viewers",
    "author_lifespans",
    "monthly_review_counts",
    "expire_old_deliveries",
]


@pytest.mark.parametrize("name", CALENDAR_QUERIES)
def test_same_answer_in_another_zone_without_ansi(spark, data_dir, name):
    folder = f"{data_dir}/sf0.001"
    baseline = getattr(queries, name)(spark, folder).collect()
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        other = getattr(queries, name)(spark, folder).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        spark.conf.set("spark.sql.ansi.enabled", "true")
    assert_same_rows(other, baseline)
