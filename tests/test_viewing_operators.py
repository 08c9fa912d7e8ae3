"""Interval sweeps, visits, co-viewing and approximations against brute force."""

import datetime as dt
import random
import statistics
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from reelhouse.operators.intervals import peak_concurrency_by_day, sessionize
from reelhouse.plans import approx, viewing

# Sessions below are generated for the tests.
SESSIONS = "movie_title string, user_email string, size_mb string, start_at timestamp, end_at timestamp"
EPOCH = dt.datetime(2021, 12, 24, 20, 0, 0)


def random_sessions(seed, n=120, users=("a", "b", "c"), titles=("t1", "t2", "t3", "t4")):
    rnd = random.Random(seed)
    rows = []
    for _ in range(n):
        start = EPOCH + dt.timedelta(seconds=rnd.randrange(0, 3 * 86400, 30))
        length = rnd.choice([0, 60, 600, 1800, 3600, 7200, 40000])
        end = start + dt.timedelta(seconds=length)
        rows.append((rnd.choice(titles), rnd.choice(users), str(rnd.randrange(1, 3000)), start, end))
    rows.append(("t1", "a", "5", EPOCH, None))
    rows.append(("t1", "a", "5", EPOCH + dt.timedelta(hours=5), EPOCH + dt.timedelta(hours=4)))
    return rows


def brute_peak(rows):
    peaks = {}
    intervals = [(s, e) for _, _, _, s, e in rows if s is not None and e is not None and e >= s]
    for s, e in intervals:
        day = s.date()
        while day <= e.date():
            day_start = dt.datetime.combine(day, dt.time())
            day_end = day_start + dt.timedelta(days=1) - dt.timedelta(microseconds=1)
            instants = [max(x, day_start) for x, y in intervals if x <= day_end and y >= day_start]
            best = max(sum(1 for x, y in intervals if x <= t <= y) for t in instants)
            peaks[day] = max(peaks.get(day, 0), best)
            day += dt.timedelta(days=1)
    return peaks


def test_peak_concurrency_matches_brute_force(spark):
    rows = random_sessions(1)
    df = spark.createDataFrame(rows, SESSIONS)
    got = {r["day"]: r["peak"] for r in peak_concurrency_by_day(df, bucket_micros=3_600_000_000).collect()}
    assert got == brute_peak(rows)


def test_touching_sessions_overlap(spark):
    t = dt.datetime(2021, 12, 25, 10, 0, 0)
    rows = [("m", "a", "1", t - dt.timedelta(hours=1), t), ("m", "b", "1", t, t + dt.timedelta(hours=1)),
            ("m", "c", "1", t, t)]
    got = peak_concurrency_by_day(spark.createDataFrame(rows, SESSIONS)).collect()
    assert [(r["day"], r["peak"]) for r in got] == [(t.date(), 3)]


def brute_visits(rows, gap):
    by_user = defaultdict(list)
    for _, user, _, s, e in rows:
        if user is not None and s is not None and e is not None and e >= s:
            by_user[user].append((s, e))
    visits = []
    for user, spans in by_user.items():
        spans.sort()
        current = None
        for s, e in spans:
            if current is None or s > current[2] + gap:
                if current:
                    visits.append(tuple(current))
                current = [user, s, e, 1]
            else:
                current[2] = max(current[2], e)
                current[3] += 1
        visits.append(tuple(current))
    return sorted(visits)


def test_visits_match_brute_force(spark):
    rows = random_sessions(2, n=200)
    df = spark.createDataFrame(rows, SESSIONS)
    got = sorted(tuple(r) for r in viewing.viewing_visits(df).collect())
    assert got == brute_visits(rows, dt.timedelta(minutes=30))


def test_visits_with_small_buckets_match(spark):
    rows = random_sessions(3, n=150)
    valid = spark.createDataFrame(rows, SESSIONS).where(
        F.col("start_at").isNotNull() & F.col("end_at").isNotNull() & (F.col("end_at") >= F.col("start_at"))
    )
    got = sorted(tuple(r) for r in sessionize(valid, "user_email", 1800, bucket_micros=600_000_000).collect())
    assert got == brute_visits(rows, dt.timedelta(minutes=30))


def test_co_viewed_titles_with_a_heavy_viewer(spark):
    rnd = random.Random(4)
    titles = [f"t{i:02d}" for i in range(30)]
    rows = [("t00", f"v{i}", "1", EPOCH, EPOCH) for i in range(6)]
    rows += [(rnd.choice(titles), f"v{rnd.randrange(8)}", "1", EPOCH, EPOCH) for _ in range(150)]
    rows += [(t, "heavy", "1", EPOCH, EPOCH) for t in titles]
    watched = defaultdict(set)
    for title, user, *_ in rows:
        watched[user].add(title)
    pairs = Counter()
    for seen in watched.values():
        for a in seen:
            for b in seen:
                if a < b:
                    pairs[(a, b)] += 1
    expected = sorted((a, b, n) for (a, b), n in pairs.items() if n >= 3)
    df = spark.createDataFrame(rows, SESSIONS)
    got = sorted(tuple(r) for r in viewing.co_viewed_titles(df, titles_per_task=4).collect())
    assert got == expected


def test_rolling_week_fills_gaps(spark):
    day = dt.datetime(2021, 12, 1, 12, 0, 0)
    rows = [("m", "a", "1", day, day), ("m", "b", "1", day + dt.timedelta(days=9), day + dt.timedelta(days=9))]
    got = {r["day"]: r["viewers"] for r in viewing.rolling_weekly_active_viewers(spark.createDataFrame(rows, SESSIONS)).collect()}
    assert len(got) == 10
    assert got[day.date()] == 1
    assert got[(day + dt.timedelta(days=6)).date()] == 1
    assert got[(day + dt.timedelta(days=7)).date()] == 0
    assert got[(day + dt.timedelta(days=9)).date()] == 1


def test_rolling_window_of_any_length(spark):
    day = dt.datetime(1900, 1, 1, 12)
    rows = [("m", v, "1", day + dt.timedelta(days=d), day) for v, d in (("a", 0), ("b", 2), ("a", 2), ("a", 3))]
    got = viewing.rolling_weekly_active_viewers(spark.createDataFrame(rows, SESSIONS), days=2**31 - 10).orderBy("day").collect()
    assert [r["viewers"] for r in got] == [1, 1, 2, 2]


def test_top_titles_keep_ten_per_month_with_title_ties(spark):
    rows = [(f"t{i % 12}", "u", "1", EPOCH, EPOCH) for i in range(24)] + [("t5", "u", "1", EPOCH, EPOCH)]
    got = viewing.top_titles_by_month(spark.createDataFrame(rows, SESSIONS)).orderBy("rank").collect()
    assert [r["rank"] for r in got] == list(range(1, 11))
    assert got[0]["movie_title"] == "t5"
    assert [r["movie_title"] for r in got[1:4]] == ["t0", "t1", "t10"]


def test_approximate_top_titles_bounds(spark):
    rnd = random.Random(5)
    titles = ["hot"] * 300 + ["warm"] * 60 + [f"cold{i}" for i in range(640)]
    rows = [(rnd.choice(titles), "u", "1", EPOCH, EPOCH) for _ in range(5000)]
    df = spark.createDataFrame(rows, SESSIONS).repartition(4)
    exact = Counter(r[0] for r in rows)
    n = len(rows)
    got = {r["movie_title"]: r["sessions_approx"] for r in approx.approx_top_titles(df, capacity=50).collect()}
    for title, count in exact.items():
        if count >= 0.02 * n:
            assert title in got
        if count < 0.01 * n:
            assert title not in got
    for title, estimate in got.items():
        assert abs(estimate - exact[title]) <= 0.005 * n + n / 51


def test_approximate_monthly_viewers_exact_when_small(spark):
    rows = [("m", f"user{i}", "1", EPOCH, EPOCH) for i in range(90)]
    got = approx.approx_monthly_viewers(spark.createDataFrame(rows, SESSIONS)).collect()
    assert [(r["month"], r["viewers_approx"]) for r in got] == [("2021-12", 90)]


def test_rewatch_gaps_match_brute_force(spark):
    rows = random_sessions(6, n=160, users=("a", "b"), titles=("t1", "t2"))
    rows.append(("t1", "a", "1", EPOCH, EPOCH))
    rows.append(("t1", "a", "1", EPOCH, EPOCH))
    starts = defaultdict(list)
    for title, user, _, s, _ in rows:
        if s is not None:
            starts[(user, title)].append(s)
    gaps = defaultdict(list)
    for (user, title), values in starts.items():
        values.sort()
        gaps[title] += [(b - a).total_seconds() / 86400 for a, b in zip(values, values[1:])]
    expected = {t: (len(g), statistics.median(g)) for t, g in gaps.items() if g}
    df = spark.createDataFrame(rows, SESSIONS)
    got = {r[0]: (r[1], r[2]) for r in viewing.title_rewatch_gap(df, bucket_micros=600_000_000).collect()}
    assert got.keys() == expected.keys()
    for title, (n, median) in expected.items():
        assert got[title][0] == n
        assert abs(got[title][1] - median) < 1e-9
