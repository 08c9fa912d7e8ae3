"""DuckDB SQL stating what the analytics return, used to test them.

Each constant is a standalone DuckDB query over the raw inputs registered as
views under their source names (``streams``, ``users``, ``movies``,
``authors``, ``books``, ``reviews``). A shared prelude normalises them the way
the load jobs do (same parsing rules, same upsert semantics), written
independently of the Spark code. Rounding goes through DECIMAL so that halves
round away from zero as in Spark.
"""

from __future__ import annotations

ISO_DATE_TIME = r"\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?"
ISO_DATE_OR_DATE_TIME = r"\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})?)?"
DECIMAL_TEXT = r"\s*([+-]?(\d+(\.\d*)?|\.\d+))\s*"


def _instant(col: str, pattern: str = ISO_DATE_TIME) -> str:
    """UTC instant as a naive TIMESTAMP; text without an offset is UTC, a bare date is midnight."""
    text = (
        f"(CASE WHEN length({col}) = 10 THEN {col} || ' 00:00:00' ELSE replace({col}, 'T', ' ') END)"
    )
    zoned = f"(CASE WHEN regexp_matches({col}, '(Z|[+-]\\d{{2}}:\\d{{2}})$') THEN {text} ELSE {text} || '+00:00' END)"
    return (
        f"(CASE WHEN regexp_full_match({col}, '{pattern}') "
        f"THEN make_timestamp(epoch_us(TRY_CAST({zoned} AS TIMESTAMPTZ))) END)"
    )


def _decimal(col: str) -> str:
    return (
        f"(CASE WHEN regexp_full_match({col}, '{DECIMAL_TEXT}') "
        f"THEN TRY_CAST(regexp_extract({col}, '{DECIMAL_TEXT}', 1) AS DOUBLE) END)"
    )


def _round2(expr: str) -> str:
    return f"CAST(round(CAST({expr} AS DECIMAL(38, 9)), 2) AS DOUBLE)"


def _replay(rows: str, keys: list[str], columns: list[str]) -> str:
    """Closed form of applying deliveries of ``rows`` (with column ``d``) in order."""
    k = ", ".join(keys)
    present = " AND ".join(f"{c} IS NOT NULL" for c in keys)
    join_on = " AND ".join(f"r.{c} = p.{c}" for c in keys)
    cols = ", ".join(f"r.{c}" for c in columns)
    return f"""
    (WITH per_kd AS (SELECT {k}, d, count(*) AS c FROM {rows} WHERE {present} GROUP BY ALL),
          firsts AS (SELECT {k}, min(d) AS f FROM per_kd GROUP BY ALL),
          failed AS (SELECT min(p.d) AS fd FROM per_kd p JOIN firsts USING ({k}) WHERE p.d > f AND p.c > 1),
          ok_kd AS (SELECT * FROM per_kd WHERE (SELECT fd FROM failed) IS NULL OR d < (SELECT fd FROM failed)),
          per_key AS (SELECT {k}, min(d) AS f, max(d) AS l, arg_min(c, d) AS fc FROM ok_kd GROUP BY ALL),
          ok_rows AS (SELECT * FROM {rows} WHERE (SELECT fd FROM failed) IS NULL OR d < (SELECT fd FROM failed))
     SELECT {cols} FROM ok_rows r JOIN per_key p ON {join_on} AND r.d = p.l,
            range(CASE WHEN p.f = p.l THEN 1 ELSE p.fc END)
     UNION ALL
     SELECT {cols} FROM ok_rows r WHERE NOT ({present}))"""


def _lower(col: str) -> str:
    """Lower-case as Java does (full Unicode): DuckDB's lower folds the dotted
    capital I to a plain i and never yields the final sigma, so both are
    rewritten before lower()."""
    final_sigma = f"regexp_replace({col}, '(\\pL)Σ(\\PL|$)', '\\1ς\\2', 'g')"
    return f"lower(replace({final_sigma}, 'İ', 'i̇'))"


PRELUDE = f"""
sessions AS (
  SELECT {_instant('start_at')} AS start_at, {_instant('end_at')} AS end_at,
         {_lower('movie_title')} AS movie_title, user_email, size_mb
  FROM streams),
catalogue AS (
  SELECT {_lower('title')} AS title, duration_mins,
         {_lower('original_language')} AS original_language, size_mb
  FROM movies WHERE ingest_id = (SELECT max(ingest_id) FROM movies)),
viewers AS (
  SELECT {_lower('first_name')} AS first_name, {_lower('last_name')} AS last_name, email
  FROM users WHERE ingest_id = (SELECT max(ingest_id) FROM users)),
book_rows AS (
  SELECT {_lower('name')} AS name, CAST(pages AS BIGINT) AS pages, {_lower('author')} AS author,
         {_lower('publisher')} AS publisher, ingest_id AS d
  FROM books),
author_rows AS (
  SELECT {_lower('metadata.name')} AS name,
         {_instant('metadata.birth_date', ISO_DATE_OR_DATE_TIME)} AS birth_date,
         {_instant('metadata.died_at', ISO_DATE_OR_DATE_TIME)} AS died_at,
         list_transform(nationalities, lambda x: {_lower('x.label')}) AS nationality_labels,
         ingest_id AS d
  FROM authors),
review_rows AS (
  SELECT {_lower('content.text')} AS text, CAST(rating.rate AS BIGINT) AS rate_value,
         list_transform(books, lambda x: {_lower('x.metadata.title')}) AS book_titles,
         list_transform(movies, lambda x: {_lower('x.title')}) AS movie_titles,
         {_instant('created')} AS created_at, ingest_id AS d
  FROM reviews),
book_table AS {_replay('book_rows', ['name'], ['name', 'pages', 'author', 'publisher'])},
author_table AS {_replay('author_rows', ['name'], ['name', 'birth_date', 'died_at', 'nationality_labels'])},
review_table AS {_replay(
    'review_rows', ['created_at'], ['text', 'rate_value', 'book_titles', 'movie_titles', 'created_at']
)}
"""


def with_prelude(body: str) -> str:
    """Prefix a query with the normalising CTEs; ``body`` may start with its own WITH."""
    body = body.strip()
    if body.upper().startswith("WITH "):
        return f"WITH {PRELUDE},\n{body[5:]}"
    return f"WITH {PRELUDE}\n{body}"


MINUTES = "((epoch_us(end_at) - epoch_us(start_at)) / 60000000.0)"
WHOLE_SECONDS = "((epoch_us(end_at) - epoch_us(start_at)) // 1000000)"

LOAD_STREAMS_SQL = with_prelude("SELECT start_at, end_at, movie_title, user_email, size_mb FROM sessions")
LOAD_USERS_SQL = with_prelude("SELECT first_name, last_name, email FROM viewers")
LOAD_MOVIES_SQL = with_prelude("SELECT title, duration_mins, original_language, size_mb FROM catalogue")
LOAD_BOOKS_SQL = with_prelude("SELECT name, pages, author, publisher FROM book_table")
LOAD_AUTHORS_SQL = with_prelude("SELECT name, birth_date, died_at, nationality_labels FROM author_table")
LOAD_REVIEWS_SQL = with_prelude(
    "SELECT text, rate_value, book_titles, movie_titles, created_at FROM review_table"
)

ADAPTATION_SHARE_SQL = with_prelude(
    f"""
WITH paired AS (
  SELECT b.name IS NOT NULL AS based_on_book FROM catalogue c LEFT JOIN book_table b ON c.title = b.name),
counted AS (SELECT based_on_book, count(*) AS n FROM paired GROUP BY ALL)
SELECT based_on_book, {_round2('n * 100.0 / (SELECT sum(n) FROM counted)')} AS percentage FROM counted
"""
)

ADAPTATION_SHARE_STREAMED_SQL = with_prelude(
    f"""
WITH kept AS (
  SELECT c.title FROM catalogue c WHERE c.title IN (SELECT movie_title FROM sessions WHERE movie_title IS NOT NULL)),
flagged AS (
  SELECT title IN (SELECT name FROM book_table WHERE name IS NOT NULL) AS based_on_book FROM kept),
counted AS (SELECT based_on_book, count(*) AS n FROM flagged GROUP BY ALL)
SELECT based_on_book, {_round2('n * 100.0 / (SELECT sum(n) FROM counted)')} AS percentage FROM counted
"""
)

OUTAGE_IMPACT_SQL = with_prelude(
    """
SELECT count(*) AS quantity FROM sessions
WHERE movie_title = 'lanterns of ostmere'
  AND (start_at BETWEEN TIMESTAMP '2021-12-25 07:00:00' AND TIMESTAMP '2021-12-25 12:00:00'
       OR end_at BETWEEN TIMESTAMP '2021-12-25 07:00:00' AND TIMESTAMP '2021-12-25 12:00:00')
"""
)

OUTAGE_IMPACT_USERS_SQL = with_prelude(
    """
SELECT count(*) AS sessions, count(DISTINCT user_email) AS users FROM sessions
WHERE movie_title = 'lanterns of ostmere' AND start_at IS NOT NULL AND end_at IS NOT NULL
  AND start_at <= TIMESTAMP '2021-12-25 12:00:00' AND end_at >= TIMESTAMP '2021-12-25 07:00:00'
"""
)

ADAPTATIONS_BY_NATIONALITY_SQL = with_prelude(
    """
WITH titles AS (
  SELECT DISTINCT movie_title AS title FROM sessions
  WHERE (start_at >= TIMESTAMP '2021-12-01' AND start_at < TIMESTAMP '2022-01-01')
     OR (end_at >= TIMESTAMP '2021-12-01' AND end_at < TIMESTAMP '2022-01-01')),
pairs AS (
  SELECT b.name FROM book_table b JOIN author_table a ON b.author = a.name
  WHERE list_contains(a.nationality_labels, 'singaporeans'))
SELECT count(*) AS quantity FROM titles t JOIN pairs p ON t.title = p.name
"""
)

MEAN_SESSION_MINUTES_SQL = with_prelude(
    f"""
SELECT {_round2(f"avg({_round2(WHOLE_SECONDS + ' / 60.0')})")} AS minutes
FROM sessions WHERE start_at IS NOT NULL AND end_at IS NOT NULL
"""
)

MEDIAN_SESSION_GB_SQL = with_prelude(
    f"SELECT {_round2(f'median({_decimal('size_mb')}) / 1000.0')} AS median_gb FROM sessions"
)


def _trailing_week(ratio_test: str) -> str:
    return with_prelude(
        f"""
WITH recent AS (
  SELECT * FROM sessions WHERE start_at >= (SELECT max(end_at) FROM sessions) - INTERVAL 7 DAY),
pairs AS (
  SELECT r.*, {_decimal('c.duration_mins')} AS duration,
         {WHOLE_SECONDS.replace('end_at', 'r.end_at').replace('start_at', 'r.start_at')} AS secs
  FROM recent r JOIN catalogue c ON c.title = r.movie_title),
passing AS (SELECT user_email FROM pairs WHERE {ratio_test})
SELECT CAST(count(DISTINCT user_email) + coalesce(max(CASE WHEN user_email IS NULL THEN 1 ELSE 0 END), 0)
            AS BIGINT) AS quantity
FROM passing
"""
    )


USERS_OVER_COMPLETION_SQL = _trailing_week(
    f"duration / NULLIF({_round2('secs / 60.0')}, 0) > 0.5"
)
USERS_OVER_COMPLETION_WATCHED_SQL = _trailing_week("duration > 0 AND (secs / 60.0) / duration >= 0.5")

TITLE_SESSION_COUNTS_SQL = with_prelude(
    "SELECT movie_title, count(*) AS sessions, count(DISTINCT user_email) AS viewers FROM sessions GROUP BY ALL"
)

TOP_TITLES_BY_MONTH_SQL = with_prelude(
    """
WITH counted AS (
  SELECT strftime(start_at, '%Y-%m') AS month, movie_title, count(*) AS sessions
  FROM sessions WHERE start_at IS NOT NULL GROUP BY ALL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY month ORDER BY sessions DESC, movie_title ASC NULLS LAST) AS rank
  FROM counted)
SELECT month, CAST(rank AS INTEGER) AS rank, movie_title, sessions FROM ranked WHERE rank <= 10
"""
)

DAILY_VIEWING_MINUTES_SQL = with_prelude(
    f"""
SELECT CAST(start_at AS DATE) AS day, count(*) AS sessions,
       coalesce(sum(CASE WHEN end_at IS NOT NULL AND end_at >= start_at THEN {MINUTES} END), 0.0) AS watched_minutes
FROM sessions WHERE start_at IS NOT NULL GROUP BY ALL
"""
)

MONTHLY_ACTIVE_VIEWERS_SQL = with_prelude(
    """
SELECT strftime(start_at, '%Y-%m') AS month, count(DISTINCT user_email) AS viewers, count(*) AS sessions
FROM sessions WHERE start_at IS NOT NULL AND user_email IS NOT NULL GROUP BY ALL
"""
)

PEAK_CONCURRENT_SESSIONS_SQL = with_prelude(
    """
WITH spans AS (
  SELECT epoch_us(start_at) AS s, epoch_us(end_at) AS e FROM sessions
  WHERE start_at IS NOT NULL AND end_at IS NOT NULL AND end_at >= start_at),
days AS (
  SELECT s, e, unnest(range(s // 86400000000 - (CASE WHEN s < 0 AND s % 86400000000 <> 0 THEN 1 ELSE 0 END),
                            e // 86400000000 + 1)) AS day FROM spans),
events AS (
  SELECT day, greatest(s, day * 86400000000) AS t, 1 AS starts, 0 AS ends FROM days
  UNION ALL
  SELECT day, least(e, day * 86400000000 + 86400000000 - 1) AS t, 0, 1 FROM days),
instants AS (SELECT day, t, sum(starts) AS starts, sum(ends) AS ends FROM events GROUP BY ALL),
running AS (
  SELECT day, sum(starts - ends) OVER (PARTITION BY day ORDER BY t ROWS UNBOUNDED PRECEDING) + ends AS at_t
  FROM instants)
SELECT CAST(make_timestamp(day * 86400000000) AS DATE) AS day, CAST(max(at_t) AS BIGINT) AS peak FROM running GROUP BY day
"""
)

TITLE_PEAK_CONCURRENCY_SQL = with_prelude(
    """
WITH spans AS (
  SELECT movie_title, epoch_us(start_at) AS s, epoch_us(end_at) AS e FROM sessions
  WHERE start_at IS NOT NULL AND end_at IS NOT NULL AND end_at >= start_at),
days AS (
  SELECT movie_title, s, e,
         unnest(range(s // 86400000000 - (CASE WHEN s < 0 AND s % 86400000000 <> 0 THEN 1 ELSE 0 END),
                      e // 86400000000 + 1)) AS day FROM spans),
events AS (
  SELECT movie_title, day, greatest(s, day * 86400000000) AS t, 1 AS starts, 0 AS ends FROM days
  UNION ALL
  SELECT movie_title, day, least(e, day * 86400000000 + 86400000000 - 1) AS t, 0, 1 FROM days),
instants AS (SELECT movie_title, day, t, sum(starts) AS starts, sum(ends) AS ends FROM events GROUP BY ALL),
running AS (
  SELECT movie_title, day,
         sum(starts - ends) OVER (PARTITION BY movie_title, day ORDER BY t ROWS UNBOUNDED PRECEDING) + ends AS at_t
  FROM instants)
SELECT movie_title, CAST(make_timestamp(day * 86400000000) AS DATE) AS day, CAST(max(at_t) AS BIGINT) AS peak
FROM running GROUP BY movie_title, day
"""
)

TITLE_COMPLETION_RATES_SQL = with_prelude(
    f"""
WITH durations AS (
  SELECT title AS movie_title, max(d) AS duration FROM (
    SELECT title, {_decimal('duration_mins')} AS d FROM catalogue) x WHERE d > 0 GROUP BY ALL),
counted AS (
  SELECT s.movie_title, count(*) AS sessions,
         CAST(sum(CASE WHEN {MINUTES} * 60 >= 30 * duration THEN 1 ELSE 0 END) AS BIGINT) AS completed
  FROM sessions s JOIN durations d ON s.movie_title = d.movie_title
  WHERE start_at IS NOT NULL AND end_at IS NOT NULL GROUP BY ALL)
SELECT movie_title, sessions, completed, completed / sessions AS completion_rate FROM counted
"""
)

TITLE_MEDIAN_MINUTES_SQL = with_prelude(
    f"""
SELECT movie_title, count(*) AS sessions, median({MINUTES}) AS median_minutes
FROM sessions WHERE start_at IS NOT NULL AND end_at IS NOT NULL GROUP BY ALL
"""
)

MINUTES_BY_LANGUAGE_SQL = with_prelude(
    f"""
WITH pairs AS (
  SELECT c.original_language, s.start_at, s.end_at FROM sessions s JOIN catalogue c ON c.title = s.movie_title),
grouped AS (
  SELECT original_language, count(*) AS sessions,
         coalesce(sum(CASE WHEN start_at IS NOT NULL AND end_at IS NOT NULL AND end_at >= start_at
                           THEN {MINUTES} END), 0.0) AS watched_minutes
  FROM pairs GROUP BY ALL)
SELECT original_language, sessions, watched_minutes,
       {_round2('100.0 * sessions / (SELECT sum(sessions) FROM grouped)')} AS share
FROM grouped
"""
)

VIEWER_DATA_USAGE_SQL = with_prelude(
    f"""
SELECT user_email, count(*) AS sessions, count({_decimal('size_mb')}) AS sized_sessions,
       sum({_decimal('size_mb')}) AS total_mb
FROM sessions GROUP BY ALL
"""
)

REPEAT_VIEWINGS_SQL = with_prelude(
    """
SELECT user_email, movie_title, count(*) AS sessions, min(start_at) AS first_start, max(start_at) AS last_start
FROM sessions WHERE user_email IS NOT NULL AND movie_title IS NOT NULL
GROUP BY ALL HAVING count(*) >= 2
"""
)

QUARANTINE_BAD_SESSIONS_SQL = with_prelude(
    f"""
WITH checked AS (
  SELECT *, CASE
    WHEN {_instant('start_at')} IS NULL THEN 'bad_start'
    WHEN end_at IS NOT NULL AND {_instant('end_at')} IS NULL THEN 'bad_end'
    WHEN {_instant('end_at')} < {_instant('start_at')} THEN 'negative_length'
    WHEN size_mb IS NOT NULL AND {_decimal('size_mb')} IS NULL THEN 'bad_size'
  END AS reason FROM streams)
SELECT movie_title, user_email, size_mb, start_at, end_at, reason FROM checked WHERE reason IS NOT NULL
"""
)

DUPLICATE_SESSION_ROWS_SQL = """
SELECT movie_title, user_email, size_mb, start_at, end_at, count(*) AS copies
FROM streams GROUP BY ALL HAVING count(*) >= 2
"""

UNMATCHED_SESSION_TITLES_SQL = with_prelude(
    """
SELECT movie_title, count(*) AS sessions FROM sessions
WHERE movie_title IS NOT NULL AND movie_title NOT IN (SELECT title FROM catalogue WHERE title IS NOT NULL)
GROUP BY ALL
"""
)

VIEWING_VISITS_SQL = with_prelude(
    """
WITH valid AS (
  SELECT user_email, start_at, end_at FROM sessions
  WHERE user_email IS NOT NULL AND start_at IS NOT NULL AND end_at IS NOT NULL AND end_at >= start_at),
flagged AS (
  SELECT *, CASE WHEN max(end_at) OVER (PARTITION BY user_email ORDER BY start_at, end_at
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) + INTERVAL 30 MINUTE
                      >= start_at THEN 0 ELSE 1 END AS opens
  FROM valid),
numbered AS (
  SELECT *, sum(opens) OVER (PARTITION BY user_email ORDER BY start_at, end_at ROWS UNBOUNDED PRECEDING) AS visit
  FROM flagged)
SELECT user_email, min(start_at) AS visit_start, max(end_at) AS visit_end, count(*) AS sessions
FROM numbered GROUP BY user_email, visit
"""
)

OUTAGE_IMPACT_BY_TITLE_SQL = with_prelude(
    """
SELECT movie_title, count(*) AS sessions, count(DISTINCT user_email) AS viewers FROM sessions
WHERE start_at IS NOT NULL AND end_at IS NOT NULL
  AND start_at <= TIMESTAMP '2021-12-25 12:00:00' AND end_at >= TIMESTAMP '2021-12-25 07:00:00'
GROUP BY ALL
"""
)

VIEWER_RETENTION_COHORTS_SQL = with_prelude(
    """
WITH active AS (
  SELECT DISTINCT user_email, strftime(start_at, '%Y-%m') AS activity_month FROM sessions
  WHERE user_email IS NOT NULL AND start_at IS NOT NULL),
cohorts AS (SELECT user_email, min(activity_month) AS cohort_month FROM active GROUP BY ALL)
SELECT cohort_month, activity_month, count(*) AS viewers FROM active JOIN cohorts USING (user_email) GROUP BY ALL
"""
)

VIEWERS_WITHOUT_SESSIONS_SQL = with_prelude(
    """
SELECT email, first_name, last_name FROM viewers v
WHERE NOT EXISTS (SELECT 1 FROM sessions s WHERE s.user_email = v.email)
"""
)

ROLLING_WEEKLY_ACTIVE_VIEWERS_SQL = with_prelude(
    """
WITH active AS (
  SELECT DISTINCT user_email, CAST(start_at AS DATE) AS d FROM sessions
  WHERE user_email IS NOT NULL AND start_at IS NOT NULL),
calendar AS (
  SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS day FROM active)
SELECT c.day, count(DISTINCT a.user_email) AS viewers
FROM calendar c LEFT JOIN active a ON a.d BETWEEN c.day - INTERVAL 6 DAY AND c.day
GROUP BY c.day
"""
)

SESSION_LENGTH_HISTOGRAM_SQL = with_prelude(
    f"""
SELECT CASE WHEN m < 0 THEN 'negative' WHEN m < 10 THEN '0-10' WHEN m < 30 THEN '10-30'
            WHEN m < 60 THEN '30-60' WHEN m < 120 THEN '60-120' WHEN m < 240 THEN '120-240'
            ELSE '240+' END AS band,
       count(*) AS sessions
FROM (SELECT {MINUTES} AS m FROM sessions WHERE start_at IS NOT NULL AND end_at IS NOT NULL) x
GROUP BY ALL
"""
)

HOURLY_SESSION_COUNTS_SQL = with_prelude(
    """
SELECT date_trunc('hour', start_at) AS hour, count(*) AS sessions, count(DISTINCT user_email) AS viewers
FROM sessions WHERE start_at IS NOT NULL GROUP BY ALL
"""
)

WEEKLY_COMPLETION_TREND_SQL = with_prelude(
    f"""
WITH durations AS (
  SELECT title, {_decimal('duration_mins')} AS duration FROM catalogue)
SELECT CAST(date_trunc('week', start_at) AS DATE) AS week_start, count(DISTINCT user_email) AS viewers
FROM sessions s
WHERE user_email IS NOT NULL AND start_at IS NOT NULL AND end_at IS NOT NULL
  AND EXISTS (SELECT 1 FROM durations d WHERE d.title = s.movie_title AND d.duration > 0
              AND {MINUTES} * 60 >= 30 * d.duration)
GROUP BY ALL
"""
)

CO_VIEWED_TITLES_SQL = with_prelude(
    """
WITH watched AS (
  SELECT DISTINCT user_email, movie_title FROM sessions
  WHERE user_email IS NOT NULL AND movie_title IS NOT NULL)
SELECT a.movie_title AS title_a, b.movie_title AS title_b, count(*) AS viewers
FROM watched a JOIN watched b ON a.user_email = b.user_email AND a.movie_title < b.movie_title
GROUP BY ALL HAVING count(*) >= 3
"""
)

MOVIE_CATALOG_CHANGES_SQL = """
WITH ids AS (SELECT DISTINCT ingest_id FROM movies),
ranked AS (SELECT ingest_id, row_number() OVER (ORDER BY ingest_id DESC) AS age FROM ids),
content AS (
  SELECT r.age, lower(m.title) AS title,
         list_sort(list(to_json(struct_pack(d := m.duration_mins, l := lower(m.original_language), s := m.size_mb))))
           AS rows
  FROM movies m JOIN ranked r USING (ingest_id) WHERE r.age <= 2 AND m.title IS NOT NULL GROUP BY ALL),
p AS (SELECT title, rows FROM content WHERE age = 2),
c AS (SELECT title, rows FROM content WHERE age = 1)
SELECT coalesce(c.title, p.title) AS title,
       CASE WHEN p.title IS NULL THEN 'added' WHEN c.title IS NULL THEN 'removed' ELSE 'changed' END AS change
FROM p FULL OUTER JOIN c ON p.title = c.title
WHERE p.title IS NULL OR c.title IS NULL OR p.rows <> c.rows
"""

VIEWER_SNAPSHOT_CHANGES_SQL = """
WITH ids AS (SELECT DISTINCT ingest_id FROM users),
ranked AS (SELECT ingest_id, row_number() OVER (ORDER BY ingest_id DESC) AS age FROM ids),
names AS (
  SELECT r.age, u.email, list_sort(list(to_json(struct_pack(f := lower(u.first_name), l := lower(u.last_name)))))
           AS pair
  FROM users u JOIN ranked r USING (ingest_id) WHERE r.age <= 2 AND u.email IS NOT NULL GROUP BY ALL),
p AS (SELECT email, pair FROM names WHERE age = 2),
c AS (SELECT email, pair FROM names WHERE age = 1)
SELECT coalesce(c.email, p.email) AS email,
       CASE WHEN p.email IS NULL THEN 'added' WHEN c.email IS NULL THEN 'removed' ELSE 'renamed' END AS change
FROM p FULL OUTER JOIN c ON p.email = c.email
WHERE p.email IS NULL OR c.email IS NULL OR p.pair <> c.pair
"""

VIEWER_NAME_COLLISIONS_SQL = with_prelude(
    """
SELECT first_name, last_name, count(DISTINCT email) AS emails FROM viewers GROUP BY ALL HAVING count(DISTINCT email) >= 2
"""
)

BOOKS_PER_AUTHOR_SQL = with_prelude(
    """
SELECT author, count(*) AS books, author IN (SELECT name FROM author_table WHERE name IS NOT NULL) AS known_author
FROM book_table WHERE author IS NOT NULL GROUP BY ALL
"""
)

AUTHORS_BY_NATIONALITY_SQL = with_prelude(
    """
SELECT label, count(*) AS authors FROM (
  SELECT unnest(list_distinct(nationality_labels)) AS label FROM author_table) x
WHERE label IS NOT NULL GROUP BY ALL
"""
)

ADAPTATIONS_BY_AUTHOR_SQL = with_prelude(
    """
SELECT author, count(DISTINCT name) AS adapted_titles FROM book_table
WHERE author IS NOT NULL AND name IN (SELECT title FROM catalogue WHERE title IS NOT NULL)
GROUP BY ALL
"""
)

MOVIE_REVIEW_RATINGS_SQL = with_prelude(
    """
SELECT movie_title, count(*) AS reviews, avg(rate_value) AS mean_rate FROM (
  SELECT unnest(list_distinct(movie_titles)) AS movie_title, rate_value FROM review_table) x
WHERE movie_title IS NOT NULL GROUP BY ALL
"""
)

BOOK_REVIEW_RATINGS_SQL = with_prelude(
    """
SELECT book_title, count(*) AS reviews, avg(rate_value) AS mean_rate FROM (
  SELECT unnest(list_distinct(book_titles)) AS book_title, rate_value FROM review_table) x
WHERE book_title IS NOT NULL GROUP BY ALL
"""
)

MONTHLY_REVIEW_COUNTS_SQL = with_prelude(
    """
SELECT strftime(created_at, '%Y-%m') AS month, count(*) AS reviews, avg(rate_value) AS mean_rate,
       CAST(sum(CASE WHEN length(text) > 1000 THEN 1 ELSE 0 END) AS BIGINT) AS long_texts
FROM review_table WHERE created_at IS NOT NULL GROUP BY ALL
"""
)

BOOKS_WITHOUT_KNOWN_AUTHOR_SQL = with_prelude(
    """
SELECT name, pages, author, publisher FROM book_table b
WHERE author IS NULL OR NOT EXISTS (SELECT 1 FROM author_table a WHERE a.name = b.author)
"""
)

AUTHOR_LIFESPANS_SQL = with_prelude(
    """
SELECT name, birth_date, died_at,
       CAST(year(died_at) - year(birth_date)
            - CASE WHEN (month(died_at), day(died_at)) < (month(birth_date), day(birth_date)) THEN 1 ELSE 0 END
            AS INTEGER) AS age_years
FROM author_table WHERE birth_date IS NOT NULL AND died_at IS NOT NULL
"""
)

ADAPTATIONS_BY_LABEL_MONTH_SQL = with_prelude(
    """
WITH streamed AS (
  SELECT DISTINCT movie_title, strftime(start_at, '%Y-%m') AS month FROM sessions
  WHERE start_at IS NOT NULL AND movie_title IS NOT NULL
  UNION
  SELECT DISTINCT movie_title, strftime(end_at, '%Y-%m') FROM sessions
  WHERE end_at IS NOT NULL AND movie_title IS NOT NULL),
labels AS (
  SELECT name AS author, unnest(nationality_labels) AS label FROM author_table),
book_labels AS (
  SELECT DISTINCT b.name AS movie_title, l.label FROM book_table b JOIN labels l ON b.author = l.author
  WHERE l.label IS NOT NULL)
SELECT label, month, count(DISTINCT s.movie_title) AS titles
FROM streamed s JOIN book_labels USING (movie_title) GROUP BY ALL
"""
)

TOP_REVIEWED_MOVIES_SQL = with_prelude(
    """
WITH counted AS (
  SELECT movie_title, count(*) AS reviews FROM (
    SELECT unnest(list_distinct(movie_titles)) AS movie_title FROM review_table) x
  WHERE movie_title IS NOT NULL GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (ORDER BY reviews DESC, movie_title ASC) AS rank FROM counted)
SELECT CAST(rank AS INTEGER) AS rank, movie_title, reviews FROM ranked WHERE rank <= 20
"""
)

BOOK_DELIVERY_CHANGES_SQL = with_prelude(
    """
WITH per_kd AS (SELECT name, d, count(*) AS c FROM book_rows WHERE name IS NOT NULL GROUP BY ALL),
firsts AS (SELECT name, min(d) AS f, arg_min(c, d) AS fc FROM per_kd GROUP BY ALL),
keyed AS (
  SELECT p.d, sum(p.c) AS rows, sum(CASE WHEN p.d = f.f THEN p.c ELSE 0 END) AS inserted,
         sum(CASE WHEN p.d > f.f THEN f.fc ELSE 0 END) AS updated,
         max(CASE WHEN p.d > f.f AND p.c > 1 THEN 1 ELSE 0 END) AS ambiguous
  FROM per_kd p JOIN firsts f USING (name) GROUP BY ALL),
unkeyed AS (SELECT d, count(*) AS n FROM book_rows WHERE name IS NULL GROUP BY ALL),
report AS (
  SELECT d.d AS ingest_id,
         CAST(coalesce(k.rows, 0) + coalesce(u.n, 0) AS BIGINT) AS rows,
         CAST(coalesce(k.inserted, 0) + coalesce(u.n, 0) AS BIGINT) AS inserted,
         CAST(coalesce(k.updated, 0) AS BIGINT) AS updated, coalesce(k.ambiguous, 0) AS ambiguous
  FROM (SELECT DISTINCT d FROM book_rows) d LEFT JOIN keyed k ON k.d = d.d LEFT JOIN unkeyed u ON u.d = d.d)
SELECT ingest_id, rows, inserted, updated FROM report
WHERE (SELECT min(ingest_id) FROM report WHERE ambiguous = 1) IS NULL
   OR ingest_id < (SELECT min(ingest_id) FROM report WHERE ambiguous = 1)
"""
)

VIEWER_SESSION_STREAKS_SQL = with_prelude(
    """
WITH days AS (
  SELECT DISTINCT user_email, CAST(start_at AS DATE) AS day FROM sessions
  WHERE user_email IS NOT NULL AND start_at IS NOT NULL),
runs AS (
  SELECT user_email, day - CAST(row_number() OVER (PARTITION BY user_email ORDER BY day) AS INTEGER) AS run, day
  FROM days),
lengths AS (SELECT user_email, run, count(*) AS days, min(day) AS first_day FROM runs GROUP BY ALL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_email ORDER BY days DESC, first_day) AS pick FROM lengths)
SELECT user_email, days AS longest_streak_days, first_day AS streak_start FROM ranked WHERE pick = 1
"""
)

REVIEW_SENTIMENT_BY_TITLE_SQL = with_prelude(
    """
WITH mentions AS (
  SELECT unnest(list_distinct(movie_titles)) AS movie_title, rate_value FROM review_table),
stats AS (
  SELECT movie_title, count(*) AS reviews,
         CAST(sum(CASE WHEN rate_value IN (4, 5) THEN 1 ELSE 0 END) AS BIGINT) AS positive_reviews,
         sum(CASE WHEN rate_value IS NOT NULL THEN 1 ELSE 0 END) AS rated
  FROM mentions WHERE movie_title IS NOT NULL GROUP BY ALL),
watched AS (SELECT movie_title, count(*) AS sessions FROM sessions WHERE movie_title IS NOT NULL GROUP BY ALL)
SELECT s.movie_title, s.reviews, s.positive_reviews, s.positive_reviews / NULLIF(s.rated, 0) AS positive_share,
       CAST(coalesce(w.sessions, 0) AS BIGINT) AS sessions
FROM stats s LEFT JOIN watched w USING (movie_title)
"""
)

TITLE_REWATCH_GAP_SQL = with_prelude(
    """
WITH starts AS (
  SELECT user_email, movie_title, epoch_us(start_at) AS s FROM sessions
  WHERE user_email IS NOT NULL AND movie_title IS NOT NULL AND start_at IS NOT NULL),
gaps AS (
  SELECT movie_title, s - lag(s) OVER (PARTITION BY user_email, movie_title ORDER BY s) AS gap FROM starts)
SELECT movie_title, count(*) AS repeat_gaps, median(gap) / 86400000000.0 AS median_gap_days
FROM gaps WHERE gap IS NOT NULL GROUP BY ALL
"""
)

ORACLE_SQL = {
    "adaptation_share": ADAPTATION_SHARE_SQL,
    "adaptation_share_streamed": ADAPTATION_SHARE_STREAMED_SQL,
    "outage_impact": OUTAGE_IMPACT_SQL,
    "outage_impact_users": OUTAGE_IMPACT_USERS_SQL,
    "adaptations_by_nationality": ADAPTATIONS_BY_NATIONALITY_SQL,
    "mean_session_minutes": MEAN_SESSION_MINUTES_SQL,
    "median_session_gb": MEDIAN_SESSION_GB_SQL,
    "users_over_completion": USERS_OVER_COMPLETION_SQL,
    "users_over_completion_watched": USERS_OVER_COMPLETION_WATCHED_SQL,
    "title_session_counts": TITLE_SESSION_COUNTS_SQL,
    "top_titles_by_month": TOP_TITLES_BY_MONTH_SQL,
    "daily_viewing_minutes": DAILY_VIEWING_MINUTES_SQL,
    "monthly_active_viewers": MONTHLY_ACTIVE_VIEWERS_SQL,
    "peak_concurrent_sessions": PEAK_CONCURRENT_SESSIONS_SQL,
    "title_peak_concurrency": TITLE_PEAK_CONCURRENCY_SQL,
    "title_completion_rates": TITLE_COMPLETION_RATES_SQL,
    "title_median_minutes": TITLE_MEDIAN_MINUTES_SQL,
    "minutes_by_language": MINUTES_BY_LANGUAGE_SQL,
    "viewer_data_usage": VIEWER_DATA_USAGE_SQL,
    "repeat_viewings": REPEAT_VIEWINGS_SQL,
    "duplicate_session_rows": DUPLICATE_SESSION_ROWS_SQL,
    "unmatched_session_titles": UNMATCHED_SESSION_TITLES_SQL,
    "viewing_visits": VIEWING_VISITS_SQL,
    "outage_impact_by_title": OUTAGE_IMPACT_BY_TITLE_SQL,
    "viewer_retention_cohorts": VIEWER_RETENTION_COHORTS_SQL,
    "viewers_without_sessions": VIEWERS_WITHOUT_SESSIONS_SQL,
    "rolling_weekly_active_viewers": ROLLING_WEEKLY_ACTIVE_VIEWERS_SQL,
    "session_length_histogram": SESSION_LENGTH_HISTOGRAM_SQL,
    "hourly_session_counts": HOURLY_SESSION_COUNTS_SQL,
    "weekly_completion_trend": WEEKLY_COMPLETION_TREND_SQL,
    "co_viewed_titles": CO_VIEWED_TITLES_SQL,
    "movie_catalog_changes": MOVIE_CATALOG_CHANGES_SQL,
    "viewer_snapshot_changes": VIEWER_SNAPSHOT_CHANGES_SQL,
    "viewer_name_collisions": VIEWER_NAME_COLLISIONS_SQL,
    "books_per_author": BOOKS_PER_AUTHOR_SQL,
    "authors_by_nationality": AUTHORS_BY_NATIONALITY_SQL,
    "adaptations_by_author": ADAPTATIONS_BY_AUTHOR_SQL,
    "movie_review_ratings": MOVIE_REVIEW_RATINGS_SQL,
    "book_review_ratings": BOOK_REVIEW_RATINGS_SQL,
    "monthly_review_counts": MONTHLY_REVIEW_COUNTS_SQL,
    "books_without_known_author": BOOKS_WITHOUT_KNOWN_AUTHOR_SQL,
    "author_lifespans": AUTHOR_LIFESPANS_SQL,
    "adaptations_by_label_month": ADAPTATIONS_BY_LABEL_MONTH_SQL,
    "top_reviewed_movies": TOP_REVIEWED_MOVIES_SQL,
    "book_delivery_changes": BOOK_DELIVERY_CHANGES_SQL,
    "viewer_session_streaks": VIEWER_SESSION_STREAKS_SQL,
    "review_sentiment_by_title": REVIEW_SENTIMENT_BY_TITLE_SQL,
    "title_rewatch_gap": TITLE_REWATCH_GAP_SQL,
}
