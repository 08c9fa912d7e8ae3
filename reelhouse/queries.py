"""Every job as a function of ``(spark, folder)``.

``folder`` holds the raw inputs, one Parquet dataset per source
(``streams.parquet``, ``users.parquet``, ``movies.parquet``,
``authors.parquet``, ``books.parquet``, ``reviews.parquet``). Analytics read
them normalised exactly as the load jobs store them. Jobs that store tables
write under a fresh folder inside the session's ``spark.checkpoint.dir`` and
return what they stored, read back by name.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions.time import utc_text
from reelhouse.operators.merge import delivery_changes, delivery_conflicts
from reelhouse.plans import approx, matching, publishing, questions, snapshots, vendor, viewing
from reelhouse.plans.inputs import RawFolder, read_input
from reelhouse.plans.normalize import normalize_books
from reelhouse.plans.pipeline import full_refresh, run_together
from reelhouse.sources.landing import DeliveryHistory
from reelhouse.storage.tables import Warehouse, new_version, storage_root

RETENTION_AS_OF = "2022-03-01 00:00:00"
RETENTION_DAYS = 30
VENDOR_AND_SNAPSHOT_SOURCES = ("users", "movies", "authors", "books", "reviews")


def fresh_workspace(spark: SparkSession) -> tuple[Warehouse, DeliveryHistory]:
    """A new warehouse and landed history under the session's shared folder."""
    root = f"{storage_root(spark)}/reelhouse/{new_version()}"
    return Warehouse(spark, f"{root}/warehouse"), DeliveryHistory(spark, f"{root}/raw")


def _raw(spark: SparkSession, folder: str) -> RawFolder:
    return RawFolder(spark, folder)


# Landing and loading ---------------------------------------------------------


def land_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Land every book delivery and read the landed history back."""
    _, history = fresh_workspace(spark)
    raw = read_input(spark, folder, "books")
    history.land("books", raw)
    return history.history("books", like=raw.schema)


def current_delivery(spark: SparkSession, folder: str) -> DataFrame:
    """Land the catalogue snapshots and expose the newest one."""
    _, history = fresh_workspace(spark)
    raw = read_input(spark, folder, "movies")
    history.land("movies", raw)
    return history.current("movies", like=raw.schema)


def viewer_history(spark: SparkSession, folder: str) -> DataFrame:
    """Store every viewer's names over time, from all snapshots, and read them back."""
    warehouse, _ = fresh_workspace(spark)
    return warehouse.write("stream.viewer_history", snapshots.viewer_history(read_input(spark, folder, "users")))


def expire_old_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Land the deliveries of every source with ids and decide their retention."""
    _, history = fresh_workspace(spark)
    run_together(
        spark,
        [partial(history.land, source, read_input(spark, folder, source)) for source in VENDOR_AND_SNAPSHOT_SOURCES],
    )
    return history.expire(RETENTION_AS_OF, RETENTION_DAYS)


def full_refresh_run(spark: SparkSession, folder: str) -> DataFrame:
    """Land, load and answer everything into a fresh warehouse; returns every stored table with its rows."""
    warehouse, history = fresh_workspace(spark)
    return full_refresh(spark, folder, warehouse, history)


# Which authors' books draw viewers as movies, by the language they are shown in.
MATERIALIZED_SQL = """
WITH viewing AS (
    SELECT s.movie_title, count(*) AS sessions, count(DISTINCT u.email) AS registered_viewers
    FROM stream.streams s LEFT JOIN stream.users u ON s.user_email = u.email
    GROUP BY s.movie_title
), reviewed AS (
    SELECT title, count(*) AS reviews
    FROM vendor.reviews LATERAL VIEW explode(array_distinct(movie_titles)) AS title
    GROUP BY title
)
SELECT b.author, m.original_language, count(DISTINCT m.title) AS movies, count(DISTINCT a.name) > 0 AS known_author,
       sum(v.sessions) AS sessions, sum(v.registered_viewers) AS registered_viewers, sum(coalesce(r.reviews, 0)) AS reviews
FROM (SELECT DISTINCT title, original_language FROM stream.movies) m
JOIN (SELECT DISTINCT name, author FROM vendor.books) b ON m.title = b.name
JOIN viewing v ON v.movie_title = m.title
LEFT JOIN (SELECT DISTINCT name FROM vendor.authors) a ON a.name = b.author
LEFT JOIN reviewed r ON r.title = m.title
GROUP BY b.author, m.original_language
"""


def rerun_answer_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Store two different answers under one name; the second replaces the first."""
    warehouse, _ = fresh_workspace(spark)
    streams = _raw(spark, folder).streams()
    warehouse.write("analytics.session_answer", questions.mean_session_minutes(streams))
    return warehouse.write("analytics.session_answer", questions.median_session_gb(streams))


def book_delivery_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Per book delivery, rows, rows inserted and stored rows replaced by the upsert."""
    rows = normalize_books(read_input(spark, folder, "books"), keep=("ingest_id",))
    return delivery_changes(rows, ["name"])


# The six questions -------------------------------------------------------------


def _answer(spark: SparkSession, name: str, result: DataFrame) -> DataFrame:
    """Store ``result`` as ``analytics.<name>``, in place of an earlier answer, and read it back."""
    warehouse, _ = fresh_workspace(spark)
    return warehouse.write(f"analytics.{name}", result)


def adaptation_share(spark: SparkSession, folder: str) -> DataFrame:
    """Share of catalogue rows based on a book; a movie with k same-named books is k true rows."""
    r = _raw(spark, folder)
    return _answer(spark, "adaptation_share", questions.adaptation_share(r.movies(), r.books()))


def adaptation_share_streamed(spark: SparkSession, folder: str) -> DataFrame:
    """Share of streamed catalogue rows that have a same-named book, each catalogue row counted
    once."""
    r = _raw(spark, folder)
    return questions.adaptation_share_streamed(r.movies(), r.books(), r.streams())


def outage_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions of ``title`` whose start or end lies in [start, end] (UTC)."""
    return _answer(spark, "outage_impact", questions.outage_impact(_raw(spark, folder).streams()))


def outage_impact_users(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions of ``title`` in progress during [start, end] and their viewers."""
    return questions.outage_impact_users(_raw(spark, folder).streams())


def adaptations_by_nationality(spark: SparkSession, folder: str) -> DataFrame:
    """Count of (title streamed in ``month``, book, author-with-``label``) combinations joined on
    exact names."""
    r = _raw(spark, folder)
    return _answer(spark, "adaptations_by_nationality", questions.adaptations_by_nationality(r.streams(), r.books(), r.authors()))


def mean_session_minutes(spark: SparkSession, folder: str) -> DataFrame:
    """Mean of per-session minutes rounded to 2 places, rounded again. Sessions with a null bound
    have null minutes, which ``avg`` skips."""
    return _answer(spark, "mean_session_minutes", questions.mean_session_minutes(_raw(spark, folder).streams()))


def median_session_gb(spark: SparkSession, folder: str) -> DataFrame:
    """Exact median of readable sizes, in GB of 1000 MB, rounded to 2 places."""
    return _answer(spark, "median_session_gb", questions.median_session_gb(_raw(spark, folder).streams()))


def users_over_completion(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct viewers (null is one) with a trailing-week session where movie minutes / rounded
    watched minutes exceeds ``threshold``."""
    r = _raw(spark, folder)
    return _answer(spark, "users_over_completion", questions.users_over_completion(r.streams(), r.movies()))


def users_over_completion_watched(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct viewers (null is one) with a trailing-week session covering at least ``threshold``
    of the movie's length."""
    r = _raw(spark, folder)
    return questions.users_over_completion_watched(r.streams(), r.movies())


# Viewing -----------------------------------------------------------------------


def title_session_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions and distinct non-null viewers per title (null title is a group)."""
    return viewing.title_session_counts(_raw(spark, folder).streams())


def top_titles_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """The ``n`` most-streamed titles of each UTC month of start, ties by title."""
    return viewing.top_titles_by_month(_raw(spark, folder).streams())


def daily_viewing_minutes(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions started per UTC day and minutes watched by them (fractions kept, only sessions with
    an end not before the start)."""
    return viewing.daily_viewing_minutes(_raw(spark, folder).streams())


def monthly_active_viewers(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct viewers and sessions per UTC month of start."""
    return viewing.monthly_active_viewers(_raw(spark, folder).streams())


def peak_concurrent_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day, the most sessions in progress at one instant."""
    return viewing.peak_concurrent_sessions(_raw(spark, folder).streams())


def title_peak_concurrency(spark: SparkSession, folder: str) -> DataFrame:
    """Per title and UTC day, the most sessions of that title in progress at one instant, to size
    delivery capacity per title (a null title is a group)."""
    return viewing.title_peak_concurrency(_raw(spark, folder).streams())


def title_rewatch_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Per title, repeat sessions by the same viewer and the median days between them."""
    return viewing.title_rewatch_gap(_raw(spark, folder).streams())


def title_completion_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Per catalogue title, share of its timed sessions lasting at least half of the title's
    largest positive duration."""
    r = _raw(spark, folder)
    return viewing.title_completion_rates(r.streams(), r.movies())


def title_median_minutes(spark: SparkSession, folder: str) -> DataFrame:
    """Exact median session minutes per title (fractions kept, negative included)."""
    return viewing.title_median_minutes(_raw(spark, folder).streams())


def minutes_by_language(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions paired with catalogue rows of their title, per language: pairs, minutes watched and
    share of all pairs."""
    r = _raw(spark, folder)
    return viewing.minutes_by_language(r.streams(), r.movies())


def viewer_data_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions, readable sizes and megabytes per e-mail as delivered."""
    return viewing.viewer_data_usage(_raw(spark, folder).streams())


def repeat_viewings(spark: SparkSession, folder: str) -> DataFrame:
    """(viewer, title) pairs with two or more sessions, with first and last start."""
    return viewing.repeat_viewings(_raw(spark, folder).streams())


def duplicate_session_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Raw export rows occurring more than once (null equals null), with copies."""
    return viewing.duplicate_session_rows(read_input(spark, folder, "streams"))


def unmatched_session_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Non-null session titles matching no catalogue title, with session counts. Sessions are
    counted per title first, so only distinct titles meet the catalogue."""
    r = _raw(spark, folder)
    return viewing.unmatched_session_titles(r.streams(), r.movies())


def viewing_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Per viewer, visits: runs of sessions separated by more than ``gap_seconds`` from the latest
    end of the run so far."""
    return viewing.viewing_visits(_raw(spark, folder).streams())


def outage_impact_by_title(spark: SparkSession, folder: str) -> DataFrame:
    """Per title, sessions in progress during [start, end] and their viewers."""
    return viewing.outage_impact_by_title(_raw(spark, folder).streams())


def viewer_retention_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Viewers by month of first session, and how many are active in each later month (the cohort's
    own month holds its size)."""
    return viewing.viewer_retention_cohorts(_raw(spark, folder).streams())


def viewers_without_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Viewer rows whose e-mail never appears exactly in the session export."""
    r = _raw(spark, folder)
    return viewing.viewers_without_sessions(r.users(), r.streams())


def rolling_weekly_active_viewers(spark: SparkSession, folder: str) -> DataFrame:
    """For every day from the first to the last start date, distinct viewers with a session
    starting that day or the ``days - 1`` days before."""
    return viewing.rolling_weekly_active_viewers(_raw(spark, folder).streams())


def session_length_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Timed sessions per length band in minutes (bands are half-open)."""
    return viewing.session_length_histogram(_raw(spark, folder).streams())


def hourly_session_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions and distinct viewers per UTC hour of start."""
    return viewing.hourly_session_counts(_raw(spark, folder).streams())


def weekly_completion_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Per week (Monday, UTC), distinct viewers with a session lasting at least half of some
    positive catalogue duration of its title (the smallest one decides)."""
    r = _raw(spark, folder)
    return viewing.weekly_completion_trend(r.streams(), r.movies())


def co_viewed_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Unordered pairs of different titles watched by at least ``min_viewers`` common viewers."""
    return viewing.co_viewed_titles(_raw(spark, folder).streams())


def viewer_session_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Per viewer, the longest run of consecutive UTC days with a session start, and the first day
    of that run (the earliest such run on ties)."""
    return viewing.viewer_session_streaks(_raw(spark, folder).streams())


RECOMMENDED_AS_OF = "2022-01-01 00:00:00"


def language_completion_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Per original language and month, the share of sessions that reach half of the movie."""
    r = _raw(spark, folder)
    return viewing.language_completion_by_month(r.streams(), r.movies())


def near_title_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Session titles and book names that miss a catalogue title only by blanks, signs or a remark in brackets."""
    r = _raw(spark, folder)
    return matching.near_title_matches(r.streams(), r.books(), r.movies())


def title_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Store one wide row per catalogue title with its viewing, books, authors' nationalities and reviews."""
    r = _raw(spark, folder)
    warehouse, _ = fresh_workspace(spark)
    rows = publishing.title_scorecard(r.movies(), r.streams(), r.books(), r.authors(), r.reviews())
    return warehouse.write(publishing.SCORECARD_TABLE, rows)


def publish_session_facts(spark: SparkSession, folder: str, secret: str) -> DataFrame:
    """Store the sessions as one wide table in which only ``secret`` links a viewer's key to an address."""
    r = _raw(spark, folder)
    warehouse, _ = fresh_workspace(spark)
    return warehouse.write(publishing.SESSION_FACTS_TABLE, publishing.session_facts(r.streams(), r.movies(), secret))


# Snapshots -----------------------------------------------------------------------


def movie_catalog_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Titles (lower-cased) added, removed or changed between the two newest catalogue snapshots. A
    title's content is the multiset of its (duration, lower-cased language, size) rows, nulls equal
    to nulls."""
    return snapshots.movie_catalog_changes(read_input(spark, folder, "movies"))


def viewer_snapshot_changes(spark: SparkSession, folder: str) -> DataFrame:
    """E-mails added or removed, and renamed (lower-cased name pair differs, nulls equal), between
    the two newest viewer snapshots."""
    return snapshots.viewer_snapshot_changes(read_input(spark, folder, "users"))


def viewer_name_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Name pairs (null equal to null) held by two or more distinct e-mails."""
    return snapshots.viewer_name_collisions(_raw(spark, folder).users())


# Approximate -----------------------------------------------------------------------


def median_session_gb_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median of readable sizes, in GB of 1000 MB, rounded."""
    return approx.median_session_gb_approx(_raw(spark, folder).streams())


def approx_monthly_viewers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct viewers per UTC month of start."""
    return approx.approx_monthly_viewers(_raw(spark, folder).streams())


def approx_top_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Titles whose estimated share of all sessions is at least ``report_share``."""
    return approx.approx_top_titles(_raw(spark, folder).streams())


def approx_title_median_minutes(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median session minutes per title, with exact session counts."""
    return approx.approx_title_median_minutes(_raw(spark, folder).streams())


# Vendor ----------------------------------------------------------------------------


def books_per_author(spark: SparkSession, folder: str) -> DataFrame:
    """Book rows per non-null author, and whether the author table knows the name."""
    r = _raw(spark, folder)
    return vendor.books_per_author(r.books(), r.authors())


def authors_by_nationality(spark: SparkSession, folder: str) -> DataFrame:
    """Author rows holding each non-null label (a row counts once per label)."""
    return vendor.authors_by_nationality(_raw(spark, folder).authors())


def adaptations_by_author(spark: SparkSession, folder: str) -> DataFrame:
    """Per non-null author, distinct book names that are also catalogue titles."""
    r = _raw(spark, folder)
    return vendor.adaptations_by_author(r.books(), r.movies())


def movie_review_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Per movie title mentioned, reviews mentioning it and their mean rating."""
    return vendor.movie_review_ratings(_raw(spark, folder).reviews())


def book_review_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Per book title mentioned, reviews mentioning it and their mean rating."""
    return vendor.book_review_ratings(_raw(spark, folder).reviews())


def monthly_review_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Reviews per UTC month of creation, mean rating and long texts (code points)."""
    return vendor.monthly_review_counts(_raw(spark, folder).reviews())


def books_without_known_author(spark: SparkSession, folder: str) -> DataFrame:
    """Book rows whose author is null or matches no author name."""
    r = _raw(spark, folder)
    return vendor.books_without_known_author(r.books(), r.authors())


def author_lifespans(spark: SparkSession, folder: str) -> DataFrame:
    """Whole years from birth to death (UTC dates) for authors with both dates."""
    return vendor.author_lifespans(_raw(spark, folder).authors())


def adaptations_by_label_month(spark: SparkSession, folder: str) -> DataFrame:
    """Per (label, month), distinct streamed titles that are books by an author holding the label.
    A session lies in the months of its start and end."""
    r = _raw(spark, folder)
    return vendor.adaptations_by_label_month(r.streams(), r.books(), r.authors())


def top_reviewed_movies(spark: SparkSession, folder: str) -> DataFrame:
    """The ``n`` movie titles mentioned by most reviews, ties by title."""
    return vendor.top_reviewed_movies(_raw(spark, folder).reviews())


def review_sentiment_by_title(spark: SparkSession, folder: str) -> DataFrame:
    """Per movie title mentioned in reviews: reviews mentioning it, how many of them rate it 4 or
    5, that share among its rated reviews (null when none is rated), and its sessions in the export
    (0 when never streamed), to relate what reviewers say to what viewers watch. Both sides are
    reduced to one row per title before they meet."""
    r = _raw(spark, folder)
    return vendor.review_sentiment_by_title(r.reviews(), r.streams())


def title_review_keywords(spark: SparkSession, folder: str) -> DataFrame:
    """The ten words that most set each movie's reviews apart from all others."""
    return vendor.title_review_keywords(_raw(spark, folder).reviews())


def adaptation_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Books that are no movies yet, by authors whose other books draw viewers as movies."""
    r = _raw(spark, folder)
    return vendor.adaptation_candidates(r.books(), r.movies(), r.streams(), r.reviews())


def hourly_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions and megabytes delivered in each UTC clock hour, to plan bandwidth."""
    return viewing.hourly_traffic(_raw(spark, folder).streams())
