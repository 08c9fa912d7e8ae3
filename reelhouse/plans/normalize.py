"""Normalisation of the six raw inputs into the catalog tables' shape.

Raw shapes (all text as delivered):

* ``streams``: movie_title, user_email, size_mb, start_at, end_at (one export)
* ``users``: first_name, last_name, email, ingest_id (full snapshots)
* ``movies``: title, duration_mins, original_language, size_mb, ingest_id (full snapshots)
* ``authors``: metadata<name, birth_date, died_at>, nationalities[<label>], ingest_id
* ``books``: name, pages, author, publisher, ingest_id
* ``reviews``: content<text>, rating<rate>, books[<metadata<title>>], movies[<title>], created, ingest_id

Each function is a pure projection (plus, for snapshots, the choice of the
newest one), so Catalyst prunes columns and fuses it into the caller's stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.functions import lower_text, parse_utc_date_or_instant, parse_utc_instant

STREAM_COLUMNS = ["start_at", "end_at", "movie_title", "user_email", "size_mb"]
USER_COLUMNS = ["first_name", "last_name", "email"]
MOVIE_COLUMNS = ["title", "duration_mins", "original_language", "size_mb"]
AUTHOR_COLUMNS = ["name", "birth_date", "died_at", "nationality_labels"]
BOOK_COLUMNS = ["name", "pages", "author", "publisher"]
REVIEW_COLUMNS = ["text", "rate_value", "book_titles", "movie_titles", "created_at"]

# Raw shapes of the deliveries, for readers that should not infer a schema
# (JSON inference is an extra pass over the data; CSV columns are all text).
RAW_SCHEMAS = {
    "streams": "movie_title STRING, user_email STRING, size_mb STRING, start_at STRING, end_at STRING",
    "users": "first_name STRING, last_name STRING, email STRING",
    "movies": "title STRING, duration_mins STRING, original_language STRING, size_mb STRING",
    "authors": "metadata STRUCT<name: STRING, birth_date: STRING, died_at: STRING>, "
    "nationalities ARRAY<STRUCT<label: STRING>>",
    "books": "name STRING, pages BIGINT, author STRING, publisher STRING",
    "reviews": "content STRUCT<text: STRING>, rating STRUCT<rate: BIGINT>, "
    "books ARRAY<STRUCT<metadata: STRUCT<title: STRING>>>, movies ARRAY<STRUCT<title: STRING>>, created STRING",
}

# Declared keys of the catalog tables (only the upserted ones act on them).
TABLE_KEYS = {
    "stream.streams": ["start_at"],
    "stream.users": ["first_name", "last_name"],
    "stream.movies": ["title"],
    "vendor.authors": ["name"],
    "vendor.books": ["name"],
    "vendor.reviews": ["created_at"],
}


def latest_snapshot(raw: DataFrame, order_col: str = "ingest_id") -> DataFrame:
    """Rows of the greatest ``order_col`` only, repeats kept.

    The one-row maximum is joined back, so the plan stays lazy and the big side
    is never shuffled (the one-row side is broadcast).
    """
    newest = raw.agg(F.max(order_col).alias("__newest"))
    return raw.join(F.broadcast(newest), F.col(order_col) == F.col("__newest")).drop("__newest")


def normalize_streams(raw: DataFrame) -> DataFrame:
    """Session export to ``stream.streams``: both times parsed as UTC instants,
    title lower-cased (not trimmed), e-mail and size kept as delivered."""
    return raw.select(
        parse_utc_instant("start_at").alias("start_at"),
        parse_utc_instant("end_at").alias("end_at"),
        lower_text("movie_title").alias("movie_title"),
        F.col("user_email"),
        F.col("size_mb"),
    )


def normalize_users(snapshot: DataFrame) -> DataFrame:
    """Viewer rows to ``stream.users``: both names lower-cased, e-mail kept."""
    return snapshot.select(
        lower_text("first_name").alias("first_name"),
        lower_text("last_name").alias("last_name"),
        F.col("email"),
    )


def normalize_movies(snapshot: DataFrame) -> DataFrame:
    """Catalogue rows to ``stream.movies``: title and language lower-cased,
    duration and size kept as delivered text."""
    return snapshot.select(
        lower_text("title").alias("title"),
        F.col("duration_mins"),
        lower_text("original_language").alias("original_language"),
        F.col("size_mb"),
    )


def normalize_authors(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Author deliveries flattened: lower-cased name, life dates parsed (a bare
    date is midnight UTC), nationality labels lower-cased with order, repeats and
    null elements kept."""
    return raw.select(
        lower_text(F.col("metadata.name")).alias("name"),
        parse_utc_date_or_instant(F.col("metadata.birth_date")).alias("birth_date"),
        parse_utc_date_or_instant(F.col("metadata.died_at")).alias("died_at"),
        F.transform("nationalities", lambda n: F.lower(n["label"])).alias("nationality_labels"),
        *keep,
    )


def normalize_books(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Book deliveries: name, author and publisher lower-cased, pages kept."""
    return raw.select(
        lower_text("name").alias("name"),
        F.col("pages").cast("long").alias("pages"),
        lower_text("author").alias("author"),
        lower_text("publisher").alias("publisher"),
        *keep,
    )


def normalize_reviews(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Review deliveries flattened: lower-cased text, rating, lower-cased book
    and movie titles (order and nulls kept), creation time parsed as UTC."""
    return raw.select(
        lower_text(F.col("content.text")).alias("text"),
        F.col("rating.rate").cast("long").alias("rate_value"),
        F.transform("books", lambda b: F.lower(b["metadata"]["title"])).alias("book_titles"),
        F.transform("movies", lambda m: F.lower(m["title"])).alias("movie_titles"),
        parse_utc_instant("created").alias("created_at"),
        *keep,
    )
