"""Wide tables for dashboards: one row per title, and one row per session without addresses."""

from __future__ import annotations

import hashlib
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.functions import decimal_text, elapsed_seconds

SCORECARD_TABLE = "analytics.title_scorecard"
SESSION_FACTS_TABLE = "analytics.session_facts"


def title_scorecard(
    movies: DataFrame, streams: DataFrame, books: DataFrame, authors: DataFrame, reviews: DataFrame
) -> DataFrame:
    """One row per catalogue title with its viewing, books, their authors' nationalities and its reviews.

    Every table is reduced to one row per title before it is joined, so no count
    is multiplied by matches in another table.
    """
    titles = movies.where("title IS NOT NULL").select("title").distinct()
    # Counted per viewer first, so that a hot title's rows spread over tasks.
    viewing = (
        streams.groupBy(F.col("movie_title").alias("title"), "user_email")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("title")
        .agg(F.sum("n").alias("sessions"), F.count("user_email").alias("viewers"))
    )
    written = books.groupBy(F.col("name").alias("title")).agg(F.count(F.lit(1)).alias("books"))
    labels = authors.select(F.col("name").alias("author"), F.explode("nationality_labels").alias("label")).distinct()
    origins = (
        books.select(F.col("name").alias("title"), "author")
        .distinct()
        .join(labels, "author")
        .groupBy("title")
        .agg(F.array_sort(F.collect_set("label")).alias("author_labels"))
    )
    reviewed = (
        reviews.select(F.explode(F.array_distinct("movie_titles")).alias("title"), "rate_value")
        .groupBy("title")
        .agg(F.count(F.lit(1)).alias("reviews"), F.avg("rate_value").alias("mean_rate"))
    )
    joined = reduce(lambda wide, facts: wide.join(facts, "title", "left"), (viewing, written, origins, reviewed), titles)
    nothing = F.array().cast("array<string>")
    return joined.fillna(0, ["sessions", "viewers", "books", "reviews"]).select(
        "title", "sessions", "viewers", "books", F.coalesce("author_labels", nothing).alias("author_labels"), "reviews", "mean_rate"
    )


def keyed_digest(text: str | Column, secret: DataFrame) -> Column:
    """HMAC-SHA256 of ``text`` in hex, by the key in :func:`secret_key`'s one row; null for null."""
    value = (F.col(text) if isinstance(text, str) else text).cast("binary")
    inner, outer = (secret.select(pad).scalar() for pad in ("inner", "outer"))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, value), 256))), 256)


def secret_key(spark, secret: str) -> DataFrame:
    """The secret's inner and outer key blocks as a table, which keeps them out of printed plans."""
    key = secret.encode()
    if not key:
        raise ValueError("the secret is empty")
    block = (hashlib.sha256(key).digest() if len(key) > 64 else key).ljust(64, b"\0")
    pads = tuple(bytearray(byte ^ pad for byte in block) for pad in (0x36, 0x5C))
    return spark.createDataFrame([pads], "inner binary, outer binary")


def session_facts(streams: DataFrame, movies: DataFrame, secret: str) -> DataFrame:
    """One row per session with its movie's data and a viewer key in place of the address.

    The key is the same for equal addresses and from run to run, and can't be
    worked out without ``secret``. Of several catalogue rows with a session's
    title, the largest readable duration above 0 and the first language count.
    """
    minutes = decimal_text("duration_mins")
    catalogue = movies.groupBy(F.col("title").alias("movie_title")).agg(
        F.max(F.when(minutes > 0, minutes)).alias("movie_minutes"), F.min("original_language").alias("original_language")
    )
    return streams.join(catalogue, "movie_title", "left").select(
        keyed_digest("user_email", secret_key(streams.sparkSession, secret)).alias("viewer_key"),
        "movie_title", "original_language", "start_at", "end_at",
        (elapsed_seconds("start_at", "end_at") / F.lit(60.0)).alias("watched_minutes"),
        "movie_minutes", decimal_text("size_mb").alias("size_mb"),
    )
