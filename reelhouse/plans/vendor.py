"""Analytics over the vendor tables (books, authors, reviews) and their links
to the catalogue and the sessions.

Tables are as the upsert loaders leave them: names, authors, publishers,
labels and titles lower-cased and untrimmed; compared exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.functions import utc_date, utc_month
from reelhouse.operators.ranking import top_n, top_n_per_group
from reelhouse.plans.matching import loose_form

TOP_REVIEWED = 20
LONG_TEXT_CHARS = 1000


def _count() -> F.Column:
    return F.count(F.lit(1)).cast("long")


def _author_names(authors: DataFrame) -> DataFrame:
    return authors.select(F.col("name").alias("author")).where(F.col("author").isNotNull()).distinct()


def books_per_author(books: DataFrame, authors: DataFrame) -> DataFrame:
    """Book rows per non-null author, and whether the author table knows the name."""
    counts = books.where(F.col("author").isNotNull()).groupBy("author").agg(_count().alias("books"))
    known = _author_names(authors).withColumn("known_author", F.lit(True))
    return counts.join(known, "author", "left").select(
        "author", "books", F.coalesce("known_author", F.lit(False)).alias("known_author")
    )


def authors_by_nationality(authors: DataFrame) -> DataFrame:
    """Author rows holding each non-null label (a row counts once per label)."""
    labels = authors.select(F.explode(F.array_distinct("nationality_labels")).alias("label"))
    return labels.where(F.col("label").isNotNull()).groupBy("label").agg(_count().alias("authors"))


def adaptations_by_author(books: DataFrame, movies: DataFrame) -> DataFrame:
    """Per non-null author, distinct book names that are also catalogue titles."""
    titles = movies.select(F.col("title").alias("name")).where(F.col("name").isNotNull()).distinct()
    adapted = books.where(F.col("author").isNotNull()).join(titles, "name", "left_semi")
    return adapted.groupBy("author").agg(F.count_distinct("name").cast("long").alias("adapted_titles"))


def _review_ratings(reviews: DataFrame, array_col: str, out_col: str) -> DataFrame:
    mentions = reviews.select(F.explode(F.array_distinct(array_col)).alias(out_col), "rate_value")
    return (
        mentions.where(F.col(out_col).isNotNull())
        .groupBy(out_col)
        .agg(_count().alias("reviews"), F.avg("rate_value").alias("mean_rate"))
    )


def movie_review_ratings(reviews: DataFrame) -> DataFrame:
    """Per movie title mentioned, reviews mentioning it and their mean rating."""
    return _review_ratings(reviews, "movie_titles", "movie_title")


def book_review_ratings(reviews: DataFrame) -> DataFrame:
    """Per book title mentioned, reviews mentioning it and their mean rating."""
    return _review_ratings(reviews, "book_titles", "book_title")


def monthly_review_counts(reviews: DataFrame, long_chars: int = LONG_TEXT_CHARS) -> DataFrame:
    """Reviews per UTC month of creation, mean rating and long texts (code points)."""
    long_text = F.when(F.length("text") > F.lit(long_chars), 1).otherwise(0)
    return (
        reviews.where(F.col("created_at").isNotNull())
        .groupBy(utc_month("created_at").alias("month"))
        .agg(_count().alias("reviews"), F.avg("rate_value").alias("mean_rate"), F.sum(long_text).cast("long").alias("long_texts"))
    )


def books_without_known_author(books: DataFrame, authors: DataFrame) -> DataFrame:
    """Book rows whose author is null or matches no author name."""
    names = _author_names(authors)
    return books.join(names, "author", "left_anti").select("name", "pages", "author", "publisher")


def author_lifespans(authors: DataFrame) -> DataFrame:
    """Whole years from birth to death (UTC dates) for authors with both dates."""
    born, died = utc_date("birth_date"), utc_date("died_at")
    before_birthday = (F.month(died) < F.month(born)) | (
        (F.month(died) == F.month(born)) & (F.dayofmonth(died) < F.dayofmonth(born))
    )
    age = F.year(died) - F.year(born) - F.when(before_birthday, 1).otherwise(0)
    return authors.where(F.col("birth_date").isNotNull() & F.col("died_at").isNotNull()).select(
        "name", "birth_date", "died_at", age.cast("int").alias("age_years")
    )


def adaptations_by_label_month(streams: DataFrame, books: DataFrame, authors: DataFrame) -> DataFrame:
    """Per (label, month), distinct streamed titles that are books by an author
    holding the label. A session lies in the months of its start and end."""
    months = streams.select(
        "movie_title", F.explode(F.array_distinct(F.array(utc_month("start_at"), utc_month("end_at")))).alias("month")
    )
    streamed = months.where(F.col("month").isNotNull() & F.col("movie_title").isNotNull()).distinct()
    labels = authors.select(
        F.col("name").alias("author"), F.explode(F.array_distinct("nationality_labels")).alias("label")
    ).where(F.col("label").isNotNull() & F.col("author").isNotNull())
    book_labels = (
        books.select(F.col("name").alias("movie_title"), "author")
        .join(labels, "author")
        .select("movie_title", "label")
        .distinct()
    )
    return (
        streamed.join(book_labels, "movie_title")
        .groupBy("label", "month")
        .agg(F.count_distinct("movie_title").cast("long").alias("titles"))
    )


def top_reviewed_movies(reviews: DataFrame, n: int = TOP_REVIEWED) -> DataFrame:
    """The ``n`` movie titles mentioned by most reviews, ties by title."""
    counts = (
        reviews.select(F.explode(F.array_distinct("movie_titles")).alias("movie_title"))
        .where(F.col("movie_title").isNotNull())
        .groupBy("movie_title")
        .agg(_count().alias("reviews"))
    )
    ranked = top_n(counts, [F.col("reviews").desc(), F.col("movie_title").asc()], n)
    return ranked.select(F.col("rank").cast("int"), "movie_title", "reviews")



def review_sentiment_by_title(reviews: DataFrame, streams: DataFrame) -> DataFrame:
    """Per movie title mentioned in reviews: reviews mentioning it, how many of
    them rate it 4 or 5, that share among its rated reviews (null when none is
    rated), and its sessions in the export (0 when never streamed), to relate
    what reviewers say to what viewers watch. Both sides are reduced to one row
    per title before they meet."""
    mentions = reviews.select(F.explode(F.array_distinct("movie_titles")).alias("movie_title"), "rate_value")
    rated = F.col("rate_value").isNotNull()
    positive = F.col("rate_value").isin(4, 5)
    stats = (
        mentions.where(F.col("movie_title").isNotNull())
        .groupBy("movie_title")
        .agg(
            _count().alias("reviews"),
            F.sum(F.when(positive, 1).otherwise(0)).cast("long").alias("positive_reviews"),
            F.sum(F.when(rated, 1).otherwise(0)).alias("__rated"),
        )
    )
    sessions = streams.where(F.col("movie_title").isNotNull()).groupBy("movie_title").agg(_count().alias("sessions"))
    return stats.join(sessions, "movie_title", "left").select(
        "movie_title",
        "reviews",
        "positive_reviews",
        F.try_divide(F.col("positive_reviews"), F.col("__rated")).alias("positive_share"),
        F.coalesce("sessions", F.lit(0)).cast("long").alias("sessions"),
    )


def title_review_keywords(reviews: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` words that most set each movie's reviews apart from all others.

    A word scores the title's reviews with it times ln(all reviews / all reviews with
    it), rounded to 6 decimals; words of score 0 are left out and ties go by word. A
    review counts once for a word or title that it repeats.
    """
    worded = reviews.where("text IS NOT NULL").select(
        F.array_distinct("movie_titles").alias("titles"),
        F.array_distinct(F.regexp_extract_all("text", F.lit(r"[\p{L}\p{M}]+"), F.lit(0))).alias("words"),
    )
    total = worded.select(_count().alias("total"))
    spread = worded.select("titles", F.explode("words").alias("word"))
    everywhere = spread.groupBy("word").agg(_count().alias("with_word"))
    by_title = spread.select(F.explode("titles").alias("movie_title"), "word").where("movie_title IS NOT NULL").groupBy(
        "movie_title", "word"
    ).agg(_count().alias("reviews"))
    rarity = F.log(total.scalar() / F.col("with_word"))
    scored = by_title.join(everywhere, "word").withColumn("score", F.round(F.col("reviews") * rarity, 6)).where("score > 0")
    return top_n_per_group(scored, ["movie_title"], [F.desc("score"), F.asc("word")], n).select(
        "movie_title", "rank", "word", "reviews", "score"
    )


def adaptation_candidates(books: DataFrame, movies: DataFrame, streams: DataFrame, reviews: DataFrame) -> DataFrame:
    """Books that are no movies yet, by authors whose other books draw viewers as movies.

    ``author_viewers`` are the distinct viewers of all the author's adapted books. Books
    whose name nearly equals a catalogue title are no candidates, as they may be adapted.
    """
    written = books.where("name IS NOT NULL AND author IS NOT NULL").select("name", "author").distinct()
    titles = movies.where("title IS NOT NULL").select(F.col("title").alias("name")).distinct()
    watched = streams.where("movie_title IS NOT NULL AND user_email IS NOT NULL").select(
        F.col("movie_title").alias("name"), "user_email"
    ).distinct()
    drawn = written.join(titles, "name", "left_semi").join(watched, "name").select("author", "user_email").distinct()
    authors = drawn.groupBy("author").agg(_count().alias("author_viewers"))
    nearly = titles.select(loose_form("name").alias("form")).where("form <> ''").distinct()
    unfilmed = written.join(titles, "name", "left_anti").withColumn("form", loose_form("name")).join(nearly, "form", "left_anti")
    rated = book_review_ratings(reviews).withColumnRenamed("book_title", "name")
    return (
        unfilmed.join(authors, "author").join(rated, "name", "left")
        .select("name", "author", "author_viewers", F.coalesce("reviews", F.lit(0)).cast("long").alias("reviews"), "mean_rate")
    )
