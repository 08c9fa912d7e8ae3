"""Differences between full snapshots, and weak keys inside one.

Snapshots are identified by ``ingest_id`` text (``YYYYMMDDTHHMMSSZ``), so text
order is time order. Only the two newest snapshots are compared; the number of
snapshots is metadata, so ranking the distinct ids runs on a handful of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.functions import lower_text


def two_newest(raw: DataFrame, order_col: str = "ingest_id") -> tuple[DataFrame, DataFrame]:
    """Rows of the previous and of the newest snapshot (previous may be empty)."""
    ids = raw.select(order_col).distinct()
    ranked = ids.withColumn("__age", F.row_number().over(Window.orderBy(F.col(order_col).desc())))
    newest = ranked.where(F.col("__age") <= 2)
    tagged = raw.join(F.broadcast(newest), order_col)
    return tagged.where(F.col("__age") == 2).drop("__age"), tagged.where(F.col("__age") == 1).drop("__age")


def _classify(previous: DataFrame, current: DataFrame, key: str, content: str, changed_label: str) -> DataFrame:
    both = previous.select(key, F.col(content).alias("__p")).join(
        current.select(key, F.col(content).alias("__c")), key, "full_outer"
    )
    change = (
        F.when(F.col("__p").isNull(), F.lit("added"))
        .when(F.col("__c").isNull(), F.lit("removed"))
        .when(F.col("__p") != F.col("__c"), F.lit(changed_label))
    )
    return both.select(key, change.alias("change")).where(F.col("change").isNotNull())


def movie_catalog_changes(raw_movies: DataFrame) -> DataFrame:
    """Titles (lower-cased) added, removed or changed between the two newest
    catalogue snapshots. A title's content is the multiset of its (duration,
    lower-cased language, size) rows, nulls equal to nulls."""
    previous, current = two_newest(raw_movies)

    def content(snapshot: DataFrame) -> DataFrame:
        row = F.struct(
            F.col("duration_mins").alias("d"), lower_text("original_language").alias("l"), F.col("size_mb").alias("s")
        )
        return (
            snapshot.select(lower_text("title").alias("title"), row.alias("row"))
            .where(F.col("title").isNotNull())
            .groupBy("title")
            .agg(F.to_json(F.array_sort(F.collect_list("row"))).alias("content"))
        )

    return _classify(content(previous), content(current), "title", "content", "changed")


def viewer_snapshot_changes(raw_users: DataFrame) -> DataFrame:
    """E-mails added or removed, and renamed (lower-cased name pair differs,
    nulls equal), between the two newest viewer snapshots."""
    previous, current = two_newest(raw_users)

    def names(snapshot: DataFrame) -> DataFrame:
        pair = F.to_json(F.struct(lower_text("first_name").alias("f"), lower_text("last_name").alias("l")))
        return snapshot.where(F.col("email").isNotNull()).groupBy("email").agg(
            F.to_json(F.array_sort(F.collect_list(pair))).alias("names")
        )

    return _classify(names(previous), names(current), "email", "names", "renamed")


def viewer_name_collisions(users: DataFrame) -> DataFrame:
    """Name pairs (null equal to null) held by two or more distinct e-mails."""
    return (
        users.groupBy("first_name", "last_name")
        .agg(F.count_distinct("email").cast("long").alias("emails"))
        .where(F.col("emails") >= 2)
    )


def viewer_history(raw_users: DataFrame) -> DataFrame:
    """Every viewer's names over time: one row per e-mail and run of successive snapshots with the same names.

    ``valid_from`` is the run's first snapshot and ``valid_to`` the first one after
    it, null while it lasts. So the viewers as of any snapshot ``id`` are the rows with
    ``valid_from <= id`` and ``valid_to`` null or greater. A change of case alone is no
    change of names, and an e-mail that returns after a gap starts a new run.
    """
    # One row per snapshot: few enough to be numbered in one task.
    by_id = Window.orderBy("ingest_id")
    snapshots = raw_users.select("ingest_id").distinct().select(
        "ingest_id", F.row_number().over(by_id).alias("number"), F.lead("ingest_id").over(by_id).alias("next_id")
    )
    names = ["first_name", "last_name"]
    held = raw_users.select("email", *[lower_text(c).alias(c) for c in names], "ingest_id").distinct().join(snapshots, "ingest_id")
    # Within unchanged names, successive snapshot numbers less the row's place are equal.
    place = F.row_number().over(Window.partitionBy("email", *names).orderBy("number"))
    runs = held.withColumn("run", F.col("number") - place).groupBy("email", *names, "run").agg(
        F.min("ingest_id").alias("valid_from"), F.max_by("next_id", "number").alias("valid_to")
    )
    return runs.select("email", *names, "valid_from", "valid_to")
