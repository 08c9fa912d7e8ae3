"""The whole refresh: raw deliveries to landed history, catalog tables and
stored answers, in one Spark application.

Rerunnable without deleting anything: deliveries already landed are skipped,
vendor upserts resume after their last applied delivery, and overwritten
tables and answers get new folders (see :mod:`reelhouse.storage.tables`).
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor
from functools import partial, reduce

from pyspark import inheritable_thread_target

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.operators.merge import AmbiguousMergeError
from reelhouse.plans import questions
from reelhouse.plans.inputs import SOURCES, read_input
from reelhouse.plans.loads import (
    AUTHORS_LOAD,
    BOOKS_LOAD,
    MOVIES_TABLE,
    REVIEWS_LOAD,
    STREAMS_TABLE,
    USERS_TABLE,
    load_movies,
    load_streams,
    load_upserts,
    load_users,
)
from reelhouse.sources.landing import DeliveryHistory
from reelhouse.storage.tables import Warehouse

ANSWER_TABLES = (
    "analytics.adaptation_share",
    "analytics.outage_impact",
    "analytics.adaptations_by_nationality",
    "analytics.mean_session_minutes",
    "analytics.median_session_gb",
    "analytics.users_over_completion",
)


def export_id(export: DataFrame) -> str:
    """A delivery id for files that carry none: the time of their last change."""
    changed = export.select(F.max("_metadata.file_modification_time").alias("at")).select(F.unix_seconds("at")).first()[0]
    return dt.datetime.fromtimestamp(changed or 0, dt.timezone.utc).strftime("%Y%m%dT%H%M%SZ")


def land_new_deliveries(history: DeliveryHistory, source: str, raw: DataFrame) -> None:
    """Land the deliveries of ``raw`` not landed before. A source without delivery ids (the
    session export) is one delivery, which lands again only once its files have changed."""
    if "ingest_id" not in raw.columns:
        delivery = export_id(raw)
        if not history.ever_landed().where((F.col("source") == source) & (F.col("ingest_id") == delivery)).limit(1).count():
            history.land(source, raw, ingest_id=delivery)
        return
    landed = history.ever_landed().where(F.col("source") == source).select("ingest_id")
    fresh = raw.join(landed, "ingest_id", "left_anti")
    if fresh.limit(1).count():
        history.land(source, fresh)


def run_together(spark: SparkSession, steps) -> list:
    """Run independent steps together: each submits its own Spark jobs from
    its own thread, so small jobs of one phase share the cluster instead of
    queueing. Errors surface when the phase is collected."""
    with ThreadPoolExecutor(max_workers=max(1, len(steps))) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(step)) for step in steps]
        return [f.result() for f in futures]


def _failed_load(warehouse: Warehouse, load: UpsertLoad, raw: DataFrame) -> AmbiguousMergeError | None:
    """Load the pending deliveries; returns the error of an ambiguous one for the end of the refresh."""
    try:
        load_upserts(warehouse, load, raw)
    except AmbiguousMergeError as error:
        return error
    return None


def full_refresh(spark: SparkSession, raw_folder: str, warehouse: Warehouse, history: DeliveryHistory) -> DataFrame:
    """Run the pipeline once; returns (table, rows) for every stored table.

    Three phases, each a set of independent jobs: land the six sources, load
    the six tables, store the six answers.

    An ambiguous vendor delivery leaves its table as it was before it. The answers are
    stored from that state, then the refresh fails and names the delivery."""
    warehouse.create_namespaces()
    run_together(
        spark,
        [
            partial(land_new_deliveries, history, source, read_input(spark, raw_folder, source))
            for source in SOURCES
        ]
    )
    outcomes = run_together(
        spark,
        [
            lambda: load_streams(warehouse, history.current("streams").drop("ingest_id")),
            lambda: load_users(warehouse, history.current("users")),
            lambda: load_movies(warehouse, history.current("movies")),
        ]
        + [
            partial(_failed_load, warehouse, load, history.history(source))
            for load, source in ((AUTHORS_LOAD, "authors"), (BOOKS_LOAD, "books"), (REVIEWS_LOAD, "reviews"))
        ]
    )

    streams = spark.table(STREAMS_TABLE)
    movies = spark.table(MOVIES_TABLE)
    books = spark.table(BOOKS_LOAD.table)
    authors = spark.table(AUTHORS_LOAD.table)
    answers = {
        "analytics.adaptation_share": questions.adaptation_share(movies, books),
        "analytics.outage_impact": questions.outage_impact(streams),
        "analytics.adaptations_by_nationality": questions.adaptations_by_nationality(streams, books, authors),
        "analytics.mean_session_minutes": questions.mean_session_minutes(streams),
        "analytics.median_session_gb": questions.median_session_gb(streams),
        "analytics.users_over_completion": questions.users_over_completion(streams, movies),
    }
    run_together(spark, [partial(warehouse.write, name, df) for name, df in answers.items()])
    failures = [o for o in outcomes if isinstance(o, AmbiguousMergeError)]
    if failures:
        raise AmbiguousMergeError(failures[0].delivery, "; ".join(map(str, failures)))

    tables = (STREAMS_TABLE, USERS_TABLE, MOVIES_TABLE, AUTHORS_LOAD.table, BOOKS_LOAD.table, REVIEWS_LOAD.table)
    counts = [
        spark.table(name).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
        for name in tables + ANSWER_TABLES
    ]
    return reduce(DataFrame.unionByName, counts)
