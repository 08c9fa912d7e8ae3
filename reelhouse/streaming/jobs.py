"""Incremental loads with Structured Streaming.

* :func:`start_session_load` appends arriving export files, normalised as the
  batch session load does, to the session table that :func:`replace_session_table`
  stored. Each micro-batch replaces a table partition of its own, so one that is
  delivered again after a stop changes nothing.
* :func:`start_book_upserts` watches the landed-delivery record and upserts
  each newly recorded book delivery. The table's commit carries the applied
  deliveries, so a replayed micro-batch finds nothing pending and changes
  nothing; deliveries are applied whole, in id order.
* :func:`start_hourly_title_counts` keeps running session counts per (hour of
  start, title). No watermark is set, so rows of any lateness still reach
  their own hour; the state holds one count per (hour, title), which the fixed
  time span bounds. Each micro-batch's updated counts replace the stored rows
  of the same keys.

All three run with a checkpoint under the caller's folder and take an optional
trigger; ``availableNow`` processes what has arrived and stops.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from reelhouse.functions import utc_hour_start
from reelhouse.plans.loads import BOOKS_LOAD, STREAMS_TABLE, load_upserts
from reelhouse.plans.normalize import STREAM_COLUMNS, normalize_streams
from reelhouse.sources.landing import DELIVERY_SCHEMA, DeliveryHistory
from reelhouse.storage.tables import Warehouse

RAW_STREAMS_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in ("movie_title", "user_email", "size_mb", "start_at", "end_at")]
)
HOURLY_TABLE = "analytics.hourly_title_sessions"


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")


def read_export_stream(spark: SparkSession, source_dir: str, file_format: str = "csv") -> DataFrame:
    """Arriving session export files as a stream of raw text rows."""
    reader = spark.readStream.schema(RAW_STREAMS_SCHEMA)
    if file_format == "csv":
        reader = reader.option("header", True)
    return reader.format(file_format).load(source_dir)


def replace_session_table(rows: DataFrame, location: str) -> None:
    """Store normalised sessions as ``stream.streams`` at ``location``, ready for streamed appends.

    The table is partitioned by ``loaded_by``: what a row came with, ``backfill`` here.
    """
    rows.sparkSession.sql("CREATE DATABASE IF NOT EXISTS `stream`")
    rows.select(*STREAM_COLUMNS, F.lit("backfill").alias("loaded_by")).write.mode("overwrite").partitionBy("loaded_by").option(
        "path", location
    ).saveAsTable(STREAMS_TABLE)


def append_sessions(batch: DataFrame, batch_id: int) -> None:
    """Put one micro-batch into its own partition of ``stream.streams``, in place of an earlier attempt."""
    batch.sparkSession.sql(
        f"INSERT OVERWRITE TABLE {STREAMS_TABLE} PARTITION (loaded_by = 'batch-{batch_id}') "
        f"SELECT {', '.join(STREAM_COLUMNS)} FROM {{batch}}",
        batch=batch,
    )


def start_session_load(
    spark: SparkSession,
    source_dir: str,
    checkpoint_dir: str,
    file_format: str = "csv",
    available_now: bool = True,
    append: Callable[[DataFrame, int], None] = append_sessions,
) -> StreamingQuery:
    """Append normalised export rows to ``stream.streams`` as their files arrive.

    One checkpoint belongs to one table: after :func:`replace_session_table`, start with a new one."""
    rows = normalize_streams(read_export_stream(spark, source_dir, file_format))
    writer = rows.writeStream.foreachBatch(append).option("checkpointLocation", checkpoint_dir)
    return _trigger(writer, available_now).start()


def session_table(spark: SparkSession) -> DataFrame:
    """The stored sessions, however they were loaded. Streams write in a session of their own."""
    spark.catalog.refreshTable(STREAMS_TABLE)
    return spark.table(STREAMS_TABLE).select(*STREAM_COLUMNS)


def start_book_upserts(
    history: DeliveryHistory, warehouse: Warehouse, checkpoint_dir: str, available_now: bool = True
) -> StreamingQuery:
    """Upsert book deliveries into ``vendor.books`` as their landing is recorded.

    An ambiguous delivery ends the stream with its error; the deliveries before it are stored."""
    spark = history.spark
    record = spark.readStream.schema(DELIVERY_SCHEMA).parquet(f"{history.root}/_deliveries/*")

    def apply(batch: DataFrame, batch_id: int) -> None:
        if batch.where(F.col("source") == "books").limit(1).count() == 0:
            return
        load_upserts(warehouse, BOOKS_LOAD, history.history("books"))

    writer = record.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint_dir)
    return _trigger(writer, available_now).start()


def start_hourly_title_counts(
    spark: SparkSession,
    source_dir: str,
    warehouse: Warehouse,
    checkpoint_dir: str,
    file_format: str = "csv",
    available_now: bool = True,
) -> StreamingQuery:
    """Maintain ``analytics.hourly_title_sessions`` (hour, movie_title, sessions)."""
    sessions = normalize_streams(read_export_stream(spark, source_dir, file_format))
    counts = (
        sessions.where(F.col("start_at").isNotNull())
        .groupBy(utc_hour_start("start_at").alias("hour"), "movie_title")
        .agg(F.count(F.lit(1)).cast("long").alias("sessions"))
    )
    keys = ["hour", "movie_title"]

    def replace_counts(batch: DataFrame, batch_id: int) -> None:
        stored = warehouse.table(HOURLY_TABLE)
        if stored is None:
            warehouse.write(HOURLY_TABLE, batch)
            return
        same_key = (stored["hour"] == batch["hour"]) & stored["movie_title"].eqNullSafe(batch["movie_title"])
        kept = stored.join(batch, same_key, "left_anti")
        warehouse.write(HOURLY_TABLE, kept.unionByName(batch.select(*keys, "sessions")))

    writer = counts.writeStream.outputMode("update").foreachBatch(replace_counts)
    return _trigger(writer.option("checkpointLocation", checkpoint_dir), available_now).start()
