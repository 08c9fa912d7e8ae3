"""Streaming loads: restart after a stop neither loses nor repeats input."""

import uuid

import pytest
from pyspark.errors import StreamingQueryException
from reelhouse.plans.normalize import normalize_streams
from reelhouse.sources.landing import DeliveryHistory
from reelhouse.storage.tables import Warehouse, storage_root
from reelhouse.streaming.jobs import (
    HOURLY_TABLE,
    RAW_STREAMS_SCHEMA,
    append_sessions,
    replace_session_table,
    session_table,
    start_book_upserts,
    start_hourly_title_counts,
    start_session_load,
)

# Export rows below (bad sizes, offsets, nulls, a repeat) are made up for the tests.
EXPORT = [
    ("Title A", "a@x", "10", "2021-12-25 10:00:00", "2021-12-25 11:00:00"),
    ("Title A", "a@x", "10", "2021-12-25 10:00:00", "2021-12-25 11:00:00"),
    ("title b", None, "n/a", "2021-12-25T10:30:00+01:00", None),
    (None, "b@x", None, None, "2021-12-25 12:00:00"),
]
LATE = [("Title A", "c@x", "5", "2021-12-24 09:15:00", "2021-12-24 09:45:00")]


def scratch(spark):
    return f"{storage_root(spark)}/tests/{uuid.uuid4().hex}"


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def stage(spark, rows, folder):
    spark.createDataFrame(rows, RAW_STREAMS_SCHEMA).coalesce(1).write.option("header", True).csv(folder)


def test_batch_load_then_stream_keeps_every_row_once(spark):
    root = scratch(spark)
    source, checkpoint = f"{root}/in", f"{root}/checkpoint"
    replace_session_table(normalize_streams(spark.createDataFrame(LATE, RAW_STREAMS_SCHEMA)), f"{root}/table")
    stage(spark, EXPORT, f"{source}/wave1")

    def stop_before_recording(batch, batch_id):
        append_sessions(batch, batch_id)
        raise InterruptedError("stopped")

    with pytest.raises(StreamingQueryException, match="stopped"):
        start_session_load(spark, f"{source}/*", checkpoint, append=stop_before_recording).awaitTermination()
    start_session_load(spark, f"{source}/*", checkpoint).awaitTermination()
    start_session_load(spark, f"{source}/*", checkpoint).awaitTermination()
    stage(spark, LATE, f"{source}/wave2")
    start_session_load(spark, f"{source}/*", checkpoint).awaitTermination()
    expected = normalize_streams(spark.createDataFrame(LATE + EXPORT + LATE, RAW_STREAMS_SCHEMA))
    assert rows_of(session_table(spark)) == rows_of(expected)


def test_hourly_counts_include_late_rows(spark):
    root = scratch(spark)
    warehouse = Warehouse(spark, f"{root}/warehouse")
    stage(spark, EXPORT, f"{root}/in/wave1")
    start_hourly_title_counts(spark, f"{root}/in/*", warehouse, f"{root}/checkpoint").awaitTermination()
    stage(spark, LATE + EXPORT[:1], f"{root}/in/wave2")
    start_hourly_title_counts(spark, f"{root}/in/*", warehouse, f"{root}/checkpoint").awaitTermination()
    got = {(r["hour"].isoformat(), r["movie_title"]): r["sessions"] for r in warehouse.table(HOURLY_TABLE).collect()}
    assert got == {
        ("2021-12-25T10:00:00", "title a"): 3,
        ("2021-12-25T09:00:00", "title b"): 1,
        ("2021-12-24T09:00:00", "title a"): 1,
    }


def test_book_stream_fails_on_ambiguous_delivery(spark):
    root = scratch(spark)
    history, warehouse = DeliveryHistory(spark, f"{root}/raw"), Warehouse(spark, f"{root}/warehouse")
    schema = "name string, pages bigint, author string, publisher string, ingest_id string"
    rows = [("a", 1, "x", "p", "20220101T000000Z"), ("a", 2, "x", "p", "20220102T000000Z"), ("a", 3, "x", "p", "20220102T000000Z")]
    history.land("books", spark.createDataFrame(rows, schema))
    with pytest.raises(StreamingQueryException, match="20220102T000000Z is ambiguous"):
        start_book_upserts(history, warehouse, f"{root}/checkpoint").awaitTermination()
    assert rows_of(warehouse.table("vendor.books")) == [("a", 1, "x", "p")]
