"""Landed history, table writes and resumable upsert loads."""

import uuid

import pytest
from pyspark.sql import functions as F

from reelhouse.plans.pipeline import land_new_deliveries
from reelhouse.functions.time import minus_days
from reelhouse.__main__ import parser, run
from reelhouse.sources.landing import DeliveryAlreadyLanded, DeliveryHistory
from reelhouse.sources.readers import scan_by_suffix
from reelhouse.storage.tables import Warehouse, storage_root

# Book rows below (odd spacing and accents included) are made up for the tests.
RAW_BOOKS = "name string, pages bigint, author string, publisher string, ingest_id string"


@pytest.fixture()
def workspace(spark):
    root = f"{storage_root(spark)}/tests/{uuid.uuid4().hex}"
    return Warehouse(spark, f"{root}/warehouse"), DeliveryHistory(spark, f"{root}/raw")


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_landing_keeps_rows_untouched_and_rejects_repeats(spark, workspace):
    _, history = workspace
    raw = spark.createDataFrame(
        [("  Ünïcode Title ", 10, None, "P ", "20220101T000000Z"), ("A", None, "B", None, "20220101T000000Z"),
         ("A", None, "B", None, "20220101T000000Z"), ("C", 3, "D", "E", "20220102T000000Z")],
        RAW_BOOKS,
    )
    history.land("books", raw)
    assert rows_of(history.history("books")) == rows_of(raw)
    with pytest.raises(DeliveryAlreadyLanded):
        history.land("books", raw.where(F.col("ingest_id") == "20220102T000000Z"))
    assert history.history("books").count() == 4


def test_empty_newest_delivery_makes_current_empty(spark, workspace):
    _, history = workspace
    raw = spark.createDataFrame([("A", 1, "B", "C", "20220101T000000Z")], RAW_BOOKS)
    history.land("books", raw)
    assert history.current("books").count() == 1
    history.land("books", raw.drop("ingest_id").limit(0), ingest_id="20220102T000000Z")
    assert history.current("books").count() == 0
    assert history.deliveries("books").count() == 2
    with pytest.raises(DeliveryAlreadyLanded):
        history.land("books", raw.drop("ingest_id"), ingest_id="20220102T000000Z")


def test_expiry_keeps_newest_and_recent(spark, workspace):
    _, history = workspace
    raw = spark.createDataFrame(
        [("A", 1, "B", "C", "20220101T000000Z"), ("A", 1, "B", "C", "20220215T000000Z")], RAW_BOOKS
    )
    history.land("books", raw)
    history.land("movies", spark.createDataFrame([("x", "20211201T000000Z")], "title string, ingest_id string"))
    decided = {(r["source"], r["ingest_id"]): r["kept"] for r in history.expire("2022-03-01 00:00:00", 30).collect()}
    assert decided == {
        ("books", "20220101T000000Z"): False,
        ("books", "20220215T000000Z"): True,
        ("movies", "20211201T000000Z"): True,
    }
    assert [r["ingest_id"] for r in history.history("books").collect()] == ["20220215T000000Z"]


def test_overwrite_with_other_columns_is_visible_by_name(spark, workspace):
    warehouse, _ = workspace
    warehouse.write("analytics.answer_test", spark.createDataFrame([(1.0, 2)], "a double, b int"))
    warehouse.write("analytics.answer_test", spark.createDataFrame([(3.0,)], "c double"))
    table = spark.table("analytics.answer_test")
    assert table.columns == ["c"]
    assert rows_of(table) == [(3.0,)]


def test_reading_from_a_table_while_replacing_it(spark, workspace):
    warehouse, _ = workspace
    warehouse.write("analytics.self_test", spark.createDataFrame([(1,)], "n int"))
    warehouse.write("analytics.self_test", spark.table("analytics.self_test").select((F.col("n") + 1).alias("n")))
    assert rows_of(spark.table("analytics.self_test")) == [(2,)]


def test_reader_rejects_unknown_suffix(spark):
    with pytest.raises(ValueError, match="deliveries.txt"):
        scan_by_suffix(spark, "/somewhere/deliveries.txt")


def test_landing_files_keeps_their_bytes(spark, workspace, tmp_path):
    _, history = workspace
    # made-up delivery file for the test
    delivery = tmp_path / "movies.csv"
    delivery.write_bytes("title,duration_mins\nTide \u2013 One,\"1h 42m\"".encode())
    history.land_files("movies_files", str(delivery), "20220101T000000Z")
    stored = history.history("movies_files").collect()
    assert [r["content"] for r in stored] == [delivery.read_bytes()]


def test_command_line_load_and_answer(spark, workspace, tmp_path):
    warehouse, _ = workspace
    # made-up catalogue file for the test
    csv = tmp_path / "movies.csv"
    csv.write_text('title,duration_mins\nTide – One,90\n"Baba, Pale",80\n', encoding="utf-8")
    load = ["load", "stream.cli_movies", str(csv), "--warehouse", warehouse.root, "--key", "title",
            "--expr", "lower(title) AS title", "--expr", "duration_mins"]
    run(parser().parse_args(load), spark)
    query = tmp_path / "count.sql"
    query.write_text("SELECT count(*) AS movies FROM stream.cli_movies", encoding="utf-8")
    run(parser().parse_args(["answer", "analytics.cli_count", str(query), "--warehouse", warehouse.root]), spark)
    assert rows_of(spark.table("stream.cli_movies")) == [("baba, pale", "80"), ("tide – one", "90")]
    assert rows_of(spark.table("analytics.cli_count")) == [(2,)]


def test_declared_json_schema_reads_nested_deliveries(spark, workspace, tmp_path):
    _, history = workspace
    # made-up vendor delivery for the test: one JSON array, a null label and a missing rating
    delivery = tmp_path / "authors.json"
    delivery.write_text(
        '[{"metadata": {"name": "Ann Lee", "birth_date": "1901-02-03", "died_at": null},'
        ' "nationalities": [{"label": "Kenyans"}, {"label": null}]},'
        ' {"metadata": {"name": null, "birth_date": "03/02/1901", "died_at": null}, "nationalities": []}]',
        encoding="utf-8",
    )
    run(parser().parse_args(["land", "authors", str(delivery), "--history", history.root,
                             "--ingest-id", "20220101T000000Z", "--declared-schema"]), spark)
    landed = history.current("authors").collect()
    assert [r["metadata"]["name"] for r in landed] == ["Ann Lee", None]
    assert [r["label"] for r in landed[0]["nationalities"]] == ["Kenyans", None]


def test_expired_delivery_is_not_landed_again(spark, workspace):
    _, history = workspace
    rows = spark.createDataFrame([("a", "20210101T000000Z"), ("b", "20210301T000000Z")], "title string, ingest_id string")
    land_new_deliveries(history, "movies", rows)
    history.expire("2021-03-01 00:00:00", 30)
    land_new_deliveries(history, "movies", rows)
    assert history.ever_landed().count() == 2
    assert [r["title"] for r in history.history("movies").collect()] == ["b"]


def test_days_have_24_hours_in_every_time_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for name in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", name)
            # Clocks in New York went back on 7 November 2021.
            got = spark.range(1).select(F.unix_seconds(minus_days(F.timestamp_seconds(F.lit(1636502400)), 7))).first()[0]
            assert got == 1636502400 - 7 * 86400
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_changed_columns_keep_earlier_values(spark, workspace):
    _, history = workspace
    history.land("books", spark.createDataFrame([("a", 1, "20220101T000000Z")], "name string, pages bigint, ingest_id string"))
    history.land("books", spark.createDataFrame([("20220102T000000Z", "p", "b")], "ingest_id string, publisher string, name string"))
    assert rows_of(history.history("books").select("name", "pages", "publisher")) == [("a", 1, None), ("b", None, "p")]


def test_nothing_landed_gives_no_rows_in_the_known_columns(spark, workspace):
    _, history = workspace
    empty = spark.createDataFrame([], RAW_BOOKS)
    history.land("books", empty)
    assert history.current("books", like=empty.schema).collect() == []
    assert history.current("books", like=empty.schema).columns == empty.columns
    with pytest.raises(ValueError):
        history.history("books")
