"""The full refresh runs twice over the same deliveries without losing history."""

import uuid

import pytest
from pyspark.sql import functions as F

from reelhouse.operators.merge import AmbiguousMergeError
from reelhouse.plans.pipeline import ANSWER_TABLES, full_refresh
from reelhouse.sources.landing import DeliveryHistory
from reelhouse.storage.tables import Warehouse, storage_root


def test_refresh_twice_keeps_history_and_answers(spark, data_dir):
    root = f"{storage_root(spark)}/tests/{uuid.uuid4().hex}"
    warehouse, history = Warehouse(spark, f"{root}/warehouse"), DeliveryHistory(spark, f"{root}/raw")
    folder = f"{data_dir}/sf0.001"
    first = {r["table_name"]: r["rows"] for r in full_refresh(spark, folder, warehouse, history).collect()}
    books_history = history.history("books").count()
    second = {r["table_name"]: r["rows"] for r in full_refresh(spark, folder, warehouse, history).collect()}
    assert first == second
    assert history.history("books").count() == books_history
    assert history.deliveries("streams").count() == 1
    assert history.history("streams").count() == first["stream.streams"]
    assert history.expire("1960-01-01 00:00:00", 30).where("kept IS NULL").count() == 0
    assert all(second[name] >= 1 for name in ANSWER_TABLES)
    raw_books = spark.read.parquet(f"{folder}/books.parquet")
    assert history.deliveries("books").count() == raw_books.select("ingest_id").distinct().count()
    assert spark.table("vendor.books").where(F.col("name").isNotNull()).count() > 0


def test_refresh_answers_from_the_state_before_an_ambiguous_delivery(spark, data_dir):
    root = f"{storage_root(spark)}/tests/{uuid.uuid4().hex}"
    warehouse, history = Warehouse(spark, f"{root}/warehouse"), DeliveryHistory(spark, f"{root}/raw")
    with pytest.raises(AmbiguousMergeError, match="vendor.books"):
        full_refresh(spark, f"{data_dir}/odd", warehouse, history)
    assert warehouse.table("vendor.books").count() > 0
    assert all(warehouse.table(name).count() >= 1 for name in ANSWER_TABLES)
