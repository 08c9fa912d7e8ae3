"""Sources whose largest documents exceed what a block of documents can offset."""

import pytest
from pyspark.sql import functions as F

from reelhouse.llm import mixing


@pytest.mark.parametrize("large", [60_000, 100_000])
def test_large_documents_leave_the_source_on_target(spark, large):
    # Source a is taken at a rate just above a half; three of its documents outweigh their blocks.
    small = spark.range(16_000).select(
        F.col("id").alias("doc_id"), F.when(F.col("id") % 2 == 0, "a").otherwise("b").alias("source"),
        F.repeat(F.lit("w "), (F.col("id") * 37 % 90 + 1).cast("int")).alias("text"),
    )
    huge = spark.range(3).select(
        (F.col("id") + 20_000).alias("doc_id"), F.lit("a").alias("source"), F.repeat(F.lit("w "), F.lit(large)).alias("text")
    )
    plan = mixing.plan_copies(small.union(huge), weights=(1, 2))
    assert plan.count() == 16_003
    assert plan.where("copies < 0 or copies > 3").count() == 0
    for r in plan.groupBy("source").agg(F.sum(F.col("size") * F.col("copies")).alias("taken"), F.first("target").alias("target")).collect():
        assert r["taken"] == pytest.approx(r["target"], rel=0.0005)
