"""Exact medians that never gather a group's values into one task.

Spark's ``median`` keeps, per group, a map from each distinct value to its
count and merges the maps of a group in one task. With fine-grained values
(lengths in microseconds, sizes with decimals) a hot group's map grows with the
data. The operator here finds the same median in three bounded steps:

1. count each distinct (group, value): a distributed aggregation;
2. sum those counts per (group, bucket) for fixed-width value buckets and scan
   the buckets of each group in value order to find the bucket and local rank
   of the middle rank(s): a window over buckets, whose number is bounded by
   the value range divided by the width, not by the row count;
3. scan the distinct values of only the chosen buckets to read the value at
   that rank: a window over at most width / resolution values.

For n values the middle ranks are floor((n + 1) / 2) and floor(n / 2) + 1; the
median is the mean of the values there (the same value when n is odd).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def exact_median(
    df: DataFrame, value: Column, groups: list[str] | None = None, bucket_width: float = 1.0
) -> DataFrame:
    """Median of ``value`` per ``groups`` (one row when there are none): the
    group columns, ``n`` (non-null values) and ``median`` (double). Groups
    whose values are all null are left out."""
    groups = list(groups or [])
    values = df.select(*groups, value.alias("v")).where(F.col("v").isNotNull())
    distinct = values.groupBy(*groups, "v").agg(F.count(F.lit(1)).alias("c"))
    distinct = distinct.withColumn("b", F.floor(F.col("v") / F.lit(bucket_width)))

    per_bucket = distinct.groupBy(*groups, "b").agg(F.sum("c").alias("bc"))
    in_order = Window.partitionBy(*groups).orderBy("b").rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy(*groups)
    ranked = (
        per_bucket.withColumn("upto", F.sum("bc").over(in_order))
        .withColumn("n", F.sum("bc").over(whole))
        .withColumn("before", F.col("upto") - F.col("bc"))
    )
    wanted = ranked.select(
        *groups,
        "b",
        "n",
        "before",
        "upto",
        F.explode(
            F.array(
                F.struct(F.lit("lo").alias("side"), F.floor((F.col("n") + 1) / 2).alias("rank")),
                F.struct(F.lit("hi").alias("side"), (F.floor(F.col("n") / 2) + 1).alias("rank")),
            )
        ).alias("t"),
    ).where((F.col("t.rank") > F.col("before")) & (F.col("t.rank") <= F.col("upto")))
    targets = wanted.select(
        *[F.col(g).alias(f"__t_{g}") for g in groups],
        F.col("b").alias("__t_b"),
        "n",
        F.col("t.side").alias("side"),
        (F.col("t.rank") - F.col("before")).alias("local"),
    )

    # Null group values form a group of their own, so the join is null-safe.
    same = [F.col(g).eqNullSafe(F.col(f"__t_{g}")) for g in groups] + [F.col("b") == F.col("__t_b")]
    candidates = distinct.join(targets, same).select(*groups, "b", "v", "c", "n", "side", "local")
    in_bucket = Window.partitionBy(*groups, "b", "side").orderBy("v").rowsBetween(Window.unboundedPreceding, 0)
    picked = (
        candidates.withColumn("upto", F.sum("c").over(in_bucket))
        .where((F.col("local") > F.col("upto") - F.col("c")) & (F.col("local") <= F.col("upto")))
        .groupBy(*groups)
        .agg(
            F.first("n").alias("n"),
            F.max(F.when(F.col("side") == "lo", F.col("v"))).alias("lo"),
            F.max(F.when(F.col("side") == "hi", F.col("v"))).alias("hi"),
        )
    )
    return picked.select(
        *groups, F.col("n").cast("long"), ((F.col("lo") + F.col("hi")) / F.lit(2.0)).cast("double").alias("median")
    )
