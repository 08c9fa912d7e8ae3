"""Bucketed exact median against a plain sort."""

import statistics

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reelhouse.operators.quantiles import exact_median

values = st.lists(
    st.tuples(st.sampled_from(["a", "b", None]), st.one_of(st.none(), st.integers(-50, 50).map(lambda x: x / 4))),
    max_size=40,
)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values, st.sampled_from([0.5, 3.0, 100.0]))
def test_grouped_median_equals_sorted_middle(spark, rows, width):
    df = spark.createDataFrame(rows, "g string, x double")
    got = {r["g"]: (r["n"], r["median"]) for r in exact_median(df, F.col("x"), ["g"], width).collect()}
    expected = {}
    for group in {g for g, _ in rows}:
        xs = [x for g, x in rows if g == group and x is not None]
        if xs:
            expected[group] = (len(xs), statistics.median(xs))
    assert got == expected


def test_global_median_of_even_count(spark):
    df = spark.createDataFrame([(2.0,), (9.0,), (10.0,), (100.0,)], "x double")
    assert [tuple(r) for r in exact_median(df, F.col("x"), bucket_width=5.0).collect()] == [(4, 9.5)]
