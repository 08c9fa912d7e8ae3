"""Keyed upsert: hand-worked cases and the closed form against a sequential
dictionary-free replay written plainly in Python."""

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from reelhouse.operators.merge import AmbiguousMergeError, delivery_changes, merge_into, replay_upserts

# Keys, values and delivery ids below are made up for the tests.
SCHEMA = "k string, v string, d string"


def table(spark, rows):
    return spark.createDataFrame(rows, "k string, v string")


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_update_and_insert(spark):
    target = table(spark, [("1", "a"), ("2", "b")])
    source = table(spark, [("2", "c"), ("3", "d")])
    assert rows_of(merge_into(target, source, ["k"])) == [("1", "a"), ("2", "c"), ("3", "d")]


def test_two_column_key_with_one_equal_column_inserts(spark):
    target = spark.createDataFrame([("1", "x", "a")], "k string, j string, v string")
    source = spark.createDataFrame([("1", "y", "b")], "k string, j string, v string")
    assert rows_of(merge_into(target, source, ["k", "j"])) == [("1", "x", "a"), ("1", "y", "b")]


def test_null_keys_never_match(spark):
    target = table(spark, [(None, "a")])
    source = table(spark, [(None, "b")])
    assert rows_of(merge_into(target, source, ["k"])) == [(None, "a"), (None, "b")]


def test_two_source_rows_for_one_stored_key_fail(spark):
    target = table(spark, [("1", "a")])
    source = table(spark, [("1", "b"), ("1", "c")])
    with pytest.raises(AmbiguousMergeError):
        merge_into(target, source, ["k"])


def test_two_source_rows_for_a_new_key_are_both_inserted(spark):
    target = table(spark, [("1", "a")])
    source = table(spark, [("2", "b"), ("2", "c")])
    assert rows_of(merge_into(target, source, ["k"])) == [("1", "a"), ("2", "b"), ("2", "c")]


def test_two_stored_rows_are_both_updated(spark):
    target = table(spark, [("1", "a"), ("1", "b")])
    source = table(spark, [("1", "c")])
    assert rows_of(merge_into(target, source, ["k"])) == [("1", "c"), ("1", "c")]


def sequential(deliveries):
    """Apply deliveries one at a time, as MERGE would; stop at an ambiguous one."""
    stored = []
    for d in sorted({row[2] for row in deliveries}):
        batch = [(k, v) for k, v, dd in deliveries if dd == d]
        per_key = {}
        for k, _ in batch:
            if k is not None:
                per_key[k] = per_key.get(k, 0) + 1
        stored_keys = {k for k, _ in stored if k is not None}
        if any(per_key.get(k, 0) > 1 for k in stored_keys):
            return stored, d
        replacement = {k: v for k, v in batch if k is not None and k in stored_keys}
        stored = [(k, replacement.get(k, v)) if k in replacement else (k, v) for k, v in stored]
        stored += [(k, v) for k, v in batch if k is None or k not in stored_keys]
    return stored, None


delivery_rows = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c", None]), st.sampled_from(["x", "y", "z"]), st.sampled_from(["d1", "d2", "d3"])),
    max_size=12,
)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(delivery_rows)
def test_replay_equals_sequential_application(spark, rows):
    expected, failed = sequential(rows)
    result = replay_upserts(spark.createDataFrame(rows, SCHEMA), ["k"], "d")
    assert result.failed == failed
    assert rows_of(result.table) == sorted(expected, key=repr)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(delivery_rows)
def test_delivery_changes_equal_sequential_counts(spark, rows):
    report = {r[0]: tuple(r[1:]) for r in delivery_changes(spark.createDataFrame(rows, SCHEMA), ["k"], "d").collect()}
    stored = []
    expected = {}
    for d in sorted({row[2] for row in rows}):
        batch = [(k, v) for k, v, dd in rows if dd == d]
        stored_keys = [k for k, _ in stored if k is not None]
        keys_in_batch = {k for k, _ in batch if k is not None}
        if any(sum(1 for k, _ in batch if k == key) > 1 for key in set(stored_keys)):
            break
        inserted = sum(1 for k, _ in batch if k is None or k not in stored_keys)
        updated = sum(1 for k in stored_keys if k in keys_in_batch)
        expected[d] = (len(batch), inserted, updated)
        stored, _ = sequential([(k, v, "0") for k, v in stored] + [(k, v, "1") for k, v in batch])
    assert report == expected


def test_replay_is_idempotent_for_unique_keys(spark):
    base = table(spark, [("1", "a"), ("2", "b")])
    delivery = spark.createDataFrame([("2", "c", "d1"), ("3", "d", "d1")], SCHEMA)
    once = replay_upserts(delivery, ["k"], "d", base=base).table
    twice = replay_upserts(delivery, ["k"], "d", base=once).table
    assert rows_of(once) == rows_of(twice)
