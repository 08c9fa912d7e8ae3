"""Keyed upsert with MERGE semantics, for one delivery or a run of deliveries.

Semantics of applying one delivery to a table on key columns ``keys``:

* keys compare with ``=``, so a row with a null in any key column never matches
  and is always inserted;
* a delivery row whose key equals the key of stored rows replaces all columns of
  every such stored row (duplicate stored rows are all updated and all survive);
* delivery rows that match nothing are inserted, repeats included;
* nothing is deleted;
* two delivery rows matching the same stored row make the delivery ambiguous:
  it fails and the table keeps its state from before it.

Applying deliveries one by one rewrites the table once per delivery. Because a
key's stored row count is fixed by the first delivery that holds the key, and
its values by the last one, the whole sequence has a closed form that runs as
one set of aggregations and one join, whatever the number of deliveries:

* base = the first delivery (in order) holding the key; the stored table counts
  as a delivery before all others;
* if a later delivery holds the key twice or more, that delivery is ambiguous;
  the earliest ambiguous delivery and all after it are not applied;
* otherwise the key ends with ``count(base)`` copies of the row of the last
  delivery holding it, or with the base rows themselves when no later delivery
  holds it.

:func:`replay_upserts` computes that form; :func:`merge_into` is the one-delivery
case. Both are lazy apart from one small job that lists the deliveries and
finds the earliest ambiguous one (one row per delivery reaches the driver).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BASE_ORDER = ""  # sorts before every delivery id
_ORDER = "__delivery"
_COUNT = "__rows"
_FIRST = "__first"
_LAST = "__last"
_FIRST_COUNT = "__first_rows"


class AmbiguousMergeError(RuntimeError):
    """Several rows of one delivery matched the same stored key."""

    def __init__(self, delivery: str, message: str | None = None):
        super().__init__(message or f"delivery {delivery!r} has several rows for one stored key")
        self.delivery = delivery


@dataclass(frozen=True)
class ReplayResult:
    """Outcome of applying deliveries in order.

    ``table`` is the final table (lazy). ``failed`` is the first ambiguous
    delivery, which with all later ones was not applied, or ``None``.
    ``applied`` lists the delivery ids that were applied, in order.
    """

    table: DataFrame
    applied: list[str]
    failed: str | None


def _all_keys_present(keys: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])


def replay_upserts(
    deliveries: DataFrame,
    keys: list[str],
    order_col: str = "ingest_id",
    base: DataFrame | None = None,
) -> ReplayResult:
    """Apply every delivery in ``deliveries`` (grouped by ``order_col``) in
    ascending order onto ``base`` (empty when ``None``).

    The result has the columns of ``base`` if given, otherwise the columns of
    ``deliveries`` without ``order_col``. Extra delivery columns are ignored; a
    missing one raises, as MERGE does when the target has a column the source lacks.
    """
    columns = base.columns if base is not None else [c for c in deliveries.columns if c != order_col]
    missing = [c for c in columns if c not in deliveries.columns]
    if missing:
        raise ValueError(f"deliveries lack table columns {missing}")
    rows = deliveries.select(*[F.col(c) for c in columns], F.col(order_col).cast("string").alias(_ORDER))
    if base is not None:
        rows = base.select(*columns, F.lit(BASE_ORDER).alias(_ORDER)).unionByName(rows)

    keyed = rows.where(_all_keys_present(keys))
    unkeyed = rows.where(~_all_keys_present(keys))

    per_delivery = keyed.groupBy(*keys, _ORDER).agg(F.count(F.lit(1)).alias(_COUNT))
    firsts = per_delivery.groupBy(*keys).agg(F.min(_ORDER).alias(_FIRST))
    ambiguous = (
        per_delivery.join(firsts, keys)
        .groupBy(_ORDER)
        .agg(F.max((F.col(_ORDER) > F.col(_FIRST)) & (F.col(_COUNT) > 1)).alias("__ambiguous"))
    )
    # One row per delivery (metadata): which exist and which are ambiguous.
    status = rows.select(_ORDER).distinct().join(ambiguous, _ORDER, "left").collect()
    failures = [r[_ORDER] for r in status if r["__ambiguous"]]
    failed = min(failures) if failures else None
    applied = sorted(
        r[_ORDER] for r in status if r[_ORDER] != BASE_ORDER and (failed is None or r[_ORDER] < failed)
    )

    if failed is not None:
        keyed = keyed.where(F.col(_ORDER) < F.lit(failed))
        unkeyed = unkeyed.where(F.col(_ORDER) < F.lit(failed))
        per_delivery = per_delivery.where(F.col(_ORDER) < F.lit(failed))

    per_key = per_delivery.groupBy(*keys).agg(
        F.min(_ORDER).alias(_FIRST),
        F.max(_ORDER).alias(_LAST),
        F.min_by(_COUNT, _ORDER).alias(_FIRST_COUNT),
    )
    latest = keyed.join(per_key, keys).where(F.col(_ORDER) == F.col(_LAST))
    copies = F.when(F.col(_FIRST) == F.col(_LAST), F.lit(1)).otherwise(F.col(_FIRST_COUNT))
    final_keyed = latest.withColumn("__copy", F.explode(F.sequence(F.lit(1), copies))).select(*columns)
    table = final_keyed.unionByName(unkeyed.select(*columns))
    return ReplayResult(table=table, applied=applied, failed=failed)


def merge_into(target: DataFrame, source: DataFrame, keys: list[str]) -> DataFrame:
    """Upsert one delivery ``source`` into ``target`` on ``keys``.

    Raises :class:`AmbiguousMergeError` when two source rows match one stored key.
    """
    result = replay_upserts(source.withColumn(_ORDER + "_id", F.lit("delivery")), keys, _ORDER + "_id", target)
    if result.failed is not None:
        raise AmbiguousMergeError("delivery")
    return result.table


def delivery_changes(
    deliveries: DataFrame,
    keys: list[str],
    order_col: str = "ingest_id",
    base: DataFrame | None = None,
) -> DataFrame:
    """Per delivery: its row count, how many of its rows were inserted and how
    many stored rows it replaced, as the sequential upsert would report them.

    A delivery row is inserted when its key (all key columns non-null) was held
    by no earlier delivery (nor the base); rows with a null key are always
    inserted. The stored rows a delivery replaces are the stored rows of every
    key it holds that an earlier delivery holds: the count fixed by the first
    delivery holding the key. Deliveries from the first ambiguous one on are
    left out, as they are never applied.

    One aggregation per (key, delivery) feeds everything; the report has one
    row per delivery, so the cut at the first ambiguous delivery is a window
    over those few rows.
    """
    rows = deliveries.select(*keys, F.col(order_col).cast("string").alias(_ORDER))
    if base is not None:
        rows = base.select(*keys, F.lit(BASE_ORDER).alias(_ORDER)).unionByName(rows)
    per_delivery = (
        rows.groupBy(*keys, _ORDER)
        .agg(F.count(F.lit(1)).alias(_COUNT))
        .withColumn("__keyed", _all_keys_present(keys))
    )
    per_key = (
        per_delivery.where("__keyed")
        .groupBy(*keys)
        .agg(F.min(_ORDER).alias(_FIRST), F.min_by(_COUNT, _ORDER).alias(_FIRST_COUNT))
    )
    joined = per_delivery.join(per_key, keys, "left")
    later = F.col("__keyed") & (F.col(_ORDER) > F.col(_FIRST))
    report = (
        joined.groupBy(_ORDER)
        .agg(
            F.sum(_COUNT).cast("long").alias("rows"),
            F.sum(F.when(later, F.lit(0)).otherwise(F.col(_COUNT))).cast("long").alias("inserted"),
            F.sum(F.when(later, F.col(_FIRST_COUNT)).otherwise(F.lit(0))).cast("long").alias("updated"),
            F.max(later & (F.col(_COUNT) > 1)).alias("__ambiguous"),
        )
        .where(F.col(_ORDER) != F.lit(BASE_ORDER))
    )
    first_failed = F.min(F.when(F.col("__ambiguous"), F.col(_ORDER))).over(Window.partitionBy())
    return (
        report.withColumn("__failed", first_failed)
        .where(F.col("__failed").isNull() | (F.col(_ORDER) < F.col("__failed")))
        .select(F.col(_ORDER).alias(order_col), "rows", "inserted", "updated")
    )


def delivery_conflicts(deliveries: DataFrame, key: str, order_col: str = "ingest_id") -> DataFrame:
    """Keys that make an upsert fail or pile up copies: one row per delivery and key with its ``problem``.

    ``no_key`` rows never replace a stored one. Of keys that a delivery holds more
    than once, those that an earlier delivery also holds are ``ambiguous``, which stops
    a load, and the others ``repeated``, of which all copies are stored. Earlier
    deliveries count whether or not they could be applied.
    """
    counted = deliveries.groupBy(order_col, key).agg(F.count(F.lit(1)).alias("rows"))
    repeated = counted.where(F.col(key).isNotNull() & (F.col("rows") > 1))
    first = counted.join(repeated.select(key).distinct(), key, "left_semi").groupBy(key).agg(F.min(order_col).alias(_FIRST))
    judged = repeated.join(first, key).withColumn(
        "problem", F.when(F.col(_FIRST) < F.col(order_col), "ambiguous").otherwise("repeated")
    )
    unkeyed = counted.where(F.col(key).isNull()).withColumn("problem", F.lit("no_key"))
    return judged.drop(_FIRST).unionByName(unkeyed).select(order_col, key, "problem", "rows")
