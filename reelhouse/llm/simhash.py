"""Near-duplicate groups by SimHash fingerprints and bit-sliced comparison."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from reelhouse.llm.tables import stored

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
PIECE_ROWS = 1 << 16
BLOCK = 1024
TILE_PAIRS = 1 << 22


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Majority of the shingles' hash bits, as a signed long; 0 for a text without words.

    Words are runs of characters other than ASCII white space, with A-Z lower-cased. A
    text shorter than a shingle is one shingle.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1)).tolist()
    ends = ends[min(shingle_words, len(words)) - 1 :].tolist()
    digest, ones = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for at in range(0, len(ends), PIECE_ROWS):
        cut = slice(at, at + PIECE_ROWS)
        hashes = np.array([digest(joined[a:b], 42) for a, b in zip(starts[cut], ends[cut], strict=False)], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(ones * 2 > len(ends), bitorder="little")
    return int(bits.view("<i8")[0])


@F.pandas_udf(LongType())
def _fingerprints(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for texts in batches:
        yield pd.Series([fingerprint(t) for t in texts], dtype="int64")


def _planes(values: np.ndarray) -> np.ndarray:
    """Bit k of all values in row k, 64 values to a word."""
    bits = np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").T
    padded = np.zeros((64, -(-len(values) // 64) * 64), np.uint8)
    padded[:, : len(values)] = bits
    return np.packbits(padded, axis=1, bitorder="little").view(np.uint64)


def close_pairs(queries: np.ndarray, planes: np.ndarray, members: int, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs of queries and members that differ in at most `radius` bits.

    Distances are counted for 64 members at once: each plane of differences is added
    to the counters' bit planes with carries. Counters start so that passing the radius
    overflows them, and the block is left once every counter has overflowed.
    """
    digits = (radius + 1).bit_length()
    shape, full = (len(queries), planes.shape[1]), np.uint64(2**64 - 1)
    start = 2**digits - radius - 1
    counter = [np.full(shape, full if start >> d & 1 else 0, np.uint64) for d in range(digits)]
    beyond = np.zeros(shape, np.uint64)
    for k in range(64):
        flip = np.where(queries >> np.uint64(k) & np.uint64(1), full, np.uint64(0))
        carry = planes[k][None, :] ^ flip[:, None]
        for d in range(digits):
            carried = counter[d] & carry
            counter[d] ^= carry
            carry = carried
        beyond |= carry
        if k % 8 == 7 and (beyond == full).all():
            return np.empty(0, np.int64), np.empty(0, np.int64)
    near = np.unpackbits((~beyond).view(np.uint8), axis=1, bitorder="little")[:, :members]
    return np.nonzero(near)


def local_groups(values: np.ndarray, radius: int) -> np.ndarray:
    """For each distinct value, the position of its group's smallest member."""
    planes, label = _planes(values), np.arange(len(values))
    step = max(1, TILE_PAIRS // len(values))
    for at in range(0, len(values), step):
        left, right = close_pairs(values[at : at + step], planes, len(values), radius)
        left = left + at
        while len(left):
            a, b = label[left], label[right]
            apart = a != b
            left, right, a, b = left[apart], right[apart], a[apart], b[apart]
            np.minimum.at(label, np.maximum(a, b), np.minimum(a, b))
            while (label[label] != label).any():
                label = label[label]
    return label


def _bucket_links(radius: int):
    """Links that join up each group of close fingerprints in a partition sorted by key."""
    def links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def compare(values: np.ndarray) -> pd.DataFrame:
            values = np.unique(values)
            group = local_groups(values.view(np.uint64), radius)
            linked = group != np.arange(len(values))
            return pd.DataFrame({"a": values[linked], "b": values[group[linked]]})

        keys, values = np.empty(0, np.int64), np.empty(0, np.int64)
        for batch in batches:
            keys = np.concatenate((keys, batch["key"].to_numpy()))
            values = np.concatenate((values, batch["fp"].to_numpy()))
            whole = int(np.searchsorted(keys, keys[-1]))
            yield from map(compare, _blocks(keys[:whole], values[:whole]))
            keys, values = keys[whole:], values[whole:]
        yield from map(compare, _blocks(keys, values))
    return links


def _blocks(keys: np.ndarray, values: np.ndarray) -> Iterator[np.ndarray]:
    """Whole buckets of two or more, put together up to about BLOCK fingerprints."""
    if not len(keys):
        return
    edges = np.concatenate(([0], np.flatnonzero(np.diff(keys)) + 1, [len(keys)]))
    sizes = np.diff(edges)
    shared = np.repeat(sizes > 1, sizes)
    values, sizes = values[shared], sizes[sizes > 1]
    if len(sizes):
        ends = np.cumsum(sizes)
        cuts = ends[np.flatnonzero(np.diff(ends // BLOCK, append=-1))]
        yield from (part for part in np.split(values, cuts) if len(part))


def _connected(links: DataFrame) -> DataFrame:
    """Each linked node `fp` with `root`, the smallest node it can reach.

    Every node hooks on to the smallest of its neighbours, in turns over the larger
    and the smaller ones, until only stars remain.
    """
    edges, before = stored(links.where("a <> b").distinct()), None
    while True:
        both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        larger = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).union(
            low.where("low < a").select("a", F.col("low").alias("b"))
        ).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(least, "a").where("b <> low").select("b", "low").union(least).toDF("a", "b").where("a <> b").distinct()
        edges = stored(smaller)
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("fp"), F.col("b").alias("root"))
        before = state


def _keys(rows: int, radius: int) -> list[int]:
    """Masks of which any two fingerprints within the radius share at least one part.

    With radius + s stripes, s of them are untouched. More stripes make longer keys
    as the corpus grows, which keeps buckets of unrelated fingerprints short.
    """
    for spare in (2, 3, 4):
        stripes = radius + spare
        bounds = [64 * i // stripes for i in range(stripes + 1)]
        if rows >> (64 * spare // stripes) < 64:
            break
    parts = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(bounds, bounds[1:], strict=False)]
    return [sum(chosen) for chosen in combinations(parts, spare)]


def near_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", radius: int = MAX_DISTANCE) -> DataFrame:
    """One row per document: `id`, `fp`, `root` and `component_id`.

    Documents whose fingerprints differ in at most `radius` bits are linked.
    `component_id` is the smallest id a document can reach, itself included, and `root`
    the smallest fingerprint. Null ids count only where a group has no other.

    Equal fingerprints are compared once. The others meet in buckets of equal key
    bits, of which every linked pair shares at least one, so no link is lost.
    """
    rows = stored(docs.select(F.col(id_col).alias("id"), _fingerprints(F.col(text_col)).alias("fp")))
    distinct = stored(rows.groupBy("fp").agg(F.min("id").alias("low")))
    masks = _keys(distinct.count(), radius)
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keyed = distinct.select("fp", F.explode(F.array(*[
        F.xxhash64(F.lit(i), F.col("fp").bitwiseAND(F.lit(m).cast("long"))) for i, m in enumerate(signed)
    ])).alias("key"))
    links = keyed.repartition("key").sortWithinPartitions("key").mapInPandas(_bucket_links(radius), "a long, b long")
    roots = _connected(links)
    placed = distinct.join(roots, "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    lowest = placed.groupBy("root").agg(F.min("low").alias("component_id"))
    groups = placed.join(lowest, "root").select("fp", "root", "component_id")
    return rows.join(groups, "fp").select("id", "fp", "root", "component_id")


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", radius: int = MAX_DISTANCE) -> DataFrame:
    """`docs` with one document of each near-duplicate group, that of the smallest id."""
    kept = near_groups(docs, id_col, text_col, radius).where("id <=> component_id").groupBy("root").agg(
        F.min(F.struct("id", "fp")).alias("k")
    ).select(F.col("k.id").alias("_id"), F.col("k.fp").alias("_fp"))
    once = docs.join(kept, docs[id_col].eqNullSafe(kept["_id"]))
    # Rows that repeat an id can hold several texts; the fingerprint tells them apart.
    return once.where(_fingerprints(F.col(text_col)) == F.col("_fp")).dropDuplicates(["_id", "_fp"]).drop("_id", "_fp")
