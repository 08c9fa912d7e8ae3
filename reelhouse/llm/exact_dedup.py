"""Exact deduplication against a minimal perfect hash of known digests."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.tables import stored

KEYS_PER_BUCKET = 4


def text_digest(text: Column) -> Column:
    """SHA-256 of the UTF-8 text in lowercase hex; null counts as empty."""
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def _bucket(digest: Column, buckets: int) -> Column:
    return F.pmod(F.xxhash64(digest), F.lit(buckets))


def _slot(seed: int, digest: str, slots: int) -> int:
    """The slot of a digest, as Spark's `xxhash64` and `pmod` give it."""
    hashed = xxhash.xxh64_intdigest(f"{seed}:{digest}", 42)
    return (hashed - (1 << 64) if hashed >> 63 else hashed) % slots


def _seed(digests: list[str]) -> int:
    """The first seed that sends each of n digests to its own slot of n."""
    n, seed = len(digests), 0
    while True:
        taken = 0
        for digest in digests:
            bit = 1 << _slot(seed, digest, n)
            if taken & bit:
                break
            taken |= bit
        else:
            return seed
        seed += 1


def _filled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Choose each bucket's seed and put its entries in slot order."""
    for batch in batches:
        seeds, slots = [], []
        for entries in batch["entries"]:
            seed = _seed([e["digest"] for e in entries])
            seeds.append(seed)
            slots.append(sorted(entries, key=lambda e: _slot(seed, e["digest"], len(entries))))
        yield pd.DataFrame({"bucket": batch["bucket"], "seed": seeds, "slots": slots})


class DigestIndex:
    """Known digests with the row that stays for each of them.

    Every bucket of about four digests has a seed under which they fill as many
    slots without a gap. A slot holds the full digest, the id that stays
    and the number of rows, so a lookup reads one slot and compares all bytes.
    """

    def __init__(self, table: DataFrame, buckets: int):
        self.table, self.buckets = table, buckets

    @classmethod
    def build(cls, winners: DataFrame) -> DigestIndex:
        """Index `winners` (digest, keep_id, group_size), whose digests are distinct."""
        winners = stored(winners)
        buckets = max(1, winners.count() // KEYS_PER_BUCKET)
        entry = F.struct("digest", "keep_id", "group_size")
        grouped = winners.groupBy(_bucket(F.col("digest"), buckets).alias("bucket")).agg(F.collect_list(entry).alias("entries"))
        slot = f"struct<digest:string,keep_id:{winners.schema['keep_id'].dataType.simpleString()},group_size:bigint>"
        return cls(stored(grouped.mapInPandas(_filled, f"bucket bigint, seed bigint, slots array<{slot}>")), buckets)

    def look_up(self, rows: DataFrame) -> DataFrame:
        """Add `found`, the slot of each row's `digest`; null where the digest is unknown."""
        hashed = F.xxhash64(F.concat_ws(":", F.col("seed").cast("string"), "digest"))
        slot = F.get("slots", F.pmod(hashed, F.size("slots")).cast("int"))
        return (
            rows.withColumn("bucket", _bucket(F.col("digest"), self.buckets))
            .join(self.table, "bucket", "left")
            .withColumn("found", slot)
            .withColumn("found", F.when(F.col("found.digest") == F.col("digest"), F.col("found")))
            .drop("bucket", "seed", "slots")
        )


def _winners(rows: DataFrame) -> DataFrame:
    return rows.groupBy("digest").agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size"))


def group_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with its group of equal texts and the id that stays.

    Returns `id`, `keep_id`, `group_size`, `kept` and `digest`. The largest id of
    a group stays; null ids lose to all others. Rows that repeat an id and
    its text are marked alike.

    Every distinct digest is indexed, and each document takes its group from the slot
    whose digest equals its own in all bytes.
    """
    rows = stored(docs.select(F.col(id_col).alias("id"), text_digest(F.col(text_col)).alias("digest")))
    index = DigestIndex.build(_winners(rows))
    return index.look_up(rows).select(
        "id", "found.keep_id", "found.group_size", "digest"
    ).withColumn("kept", F.col("id").eqNullSafe(F.col("keep_id")))


def remove_known(docs: DataFrame, index: DigestIndex, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Of new documents, the ids that stay: texts unknown to `index`, once each."""
    rows = docs.select(F.col(id_col).alias("id"), text_digest(F.col(text_col)).alias("digest"))
    return _winners(index.look_up(rows).where("found is null")).select(F.col("keep_id").alias("id"), "digest")
