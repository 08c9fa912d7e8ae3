"""Benchmark decontamination by word n-grams."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.tables import stored
from reelhouse.llm.url_filter import LOWER, UPPER

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WINDOW_WORDS = 10
# Words whose windows are built together. Each piece of a text also holds the words that the last of them need.
PIECE_WORDS = 10_000
# They are cut before A-Z are lower-cased, so here these belong to words.
_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]++[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]*+"
PIECES = f"(?=((?:{_WORD}){{1,{PIECE_WORDS + WINDOW_WORDS - 1}}}+))(?:{_WORD}){{1,{PIECE_WORDS}}}+"
# Hashes sent to every executor take some 40 bytes each there.
BROADCAST_HASHES = 2_000_000


def words(text: Column) -> Column:
    """ASCII letters and digits and all non-ASCII characters form words; A-Z are lower-cased."""
    lowered = F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)
    return F.array_remove(F.split(lowered, SEPARATORS), "")


def _windows(items: Column, length: int) -> Column:
    """Every run of `length` words that starts within the piece's own words."""
    count = F.least(F.size(items) - length + 1, F.lit(PIECE_WORDS))
    starts = F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda i: F.struct(
        i.alias("at"), F.lit(length).alias("length"), F.array_join(F.slice(items, i + 1, length), " ").alias("gram")
    ))


def benchmark_grams(benchmark: DataFrame, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """Distinct windows of all items with the items they occur in; a short item is one window."""
    split = benchmark.select(F.col(id_col).cast("string").alias("item"), F.array(words(F.col(text_col))).alias("w"))
    length = lambda w: F.least(F.size(w), F.lit(WINDOW_WORDS))
    grams = F.transform("w", lambda w: F.when(F.size(w) > 0, F.transform(
        F.sequence(F.lit(1), F.size(w) - length(w) + 1),
        lambda i: F.struct(length(w).alias("length"), F.array_join(F.slice(w, i, length(w)), " ").alias("gram")),
    )))[0]
    return split.select("item", F.explode(grams).alias("g")).groupBy("g.length", "g.gram").agg(
        F.collect_set("item").alias("items")
    )


def find_overlaps(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with the benchmark passages that it repeats.

    Returns `id`, `text_hash`, `n_words`, `n_hit` (words inside a hit), `spans` (start
    and length in words) and `items`, sorted as strings. Null texts have no words.

    Texts are cut into pieces that overlap by a window, so that a long text takes no
    more memory for its windows than a short one. Every window's hash is looked up among
    those of the benchmark, and the hits are then compared word by word. Up to
    BROADCAST_HASHES hashes go to every executor; more are joined by shuffling.
    """
    grams = stored(benchmark_grams(benchmark))
    hashes = stored(grams.select(F.xxhash64("gram").alias("known")).distinct())
    lengths = [r["length"] for r in grams.select("length").distinct().collect()]
    known = F.broadcast(hashes) if hashes.count() <= BROADCAST_HASHES else hashes
    # A text of up to two characters a word is one piece in any case.
    pieces = F.when(F.length(text_col) > 2 * PIECE_WORDS, F.regexp_extract_all(text_col, F.lit(PIECES), F.lit(1))).otherwise(F.array(text_col))
    cut = docs.select(
        F.col(id_col).alias("id"), F.xxhash64(F.col(text_col)).alias("text_hash"),
        F.posexplode_outer(pieces).alias("piece", "part"),
    ).select("id", "text_hash", F.coalesce("piece", F.lit(0)).alias("piece"), words(F.col("part")).alias("w"))
    # One row per piece without a window counts its words.
    summary = F.struct(F.lit(-1).alias("at"), F.least(F.size("w"), F.lit(PIECE_WORDS)).alias("length"), F.lit(None).cast("string").alias("gram"))
    windows = cut.select("id", "text_hash", "piece", F.inline(F.concat(F.array(summary), *[_windows(F.col("w"), n) for n in sorted(lengths)])))
    counted = F.col("at") < 0
    likely = windows.withColumn("hash", F.when(~counted, F.xxhash64("gram"))).join(known, F.col("hash") == F.col("known"), "left").where(
        counted | F.col("known").isNotNull()
    )
    # No gram holds a blank at its start, so the counting rows match none and spread over all tasks.
    key = F.coalesce("gram", F.concat(F.lit(" "), F.col("text_hash").cast("string")))
    found = likely.withColumn("key", key).join(
        grams.select(F.col("gram").alias("key"), "items"), "key", "left"
    ).where(counted | F.col("items").isNotNull())
    start = (F.col("piece") * PIECE_WORDS + F.col("at")).alias("start")
    per_text = found.groupBy("id", "text_hash").agg(
        F.count(F.when(counted & (F.col("piece") == 0), 1)).alias("_rows"),
        F.sum(F.when(counted, F.col("length").cast("long"))).alias("_words"),
        F.array_sort(F.collect_set(F.when(~counted, F.struct(start, "length")))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
    ).select("id", "text_hash", F.expr("_words div _rows").alias("n_words"), "_rows", "spans", "items")
    covered = F.aggregate(
        "spans",
        F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("total")),
        lambda s, x: F.struct(
            F.greatest(s["end"], x["start"] + x["length"]).alias("end"),
            (s["total"] + F.greatest(F.lit(0), x["start"] + x["length"] - F.greatest(s["end"], x["start"]))).alias("total"),
        ),
        lambda s: s["total"],
    )
    return per_text.withColumn("n_hit", covered).withColumn("_row", F.explode(F.sequence(F.lit(1).cast("long"), "_rows"))).drop("_row", "_rows")


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`docs` without the documents that repeat a benchmark window."""
    bad = find_overlaps(docs, benchmark, id_col, text_col).where("n_hit > 0").select(
        F.col("id").alias("_id"), F.col("text_hash").alias("_hash")
    ).distinct()
    return docs.join(bad, docs[id_col].eqNullSafe(bad["_id"]) & (F.xxhash64(docs[text_col]) == bad["_hash"]), "left_anti")
