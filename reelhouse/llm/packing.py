"""Documents packed into training sequences of one length, with little padding."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.llm.tables import stored
from reelhouse.llm.token_output import ROWS_AT_ONCE, tokenised
from reelhouse.llm.word_ids import vocabulary_type

CAPACITY = 2048
SPARE_SHARE = 256
RANKED_ROWS = 1 << 17
PLACED_SCHEMA = "length long, first_rank long, last_rank long, start long, piece_length long, first_sequence long, offset long"


class Placed(NamedTuple):
    """Where part of the pieces of one length lie.

    The pieces with `first_rank` to `last_rank` among those of `length` tokens have
    the tokens from `start` on, `piece_length` of them, at `offset` of successive
    sequences, from `first_sequence` on.
    """

    length: int
    first_rank: int
    last_rank: int
    start: int
    piece_length: int
    first_sequence: int
    offset: int


def shortest_pack_first(counts: dict[int, int], capacity: int) -> list[Placed]:
    """Pack `counts[length]` pieces of each length into sequences of `capacity` tokens.

    Lengths come longest first, and each piece goes to the shortest sequence. Sequences
    with the same contents are one pattern with a count, so that a step places many
    pieces, and the work depends on the number of lengths and not of documents.

    A piece that fits in no sequence begins one, while there are fewer than all tokens
    need and one SPARE_SHARE-th more. Then it is cut to fill the shortest one, and its rest
    waits for its turn among the shorter lengths. This bounds the padding whatever the
    lengths are, and few pieces are cut where they vary.
    """
    waiting: dict[int, list[tuple[int, int, int, int]]] = {k: [(k, 0, n, 0)] for k, n in counts.items() if k and n}
    total = sum(k * n for k, n in counts.items())
    unopened = -(-(total + total // SPARE_SHARE) // capacity)
    patterns: dict[int, list[tuple[int, int]]] = {capacity: [(0, unopened)]}  # by room: first sequence, count
    placed = []
    for length in range(capacity, 0, -1):
        for source, rank, count, start in waiting.pop(length, []):
            while count:
                begun = [room for room in patterns if room < capacity]
                room = max(begun, default=0)
                if room < length and capacity in patterns:
                    room = capacity
                room = room or max(patterns)
                first, free = patterns[room].pop()
                used, taken = min(free, count), min(room, length)
                if used < free:
                    patterns[room].append((first + used, free - used))
                if not patterns[room]:
                    del patterns[room]
                if taken < room:
                    patterns.setdefault(room - taken, []).append((first, used))
                placed.append(Placed(source, rank, rank + used - 1, start, taken, first, capacity - room))
                if taken < length:
                    waiting.setdefault(length - taken, []).append((source, rank, used, start + taken))
                rank, count = rank + used, count - used
    return placed


def _ranked(pieces: DataFrame) -> DataFrame:
    """`pieces` with their `rank` from 0 among those of equal length.

    Ranks are counted in parts of about RANKED_ROWS rows and then put one after
    another, so that a length which many documents share spreads over tasks.
    """
    parts = max(1, pieces.count() // RANKED_ROWS)
    split = pieces.withColumn("part", F.pmod(F.xxhash64("row"), F.lit(parts)))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = split.groupBy("length", "part").agg(F.count("*").alias("n"))
    offsets = sizes.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    within = F.row_number().over(Window.partitionBy("length", "part").orderBy("row", "start"))
    return split.withColumn("rank", within - 1).join(offsets, ["length", "part"]).select(
        "row", "length", F.col("start").alias("from"), (F.col("rank") + F.col("before")).alias("rank")
    )


def place_pieces(lengths: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Where the tokens of each `row` go, from its number of tokens `n`.

    Returns `row`, `start`, `length`, `sequence_id` and `offset`. Whole sequences are
    cut off first. Only the histogram of what is left, with up to `capacity` lengths,
    reaches the driver, and the patterns found there return as ranges of ranks.
    """
    starts = F.sequence(F.lit(0).cast("long"), F.col("n") - 1, F.lit(capacity).cast("long"))
    pieces = stored(_ranked(
        lengths.where("n > 0").select("row", "n", F.explode(starts).alias("start"))
        .select("row", "start", F.least(F.col("n") - F.col("start"), F.lit(capacity)).alias("length"))
    ))
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    patterns = lengths.sparkSession.createDataFrame(shortest_pack_first(counts, capacity), PLACED_SCHEMA)
    return pieces.join(F.broadcast(patterns), "length").where("rank BETWEEN first_rank AND last_rank").select(
        "row", (F.col("from") + F.col("start")).alias("start"), F.col("piece_length").alias("length"),
        (F.col("first_sequence") + F.col("rank") - F.col("first_rank")).alias("sequence_id"), "offset",
    )


def pack_documents(docs: DataFrame, tokenizer_json: str, end_id: int, capacity: int = CAPACITY, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """One row per piece of a document: `id`, `start`, `length`, `tokens`, `doc_tokens`, `sequence_id`, `offset`.

    A document is its text's ids and then `end_id`; a null text holds nothing else.
    `start` counts its ids before the piece, `tokens` holds the piece's ids (32-bit
    little-endian), and `offset` is its place in the sequence. Pieces fill a sequence
    without gaps, from 0. Rows that repeat an id, or have none, are packed like any others.
    """
    texts = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), F.col(text_col).alias("text")
    )
    dtype = vocabulary_type(tokenizer_json)
    width = np.dtype(dtype).itemsize
    tokens = stored(tokenised(texts, tokenizer_json, end_id))
    pieces = place_pieces(tokens.select("row", (F.length("tokens") / width).cast("long").alias("n")), capacity)
    place = ["start", "length", "sequence_id", "offset"]
    places = pieces.groupBy("row").agg(F.collect_list(F.struct(*place)).alias("pieces"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first in range(0, len(batch), ROWS_AT_ONCE):
                rows, found, ids = batch.iloc[first : first + ROWS_AT_ONCE], [], []
                for raw, pieces in zip(rows["tokens"], rows["pieces"], strict=True):
                    tokens = np.frombuffer(raw, dtype).astype("<u4")
                    for p in pieces:
                        found.append((*(p[name] for name in place), len(tokens)))
                        ids.append(tokens[p["start"] : p["start"] + p["length"]].tobytes())
                owners = rows["id"].repeat(rows["pieces"].map(len))
                yield pd.DataFrame(found, columns=[*place, "doc_tokens"]).assign(id=owners.array, tokens=ids)

    id_type = docs.schema[id_col].dataType.simpleString()
    return tokens.join(places, "row").select("id", "tokens", "pieces").mapInPandas(
        cut, f"id {id_type}, start long, length long, tokens binary, doc_tokens long, sequence_id long, offset long"
    )
