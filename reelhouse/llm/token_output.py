"""Token ids in files coded with an interleaved range asymmetric numeral system."""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from reelhouse.llm.tables import stored
from reelhouse.llm.word_ids import text_encoder, vocabulary_type

SCALE_BITS = 20
LANES = 512
CHECKPOINT_STEPS = 256
BLOCK_TOKENS = 1 << 18
ROWS_AT_ONCE = 500
LOW = np.uint64(1 << 31)
BLOCK_SCHEMA = (
    "part int, first_token long, ids array<long>, lengths array<long>, "
    "words binary, checkpoints binary, tokens long, crc long"
)


def scaled_frequencies(counts: np.ndarray) -> np.ndarray:
    """Counts as shares of 2**SCALE_BITS, at least 1 for every symbol that occurs."""
    total = 1 << SCALE_BITS
    seen = counts > 0
    room = total - int(seen.sum())
    if room < 0:
        raise ValueError(f"more than {total} distinct symbols")
    scaled = np.where(seen, 1 + (counts * (room / max(1, counts.sum()))).astype(np.int64), 0)
    scaled[int(scaled.argmax())] += total - int(scaled.sum())
    return scaled


class RangeCoder:
    """Codes symbols in LANES interleaved states that share one frequency table.

    Symbol i belongs to lane i mod LANES. States keep 31 to 63 bits and move 32 bits at
    a time. Coding runs backwards, so that decoding runs forwards. Every
    CHECKPOINT_STEPS symbols per lane the states and the place in the stream are
    saved, and decoding can start at any of these checkpoints.
    """

    def __init__(self, frequencies: np.ndarray):
        self.frequency = frequencies.astype(np.uint64)
        self.start = np.concatenate(([0], np.cumsum(frequencies)[:-1])).astype(np.uint64)
        self.symbol = np.repeat(np.arange(len(frequencies), dtype=np.uint32), frequencies)

    def encode(self, symbols: np.ndarray) -> tuple[bytes, bytes]:
        """The stream of 32-bit words and its checkpoints."""
        state, out, marks, written = np.full(LANES, LOW, np.uint64), [], [], 0
        steps = -(-len(symbols) // LANES)
        for step in range(steps - 1, -1, -1):
            row = symbols[step * LANES : (step + 1) * LANES]
            x, f = state[: len(row)], self.frequency[row]
            full = x >= f << np.uint64(63 - SCALE_BITS)
            out.append((x[full] & np.uint64(0xFFFFFFFF)).astype("<u4"))
            written += len(out[-1])
            x = np.where(full, x >> np.uint64(32), x)
            state[: len(row)] = (x // f << np.uint64(SCALE_BITS)) + x % f + self.start[row]
            if step % CHECKPOINT_STEPS == 0:
                marks.append(np.concatenate((np.array([written], np.uint64), state)))
        words = np.concatenate(out[::-1]) if out else np.empty(0, "<u4")
        for mark in marks:
            mark[0] = len(words) - int(mark[0])
        return words.tobytes(), b"".join(m.tobytes() for m in marks[::-1])

    def decode(self, words: bytes, checkpoints: bytes, count: int, checkpoint: int = 0) -> np.ndarray:
        """All symbols from the given checkpoint on."""
        first = checkpoint * CHECKPOINT_STEPS * LANES
        result = np.empty(max(0, count - first), np.uint32)
        if not len(result):
            return result
        stream = np.frombuffer(words, "<u4").astype(np.uint64)
        mark = np.frombuffer(checkpoints, "<u8").reshape(-1, LANES + 1)[checkpoint]
        at, state = int(mark[0]), mark[1:].astype(np.uint64)
        for begin in range(0, len(result), LANES):
            x = state[: min(LANES, len(result) - begin)]
            slot = x & np.uint64((1 << SCALE_BITS) - 1)
            row = self.symbol[slot]
            x = self.frequency[row] * (x >> np.uint64(SCALE_BITS)) + slot - self.start[row]
            low = np.flatnonzero(x < LOW)
            x[low] = x[low] << np.uint64(32) | stream[at : at + len(low)]
            at += len(low)
            state[: len(x)] = x
            result[begin : begin + len(x)] = row
        return result


def tokenised(docs: DataFrame, model: str, end_id: int) -> DataFrame:
    """The columns of `docs` with the ids of its column `text` and `end_id` as binary `tokens`.

    Ids have the width that `id_type` gives for the tokenizer's vocabulary.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = text_encoder(model)
        end = np.array([end_id], encoder.dtype).tobytes()
        for batch in batches:
            tokens = encoder.encode(text.as_py() for text in batch["text"])
            for first in range(0, len(batch), ROWS_AT_ONCE):
                rows = batch.slice(first, ROWS_AT_ONCE)
                ids = pa.array([ids + end for ids in islice(tokens, len(rows))], pa.binary())
                yield pa.RecordBatch.from_arrays([*rows.columns[:-1], ids], [*rows.schema.names[:-1], "tokens"])

    kept = [f for f in docs.schema if f.name != "text"]
    return docs.select(*[f.name for f in kept], "text").mapInArrow(run, StructType([*kept, StructField("tokens", BinaryType())]))


def _counted(dtype: str) -> Callable:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for first in range(0, len(batch), ROWS_AT_ONCE):
                found = np.bincount(np.frombuffer(b"".join(batch["tokens"].iloc[first : first + ROWS_AT_ONCE]), dtype))
                if len(found) > len(total):
                    total = np.pad(total, (0, len(found) - len(total)))
                total[: len(found)] += found
        seen = np.flatnonzero(total)
        yield pd.DataFrame({"token": seen, "n": total[seen]})
    return run


def write_tokens(docs: DataFrame, tokenizer_json: str, path: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Tokenise every text and write the ids to `path` in ascending order of `id_col`.

    `end_id` ends every document; a null text holds nothing else. `path` gets `blocks`,
    rows of whole documents with about BLOCK_TOKENS ids each, and `frequencies`, the
    table that all blocks share. Blocks decode independently and carry a checksum.
    Spark commits the files, so lost tasks leave nothing behind.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    ids = stored(tokenised(texts, tokenizer_json, end_id))
    dtype = vocabulary_type(tokenizer_json)
    width = np.dtype(dtype).itemsize
    ids.mapInPandas(_counted(dtype), "token long, n long").groupBy("token").agg(F.sum("n").alias("n")).write.parquet(f"{path}/frequencies")
    shared = ids.sparkSession.sparkContext.broadcast(_frequencies(ids.sparkSession, path))

    def coded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        coder, first = RangeCoder(shared.value), 0
        held: list[tuple] = []

        def block() -> pd.DataFrame:
            nonlocal first
            symbols = np.frombuffer(b"".join(tokens for _, _, tokens in held), dtype).astype("<u4")
            words, marks = coder.encode(symbols)
            row = (held[0][0], first, [i for _, i, _ in held], [len(t) // width for _, _, t in held],
                   words, marks, len(symbols), zlib.crc32(symbols.tobytes()))
            first += len(symbols)
            held.clear()
            return pd.DataFrame([row], columns=[c.split()[0] for c in BLOCK_SCHEMA.split(", ")])

        size = 0
        for batch in batches:
            for part, doc, tokens in zip(batch["part"], batch["id"].astype(object), batch["tokens"], strict=True):
                held.append((part, None if pd.isna(doc) else int(doc), tokens))
                size += len(tokens) // width
                if size >= BLOCK_TOKENS:
                    yield block()
                    size = 0
        if held:
            yield block()

    (
        ids.repartitionByRange("id").sortWithinPartitions("id", "tokens")
        .select(F.spark_partition_id().alias("part"), "id", "tokens")
        .mapInPandas(coded, BLOCK_SCHEMA).write.parquet(f"{path}/blocks")
    )


def _frequencies(spark, path: str) -> np.ndarray:
    """The shared table; its length is bounded by the vocabulary."""
    rows = spark.read.schema("token long, n long").parquet(f"{path}/frequencies").toPandas()
    counts = np.zeros(int(rows["token"].max()) + 1 if len(rows) else 1, np.int64)
    counts[rows["token"]] = rows["n"]
    return scaled_frequencies(counts)


def read_tokens(spark, path: str) -> DataFrame:
    """One row per document from the files: `id`, `start`, `n_tokens`, `tokens` (32-bit little-endian ids).

    `start` counts the ids of all documents before it. Fails on a block whose
    ids don't match their checksum.
    """
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(f"{path}/blocks")
    shared = spark.sparkContext.broadcast(_frequencies(spark, path))

    def decoded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        coder = RangeCoder(shared.value)
        for batch in batches:
            for b in batch.itertuples(index=False):
                raw = coder.decode(b.words, b.checkpoints, b.tokens).astype("<u4").tobytes()
                if zlib.crc32(raw) != b.crc:
                    raise ValueError(f"checksum of the block at {b.first_token} in part {b.part} does not match")
                ends = np.cumsum(b.lengths)
                starts = ends - b.lengths
                yield pd.DataFrame({
                    "part": b.part, "id": pd.array([None if pd.isna(i) else int(i) for i in b.ids], "Int64"),
                    "start": b.first_token + starts, "n_tokens": b.lengths,
                    "tokens": [raw[4 * s : 4 * e] for s, e in zip(starts, ends, strict=True)],
                })

    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = blocks.groupBy("part").agg(F.sum("tokens").alias("total")).select(
        "part", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("before")
    )
    return (
        blocks.mapInPandas(decoded, "part int, id long, start long, n_tokens long, tokens binary")
        .join(F.broadcast(parts), "part")
        .select("id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "tokens")
    )
