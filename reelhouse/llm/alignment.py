"""Which tokens of two tokenizers cover the same text, as sparse matrix products.

A tokenizer's incidence matrix has a row per token and a column per byte. The
product of one with the other's transpose links the tokens that share bytes.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import chain, compress
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.tables import stored
from reelhouse.llm.word_ids import REMEMBERED_CHARACTERS, WordMemory, batches_of_texts, byte_characters

BROADCAST_PAIRS = 1 << 22
ROWS_AT_ONCE = 500
LINKS_AT_ONCE = 1 << 22
# Words with the white space before them; the last one also has what follows. One begins at a
# space that follows no other white space; no token of either kind reaches across such a place.
SPACED_WORDS = re.compile(r"\s*\S+(?:[^\S ]\s*\S*)*(?:\s+\Z)?|\s+")


class Rows(NamedTuple):
    """A sparse matrix of zeros and ones: row i has ones in `columns[starts[i]:starts[i + 1]]`."""

    starts: np.ndarray
    columns: np.ndarray

    @classmethod
    def of_runs(cls, lengths: np.ndarray) -> Rows:
        """Row i has the next `lengths[i]` columns."""
        return cls(np.concatenate(([0], np.cumsum(lengths))), np.arange(lengths.sum()))

    def transposed(self, width: int) -> Rows:
        order = np.argsort(self.columns, kind="stable")
        owner = np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))
        return Rows(np.concatenate(([0], np.cumsum(np.bincount(self.columns, minlength=width)))), owner[order])

    def row_sizes_times(self, other: Rows) -> np.ndarray:
        """How many products each row of `self @ other` adds up."""
        sums = np.concatenate(([0], np.cumsum(np.diff(other.starts)[self.columns])))
        return sums[self.starts[1:]] - sums[self.starts[:-1]]

    def places_in(self, other: Rows) -> np.ndarray:
        """The entries of `other` that the products of `self @ other` use, row by row."""
        sizes = np.diff(other.starts)[self.columns]
        skipped = np.repeat(other.starts[self.columns] - np.concatenate(([0], np.cumsum(sizes)[:-1])), sizes)
        return skipped + np.arange(len(skipped))

    def times(self, other: Rows) -> Rows:
        """Where the product is not zero: each row joins the rows of `other` that its columns name."""
        columns = other.columns[self.places_in(other)]
        rows = np.repeat(np.arange(len(self.starts) - 1), self.row_sizes_times(other))
        width = int(columns.max(initial=0)) + 1
        entries = np.sort(rows * width + columns, kind="stable")
        rows, columns = np.divmod(entries[np.diff(entries, prepend=-1) > 0], width)
        return Rows(np.concatenate(([0], np.cumsum(np.bincount(rows, minlength=len(self.starts) - 1)))), columns)


class Vocabulary:
    """The bytes of each token, and its id in text: followed by a comma, or by `end` where it closes a group."""

    def __init__(self, pieces: list[bytes], end: str):
        self.pieces, self.size = pieces, len(pieces)
        self.lengths = np.array([len(p) for p in pieces], np.int64)
        self.names = np.array([f"{i}{sign}".encode() for sign in (",", end) for i in range(self.size)], object)

    def covered(self, ids: list[list[int]], texts: list[bytes]) -> list[bool]:
        """Whether each text is exactly the bytes of its ids."""
        flat = list(chain.from_iterable(ids))
        ends = np.concatenate(([0], np.cumsum(self.lengths[np.array(flat, np.int64)])))[np.cumsum([len(i) for i in ids], dtype=np.int64)]
        if b"".join([self.pieces[i] for i in flat]) == b"".join(texts) and (ends == np.cumsum([len(t) for t in texts])).all():
            return [True] * len(texts)
        return [b"".join([self.pieces[i] for i in found]) == text for found, text in zip(ids, texts, strict=True)]


# Two tokenizations of one word: its linked pairs of tokens; the other pairs of tokens within a
# group, as `apart_type`; the ids of each group, a stretch between common token ends, closed by a
# semicolon; and four 64-bit counts, of tokens of A, tokens of B, groups and links.
AlignedWord = tuple[bytes, bytes, bytes, bytes]
# The same of a text, put together from its words', with both kinds of pairs in one, the links first.
Aligned = tuple[bytes, bytes, bytes]


def align(a: list[list[int]], b: list[list[int]], a_vocabulary: Vocabulary, b_vocabulary: Vocabulary) -> list[AlignedWord]:
    """Align the ids that A and B give for each of some words, whose bytes both cover completely.

    All words share one matrix product, whose blocks don't touch.
    """
    a_all, b_all = (np.fromiter(chain.from_iterable(texts), np.int64) for texts in (a, b))
    a_rows, b_rows = Rows.of_runs(a_vocabulary.lengths[a_all]), Rows.of_runs(b_vocabulary.lengths[b_all])
    linked = a_rows.times(b_rows.transposed(len(b_rows.columns)))
    pairs = np.repeat(a_all, np.diff(linked.starts)) * b_vocabulary.size + b_all[linked.columns]

    nearest = np.searchsorted(b_rows.starts, a_rows.starts)
    a_cuts = np.flatnonzero(b_rows.starts[nearest] == a_rows.starts)
    b_cuts = nearest[a_cuts]
    link_groups = np.repeat(np.repeat(np.arange(len(a_cuts) - 1), np.diff(a_cuts)), np.diff(linked.starts))
    apart_groups, apart = pairs_apart((a_all, a_cuts, a_vocabulary.size), (b_all, b_cuts, b_vocabulary.size), link_groups, pairs)
    # Ids in the order of the text form: a group's ids of A, then those of B.
    names = np.empty(len(a_all) + len(b_all), object)
    for ids, vocabulary, cuts, before in ((a_all, a_vocabulary, a_cuts, b_cuts[:-1]), (b_all, b_vocabulary, b_cuts, a_cuts[1:])):
        closing = np.zeros(len(ids), np.int64)
        closing[cuts[1:] - 1] = vocabulary.size
        names[np.arange(len(ids)) + np.repeat(before, np.diff(cuts))] = vocabulary.names[ids + closing]
    pairs = pairs.astype(pair_type(a_vocabulary.size, b_vocabulary.size))
    names, raw, raw_apart = names.tolist(), pairs.tobytes(), apart.tobytes()

    a_ends, b_ends = (np.concatenate(([0], np.cumsum([len(ids) for ids in texts], dtype=np.int64))) for texts in (a, b))
    group_ends, link_ends = np.searchsorted(a_cuts, a_ends), linked.starts[a_ends]
    sizes = np.diff(np.stack((a_ends, b_ends, group_ends, link_ends), axis=1), axis=0).astype("<i8").tobytes()
    apart_ends = (np.searchsorted(apart_groups, group_ends) * apart.itemsize).tolist()
    link_ends, name_ends = (link_ends * pairs.itemsize).tolist(), (a_ends + b_ends).tolist()
    return [
        (
            raw[link_ends[k] : link_ends[k + 1]], raw_apart[apart_ends[k] : apart_ends[k + 1]],
            b"".join(names[name_ends[k] : name_ends[k + 1]]), sizes[32 * k : 32 * k + 32],
        )
        for k in range(len(a))
    ]


def pairs_apart(a: tuple, b: tuple, link_groups: np.ndarray, links: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The pairs of tokens within a group that share no byte, and the group of each.

    `a` and `b` hold all ids, where groups begin and end in them, and the vocabulary's size.
    The groups' incidence matrices are multiplied by id, not by token: a long stretch without
    common ends repeats few ids, but has quadratically many pairs of tokens.
    """
    (_, a_cuts, a_size), (_, b_cuts, b_size) = a, b
    # Where either side has one token, it shares bytes with all of the other side.
    wide = (np.diff(a_cuts) > 1) & (np.diff(b_cuts) > 1)

    def members(ids: np.ndarray, cuts: np.ndarray, size: int) -> tuple[np.ndarray, ...]:
        within = np.repeat(np.where(wide, np.arange(len(wide)), -1), np.diff(cuts))
        found, times = np.unique(within[within >= 0] * size + ids[within >= 0], return_counts=True)
        return *np.divmod(found, size), times

    (a_groups, a_ids, a_times), (b_groups, b_ids, b_times) = members(*a), members(*b)
    b_rows = Rows(np.concatenate(([0], np.cumsum(np.bincount(b_groups, minlength=len(wide))))), b_ids)
    a_rows = Rows(np.arange(len(a_groups) + 1), a_groups)
    at, sizes = a_rows.places_in(b_rows), a_rows.row_sizes_times(b_rows)
    groups, pairs = np.repeat(a_groups, sizes), np.repeat(a_ids, sizes) * b_size + b_ids[at]
    times = np.repeat(a_times, sizes) * b_times[at]
    inside = wide[link_groups]
    linked = np.searchsorted(groups * (a_size * b_size) + pairs, link_groups[inside] * (a_size * b_size) + links[inside])
    times -= np.bincount(linked, minlength=len(times))
    left = times > 0
    apart = np.empty(left.sum(), apart_type(pair_type(a_size, b_size)))
    apart["pair"], apart["times"] = pairs[left], times[left]
    return groups[left], apart


def pair_type(a_size: int, b_size: int) -> str:
    """The type of a pair `a * b_size + b`: 32 bits where all fit."""
    return "<u4" if a_size * b_size <= 1 << 32 else "<u8"


def apart_type(pair: str) -> np.dtype:
    """A pair and how many times it occurs."""
    return np.dtype([("pair", pair), ("times", "<i8")])


class Aligner:
    """Aligns texts, each after one space, by the words that make them up."""

    def __init__(self, byte_level_json: str, piece_model: bytes):
        # Spark already runs a task per core; more threads in each would only contend.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a, self.b = Tokenizer.from_str(byte_level_json), SentencePieceProcessor(model_proto=piece_model)
        self.a.encode_special_tokens = True
        code = {character: byte for byte, character in byte_characters().items()}
        vocabulary = self.a.get_vocab()
        a_pieces = [b""] * (max(vocabulary.values()) + 1)
        for piece, i in vocabulary.items():
            a_pieces[i] = bytes(map(code.get, piece)) if all(c in code for c in piece) else piece.encode()
        self.a_vocabulary = Vocabulary(a_pieces, "|")
        self.b_vocabulary = Vocabulary([self._piece(i) for i in range(self.b.get_piece_size())], ";")
        self.memory = WordMemory(self._words, REMEMBERED_CHARACTERS // 2)

    def _piece(self, i: int) -> bytes:
        piece = self.b.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()

    def _words(self, words: list[str]) -> list[AlignedWord | None]:
        """The words' alignments; None where a tokenizer's bytes differ from the word's."""
        a = [e.ids for e in self.a.encode_batch_fast(words, add_special_tokens=False)]
        b = self.b.encode([word[1:] for word in words], num_threads=1)
        texts = [word.encode() for word in words]
        same = [x and y for x, y in zip(self.a_vocabulary.covered(a, texts), self.b_vocabulary.covered(b, texts), strict=True)]
        found = iter(align(list(compress(a, same)), list(compress(b, same)), self.a_vocabulary, self.b_vocabulary))
        return [next(found) if ok else None for ok in same]

    def align(self, texts: Iterable[str | None]) -> Iterator[Aligned]:
        for batch in batches_of_texts(texts):
            words = [SPACED_WORDS.findall(" " + text) if text else [] for text in batch]
            known = self.memory.know(set().union(*words))
            for text in words:
                parts = [known[word] for word in text]
                if not parts or None in parts:
                    yield b"", b"", bytes(32)
                else:
                    links, apart, groups, sizes = map(b"".join, zip(*parts, strict=True))
                    yield links + apart, groups, np.frombuffer(sizes, "<i8").reshape(-1, 4).sum(axis=0).tobytes()


@lru_cache(maxsize=1)
def aligner(byte_level_json: str, piece_model: bytes) -> Aligner:
    """One aligner per worker process, so that its memory outlives a task."""
    return Aligner(byte_level_json, piece_model)


def _pair_counts(dtype: str) -> Callable:
    """Distinct pairs of a task with their counts, added up whenever many links have come in."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0

        def counted() -> pd.DataFrame:
            pairs, n = np.unique(np.frombuffer(b"".join(held), dtype), return_counts=True)
            return pd.DataFrame({"pair": pairs.astype(np.int64), "n": n})

        for batch in batches:
            for links in batch["links"]:
                held.append(links)
                size += len(links)
                if size > LINKS_AT_ONCE * 4:
                    yield counted()
                    held, size = [], 0
        if held:
            yield counted()
    return run


def align_tokens(docs: DataFrame, byte_level_json: str, piece_model: bytes, id_col: str = "doc_id", text_col: str = "text",
                 broadcast_pairs: int = BROADCAST_PAIRS) -> DataFrame:
    """How the tokens of a byte-level tokenizer (A) and a sentencepiece model (B) match up in each text.

    Each text is read with one space before it. Tokens are linked when they share bytes.
    Places where tokens of both end cut a text into groups. Returns one row per document:
    `id`, `n_a`, `n_b` (tokens), `n_groups`, `n_links`, `links` (binary: the pairs
    `a * vocabulary of B + b` in order), `apart` (binary: the pairs within a group that share no
    byte, each followed by its number of times in 64 bits), `n_group_links` (all pairs within a
    group, of both kinds), `groups_sha256` (of all groups as `a1,a2|b1;a3|b2,b3`), `count_sum`
    (how often the corpus has each link's pair, added up) and `n_best` (links whose pair is the
    most frequent of its B token, ties included).

    Null and empty texts have no tokens, nor have texts that a tokenizer changes: their
    numbers are 0 and their digest is ''. Rows that repeat an id are read like any others.

    The counts of all pairs are broadcast while there are no more than `broadcast_pairs`.
    Beyond that, documents send their distinct pairs to the counts instead.
    """
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    b_size = SentencePieceProcessor(model_proto=piece_model).get_piece_size()
    dtype = pair_type(max(Tokenizer.from_str(byte_level_json).get_vocab().values()) + 1, b_size)
    width = np.dtype(dtype).itemsize
    id_type = docs.schema[id_col].dataType.simpleString()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first in range(0, len(batch), ROWS_AT_ONCE):
                rows = batch.iloc[first : first + ROWS_AT_ONCE]
                pairs, groups, sizes = zip(*aligner(byte_level_json, piece_model).align(rows["text"]), strict=True)
                counts = np.frombuffer(b"".join(sizes), "<i8").reshape(-1, 4)
                ends = (counts[:, 3] * width).tolist()
                apart = [p[end:] for p, end in zip(pairs, ends, strict=True)]
                yield pd.DataFrame({
                    "row": rows["row"], "id": rows["id"], **dict(zip(("n_a", "n_b", "n_groups", "n_links"), counts.T, strict=True)),
                    "n_group_links": counts[:, 3] + [np.frombuffer(p, apart_type(dtype))["times"].sum() for p in apart],
                    "groups_sha256": [hashlib.sha256(g[:-1]).hexdigest() if g else "" for g in groups],
                    "links": [p[:end] for p, end in zip(pairs, ends, strict=True)], "apart": apart,
                })

    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    aligned = stored(texts.mapInPandas(
        run, f"row long, id {id_type}, n_a long, n_b long, n_groups long, n_links long, n_group_links long, groups_sha256 string, "
        "links binary, apart binary"
    ))
    counts = aligned.select("links").mapInPandas(_pair_counts(dtype), "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    counts = stored(counts.withColumn("b", F.pmod("pair", F.lit(b_size))))
    highest = counts.groupBy("b").agg(F.max("n").alias("highest"))
    counts = stored(counts.join(F.broadcast(highest), "b").select("pair", "n", (F.col("n") == F.col("highest")).alias("best")))
    scored = _looked_up(aligned, counts, dtype) if counts.count() <= broadcast_pairs else _joined(aligned, counts, dtype)
    return scored.drop("row")


def _looked_up(aligned: DataFrame, counts: DataFrame, dtype: str) -> DataFrame:
    table = counts.orderBy("pair").toPandas()
    shared = aligned.sparkSession.sparkContext.broadcast(
        (table["pair"].to_numpy(dtype), table["n"].to_numpy(np.int64), table["best"].to_numpy(bool))
    )

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pairs, n, best = shared.value
        for batch in batches:
            places = (np.searchsorted(pairs, np.frombuffer(links, dtype)) for links in batch["links"])
            sums = [(int(n[at].sum()), int(best[at].sum())) for at in places]
            yield batch.join(pd.DataFrame(sums, columns=["count_sum", "n_best"], index=batch.index))

    columns = [f"{f.name} {f.dataType.simpleString()}" for f in aligned.schema]
    return aligned.mapInPandas(run, ", ".join([*columns, "count_sum long", "n_best long"]))


def _joined(aligned: DataFrame, counts: DataFrame, dtype: str) -> DataFrame:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row, links in zip(batch["row"], batch["links"], strict=True):
                pairs, times = np.unique(np.frombuffer(links, dtype), return_counts=True)
                yield pd.DataFrame({"row": row, "pair": pairs.astype(np.int64), "times": times})

    pairs = aligned.select("row", "links").mapInPandas(run, "row long, pair long, times long")
    sums = pairs.join(counts, "pair").groupBy("row").agg(
        F.sum(F.col("times") * F.col("n")).alias("count_sum"), F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best")
    )
    return aligned.join(sums, "row", "left").fillna(0, ["count_sum", "n_best"])
