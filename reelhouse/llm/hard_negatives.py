"""Hard negatives: rows of other labels that score just below an anchor's positives."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.llm.tables import stored

BLOCK_ROWS = 1 << 13
ANCHORS_AT_ONCE = 64


def scores(anchors: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact inner products of integer vectors: in floating point where every sum fits, else by whole numbers."""
    bound = float(np.abs(anchors.astype(float)).max(initial=0)) * float(np.abs(vectors.astype(float)).max(initial=0))
    kind = np.float64 if bound * vectors.shape[1] < 2**53 else object
    return anchors.astype(kind) @ vectors.astype(kind).T


def best(score: np.ndarray, rows: np.ndarray, count: int) -> np.ndarray:
    """The `count` highest-scoring of `rows`, which ascend by id, so that the smaller id wins a tie."""
    if len(rows) > count:
        rows = rows[score[rows] >= np.partition(score[rows], len(rows) - count)[len(rows) - count]]
    return rows[np.argsort(-score[rows], kind="stable")][:count]


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Vectors as rows of one matrix; a shorter one ends in zeros."""
    filled = np.zeros((len(vectors), width), np.int64)
    for row, vector in zip(filled, vectors, strict=True):
        row[: len(vector)] = vector
    return filled


def _compared(choose: Callable) -> Callable:
    """Scores a block of anchors against a block of rows; `choose` names each anchor's candidates by slot."""
    def run(anchors: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(anchors) and len(rows):
            rows = rows.sort_values("id")
            ids, labels = rows["id"].to_numpy(), rows["label"].to_numpy()
            width = max(rows["vector"].map(len).max(), anchors["vector"].map(len).max())
            vectors = _matrix(rows["vector"], width)
            for at in range(0, len(anchors), ANCHORS_AT_ONCE):
                block = anchors.iloc[at : at + ANCHORS_AT_ONCE]
                for anchor, score in zip(block.itertuples(), scores(_matrix(block["vector"], width), vectors), strict=True):
                    for slot, chosen in choose(anchor, score, ids, labels):
                        found += [(anchor.id, slot, ids[i], int(score[i])) for i in chosen]
        return pd.DataFrame(found, columns=["anchor_id", "slot", "id", "score"])
    return run


def _block_pairs(anchors: DataFrame, rows: DataFrame, anchor_blocks: int, row_blocks: int, choose: Callable) -> DataFrame:
    """Candidates from every pair of an anchor block and a row block, each pair a task's work of its own."""
    # Both sides can stem from one table; new names for its columns keep them apart.
    left = anchors.toDF(*anchors.columns).withColumn("q", F.pmod(F.xxhash64("id"), F.lit(anchor_blocks))).withColumn(
        "r", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(row_blocks - 1).cast("long")))
    )
    right = rows.withColumn("r", F.pmod(F.xxhash64("id"), F.lit(row_blocks))).withColumn(
        "q", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(anchor_blocks - 1).cast("long")))
    )
    return left.groupBy("q", "r").cogroup(right.groupBy("q", "r")).applyInPandas(
        _compared(choose), "anchor_id long, slot int, id long, score long"
    )


def _first(rows: DataFrame, count: int, *groups: str) -> DataFrame:
    """The `count` best rows of each group with their `rank` from 1."""
    order = Window.partitionBy(*groups).orderBy(F.desc("score"), "id")
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def mine_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10, low_percent: int = 30,
                   high_percent: int = 90, id_col: str = "vec_id", vector_col: str = "vector", label_col: str = "label") -> DataFrame:
    """The best negatives for each anchor and positive, by integer inner product.

    `vector_col` holds arrays of whole numbers. An anchor's positives are the best
    other rows of its label. A positive's negatives are the best rows of other labels
    that score from `low_percent` to `high_percent` of what the positive scores. Ties
    go to the smaller id. Returns `anchor_id`, `positive_id`, `rank`, `negative_id`,
    `positive_score` and `negative_score`; pairs without a negative give no row.

    Rows with a null id, label, vector or component take no part. Of rows that repeat an
    id, the one with the smallest label and then vector does. Vectors of different
    lengths compare as if the shorter ended in zeros.

    The positives' upper limits cut an anchor's scores into slots that don't overlap.
    Each block of rows keeps the best of each slot, and what a positive's window needs
    is then among the slots from its own downwards. So one pass serves all
    overlapping windows, and no anchor's scores are ever together in one place.
    """
    whole = F.col(vector_col).isNotNull() & ~F.exists(vector_col, F.isnull)
    rows = stored(
        rows.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & whole)
        .select(F.col(id_col).cast("long").alias("id"), F.struct(F.col(label_col).alias("label"), F.col(vector_col).alias("vector")).alias("row"),
                is_anchor.alias("is_anchor"))
        .groupBy("id").agg(F.min(F.struct("row", "is_anchor")).alias("kept")).select("id", "kept.row.*", "kept.is_anchor")
    )
    anchors = rows.where("is_anchor").drop("is_anchor")
    total, asked = rows.agg(F.count("*"), F.count_if("is_anchor")).first()
    blocks = (1 + asked // BLOCK_ROWS, 1 + total // BLOCK_ROWS)

    def same_label(anchor, score: np.ndarray, ids: np.ndarray, labels: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        yield 0, best(score, np.flatnonzero((labels == anchor.label) & (ids != anchor.id)), positives)

    known = stored(_first(_block_pairs(anchors, rows.drop("is_anchor"), *blocks, same_label), positives, "anchor_id").select(
        "anchor_id", F.col("rank").alias("slot"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score")
    ))

    def by_slot(anchor, score: np.ndarray, ids: np.ndarray, labels: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        limits = [int(p) * high_percent // 100 for p in anchor.scores]
        floors = [-(-int(p) * low_percent // 100) for p in anchor.scores]
        other = labels != anchor.label
        for slot, (high, floor) in enumerate(zip(limits, floors, strict=True), 1):
            fits = other & (score <= high) & (score >= floor)
            if slot < len(limits):
                fits &= score > limits[slot]
            yield slot, best(score, np.flatnonzero(fits), negatives)

    by_rank = F.sort_array(F.collect_list(F.struct("slot", "positive_score")))
    limits = known.groupBy(F.col("anchor_id").alias("id")).agg(by_rank["positive_score"].alias("scores"))
    limited = stored(anchors.join(limits, "id"))
    kept = stored(_first(_block_pairs(limited, rows.drop("is_anchor"), *blocks, by_slot), negatives, "anchor_id", "slot"))
    below = kept.select(F.col("anchor_id").alias("of"), F.col("slot").alias("from"), "id", "score")
    windows = known.join(below, (F.col("anchor_id") == F.col("of")) & (F.col("from") >= F.col("slot")))
    in_window = F.col("score") * 100 >= F.col("positive_score") * low_percent
    return _first(windows.where(in_window), negatives, "anchor_id", "slot").select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
