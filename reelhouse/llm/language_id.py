"""Language identification with a small convolutional network over bytes."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 24
BATCH_WINDOWS = 32
UNDETERMINED = "und"


def has_letter(text: Column) -> Column:
    """Whether a text has a letter of any script; null for null."""
    return text.rlike(r"\p{L}")


def _windows(text: str) -> np.ndarray:
    """The text's lower-cased bytes in rows of WINDOW, the last one padded with blanks."""
    raw = text.lower().encode("utf-8", "replace")
    count = max(1, -(-len(raw) // WINDOW))
    return np.frombuffer(raw.ljust(count * WINDOW, b" "), np.uint8).reshape(count, WINDOW)


@dataclass
class ByteNetwork:
    """Filters of several widths, each reduced to its maximum over the window, then softmax.

    A filter of width w over one-hot bytes is a sum of w table entries, so
    `filters[w]` has shape (w, 256, FILTERS).
    """

    languages: list[str]
    filters: dict[int, np.ndarray]
    bias: np.ndarray
    weights: np.ndarray
    offset: np.ndarray

    def pooled(self, x: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Rectified maxima per window and filter, and where each maximum stands."""
        tops, places = [], []
        for width, table in self.filters.items():
            span = WINDOW - width + 1
            total = table[0][x[:, :span]]
            for k in range(1, width):
                total += table[k][x[:, k : k + span]]
            places.append(total.argmax(axis=1))
            tops.append(np.take_along_axis(total, places[-1][:, None, :], axis=1)[:, 0, :])
        return np.maximum(np.concatenate(tops, axis=1) + self.bias, 0), places

    @cached_property
    def pair_tables(self) -> dict[int, list[np.ndarray]]:
        """Per width the summed entries of two neighbouring bytes at a time, by 256 * first + second.

        A width that is odd leaves one byte, whose table is the filter's own.
        """
        return {
            width: [
                (table[k][:, None] + table[k + 1][None]).reshape(-1, FILTERS) if k + 1 < width else table[k]
                for k in range(0, width, 2)
            ]
            for width, table in self.filters.items()
        }

    def pooled_pairwise(self, x: np.ndarray) -> np.ndarray:
        """The maxima of `pooled`, with half the look-ups and without their places."""
        pairs, tops = x[:, :-1].astype(np.intp) << 8 | x[:, 1:], []
        for width, tables in self.pair_tables.items():
            span = WINDOW - width + 1
            total = tables[0].take(pairs[:, :span], axis=0)
            for k, table in enumerate(tables[1:], 1):
                at = slice(2 * k, 2 * k + span)
                total += table.take(pairs[:, at] if len(table) > 256 else x[:, at], axis=0)
            while (rest := total.shape[1]) > 1:
                # Halves that overlap by one when the number is odd: a maximum may count a place twice.
                total = np.maximum(total[:, : -(-rest // 2)], total[:, rest // 2 :])
            tops.append(total[:, 0])
        return np.maximum(np.concatenate(tops, axis=1) + self.bias, 0)

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        scores = features @ self.weights + self.offset
        scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        return scores / scores.sum(axis=1, keepdims=True)

    def predict(self, text: str) -> tuple[str, float]:
        """Most probable language over all windows of the text, and its mean probability."""
        x, total = _windows(text), np.zeros(len(self.languages))
        for at in range(0, len(x), BATCH_WINDOWS):
            total += self.probabilities(self.pooled_pairwise(x[at : at + BATCH_WINDOWS])).sum(axis=0)
        best = int(total.argmax())
        return self.languages[best], float(min(1.0, total[best] / len(x)))


def train(texts: list[str], labels: list[str], steps: int = 500, batch: int = 64, seed: int = 7) -> ByteNetwork:
    """Fit the network with Adam on the windows of labelled texts."""
    languages = sorted(set(labels))
    pieces = [_windows(t) for t in texts]
    x = np.concatenate(pieces)
    y = np.repeat([languages.index(label) for label in labels], [len(p) for p in pieces])
    rng = np.random.default_rng(seed)
    net = ByteNetwork(
        languages,
        {w: rng.normal(0, 0.3, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS},
        np.zeros(FILTERS * len(WIDTHS), np.float32),
        rng.normal(0, 0.1, (FILTERS * len(WIDTHS), len(languages))).astype(np.float32),
        np.zeros(len(languages), np.float32),
    )
    parameters = [*net.filters.values(), net.bias, net.weights, net.offset]
    moments = [(np.zeros_like(p), np.zeros_like(p)) for p in parameters]
    groups = [np.flatnonzero(y == k) for k in range(len(languages))]
    for step in range(1, steps + 1):
        # Every language fills the same part of a batch, however rare it is.
        rows = np.concatenate([rng.choice(g, -(-batch // len(groups))) for g in groups])
        xb, yb = x[rows], y[rows]
        features, places = net.pooled(xb)
        error = net.probabilities(features)
        error[np.arange(len(rows)), yb] -= 1
        error /= len(rows)
        back = (error @ net.weights.T) * (features > 0)
        gradients = []
        for i, (width, table) in enumerate(net.filters.items()):
            part, gradient = back[:, i * FILTERS : (i + 1) * FILTERS], np.zeros_like(table)
            for k in range(width):
                seen = np.take_along_axis(xb, places[i] + k, axis=1)
                np.add.at(gradient[k], (seen, np.arange(FILTERS)[None, :]), part)
            gradients.append(gradient)
        gradients += [back.sum(axis=0), features.T @ error, error.sum(axis=0)]
        for p, g, (m, v) in zip(parameters, gradients, moments, strict=True):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            p -= 0.01 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return net


def train_on(docs: DataFrame, allowed: Column, per_language: int = 512, id_col: str = "doc_id",
             text_col: str = "text", label_col: str = "lang") -> ByteNetwork | None:
    """Train on a bounded sample of labelled rows where `allowed` holds.

    Up to `per_language` documents of each label are drawn by a hash of the id, and
    one stretch of four windows from each, so the driver gets a few hundred
    kilobytes per language. Returns None if no row is labelled.
    """
    lot = F.pmod(F.xxhash64(F.col(id_col), F.lit("lot")), F.lit(per_language))
    drawn = (
        docs.where(allowed & F.col(label_col).isNotNull()).groupBy(F.col(label_col), lot)
        .agg(F.min(F.col(id_col)).alias("_drawn")).select("_drawn").distinct()
    )
    stretch = 4 * WINDOW
    room = F.greatest(F.length(text_col) - stretch, F.lit(0)) + 1
    start = (F.pmod(F.xxhash64(F.col(id_col)), room) + 1).cast("int")
    rows = (
        docs.where(allowed & F.col(label_col).isNotNull() & has_letter(F.col(text_col)))
        .join(F.broadcast(drawn), F.col(id_col) == F.col("_drawn"), "left_semi")
        .groupBy(F.col(id_col).alias("id"))
        .agg(F.min(F.struct(F.col(label_col).alias("label"), F.col(text_col).substr(start, F.lit(stretch)).alias("piece"))).alias("r"))
        .select("id", "r.*").toPandas().sort_values("id")
    )
    return train(rows["piece"].tolist(), rows["label"].tolist()) if len(rows) else None


def identify(docs: DataFrame, network: ByteNetwork | None, text_col: str = "text") -> DataFrame:
    """Add `lang_pred` and `score` to every row, from its whole text.

    Null texts and texts without a letter get `und` and score 0, and so does
    every text if there is no network. Columns named like the added ones are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(network)

    @F.pandas_udf("lang_pred string, score double")
    def predicted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        net = shared.value
        for texts in batches:
            yield pd.DataFrame(
                [(UNDETERMINED, 0.0) if t is None or net is None else net.predict(t) for t in texts],
                columns=["lang_pred", "score"],
            )

    readable = F.when(has_letter(F.col(text_col)), F.col(text_col))
    return (
        docs.drop("lang_pred", "score").withColumn("_guess", predicted(readable)).select("*", "_guess.*").drop("_guess")
    )
