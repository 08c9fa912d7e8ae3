"""Hard negatives against a plain sort of all scores."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelhouse.llm import hard_negatives

SCHEMA = "vec_id long, vector array<long>, label int, id string"


def by_sorting(rows, every):
    got = []
    for anchor, x, label, _ in rows:
        if anchor % every:
            continue
        scored = sorted((-sum(a * b for a, b in zip(x, y, strict=False)), i, other) for i, y, other, _ in rows if i != anchor)
        for p, positive, _ in [s for s in scored if s[2] == label][:5]:
            fitting = [(n, i) for n, i, other in scored if other != label and 30 * -p <= 100 * -n <= 90 * -p][:10]
            got += [(anchor, positive, rank, i, -p, -n) for rank, (n, i) in enumerate(fitting, 1)]
    return sorted(got)


@pytest.mark.parametrize("block_rows", [7, 1 << 13])
def test_negatives_match_sorting(spark, monkeypatch, block_rows):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", block_rows)
    rng = np.random.default_rng(4)
    rows = [(i, rng.integers(-3, 9, 4).tolist(), int(rng.integers(0, 3)), "clash") for i in range(90)]
    rows += [(100 + i, [2, 2, 2, 2], i % 3, None) for i in range(20)]  # ties
    rows += [(130, [1, 2], 1, None), (140, [], 1, None), (150, [10**12, 0, 0, 0], 2, None), (160, [0, 0, 0, 0], 0, None)]
    odd = [(None, [1, 1, 1, 1], 1, None), (171, None, 1, None), (180, [1, None, 1, 1], 1, None), (190, [1, 1, 1, 1], None, None), rows[3], rows[3]]
    got = hard_negatives.mine_negatives(spark.createDataFrame([*rows, *odd], SCHEMA), F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, got.collect())) == by_sorting(rows, 10)


def test_no_rows(spark):
    assert hard_negatives.mine_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0


def test_large_scores_stay_exact():
    a, b = np.array([[2**40 + 1, 1]]), np.array([[2**20 + 1, 3]])
    assert hard_negatives.scores(a, b)[0, 0] == (2**40 + 1) * (2**20 + 1) + 3
