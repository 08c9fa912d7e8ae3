"""Packed sequences: every token once, no gaps, little padding."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelhouse.llm import packing
from reelhouse.llm.queries import tokenizer_json


@settings(deadline=None, max_examples=60)
@given(st.dictionaries(st.integers(1, 16), st.integers(0, 40)))
def test_patterns_place_every_piece_once(counts):
    tokens, filled = Counter(), defaultdict(list)
    for p in packing.shortest_pack_first(counts, 16):
        for k in range(p.last_rank - p.first_rank + 1):
            filled[p.first_sequence + k].append((p.offset, p.piece_length))
            tokens.update((p.length, p.first_rank + k, p.start + i) for i in range(p.piece_length))
    assert tokens == Counter((n, rank, i) for n, count in counts.items() for rank in range(count) for i in range(n))
    for pieces in filled.values():
        ends = np.cumsum([n for _, n in sorted(pieces)])
        assert [at for at, _ in sorted(pieces)] == [0, *ends[:-1]] and ends[-1] <= 16
    total = sum(n * c for n, c in counts.items())
    assert len(filled) <= -(-(total + total // packing.SPARE_SHARE) // 16)


@pytest.mark.parametrize("rows", [
    [], [(1, None, 1), (2, "", 2), (2, "again " * 40, 3), (None, "x y <|endoftext|> z", 4), (5, "long text, " * 4000, 5), (6, "a  b\n\n c", 6), (7, "ab " * 9, 7)],
])
def test_pieces_rebuild_the_documents(spark, rows, monkeypatch):
    from tokenizers import Tokenizer

    monkeypatch.setattr(packing, "RANKED_ROWS", 3)
    docs = spark.createDataFrame(rows, "doc_id long, text string, length long")
    got = packing.pack_documents(docs, tokenizer_json("byte_bpe_50k.json"), 1, capacity=64).collect()
    tokenizer = Tokenizer.from_str(tokenizer_json("byte_bpe_50k.json"))
    want = Counter((i, tuple([*tokenizer.encode(t or "", add_special_tokens=False).ids, 1])) for i, t, _ in rows)
    found, sequences = defaultdict(list), defaultdict(int)
    for r in got:
        ids = np.frombuffer(r["tokens"], "<u4").tolist()
        assert len(ids) == r["length"]
        found[r["id"], r["doc_tokens"]].append((r["start"], ids))
        sequences[r["sequence_id"]] += r["length"]
    whole = Counter((i, tuple(t for _, ids in sorted(parts) for t in ids)) for (i, _), parts in found.items())
    assert whole == want
    assert all(n <= 64 for n in sequences.values())
    assert 64 * len(sequences) <= sum(sequences.values()) * 1.01 + 64
