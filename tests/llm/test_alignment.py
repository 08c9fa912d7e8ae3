"""Token alignment against a plain walk over both tokenizers' byte ranges."""

import hashlib
from collections import Counter
from itertools import product

import numpy as np
import pytest

from reelhouse.llm import alignment
from reelhouse.llm.queries import tokenizer_file, tokenizer_json

# Made-up texts: markers of special tokens, odd white space, signs that one tokenizer changes.
TEXTS = [
    "The quick brown fox, and the lazy dog's tail.", "the quick  brown\n\n fox \t jumps", "naïve 日本語 テスト 🙂 x²", None, "",
    " ", "a <|endoftext|> b </s> <0x41> ▁x", "tab\tand\x00nul", "ab" * 3000, "the quick brown fox " * 500, "é café",
]


def by_hand(texts):
    tool = alignment.Aligner(tokenizer_json("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
    a_bytes, b_bytes = tool.a_vocabulary.pieces, tool.b_vocabulary.pieces
    rows, pairs = [], []
    for text in texts:
        whole = (" " + text).encode() if text else b""
        a = tool.a.encode(" " + text, add_special_tokens=False).ids if text else []
        b = tool.b.encode(text) if text else []
        if b"".join(a_bytes[i] for i in a) != whole or b"".join(b_bytes[i] for i in b) != whole or not whole:
            rows.append((0, 0, 0, ""))
            pairs.append([])
            continue
        a_owner = np.repeat(np.arange(len(a)), [len(a_bytes[i]) for i in a])
        b_owner = np.repeat(np.arange(len(b)), [len(b_bytes[i]) for i in b])
        pairs.append([(a[i], b[j]) for i, j in sorted(set(zip(a_owner.tolist(), b_owner.tolist(), strict=True)))])
        cuts = [k for k in range(1, len(whole) + 1) if k == len(whole) or (a_owner[k] != a_owner[k - 1] and b_owner[k] != b_owner[k - 1])]
        groups = []
        for low, high in zip([0, *cuts], cuts, strict=False):
            groups.append("|".join(",".join(str(ids[i]) for i in sorted(set(owner[low:high].tolist()))) for ids, owner in ((a, a_owner), (b, b_owner))))
        rows.append((len(a), len(b), len(groups), hashlib.sha256(";".join(groups).encode()).hexdigest()))
    counts = Counter(p for found in pairs for p in found)
    highest = {}
    for (_, b), n in counts.items():
        highest[b] = max(n, highest.get(b, 0))
    return [
        (*row, len(found), sum(counts[p] == highest[p[1]] for p in found), sum(counts[p] for p in found))
        for row, found in zip(rows, pairs, strict=True)
    ]


@pytest.mark.parametrize("broadcast_pairs", [alignment.BROADCAST_PAIRS, 0])
def test_alignment_matches_byte_ranges(spark, broadcast_pairs):
    texts = [*TEXTS, TEXTS[0]]
    docs = spark.createDataFrame([(i // 2, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, links string")
    got = alignment.align_tokens(docs, tokenizer_json("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"), broadcast_pairs=broadcast_pairs)
    rows = [(r["id"], r["n_a"], r["n_b"], r["n_groups"], r["groups_sha256"], r["n_links"], r["n_best"], r["count_sum"]) for r in got.collect()]
    assert sorted(rows) == sorted((i // 2, *row) for i, row in enumerate(by_hand(texts)))


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.align_tokens(docs, tokenizer_json("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")).count() == 0


def test_sparse_product_matches_dense():
    rng = np.random.default_rng(5)
    dense = [rng.random(shape) < 0.3 for shape in ((9, 14), (14, 6))]
    a, b = (
        alignment.Rows(np.concatenate(([0], np.cumsum(m.sum(axis=1)))), np.nonzero(m)[1]) for m in dense
    )
    product = a.times(b)
    rows = np.repeat(np.arange(9), np.diff(product.starts))
    assert set(zip(rows.tolist(), product.columns.tolist(), strict=True)) == set(zip(*map(np.ndarray.tolist, np.nonzero(dense[0].astype(int) @ dense[1])), strict=True))
    assert (a.row_sizes_times(b) == (dense[0].astype(int) @ dense[1]).sum(axis=1)).all()


def test_texts_without_new_words():
    tool = alignment.Aligner(tokenizer_json("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
    first = list(tool.align(["the quick fox"]))
    assert list(tool.align(["the quick fox"])) == first
    assert list(tool.align([None, ""])) == [(b"", b"", bytes(32))] * 2


def test_pairs_within_groups():
    """Links and pairs apart are together all pairs of tokens of a group, each as often as it occurs."""
    tool = alignment.Aligner(tokenizer_json("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
    # Made-up texts; in the last ones, tokens of both hardly ever end together.
    texts = ["The quick brown fox", "unmistakably antidisestablishmentarianism", "ab" * 3000, "xyzzyx" * 50_000]
    dtype = alignment.pair_type(tool.a_vocabulary.size, tool.b_vocabulary.size)
    some_apart = 0
    for text, (pairs, groups, sizes) in zip(texts, tool.align(texts), strict=True):
        end = int(np.frombuffer(sizes, "<i8")[3]) * np.dtype(dtype).itemsize
        got = Counter(np.frombuffer(pairs[:end], dtype).tolist())
        for pair, times in np.frombuffer(pairs[end:], alignment.apart_type(dtype)).tolist():
            got[pair] += times
            some_apart += times
        expected = Counter()
        for group in groups[:-1].decode().split(";"):
            a, b = (Counter(map(int, ids.split(","))) for ids in group.split("|"))
            for i, j in product(a, b):
                expected[i * tool.b_vocabulary.size + j] += a[i] * b[j]
        assert got == expected, text[:40]
    assert some_apart > 0


def test_long_stretch_without_common_ends():
    """Two made-up vocabularies, whose tokens of two bytes stand one byte apart: as many pairs as n * n, but few different ones."""
    n = 200_000
    vocabulary = [alignment.Vocabulary([b"x", b"xx"], end) for end in "|;"]
    ((links, apart, _, sizes),) = alignment.align([[0] + [1] * n], [[1] * n + [0]], *vocabulary)
    assert np.frombuffer(sizes, "<i8").tolist() == [n + 1, n + 1, 1, 2 * n + 1]
    found = Counter(np.frombuffer(links, "<u4").tolist())
    for pair, times in np.frombuffer(apart, alignment.apart_type("<u4")).tolist():
        found[pair] += times
    assert found == {0: 1, 1: n, 2: n, 3: n * n}
