"""Benchmark look-ups against every window tried one by one."""

import random
import re

from reelhouse.llm import decontamination


def _expected(text, items):
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    words, hit, found = split(text), set(), set()
    for name, item in items:
        parts = split(item)
        length = min(10, len(parts))
        for window in {tuple(parts[i : i + length]) for i in range(len(parts) - length + 1)} if parts else ():
            for at in range(len(words) - length + 1):
                if tuple(words[at : at + length]) == window:
                    hit |= set(range(at, at + length))
                    found.add(name)
    return len(words), len(hit), sorted(found)


def test_windows_across_pieces_match_brute_force(spark):
    rng = random.Random(4)
    draw = lambda n: [rng.choice("Ab cd éf GH1 東京 x9".split()) + str(rng.randrange(40)) for _ in range(n)]
    piece = decontamination.PIECE_WORDS
    long = draw(3 * piece + 7)
    # Passages that end at, span and start at the edge of a piece, and a short item at the very end of the text.
    items = [("edge", long[piece - 10 : piece]), ("span", long[piece - 5 : piece + 8]), ("start", long[2 * piece : 2 * piece + 10]),
             ("last", long[-3:]), ("absent", draw(12)), ("none", [])]
    items = [(name, ", ".join(words)) for name, words in items] + [("null", None)]
    texts = [" ".join(long), " -- ".join(long[:piece]), "; ".join(long[: piece + 1]), "...", "", None, " ".join(draw(9)), " ".join(long)]
    docs = spark.createDataFrame(list(enumerate(texts[:-1])) + [(0, texts[-1])], "doc_id long, text string")
    found = decontamination.find_overlaps(docs, spark.createDataFrame(items, "item_id string, text string"))
    got = sorted((r["id"], r["n_words"], r["n_hit"], r["items"]) for r in found.collect())
    assert got == sorted((i, *_expected(t, items)) for i, t in [*enumerate(texts[:-1]), (0, texts[-1])])
    assert got[0][3] == ["edge", "last", "span", "start"]
