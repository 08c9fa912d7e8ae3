"""Corpus operators on small made-up rows, against brute force, round trips and held-out rows."""

import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelhouse.llm import (
    decontamination,
    exact_dedup,
    html_text,
    language_id,
    license_scan,
    mixing,
    secret_scan,
    simhash,
    token_output,
    url_filter,
    word_ids,
)
from reelhouse.llm.queries import URL_RULES, tokenizer_json

DOCS = "doc_id long, text string, lang string, source string, rule string"
LONG = " ".join(f"word{i * i % 977}" for i in range(30_000))
ODD = [
    (1, None, None, None, "x"), (2, "", "en", "b", None), (3, "  \n", "en", "a", None), (4, LONG, "en", "a", None),
    (5, LONG, "en", "a", None), (5, LONG, "en", "a", None), (None, "Ünï 12", None, "a", None), (7, "one two", "de", None, None),
]


@pytest.fixture(scope="module", params=["odd", "empty"])
def docs(spark, request):
    return spark.createDataFrame(ODD if request.param == "odd" else [], DOCS)


def test_longest_url_rule_wins(spark):
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    urls = {
        "http://a.example.com/en/1?q": ("example.com/en/", "block"),
        "http://x.WWW.example.com/en/": ("www.example.com/en/", "allow"),
        "http://example.com/de/": ("com/", "allow"),
        "http://example.com?x=/en/": (None, "allow"),
        "https://b.net/es/x#y": ("net/es/", "block"),
        "https://bnet/es/x": (None, "allow"),
        "no scheme": (None, "allow"),
        None: (None, "allow"),
    }
    rows = spark.createDataFrame([(u, "clash") for u in urls] * 2, "url string, rule string")
    got = url_filter.judge_urls(rows, rules).collect()
    assert len(got) == 2 * len(urls)
    assert {r["url"]: (r["rule"], r["verdict"]) for r in got} == urls


def test_copies_match_grouping_by_text(docs):
    got = sorted((r["id"] or 0, r["keep_id"], r["group_size"]) for r in exact_dedup.group_copies(docs).collect())
    rows = [(i, t or "") for i, t, *_ in ODD] if docs.count() else []
    groups = {t: [i for i, u in rows if u == t] for _, t in rows}
    want = [(i or 0, max((x for x in groups[t] if x is not None), default=None), len(groups[t])) for i, t in rows]
    assert got == sorted(want, key=lambda r: r[0])


def test_known_texts_are_removed_from_new_documents(spark):
    old = spark.createDataFrame([(digest, 1, 1) for digest in _digests("a", "b", "c", "d", "e")],
                                "digest string, keep_id long, group_size long")
    new = spark.createDataFrame([(10, "a"), (11, "new"), (12, "new"), (13, "e")], "doc_id long, text string")
    assert [r["id"] for r in exact_dedup.remove_known(new, exact_dedup.DigestIndex.build(old)).collect()] == [12]


def _digests(*texts):
    import hashlib

    return [hashlib.sha256(t.encode()).hexdigest() for t in texts]


def test_sources_meet_their_targets(spark):
    rows = [(i, "w " * (1 + i * 37 % 90), None, "big" if i % 3 else f"s{i % 5}", None) for i in range(3000)]
    plan = mixing.plan_copies(spark.createDataFrame(rows, DOCS))
    got = plan.groupBy("source").agg(F.sum(F.col("size") * F.col("copies")).alias("taken"), F.first("target").alias("target"),
                                     F.first("source_size").alias("size")).collect()
    assert sum(r["target"] for r in got) == pytest.approx(sum(r["size"] for r in got))
    for r in got:
        assert r["taken"] == pytest.approx(r["target"], rel=0.01)
        assert r["target"] <= 3 * r["size"] + 1e-6


def test_mixing_odd_rows(docs):
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns
    assert mixed.count() <= 3 * len(ODD)


def test_language_of_held_out_texts():
    rng = np.random.default_rng(1)
    words = {"en": "the of and with that from this have".split(), "de": "der und nicht mit dass von diese haben".split()}
    texts = [(lang, " ".join(rng.choice(words[lang], 60))) for lang in words for _ in range(40)]
    net = language_id.train([t for _, t in texts[::2]], [label for label, _ in texts[::2]], steps=80)
    assert np.mean([net.predict(t)[0] == label for label, t in texts[1::2]]) > 0.95


def test_pairwise_maxima_match_single_look_ups():
    net = language_id.train(["ab cd" * 90, "äöü ß" * 90], ["x", "y"], steps=5)
    windows = np.random.default_rng(3).integers(0, 256, (7, language_id.WINDOW), dtype=np.uint8)
    assert np.allclose(net.pooled(windows)[0], net.pooled_pairwise(windows), atol=1e-5)


def test_language_of_odd_rows(docs):
    rows = language_id.identify(docs, language_id.train_on(docs, F.lit(True))).collect()
    assert all((r["lang_pred"] == "und") == (not re.search(r"[^\W\d_]", r["text"] or "")) for r in rows)


def test_benchmark_hits(spark, docs):
    items = spark.createDataFrame([("a", "One, TWO!"), ("b", " ".join(LONG.split()[5:17])), ("c", None), ("d", "")], "item_id string, text string")
    got = {r["id"]: (r["n_hit"], r["items"]) for r in decontamination.find_overlaps(docs, items).collect()}
    if got:
        assert got[7] == (2, ["a"])
        assert got[5][1] == ["b"] and got[5][0] >= 12
        assert got[1] == got[2] == (0, [])
    kept = decontamination.remove_contaminated(docs, items)
    assert {r["doc_id"] for r in kept.collect()} == ({1, 2, 3, None} if got else set())


def test_near_groups_match_all_pairs():
    rng = np.random.default_rng(2)
    values = rng.integers(0, 2**63, 300, dtype=np.uint64)
    near = values[:100] ^ (np.uint64(1) << rng.integers(0, 63, 100, dtype=np.uint64))
    values = np.unique(np.concatenate((values, near)))
    left, right = simhash.close_pairs(values, simhash._planes(values), len(values), 4)
    want = np.nonzero(np.bitwise_count(values[:, None] ^ values[None]) <= 4)
    assert (left == want[0]).all() and (right == want[1]).all()


def test_near_groups_of_odd_rows(docs):
    got = {r["id"]: r["component_id"] for r in simhash.near_groups(docs).collect()}
    if got:
        assert got[3] == 1 and got[5] == 4
    once = simhash.keep_one_of_each(docs).collect()
    assert sorted(r["doc_id"] or 0 for r in once) == ([0, 1, 4, 7] if got else [])


def test_coder_round_trip_from_every_checkpoint():
    rng = np.random.default_rng(3)
    for count in (0, 1, 511, 400_000):
        symbols = rng.zipf(1.3, count).clip(0, 40_000).astype(np.uint32)
        coder = token_output.RangeCoder(token_output.scaled_frequencies(np.bincount(symbols, minlength=2)))
        words, marks = coder.encode(symbols)
        for k in range(len(marks) // (8 * (token_output.LANES + 1))):
            tail = symbols[k * token_output.CHECKPOINT_STEPS * token_output.LANES :]
            assert (coder.decode(words, marks, count, k) == tail).all()


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_words_encoded_once_give_the_ids_of_a_plain_call(name):
    from tokenizers import Tokenizer

    # Made-up text with special tokens' strings, combining marks, odd white space and contractions.
    texts = [LONG[:5000], "á e ́x ΣΑΣ\tx\x1cy ́z don't '\n's \r\n İI", "  ", "\n", "", "a\x00b ﬁ ᄀ ᅡ", "a  b\n\n c\u3000d!!\x1c e... Überall, naïve",
             "hello <|endoftext|> world<|startoftext|>x", "x² ²3 _a_ (b) c--- d.'s"]
    encoder = word_ids.TextEncoder(tokenizer_json(name))
    plain = Tokenizer.from_str(tokenizer_json(name)).encode_batch(texts, add_special_tokens=False)
    assert [np.frombuffer(ids, encoder.dtype).tolist() for ids in encoder.encode(texts)] == [e.ids for e in plain]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_a_word_is_encoded_once_whatever_signs_follow(name, monkeypatch):
    encoder, asked = word_ids.TextEncoder(tokenizer_json(name)), []
    unit = encoder._unit
    monkeypatch.setattr(encoder, "_unit", lambda text: asked.append(text) or unit(text))
    assert len(list(encoder.encode([f"harbour{sign}" for sign in (".", ",", ";", "?!", "'s", ")")] * 2))) == 12
    assert asked.count("harbour") == 1


def test_forgotten_words_are_encoded_again(monkeypatch):
    monkeypatch.setattr(word_ids, "REMEMBERED_CHARACTERS", 4)
    asked = []
    memory = word_ids.WordMemory(lambda words: asked.extend(sorted(words)) or [w.upper() for w in words])
    for words in ({"ab", "cd", "e"}, {"ab"}, {"fghij"}, {"k"}, {"cd"}):
        assert {w: memory.know(words)[w] for w in words} == {w: w.upper() for w in words}
    assert asked == ["ab", "cd", "e", "fghij", "k", "cd"]


def test_token_files_round_trip(spark, docs, tmp_path):
    from tokenizers import Tokenizer

    token_output.write_tokens(docs, tokenizer_json(), str(tmp_path / "tokens"), 1)
    rows = sorted(token_output.read_tokens(spark, str(tmp_path / "tokens")).collect(), key=lambda r: r["start"])
    tokenizer, texts, at = Tokenizer.from_str(tokenizer_json()), {i: t for i, t, *_ in ODD}, 0
    for r in rows:
        ids = [*tokenizer.encode(texts[r["id"]] or "", add_special_tokens=False).ids, 1]
        assert (r["start"], zlib.crc32(r["tokens"])) == (at, zlib.crc32(np.array(ids, "<u4").tobytes()))
        at += len(ids)
    assert len(rows) == docs.count()


def test_licence_expressions_and_places():
    assert license_scan.evaluate("(MIT OR GPL-2.0-only) AND Apache-2.0") == ({"mit", "gpl", "apache"}, True)
    assert license_scan.evaluate("GPL-2.0 WITH Classpath-exception-2.0") == ({"gpl"}, False)
    assert license_scan.evaluate("MIT AND (") == ({"mit"}, False)
    found = license_scan.scan("See CC-BY, the MIT License: mit license.", license_scan._automaton())
    assert found[:5] == (8, 3, 1, 6, "cc-by,mit")
    assert license_scan.scan(None, license_scan._automaton())[:4] == (0, 0, None, None)


def test_secrets_of_held_out_findings(docs):
    # The lines are made up; none holds a real credential.
    rows = [(secret_scan.features(t, *m.span()), y) for t, y in secret_scan.labelled_findings(500, 99) if (m := secret_scan.CANDIDATE.search(t))]
    assert np.mean([(secret_scan.forest().score(x) >= 0.5) == y for x, y in rows]) > 0.9
    assert secret_scan.find_secrets(docs).count() == 0


def test_main_text_leaves_out_page_parts():
    page = (
        "<body><nav><a>menu</a></nav><article><h1>Title</h1><p>one &amp;\n two<p>three<div class=ad>buy</div></article>"
        "<div class=comments><p>first!</div><footer>f</footer><script>var t='</p>';</script></body>"
    )
    assert html_text.main_text(page, html_text.content_model()) == "Title\none & two\nthree"
    assert html_text.main_text(None, html_text.content_model()) == ""
