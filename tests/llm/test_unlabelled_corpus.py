"""The corpus pipeline's language stage on documents that no one has labelled."""

import corpus_pipeline


def test_unlabelled_documents_with_letters_stay(spark):
    rows = [(1, "some words", None), (2, "Ünï", None), (3, "12 34", None), (4, "", None), (5, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert sorted(r["doc_id"] for r in corpus_pipeline.known_language(spark, docs, "").collect()) == [1, 2]


def test_documents_keep_their_own_columns(spark):
    rows = [(1, "some words in a language", "en", 0.123, "x"), (2, "andere worte einer sprache", "de", 0.5, "y"), (3, "", "en", 0.1, "z"), (4, None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score double, lang_pred string")
    kept = corpus_pipeline.known_language(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect())) == rows[:2]
