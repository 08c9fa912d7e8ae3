"""The index behind exact copies."""

from reelhouse.llm import exact_dedup


def test_single_texts_are_indexed_too(spark, monkeypatch):
    built = []
    build = exact_dedup.DigestIndex.build

    def kept(winners):
        built.append(build(winners))
        return built[-1]

    monkeypatch.setattr(exact_dedup.DigestIndex, "build", kept)
    docs = spark.createDataFrame([(1, "a"), (2, "a"), (3, "b"), (4, None)], "doc_id long, text string")
    got = {(r["id"], r["keep_id"], r["group_size"], r["kept"]) for r in exact_dedup.group_copies(docs).collect()}
    assert got == {(1, 2, 2, False), (2, 2, 2, True), (3, 3, 1, True), (4, 4, 1, True)}
    assert built[0].table.selectExpr("sum(size(slots))").first()[0] == 3
