"""Corpus jobs over the tables `documents`, `pages` and `benchmark` of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm import (
    alignment,
    decontamination,
    exact_dedup,
    hard_negatives,
    html_text,
    language_id,
    license_scan,
    mixing,
    packing,
    secret_scan,
    simhash,
    token_output,
    url_filter,
)
from reelhouse.llm.tables import shared_folder
from reelhouse.sources.readers import spread

URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]
END_OF_DOCUMENT = 1


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> bytes:
    """A tokenizer's definition, from the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def tokenizer_json(name: str = "word_bpe_49k.json") -> str:
    return tokenizer_file(name).decode()


def judge_page_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages the crawl rules allow, with the rule that decides."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_filter.judge_urls(_table(spark, folder, "pages").select("page_id", "url"), rules).select(
        "page_id", "host", "path", "rule", "verdict"
    )


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of identical texts and the document that stays of each."""
    return exact_dedup.group_copies(_table(spark, folder, "documents")).select(
        F.col("id").alias("doc_id"), "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256")
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix by source weights takes of each document."""
    plan = mixing.plan_copies(_table(spark, folder, "documents"))
    return plan.withColumn("_row", F.explode(F.sequence(F.lit(1).cast("long"), "rows"))).select(
        F.col("id").alias("doc_id"), "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies"
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of each document; a quarter is held out from training."""
    docs = _table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    network = language_id.train_on(docs, ~held_out)
    return language_id.identify(docs.select("doc_id", held_out.alias("held_out"), "text"), network).drop("text")


def benchmark_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that each document repeats, and how many of its words do."""
    found = decontamination.find_overlaps(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select(
        F.col("id").alias("doc_id"), "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def token_ranges(docs: DataFrame) -> DataFrame:
    """Write token files for `docs` in the shared folder and read back where each document stands."""
    path = shared_folder(docs)
    token_output.write_tokens(docs, tokenizer_json(), path, END_OF_DOCUMENT)
    return token_output.read_tokens(docs.sparkSession, path).select(
        F.col("id").alias("doc_id"), "start", "n_tokens", F.crc32("tokens").alias("ids_crc32")
    )


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's ids stand in the written token files, with their checksum."""
    return token_ranges(spread(_table(spark, folder, "documents").select("doc_id", "text")))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with nearly the same text."""
    return simhash.near_groups(_table(spark, folder, "documents")).select(
        F.col("id").alias("doc_id"), F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id"
    )


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that each document names, and where."""
    return license_scan.scan_licenses(_table(spark, folder, "documents")).withColumnRenamed("id", "doc_id")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of each page."""
    pages = _table(spark, folder, "pages").select("page_id", "url", "html")
    return html_text.extract_text(pages).select(
        "page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars")
    )


def leaked_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in documents, by place and digest."""
    return secret_scan.find_secrets(_table(spark, folder, "documents")).withColumnRenamed("id", "doc_id")


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How a byte-level tokenizer's tokens and a sentencepiece model's match up in each document."""
    return alignment.align_tokens(
        spread(_table(spark, folder, "documents")), tokenizer_json("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")
    ).select(
        F.col("id").alias("doc_id"), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256", "n_group_links"
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The pieces of documents that make up training sequences, with their ids' checksum."""
    packed = packing.pack_documents(spread(_table(spark, folder, "documents")), tokenizer_json("byte_bpe_50k.json"), END_OF_DOCUMENT)
    return packed.select(
        F.col("id").alias("doc_id"), "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def embedding_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives for every hundredth embedding, by components in whole 256ths.

    Every seventh row first moves on to the next of the ten labels, so that labels don't
    follow the vectors throughout.
    """
    rows = _table(spark, folder, "embeddings")
    number = F.col("vec_id")
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    label = F.when(number % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives.mine_negatives(
        rows.where(finite).select("vec_id", whole.alias("vector"), label.alias("label")), number % 100 == 0
    )
