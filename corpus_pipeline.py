"""Turns the table `documents` into training tokens, one stored stage after another."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm import decontamination, language_id, mixing, simhash
from reelhouse.llm.queries import token_ranges
from reelhouse.llm.tables import stored


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which no language can be read: those without text or without a letter."""
    network = language_id.train_on(docs, F.lit(True))
    if network is None:
        return docs.where(language_id.has_letter(F.col("text")))
    # As one struct, the documents' own columns don't clash with those of the prediction.
    judged = language_id.identify(docs.select(F.struct(*docs.columns).alias("document"), "text"), network)
    return judged.where(F.col("lang_pred") != language_id.UNDETERMINED).select("document.*")


def one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.keep_one_of_each(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that repeat a passage of the benchmark."""
    return decontamination.remove_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def weighted_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources meet their weights."""
    return mixing.mix(docs)


def token_files(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token files and return where each document stands in them."""
    return token_ranges(docs)


STAGES = [
    ("language", known_language),
    ("near_copies", one_of_near_copies),
    ("benchmark", without_benchmarks),
    ("mix", weighted_sources),
    ("tokens", token_files),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to `documents` and return the last one's result."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
