"""The catalog tables as the loaders leave them, derived from raw inputs.

:class:`RawFolder` reads the six raw inputs from a folder holding one Parquet
dataset per source (``streams.parquet``, ``movies.parquet``, ...) and exposes
them normalised exactly as the load jobs store them. Analytics take these
DataFrames, so a query can run straight from raw deliveries or, in the pipeline,
from the stored catalog tables.
"""

from __future__ import annotations

import hashlib
import inspect
import sys
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import reelhouse.functions.text as text_functions
import reelhouse.functions.time as time_functions
import reelhouse.operators.merge as merge
import reelhouse.plans.normalize as normalize
from reelhouse.operators.merge import replay_upserts
from reelhouse.plans.normalize import (
    latest_snapshot,
    normalize_authors,
    normalize_books,
    normalize_movies,
    normalize_reviews,
    normalize_streams,
    normalize_users,
)
from reelhouse.sources.readers import spread
from reelhouse.storage.tables import Warehouse, configured_root, storage_root

SOURCES = ("streams", "users", "movies", "authors", "books", "reviews")


def read_input(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One raw input stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def fingerprints(spark: SparkSession, folder: str) -> dict[str, str]:
    """Identity of each ``<name>.parquet`` dataset in ``folder``: a hash over
    its files' paths, sizes and modification times, combined on the executors.
    One file listing for the whole folder; no data is read and one row per
    dataset reaches the driver."""
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.parquet")
        .option("recursiveFileLookup", True)
        .load(folder)
    )
    per_dataset = files.groupBy(F.regexp_extract("path", r"([^/]+)\.parquet(?:/.*)?$", 1).alias("name")).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")).alias("h"),
    )
    return {
        r["name"]: hashlib.sha1(f"{folder}|{r['name']}|{r['n']}|{r['h']}".encode()).hexdigest()[:16]
        for r in per_dataset.collect()
    }


def _code_version() -> str:
    """Hash of the code that shapes stored inputs (normalisation, parsing,
    upsert replay), so inputs stored by other code are never reused."""
    modules = (text_functions, time_functions, merge, normalize, sys.modules[__name__])
    sources = [inspect.getsource(module) for module in modules]
    return hashlib.sha1("\n".join(sources).encode()).hexdigest()[:12]


CODE_VERSION = _code_version()

# Folder of each stored input already resolved in this process. A stored input
# is keyed by the fingerprint of its raw files and never changes once committed.
_STORED_INPUTS: dict[tuple[str, str], str] = {}


@dataclass
class RawFolder:
    """Raw inputs in ``folder`` and the catalog tables the loaders make of them.

    With ``stored=True`` (the default) each normalised table is built once per
    version of its raw files and kept under the session's ``spark.checkpoint.dir``,
    as the load jobs keep the catalog tables: later queries read parsed,
    column-pruned Parquet with filter pushdown instead of parsing the raw text
    again. ``stored=False``, or a session without a checkpoint folder, keeps
    everything in one plan over the raw files.
    """

    spark: SparkSession
    folder: str
    stored: bool = True

    def raw(self, name: str) -> DataFrame:
        return read_input(self.spark, self.folder, name)

    @cached_property
    def _identities(self) -> dict[str, str]:
        return fingerprints(self.spark, self.folder.rstrip("/"))

    def _table(self, name: str, build) -> DataFrame:
        if not self.stored or configured_root(self.spark) is None:
            return build(self.raw(name))
        identity = self._identities[name]
        store = Warehouse(self.spark, f"{storage_root(self.spark)}/reelhouse/inputs/{CODE_VERSION}-{identity}")
        known = _STORED_INPUTS.get((store.root, name))
        if known is not None:
            return self.spark.read.parquet(known)
        commit = store.latest_commit(name)
        if commit is None:
            store.write(name, build(self.raw(name)), register=False)
            commit = store.latest_commit(name)
        _STORED_INPUTS[(store.root, name)] = commit["location"]
        return self.spark.read.parquet(commit["location"])

    def streams(self) -> DataFrame:
        """Sessions; the export is the one large input, so its scan is spread
        before parsing, and the stored copy is sorted by start within files so
        that time filters skip row groups."""
        return self._table("streams", lambda raw: normalize_streams(spread(raw)).sortWithinPartitions("start_at"))

    def users(self) -> DataFrame:
        return self._table("users", lambda raw: normalize_users(latest_snapshot(raw)))

    def movies(self) -> DataFrame:
        return self._table("movies", lambda raw: normalize_movies(latest_snapshot(raw)))

    def authors(self) -> DataFrame:
        return self._table(
            "authors", lambda raw: replay_upserts(normalize_authors(raw, keep=("ingest_id",)), ["name"]).table
        )

    def books(self) -> DataFrame:
        return self._table("books", lambda raw: replay_upserts(normalize_books(raw, keep=("ingest_id",)), ["name"]).table)

    def reviews(self) -> DataFrame:
        return self._table(
            "reviews",
            lambda raw: replay_upserts(normalize_reviews(raw, keep=("ingest_id",)), ["created_at"]).table,
        )
