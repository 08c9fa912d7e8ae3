"""Catalog tables stored as Parquet in a shared folder.

A table write never replaces files in place: every write goes to a new,
versioned folder; then one commit row is written to a folder of its own under
the commit record (so writers of different tables never share an output
folder); then the catalog name is pointed at the new folder. The commit row is the point of
no return, so a job stopped before it leaves the table as it was, and a new
session re-attaches every name to its newest committed folder. Readers of the
old folder are unaffected, which is what makes writing a table from a plan that
reads it safe.

Commit rows also carry the delivery ids applied so far, which lets upsert
loads resume exactly where a stopped run ended.

Limits, by design: one writer per table at a time, a full rewrite per write,
and old folders left for the storage's own retention to remove.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

NAMESPACES = ("vendor", "stream", "analytics")
COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType(), False),
        T.StructField("version", T.StringType(), False),
        T.StructField("location", T.StringType(), False),
        T.StructField("deliveries", T.ArrayType(T.StringType()), True),
        T.StructField("committed_at", T.TimestampType(), False),
    ]
)


def configured_root(spark: SparkSession) -> str | None:
    """The session's ``spark.checkpoint.dir``, or None when it is not set."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    return root.rstrip("/") if root else None


def storage_root(spark: SparkSession) -> str:
    """The shared folder named by the session's ``spark.checkpoint.dir``."""
    root = configured_root(spark)
    if not root:
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
    return root


def new_version() -> str:
    """Sortable unique id: UTC time to the microsecond plus a random suffix."""
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ") + "-" + uuid.uuid4().hex[:8]


def _same_columns(a, b) -> bool:
    """Same column names and types, whatever the nullability."""
    return [(f.name, f.dataType.simpleString()) for f in a.fields] == [
        (f.name, f.dataType.simpleString()) for f in b.fields
    ]


def _quoted(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


@dataclass(frozen=True)
class Warehouse:
    """Tables of one deployment under ``root`` (a shared folder)."""

    spark: SparkSession
    root: str

    @classmethod
    def in_session(cls, spark: SparkSession, name: str = "warehouse") -> Warehouse:
        return cls(spark, f"{storage_root(spark)}/{name}")

    @property
    def commits_path(self) -> str:
        return f"{self.root}/_commits"

    def create_namespaces(self, names: tuple[str, ...] = NAMESPACES) -> DataFrame:
        """Create the databases if missing and list the catalog's databases."""
        for name in names:
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}`")
        return self.spark.sql("SHOW DATABASES")

    def _location(self, name: str, version: str) -> str:
        return f"{self.root}/{name.replace('.', '/')}/{version}"

    def commits(self) -> DataFrame:
        try:
            return (
                self.spark.read.schema(COMMIT_SCHEMA)
                .option("recursiveFileLookup", True)
                .parquet(self.commits_path)
            )
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], COMMIT_SCHEMA)

    def latest_commit(self, name: str):
        rows = (
            self.commits()
            .where(F.col("table_name") == name)
            .orderBy(F.col("version").desc())
            .limit(1)
            .collect()
        )
        return rows[0] if rows else None

    def applied_deliveries(self, name: str) -> list[str]:
        """Delivery ids applied to the table by its newest commit."""
        commit = self.latest_commit(name)
        return sorted(commit["deliveries"] or []) if commit else []

    def write(
        self, name: str, df: DataFrame, deliveries: list[str] | None = None, register: bool = True
    ) -> DataFrame:
        """Store ``df`` as the new content (rows and schema) of table ``name``.

        With ``register=False`` the catalog is left alone and the stored rows
        are returned read from their folder (see :meth:`read`)."""
        version = new_version()
        location = self._location(name, version)
        df.write.mode("errorifexists").parquet(location)
        commit = self.spark.createDataFrame(
            [(name, version, location, deliveries, dt.datetime.now(dt.timezone.utc))], COMMIT_SCHEMA
        )
        commit.coalesce(1).write.mode("errorifexists").parquet(f"{self.commits_path}/{version}")
        if not register:
            return self.spark.read.parquet(location)
        self.register(name, location, df.schema)
        return self.spark.table(name)

    def read(self, name: str) -> DataFrame | None:
        """The newest committed content of ``name``, read from its folder
        without going through the catalog, or None."""
        commit = self.latest_commit(name)
        return None if commit is None else self.spark.read.parquet(commit["location"])

    def register(self, name: str, location: str, schema=None) -> None:
        """Point catalog name ``name`` at ``location``; never changes rows.

        Same schema: the location is switched in place, so the name always
        resolves. Other schema: the external table is dropped (its files stay)
        and created again over the new folder.
        """
        database = name.split(".")[0] if "." in name else None
        if database:
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
        new_schema = self.spark.read.parquet(location).schema if schema is None else schema
        if self.spark.catalog.tableExists(name) and _same_columns(self.spark.table(name).schema, new_schema):
            self.spark.sql(f"ALTER TABLE {_quoted(name)} SET LOCATION '{location}'")
            self.spark.catalog.refreshTable(name)
            return
        self.spark.sql(f"DROP TABLE IF EXISTS {_quoted(name)}")
        self.spark.sql(f"CREATE TABLE {_quoted(name)} USING parquet LOCATION '{location}'")

    def attach(self, name: str) -> bool:
        """Register ``name`` at its newest committed folder (after a restart)."""
        commit = self.latest_commit(name)
        if commit is None:
            return False
        self.register(name, commit["location"])
        return True

    def table(self, name: str) -> DataFrame | None:
        """The newest committed content of ``name`` in this warehouse, or None."""
        if not self.attach(name):
            return None
        return self.spark.table(name)
