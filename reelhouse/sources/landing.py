"""Landed history of raw deliveries.

Every delivery of a source is kept untransformed under its delivery id
(``ingest_id``, text ``YYYYMMDDTHHMMSSZ``, so text order is time order):

    <root>/<source>/run=<landing run>/ingest_id=<id>/part-*.parquet
    <root>/_deliveries/<landing run>/   one row per finished delivery (the record)
    <root>/_expired/<decision>/         one row per delivery taken out of retention

Every record write goes to a folder of its own, so landings of different
sources can run at the same time without sharing an output folder.

A landing run writes its files to a folder of its own and then appends the
delivery rows to the record; only recorded deliveries are visible, so a run
stopped half-way leaves nothing behind that readers would see, and landing the
same id again later is still possible. A delivery id already recorded for the
source is rejected before anything is written. A delivery with no rows writes
no files but is recorded all the same, so "the newest delivery" can be empty.

Reading history joins the files with the small record on the partition
columns, so Spark prunes to the recorded folders (dynamic partition pruning),
and reading the current delivery filters on a literal id (static pruning).
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse.functions import minus_days, parse_utc_instant, utc_timestamp

DELIVERY_SCHEMA = T.StructType(
    [
        T.StructField("source", T.StringType(), False),
        T.StructField("ingest_id", T.StringType(), False),
        T.StructField("run", T.StringType(), False),
        T.StructField("rows", T.LongType(), False),
        T.StructField("data_schema", T.StringType(), False),
        T.StructField("landed_at", T.TimestampType(), False),
    ]
)
EXPIRED_SCHEMA = T.StructType(
    [
        T.StructField("source", T.StringType(), False),
        T.StructField("ingest_id", T.StringType(), False),
        T.StructField("expired_at", T.TimestampType(), False),
    ]
)


class DeliveryAlreadyLanded(ValueError):
    """A delivery id was landed before for the same source."""


def delivery_time(ingest_id: str | F.Column) -> F.Column:
    """``YYYYMMDDTHHMMSSZ`` text as a UTC timestamp."""
    c = F.col(ingest_id) if isinstance(ingest_id, str) else ingest_id
    iso = F.regexp_replace(c, r"^(\d{4})(\d{2})(\d{2})T(\d{2})(\d{2})(\d{2})Z$", "$1-$2-$3T$4:$5:$6Z")
    return parse_utc_instant(iso)


@dataclass(frozen=True)
class DeliveryHistory:
    spark: SparkSession
    root: str

    def _read(self, path: str, schema: T.StructType, nested: bool = False) -> DataFrame:
        reader = self.spark.read.schema(schema)
        if nested:
            reader = reader.option("recursiveFileLookup", True)
        try:
            return reader.parquet(path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], schema)

    def ever_landed(self) -> DataFrame:
        """All finished deliveries, expired ones included: source, ingest_id, run, rows."""
        return self._read(f"{self.root}/_deliveries", DELIVERY_SCHEMA, nested=True)

    def deliveries(self, source: str | None = None) -> DataFrame:
        """Finished deliveries still in retention: source, ingest_id, run, rows."""
        log = self.ever_landed()
        gone = self._read(f"{self.root}/_expired", EXPIRED_SCHEMA, nested=True).select("source", "ingest_id")
        log = log.join(gone, ["source", "ingest_id"], "left_anti")
        return log if source is None else log.where(F.col("source") == source)

    def land(self, source: str, df: DataFrame, ingest_id: str | None = None) -> DataFrame:
        """Keep ``df`` untransformed as one or more deliveries of ``source``.

        With ``ingest_id`` the whole of ``df`` is that delivery (an empty
        ``df`` records an empty delivery); otherwise ``df`` carries an
        ``ingest_id`` column and each of its values is a delivery. Returns the
        delivery rows recorded. Raises :class:`DeliveryAlreadyLanded` if any id
        is already in the record; nothing is written then.

        The input is read once, by the write; row counts per delivery come
        from the written files (the partition values and Parquet footers).
        """
        landed = self.ever_landed().where(F.col("source") == source).select("ingest_id")
        if ingest_id is not None:
            df = df.withColumn("ingest_id", F.lit(ingest_id))
            repeated = landed.where(F.col("ingest_id") == ingest_id).limit(1).collect()
        else:
            ids = df.select(F.col("ingest_id").cast("string").alias("ingest_id")).distinct()
            repeated = ids.join(landed, "ingest_id", "left_semi").limit(1).collect()
        if repeated:
            raise DeliveryAlreadyLanded(f"{source}: delivery {repeated[0]['ingest_id']} was already landed")

        run = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ") + "-" + uuid.uuid4().hex[:8]
        run_dir = f"{self.root}/{source}/run={run}"
        data = df.select(*[c for c in df.columns if c != "ingest_id"], F.col("ingest_id").cast("string"))
        data.write.mode("errorifexists").partitionBy("ingest_id").parquet(run_dir)

        counts = self._read(run_dir, data.schema).groupBy("ingest_id").agg(F.count(F.lit(1)).alias("rows"))
        if ingest_id is not None:
            empty = self.spark.createDataFrame([(ingest_id, 0)], "ingest_id string, rows long")
            counts = counts.unionByName(empty).groupBy("ingest_id").agg(F.sum("rows").alias("rows"))
        data_schema = T.StructType([f for f in data.schema.fields if f.name != "ingest_id"]).json()
        record = counts.select(
            F.lit(source).alias("source"),
            F.col("ingest_id"),
            F.lit(run).alias("run"),
            F.col("rows").cast("long"),
            F.lit(data_schema).alias("data_schema"),
            F.current_timestamp().alias("landed_at"),
        )
        record.coalesce(1).write.mode("errorifexists").parquet(f"{self.root}/_deliveries/{source}-{run}")
        return self._read(f"{self.root}/_deliveries/{source}-{run}", DELIVERY_SCHEMA)

    def land_files(self, source: str, path: str, ingest_id: str) -> DataFrame:
        """Keep delivered files byte for byte as one delivery: one row per file
        with its path, modification time, length and content. Suited to
        deliveries of modest files, since each file is one row."""
        files = self.spark.read.format("binaryFile").load(path)
        return self.land(source, files, ingest_id=ingest_id)

    def _columns(self, record: DataFrame) -> list[T.StructField]:
        """Every column that any delivery had, by name, in the order of arrival."""
        rows = record.groupBy("data_schema").agg(F.min("landed_at").alias("at")).orderBy("at", "data_schema").collect()
        merged: dict[str, T.StructField] = {}
        for field in (f for r in rows for f in T.StructType.fromJson(json.loads(r["data_schema"])).fields):
            known = merged.setdefault(field.name, field)
            if known.dataType != field.dataType:
                raise ValueError(f"column {field.name} was delivered as {known.dataType} and as {field.dataType}")
        return list(merged.values())

    def history(self, source: str, like: T.StructType | None = None) -> DataFrame:
        """All landed rows of ``source`` still in retention, with ``ingest_id``.

        A column that some deliveries lack is null in their rows. ``like`` gives the
        columns when nothing has landed; without it that is an error."""
        record = self.deliveries(source)
        columns = self._columns(record) or [f for f in like or () if f.name != "ingest_id"]
        if not columns:
            raise ValueError(f"nothing landed for {source}")
        schema = T.StructType([*columns, T.StructField("run", T.StringType()), T.StructField("ingest_id", T.StringType())])
        files = self._read(f"{self.root}/{source}", schema)
        return files.join(record.select("run", "ingest_id"), ["run", "ingest_id"], "left_semi").select(
            *[f.name for f in columns], "ingest_id"
        )

    def current(self, source: str, like: T.StructType | None = None) -> DataFrame:
        """Rows of the newest finished delivery of ``source`` (empty if it was, or if there is none)."""
        newest = self.deliveries(source).agg(F.max("ingest_id").alias("newest")).first()["newest"]
        return self.history(source, like).where(F.col("ingest_id") == F.lit(newest))

    def discard(self, source: str, ingest_ids: list[str]) -> None:
        """Take deliveries out of the landed history, whatever their age."""
        rows = [(source, ingest_id) for ingest_id in ingest_ids]
        self._record_expired(self.spark.createDataFrame(rows, "source string, ingest_id string"))

    def _record_expired(self, deliveries: DataFrame) -> None:
        decision = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ") + "-" + uuid.uuid4().hex[:8]
        deliveries.withColumn("expired_at", F.current_timestamp()).write.mode("errorifexists").parquet(f"{self.root}/_expired/{decision}")

    def expire(self, as_of: str, days: int, sources: list[str] | None = None) -> DataFrame:
        """Decide retention per delivery: kept when its time is at or after
        ``as_of - days`` (UTC) or it is the newest delivery of its source.
        Deliveries not kept are recorded as expired and drop out of history;
        their files are left to the storage's retention rules."""
        record = self.deliveries()
        if sources is not None:
            record = record.where(F.col("source").isin(sources))
        ids = record.select("source", "ingest_id").distinct()
        newest = ids.groupBy("source").agg(F.max("ingest_id").alias("newest"))
        horizon = minus_days(utc_timestamp(as_of), days)
        decided = ids.join(newest, "source").select(
            "source",
            "ingest_id",
            ((delivery_time("ingest_id") >= horizon) | (F.col("ingest_id") == F.col("newest"))).alias("kept"),
        ).checkpoint()
        self._record_expired(decided.where(~F.col("kept")).select("source", "ingest_id"))
        return decided
