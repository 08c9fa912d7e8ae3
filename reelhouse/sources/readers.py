"""Readers for raw deliveries.

Sessions, viewers and the catalogue arrive as CSV with a header and are read
with every column as text; vendor files are JSON arrays of nested records.
Once landed, every source is Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

FORMATS_BY_SUFFIX = {".csv": "csv", ".json": "json", ".parquet": "parquet"}


def scan_csv(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    """CSV with a header; without a schema every column is read as text."""
    reader = spark.read.option("header", True).option("inferSchema", False)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def scan_json(
    spark: SparkSession, path: str, schema: T.StructType | str | None = None, multi_line: bool = True
) -> DataFrame:
    """JSON records. ``multi_line=True`` reads files holding one JSON array
    (one task per file); ``False`` reads JSON Lines, which Spark splits.
    A declared ``schema`` skips the inference pass over the data."""
    reader = spark.read.option("multiLine", multi_line)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def scan_by_suffix(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    """Pick the reader from the path's suffix (case-sensitive); any other
    suffix is an error naming the path."""
    for suffix, fmt in FORMATS_BY_SUFFIX.items():
        if path.endswith(suffix):
            if fmt == "csv":
                return scan_csv(spark, path, schema)
            if fmt == "json":
                return scan_json(spark, path, schema)
            return spark.read.parquet(path) if schema is None else spark.read.schema(schema).parquet(path)
    raise ValueError(f"no reader for {path!r}: expected one of {sorted(FORMATS_BY_SUFFIX)}")


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan that arrives in fewer splits than the session has cores.

    A raw export delivered as one unsplittable file (a single Parquet row
    group, a gzipped CSV, a JSON array) is read by one task, and every
    row-level step after it (parsing, validation) would run on one core. A
    round-robin repartition to the default parallelism costs one shuffle of the
    raw rows and spreads that work; a scan that is already split is left as it is.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)


