"""Command line for the jobs, for use with ``spark-submit`` or ``python -m reelhouse``.

    python -m reelhouse namespaces --warehouse W
    python -m reelhouse land SOURCE PATH --history H [--ingest-id ID]
    python -m reelhouse load TABLE PATH --warehouse W --key K [--key K2] [--expr "lower(x) AS x" ...] [--overwrite]
    python -m reelhouse answer TABLE QUERY.sql --warehouse W
    python -m reelhouse refresh RAW_FOLDER --warehouse W --history H

``load`` reads the file by its suffix (CSV with a header as text, JSON arrays
of records, Parquet), projects it with the SQL expressions and overwrites,
upserts on the keys, or creates the table. ``answer`` runs a SQL file over the
catalog and stores its result under the name, replacing an earlier one.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from reelhouse.plans.loads import materialize_query, transform_and_load
from reelhouse.plans.normalize import RAW_SCHEMAS
from reelhouse.plans.pipeline import full_refresh
from reelhouse.sources.landing import DeliveryHistory
from reelhouse.sources.readers import scan_by_suffix
from reelhouse.storage.tables import Warehouse


def parser() -> argparse.ArgumentParser:
    root = argparse.ArgumentParser(prog="reelhouse")
    commands = root.add_subparsers(dest="command", required=True)

    namespaces = commands.add_parser("namespaces", help="create the vendor, stream and analytics databases")
    namespaces.add_argument("--warehouse", required=True)

    land = commands.add_parser("land", help="keep a delivery untransformed under its id")
    land.add_argument("source")
    land.add_argument("path")
    land.add_argument("--history", required=True)
    land.add_argument("--ingest-id", help="the delivery id; otherwise taken from the ingest_id column")
    land.add_argument("--declared-schema", action="store_true", help="read with the source's declared raw schema")

    load = commands.add_parser("load", help="project a file and overwrite, upsert into or create a table")
    load.add_argument("table")
    load.add_argument("path")
    load.add_argument("--warehouse", required=True)
    load.add_argument("--key", action="append", required=True)
    load.add_argument("--expr", action="append", default=[])
    load.add_argument("--overwrite", action="store_true")

    answer = commands.add_parser("answer", help="store the result of a SQL file as a table")
    answer.add_argument("table")
    answer.add_argument("query")
    answer.add_argument("--warehouse", required=True)

    refresh = commands.add_parser("refresh", help="land, load and answer everything")
    refresh.add_argument("raw_folder")
    refresh.add_argument("--warehouse", required=True)
    refresh.add_argument("--history", required=True)
    return root


def run(args: argparse.Namespace, spark: SparkSession) -> None:
    if args.command == "namespaces":
        Warehouse(spark, args.warehouse).create_namespaces().show()
    elif args.command == "land":
        history = DeliveryHistory(spark, args.history)
        schema = RAW_SCHEMAS.get(args.source) if args.declared_schema else None
        history.land(args.source, scan_by_suffix(spark, args.path, schema), ingest_id=args.ingest_id).show()
    elif args.command == "load":
        warehouse = Warehouse(spark, args.warehouse)
        raw = scan_by_suffix(spark, args.path)
        transform_and_load(warehouse, args.table, raw, args.expr, args.key, overwrite=args.overwrite)
    elif args.command == "answer":
        with open(args.query, encoding="utf-8") as handle:
            text = handle.read()
        materialize_query(Warehouse(spark, args.warehouse), text, args.table)
    elif args.command == "refresh":
        full_refresh(
            spark, args.raw_folder, Warehouse(spark, args.warehouse), DeliveryHistory(spark, args.history)
        ).show()


def main(argv: list[str] | None = None) -> None:
    args = parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"reelhouse-{args.command}").getOrCreate()
    run(args, spark)


if __name__ == "__main__":
    main(sys.argv[1:])
