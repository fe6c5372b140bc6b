"""Command line for the report batch and the CSV ingest.

    python -m crashlens reports --table units=/exports/units.csv ... --out-dir /reports
    python -m crashlens reports --tables-dir /tables --fmt parquet --out-dir /reports \\
        --only analysis5 analysis6
    python -m crashlens ingest --export units=/exports/units.csv ... --out-dir /typed

The session comes from ``SparkSession.builder.getOrCreate()``, so the same
command works under ``spark-submit`` with the cluster's settings.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

from crashlens.plans.batch import REPORTS, run_reports
from crashlens.schema import REPORT_TABLES
from crashlens.sources.ingest import ingest_tables
from crashlens.sources.tables import load_tables


def _pairs(items: Sequence[str]) -> dict[str, str]:
    out = {}
    for item in items:
        name, sep, path = item.partition("=")
        if not sep or not name or not path:
            raise SystemExit(f"expected name=path, got {item!r}")
        out[name] = path
    return out


def main(argv: Sequence[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="crashlens")
    sub = parser.add_subparsers(dest="command", required=True)
    rep = sub.add_parser("reports", help="write the eight safety reports, one CSV file each")
    rep.add_argument("--table", action="append", default=[], metavar="NAME=PATH")
    rep.add_argument("--tables-dir", help="folder holding <name>.<fmt> for each table")
    rep.add_argument("--fmt", default="csv")
    rep.add_argument("--out-dir", required=True)
    rep.add_argument("--only", nargs="*", choices=list(REPORTS))
    ing = sub.add_parser("ingest", help="convert CSV exports into typed tables")
    ing.add_argument("--export", action="append", required=True, metavar="NAME=PATH")
    ing.add_argument("--out-dir", required=True)
    ing.add_argument("--fmt", default="parquet")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"crashlens-{args.command}").getOrCreate()
    if args.command == "reports":
        paths = _pairs(args.table)
        if args.tables_dir:
            base = args.tables_dir.rstrip("/")
            for name in REPORT_TABLES:
                paths.setdefault(name, f"{base}/{name}.{args.fmt}")
        tables = load_tables(spark, paths, fmt=args.fmt)
        out = args.out_dir.rstrip("/")
        result = run_reports(tables, {n: f"{out}/{n}" for n in REPORTS}, only=args.only)
    else:
        result = ingest_tables(spark, _pairs(args.export), args.out_dir, fmt=args.fmt)
    for row in result.collect():
        print("\t".join(str(v) for v in row))
    return 0


if __name__ == "__main__":
    sys.exit(main())
