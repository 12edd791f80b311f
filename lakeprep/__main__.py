"""Command line for the daily jobs, for ``spark-submit`` or ``python -m lakeprep``.

    python -m lakeprep stage-plain SOURCE DESTINATION
    python -m lakeprep build-gold STAGING GOLD
    python -m lakeprep refresh-plain LAKE_ROOT DATASET TABLE [--history TABLE]
    python -m lakeprep refresh-typed LAKE_ROOT DATASET DATABASE PREFIX TABLE [--history TABLE]
    python -m lakeprep ingest LANDING STAGING CHECKPOINT
    python -m lakeprep incremental-gold LANDING TABLE CHECKPOINT
    python -m lakeprep profile PARQUET_PATH

Each command uses the active session settings (master, ``spark.checkpoint.dir``...).
"""

from __future__ import annotations

import argparse
import sys


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="lakeprep", description="Trip landing-zone jobs on Spark.")
    sub = p.add_subparsers(dest="command", required=True)

    s = sub.add_parser("stage-plain", help="landing CSV folder -> all-text staging Parquet")
    s.add_argument("source")
    s.add_argument("destination")
    s.add_argument("--glob", default="*.csv")

    s = sub.add_parser("build-gold", help="staging Parquet -> single-file gold aggregate")
    s.add_argument("staging")
    s.add_argument("gold")

    s = sub.add_parser("refresh-plain", help="landing -> staging -> gold -> serving table")
    s.add_argument("lake_root")
    s.add_argument("dataset")
    s.add_argument("table")
    s.add_argument("--history", default=None, help="audit table to append one row per refresh to")

    s = sub.add_parser("refresh-typed", help="typed refresh through the catalog")
    s.add_argument("lake_root")
    s.add_argument("dataset")
    s.add_argument("database")
    s.add_argument("prefix")
    s.add_argument("table")
    s.add_argument("--history", default=None)

    s = sub.add_parser("ingest", help="stage newly landed files once (incremental)")
    s.add_argument("landing")
    s.add_argument("staging")
    s.add_argument("checkpoint")

    s = sub.add_parser("incremental-gold", help="merge running fare totals into the serving table")
    s.add_argument("landing")
    s.add_argument("table")
    s.add_argument("checkpoint")

    s = sub.add_parser("profile", help="print which fields of a Parquet folder hold only empty values")
    s.add_argument("path")
    return p


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"lakeprep {args.command}").getOrCreate()

    if args.command == "stage-plain":
        from lakeprep.plans.staging import stage_plain_folder

        stage_plain_folder(spark, args.source, args.destination, args.glob)
    elif args.command == "build-gold":
        from lakeprep.plans.gold import build_gold

        build_gold(spark, args.staging, args.gold)
    elif args.command in ("refresh-plain", "refresh-typed"):
        from lakeprep.plans.refresh import LakeLayout, refresh_plain, refresh_typed

        layout = LakeLayout(args.lake_root, args.dataset)
        if args.command == "refresh-plain":
            result = refresh_plain(spark, layout, args.table, history_table=args.history)
        else:
            result = refresh_typed(
                spark, layout, args.database, args.prefix, args.table, history_table=args.history
            )
        if result is None:
            print("no landed file matches; nothing written", file=sys.stderr)
    elif args.command == "ingest":
        from lakeprep.streaming import incremental_ingest

        incremental_ingest(spark, args.landing, args.staging, args.checkpoint)
    elif args.command == "incremental-gold":
        from lakeprep.streaming import incremental_gold

        incremental_gold(spark, args.landing, args.table, args.checkpoint)
    elif args.command == "profile":
        from lakeprep.operators.emptiness import profile_empty_fields

        profile_empty_fields(spark.read.parquet(args.path)).show(1000, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
