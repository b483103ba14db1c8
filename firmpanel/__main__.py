"""Command-line entry point for the write jobs, for use with ``spark-submit`` or ``python -m``.

Examples::

    spark-submit --py-files firmpanel.zip -m firmpanel ingest --members /data/in/members \\
        --rows /data/registry/rows --rejects /data/registry/rejects
    python -m firmpanel ingest --archives /data/zips --rows ... --rejects ...
    python -m firmpanel dedup --snapshots /data/registry/rows --target /data/registry/clean --years 2024
    python -m firmpanel panel --snapshots /data/registry/clean --target /data/registry/firm_year
    python -m firmpanel cohort --statements /data/statements --target /data/cohort --years 2023 2024
"""

from __future__ import annotations

import argparse

from firmpanel.plans import jobs
from firmpanel.schemas import MEMBER_SCHEMA
from firmpanel.session import build_session
from firmpanel.sources.archives import read_archives


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="firmpanel", description="Firm-panel jobs on Spark.")
    parser.add_argument("--master", help="Spark master; left to spark-submit when omitted")
    sub = parser.add_subparsers(dest="job", required=True)

    ingest = sub.add_parser("ingest", help="register members to the typed monthly dataset and rejects")
    source = ingest.add_mutually_exclusive_group(required=True)
    source.add_argument("--members", help="Parquet dataset of (archive, member, received_at, body)")
    source.add_argument("--archives", help="folder of ZIP archives of XML members")
    ingest.add_argument("--rows", required=True)
    ingest.add_argument("--rejects", required=True)

    dedup = sub.add_parser("dedup", help="clean copy of the register, one row per firm-month")
    dedup.add_argument("--snapshots", required=True)
    dedup.add_argument("--target", required=True)
    dedup.add_argument("--years", type=int, nargs="*")

    panel = sub.add_parser("panel", help="firm-month de-duplication, firm-year roll-up, written by year")
    panel.add_argument("--snapshots", required=True)
    panel.add_argument("--target", required=True)

    cohort = sub.add_parser("cohort", help="statement cohort of the given years, replacing only those years")
    cohort.add_argument("--statements", required=True)
    cohort.add_argument("--target", required=True)
    cohort.add_argument("--years", type=int, nargs="*")
    return parser


def main(argv: list[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    spark = build_session(args.master)
    if args.job == "ingest":
        members = (read_archives(spark, args.archives) if args.archives
                   else spark.read.schema(MEMBER_SCHEMA).parquet(args.members))
        out = jobs.ingest_registry(spark, members, args.rows, args.rejects)
    elif args.job == "dedup":
        out = jobs.deduplicate_snapshots(spark, spark.read.parquet(args.snapshots), args.target, args.years or None)
    elif args.job == "panel":
        out = jobs.firm_year_panel(spark, spark.read.parquet(args.snapshots), args.target)
    else:
        out = jobs.refresh_statements(spark, spark.read.parquet(args.statements), args.target, args.years or None)
    print(f"{args.job}: {out.count()} rows in the target")
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
