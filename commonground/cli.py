"""Command line: ``spark-submit --py-files commonground.zip commonground/cli.py ...`` or ``python -m commonground.cli ...``.

    overlap-run  (--data DIR | --files GLOB) --month YYYY-MM --out PATH [--threshold 3] [--fraction 1.0]
        Parse one month's dump lines, compute the community overlap, write it
        as Parquet to PATH (replacing it) and print the result row count.
    overlap      --data DIR --out PATH [--threshold 3] [--fraction 1.0]
        The flagship overlap over the comment archive, written to PATH.
    ingest       (--data DIR | --files GLOB) --out PATH
        Typed comment table and quarantine under PATH, partitioned by dump
        month, from the comment_lines table or straight from plain or
        zstd-compressed dump files. PATH then serves as DIR for ``overlap``.

The session comes from ``SparkSession.builder.getOrCreate()``, so master,
resources and ``spark.checkpoint.dir`` are whatever spark-submit configures.
"""

from __future__ import annotations

import argparse
import json

from pyspark.sql import SparkSession

from commonground.plans import ingest, overlap
from commonground.sources.dumpfiles import read_dump_files


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="commonground")
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("overlap-run")
    given = run.add_mutually_exclusive_group(required=True)
    given.add_argument("--data")
    given.add_argument("--files")
    run.add_argument("--month", required=True)
    run.add_argument("--out", required=True)
    run.add_argument("--threshold", type=int, default=3)
    run.add_argument("--fraction", type=float, default=1.0)
    flag = sub.add_parser("overlap")
    flag.add_argument("--data", required=True)
    flag.add_argument("--out", required=True)
    flag.add_argument("--threshold", type=int, default=3)
    flag.add_argument("--fraction", type=float, default=1.0)
    ing = sub.add_parser("ingest")
    source = ing.add_mutually_exclusive_group(required=True)
    source.add_argument("--data")
    source.add_argument("--files")
    ing.add_argument("--out", required=True)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"commonground-{args.command}").getOrCreate()
    if args.command == "overlap-run":
        row = overlap_run_row(spark, args)
        print(json.dumps(row))
    elif args.command == "overlap":
        n = overlap.community_overlap(spark, args.data, args.threshold, args.fraction, out=args.out).count()
        print(json.dumps({"result_rows": n, "path": args.out}))
    elif args.files:
        lines = read_dump_files(spark, args.files)
        n = ingest.ingest_lines(spark, lines, f"{args.out}/comments.parquet", f"{args.out}/quarantine.parquet").count()
        print(json.dumps({"rows": n, "path": args.out}))
    else:
        n = ingest.archive_ingest(spark, args.data, out=args.out).count()
        print(json.dumps({"rows": n, "path": args.out}))
    return 0


def overlap_run_row(spark: SparkSession, args: argparse.Namespace) -> dict:
    lines = read_dump_files(spark, args.files) if args.files else None
    result = ingest.overlap_run(spark, args.data, args.month, args.threshold, args.fraction, out=args.out, lines=lines).first()
    return result.asDict()


if __name__ == "__main__":
    raise SystemExit(main())
