"""Command line: run the export or one job over a folder of capture tables.

    python -m tickdepth export SOURCE_DIR OUT_DIR [--format parquet|json]
    python -m tickdepth job NAME SOURCE_DIR OUT_DIR [--format parquet|json]
    python -m tickdepth ingest-csv CSV_PATH OUT_DIR

The Spark session comes from the environment (spark-submit settings or
spark-defaults); ``spark.checkpoint.dir`` must name a folder shared by the
cluster.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from tickdepth.plans import export, jobs
from tickdepth.sources.book_store import ingest_book
from tickdepth.sources.capture import read_capture_csv
from tickdepth.sources.sinks import FORMATS, write_results


def job_names() -> list[str]:
    return sorted(
        name for name, fn in vars(jobs).items()
        if inspect.isfunction(fn) and fn.__module__ == jobs.__name__ and not name.startswith("_")
        and list(inspect.signature(fn).parameters)[:2] == ["spark", "source_dir"]
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tickdepth", description=__doc__.split("\n\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    p_export = sub.add_parser("export", help="write the axes and six results")
    p_export.add_argument("source_dir")
    p_export.add_argument("out_dir")
    p_export.add_argument("--format", choices=FORMATS, default="parquet")
    p_job = sub.add_parser("job", help="write one job's result")
    p_job.add_argument("name", choices=job_names())
    p_job.add_argument("source_dir")
    p_job.add_argument("out_dir")
    p_job.add_argument("--format", choices=FORMATS, default="parquet")
    p_csv = sub.add_parser("ingest-csv", help="ingest capture CSV files into book tables")
    p_csv.add_argument("csv_path")
    p_csv.add_argument("out_dir")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"tickdepth-{args.command}").getOrCreate()
    if args.command == "export":
        export.export_results(spark, args.source_dir, args.out_dir, args.format).show(truncate=False)
    elif args.command == "job":
        write_results(getattr(jobs, args.name)(spark, args.source_dir), args.out_dir, args.format)
    else:
        store = ingest_book(spark, read_capture_csv(spark, args.csv_path), args.out_dir)
        print(f"{store.n_snapshots()} snapshots written under {args.out_dir}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
