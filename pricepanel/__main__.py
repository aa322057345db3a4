"""Run one named job and write its result.

    python -m pricepanel <job> --tables <folder of <table>.parquet> --out <folder> [--format parquet|csv]

``python -m pricepanel --list`` prints the job names. The session comes from
the environment (``spark-submit`` settings, or a local session when run
directly); written intermediates go under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from pricepanel import jobs
from pricepanel.sources import sinks


def job_names() -> list[str]:
    return sorted(n[: -len("_job")] for n in dir(jobs) if n.endswith("_job"))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="pricepanel", description=__doc__.split("\n")[0])
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("--tables", help="folder holding the panel tables")
    parser.add_argument("--out", help="folder for the job's result (replaced if written here before)")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--list", action="store_true", help="print the job names")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(job_names()))
        return 0
    if args.job not in job_names() or not args.tables or not args.out:
        parser.error("give a job name from --list, --tables and --out")
    spark = SparkSession.builder.appName(f"pricepanel-{args.job}").getOrCreate()
    result = getattr(jobs, f"{args.job}_job")(spark, args.tables)
    if args.format == "csv":
        arrays = [f.name for f in result.schema.fields if f.dataType.typeName() == "array"]
        for name in arrays:
            result = result.withColumn(name, F.array_join(name, ", "))
    sinks.write_table(result, args.out, fmt=args.format)
    return 0


if __name__ == "__main__":
    sys.exit(main())
