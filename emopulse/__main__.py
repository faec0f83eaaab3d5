"""Run one job: ``python -m emopulse <job> <base_dir> [--out <parquet folder>] [--show N]``."""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from .plans.catalog import JOBS


def main() -> None:
    parser = argparse.ArgumentParser(prog="emopulse", description=__doc__)
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("base_dir", help="folder holding the input tables as <name>.parquet")
    parser.add_argument("--out", help="write the result here as parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    args = parser.parse_args()
    spark = SparkSession.builder.appName(f"emopulse-{args.job}").getOrCreate()
    result = JOBS[args.job](spark, args.base_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
