"""Run one batch job from the command line and write its result.

    python -m larkspur JOB TABLES_DIR OUTPUT_DIR
    spark-submit --py-files larkspur.zip larkspur/__main__.py JOB TABLES_DIR OUTPUT_DIR

``TABLES_DIR`` holds one ``<table>.parquet`` per event table; the result is
written as Parquet to ``OUTPUT_DIR``.  The session comes from the
environment (``spark-submit`` settings or ``SPARK_*`` variables).
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from larkspur.plans.catalog import JOBS
from larkspur.sources.sinks import write_table


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="larkspur", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("tables_dir")
    parser.add_argument("output_dir")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"larkspur-{args.job}").getOrCreate()
    write_table(JOBS[args.job](spark, args.tables_dir), args.output_dir)


if __name__ == "__main__":
    main()
