"""Run one corpus job and write its result: `python -m larder.llm JOB --data DIR --output DIR`."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from larder.llm.jobs import JOBS
from larder.session import cluster_session, local_session


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the requested job, using the given Spark session or creating one."""
    jobs = {job.__name__: job for job in JOBS}
    parser = argparse.ArgumentParser(
        prog="larder.llm", description="Prepare a text corpus"
    )
    parser.add_argument("job", choices=jobs)
    parser.add_argument("--data", required=True, help="folder of Parquet tables")
    parser.add_argument(
        "--output", required=True, help="new folder for the result, as Parquet"
    )
    parser.add_argument(
        "--cores", type=int, help="run on this machine with so many cores"
    )
    options = parser.parse_args(argv)
    spark = spark or (
        local_session(options.cores) if options.cores else cluster_session()
    )
    jobs[options.job](spark, options.data).write.parquet(options.output)


if __name__ == "__main__":
    main()
