"""Command-line entry point for the corpus jobs. Run `python -m geodemand.llm --help`."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from geodemand.llm import jobs
from geodemand.session import build_session


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a job and write its result as Parquet, creating a Spark session if none is provided."""
    jobs_by_name = {
        name: job
        for name, job in inspect.getmembers(jobs, inspect.isfunction)
        if job.__module__ == jobs.__name__
        and "data_dir" in inspect.signature(job).parameters
    }
    parser = argparse.ArgumentParser(
        "geodemand.llm", description="Prepare a text corpus for training."
    )
    parser.add_argument("job", choices=sorted(jobs_by_name))
    parser.add_argument("data_dir", help="the folder of the Parquet tables")
    parser.add_argument("result", help="a new folder for the result")
    options = parser.parse_args(argv)
    jobs_by_name[options.job](spark or build_session(), options.data_dir).write.parquet(
        options.result
    )


if __name__ == "__main__":
    main()
