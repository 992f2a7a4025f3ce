"""Command-line entry point. Run `python -m geodemand --help`, or pass this file to `spark-submit`."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from geodemand.functions.times import CALL_TIME_FORMATS, TimeFormat
from geodemand.plans import (
    audits,
    full_run,
    geography,
    ingest,
    models,
    reports,
    staging,
    streams,
)
from geodemand.session import build_session


def get_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all job functions that take a `data_dir` of tables, keyed by name."""
    return {
        name: function
        for module in (
            ingest,
            staging,
            full_run,
            audits,
            reports,
            geography,
            models,
            streams,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and "data_dir" in inspect.signature(function).parameters
    }


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the requested command, creating a Spark session if none is provided."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("geodemand").setLevel(logging.INFO)
    options.command(spark or build_session(), options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "geodemand", description="Analyse and predict the demand on fire stations."
    )
    subparsers = parser.add_subparsers(required=True)

    train = subparsers.add_parser(
        "train", help="go from raw CSV files to saved stages and a trained model"
    )
    train.add_argument("data_folder")
    train.add_argument("--calls-file", default=full_run.CALLS_FILE)
    train.add_argument("--map-file", default=full_run.MAP_FILE)
    train.add_argument(
        "--stage-names",
        nargs=2,
        default=staging.StageNames(),
        metavar=("MATCHES", "COUNTS"),
    )
    train.add_argument(
        "--reuse",
        action="store_true",
        help="keep the complete stages of an earlier run",
    )
    train.add_argument(
        "--single-files",
        action="store_true",
        help="save each stage as one CSV file, not a folder",
    )
    train.add_argument(
        "--zone",
        default="UTC",
        help="the clock of the months, and of times without an offset",
    )
    train.add_argument(
        "--time-format",
        nargs=2,
        action="append",
        metavar=("MARKER", "PATTERN"),
        help="read times that contain MARKER with this Spark datetime pattern; may be repeated, and order counts",
    )
    train.add_argument(
        "--save-model", metavar="PATH", help="a new folder for the trained model"
    )
    train.add_argument("--sql", help="a question to answer over the stages")
    train.set_defaults(command=_train)

    job = subparsers.add_parser("job", help="run one job on a folder of Parquet tables")
    job.add_argument(
        "name", choices=sorted(get_jobs()), metavar="name", help="one of: %(choices)s"
    )
    job.add_argument("data_dir")
    job.add_argument(
        "--out-dir",
        help="for jobs that save stages, models or state: where to keep them",
    )
    job.add_argument(
        "--result",
        metavar="PATH",
        help="a new folder for the result; without it, the first rows show",
    )
    job.set_defaults(command=_run_job)
    return parser


def _train(spark: SparkSession, options: argparse.Namespace) -> None:
    input_files = (options.calls_file, options.map_file)
    stage_names = staging.StageNames(*options.stage_names)
    formats = [
        TimeFormat(pattern, marker, pattern)
        for marker, pattern in options.time_format or ()
    ]
    run = full_run.run_from_files(
        spark,
        options.data_folder,
        *input_files,
        stage_names,
        force=not options.reuse,
        formats=formats or CALL_TIME_FORMATS,
        zone=options.zone,
        single_files=options.single_files,
    )
    run.metrics.show()
    run.importances.orderBy("importance", ascending=False).show(truncate=False)
    if options.save_model:
        run.fit.model.save(options.save_model)
    if options.sql:
        spark.sql(options.sql).show(truncate=False)


def _run_job(spark: SparkSession, options: argparse.Namespace) -> None:
    job = get_jobs()[options.name]
    if options.out_dir and "out_dir" not in inspect.signature(job).parameters:
        raise SystemExit(f"{options.name} saves nothing but its result; use --result.")
    result_df = job(
        spark,
        options.data_dir,
        **({"out_dir": options.out_dir} if options.out_dir else {}),
    )
    if options.result:
        result_df.write.parquet(options.result)
    else:
        result_df.show(truncate=False)


if __name__ == "__main__":
    main()
