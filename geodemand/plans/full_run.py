"""End-to-end pipeline from raw CSV files to persisted matches, monthly counts and a trained demand model."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geodemand.functions.times import CALL_TIME_FORMATS, LOCAL_TIME_FORMATS, TimeFormat
from geodemand.ml import demand_model, importance
from geodemand.operators import cleaning
from geodemand.operators.matching import count_by_month, match_clean_calls
from geodemand.operators.site_index import SiteIndex
from geodemand.plans.ingest import CITY_ZONE
from geodemand.plans.inputs import InputTables
from geodemand.plans.staging import StageNames, Stages, run_stages
from geodemand.sources import call_files
from geodemand.sources.csv_tables import read_csv, write_csv
from geodemand.sources.line_tables import unpack_lines
from geodemand.sources.map_file import read_city_map
from geodemand.sources.strict_csv import RECORD
from geodemand.storage import materialize, scratch_folder

CALLS_FILE, MAP_FILE = "calls.csv", "city_map.csv"

_log = logging.getLogger(__name__)


class DemandRun(NamedTuple):
    """Outputs of a pipeline run: stages, fitted model, evaluation metrics and feature importances.

    `unreadable_times` counts the records with an unparseable timestamp, or is None if the call files were not read.
    """

    stages: Stages
    fit: demand_model.FitResult
    metrics: DataFrame
    importances: DataFrame
    unreadable_times: int | None = None


def run_from_files(
    spark: SparkSession,
    data_folder: str,
    calls_file: str = CALLS_FILE,
    map_file: str = MAP_FILE,
    names: StageNames = StageNames(),
    force: bool = True,
    formats: Sequence[TimeFormat] = CALL_TIME_FORMATS,
    zone: str = "UTC",
    single_files: bool = False,
    **params,
) -> DemandRun:
    """Run matching, aggregation and training on two CSV inputs in `data_folder`, each a file or a directory.

    Timestamps are parsed with `formats` and grouped by month in time zone `zone`. Each stage is written to
    `<data_folder>/<name>.csv` (as a single file if `single_files` is set) and registered for SQL queries under
    its name. If `force` is False, complete stages from a previous run or an external tool are reused and the
    inputs are not read. Evaluation metrics and feature importances are written to `model_metrics.csv` and
    `model_importances.csv`. `params` are passed to `NeuralRegressor`.
    """
    unreadable_times = None

    def build_matches() -> DataFrame:
        nonlocal unreadable_times
        station_index = SiteIndex(
            cleaning.stations(read_city_map(spark, f"{data_folder}/{map_file}"))
        )
        records = _load_parsed_records(
            spark, f"{data_folder}/{calls_file}", formats, zone
        )
        unreadable_times = records.filter("is_unreadable").count()
        level = logging.WARNING if unreadable_times else logging.INFO
        _log.log(level, "%d records have a time that no format reads", unreadable_times)
        return match_clean_calls(
            cleaning.clean_parsed_calls(records, zone), station_index
        )

    stages = run_stages(spark, data_folder, build_matches, force, names, single_files)
    return _train(stages, data_folder, names, params)._replace(
        unreadable_times=unreadable_times
    )


def demand_model_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline on the archived call and map files and return the monthly counts with split and prediction."""
    return run_from_files(spark, _unpack_input_files(spark, data_dir)).fit.scored()


def run_on_local_clock(
    spark: SparkSession, data_dir: str, zone: str = CITY_ZONE
) -> DataFrame:
    """Like `demand_model_from_files`, but group by local month and also parse naive timestamps and date-only values.

    Matches and counts are each written as a single file, for tools that cannot read a directory of part files.
    """
    folder = _unpack_input_files(spark, data_dir)
    formats = (*CALL_TIME_FORMATS, *LOCAL_TIME_FORMATS)
    return run_from_files(
        spark, folder, formats=formats, zone=zone, single_files=True
    ).fit.scored()


def train_from_saved_stages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train on an existing `matches.csv` or `counts.csv` in `out_dir`, from any tool, and write any missing stage.

    The call log is matched only if there are no saved matches. Counts are written as a single file without the
    year column. Returns the monthly counts with their split and prediction.
    """
    folder = out_dir or scratch_folder(spark, "stages")
    build_matches = InputTables(spark, data_dir).matches
    stages = run_stages(
        spark, folder, build_matches, force=False, single_files=True, keep_year=False
    )
    return _train(stages, folder, StageNames(), {}).fit.scored()


def _unpack_input_files(spark: SparkSession, tables: str) -> str:
    inputs = InputTables(spark, tables)
    folder = scratch_folder(spark, "run")
    unpack_lines(inputs.table("call_lines"), f"{folder}/{CALLS_FILE}")
    unpack_lines(inputs.table("map_lines"), f"{folder}/{MAP_FILE}")
    return folder


def _load_parsed_records(
    spark: SparkSession, path: str, formats: Sequence[TimeFormat], zone: str
) -> DataFrame:
    """Parse the call files once and materialize only the typed columns needed for matching.

    Header validation, the unparseable timestamp count and hot key detection each read only one or two columns of
    this table. Without materialization, each would split and parse all the raw text again.
    """
    lines = call_files.with_numeric_coordinates(call_files.read_call_lines(spark, path))
    parsed = cleaning.with_call_time(lines, formats, zone)
    parsed = parsed.withColumn(
        "is_unreadable", F.isnotnull("datetime_text") & F.isnull("call_time")
    )
    materialized = materialize(
        parsed.drop("address", "report_location", "datetime_text"), "calls"
    )
    call_files.require_call_columns(materialized)
    return materialized.filter(F.col("kind") == RECORD)


def _train(stages: Stages, folder: str, names: StageNames, params: dict) -> DemandRun:
    def save_report(df: DataFrame, name: str) -> DataFrame:
        write_csv(df, f"{folder}/{name}.csv", single_file=True)
        return read_csv(df.sparkSession, f"{folder}/{name}.csv", df.schema)

    stages.register(names)
    fit = demand_model.fit(_counts_by_year(stages), **params)
    importances = importance.compute_ablation_importances(fit.model, fit.rows)
    return DemandRun(
        stages,
        fit,
        save_report(fit.metrics(), "model_metrics"),
        save_report(importances, "model_importances"),
    )


def _counts_by_year(stages: Stages) -> DataFrame:
    """Return the counts with a `call_year` column, which is null if the reused stage was saved without it."""
    if "call_year" in stages.counts.table.columns:
        return stages.counts.table
    if stages.counts.reused:
        return stages.counts.table.select(
            F.lit(None).cast("int").alias("call_year"), "*"
        )
    return materialize(count_by_month(stages.matches.table), "counts")
