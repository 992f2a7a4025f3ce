"""Jobs that match calls to stations and persist the matches and monthly counts."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geodemand.operators import matching
from geodemand.operators.corrections import (
    IncrementalCountStore,
    CallLogStore,
    compare_counts,
)
from geodemand.operators.site_index import SiteIndex
from geodemand.plans.inputs import InputTables
from geodemand.sources.stages import Stage, register_tables, load_or_build_stage
from geodemand.sources.tables import CALL_COLUMNS
from geodemand.storage import materialize, output_path, scratch_folder

# Each year is a separate observation, but the year itself is not a model feature.
TRAINING_COLUMNS = ("occurrences", "call_month", "call_type", "station_name")

STATION_OVERVIEW_SQL = """
    SELECT station_name, matches, incidents, first_year, last_year, count_rows, max_occurrences
    FROM (
        SELECT station_name, count(*) AS matches, count(DISTINCT incident_number) AS incidents,
               min(call_year) AS first_year, max(call_year) AS last_year
        FROM {matches}
        GROUP BY station_name
    )
    JOIN (
        SELECT station_name, count(*) AS count_rows, max(occurrences) AS max_occurrences
        FROM {counts}
        GROUP BY station_name
    ) USING (station_name)
"""


class StageNames(NamedTuple):
    """Names of the two stages, used for both output files and SQL tables."""

    matches: str = "matches"
    counts: str = "counts"


class Stages(NamedTuple):
    """The two persisted stages of a pipeline run."""

    matches: Stage
    counts: Stage

    def register(self, names: StageNames) -> None:
        """Register both stages for SQL queries under `names`."""
        register_tables({name: stage.table for name, stage in zip(names, self)})

    def summary(self, match_counts: DataFrame | None = None) -> DataFrame:
        """Return the reuse flag, saved row count and number of calls represented, per stage and station.

        Pass `match_counts`, the `occurrences` this run aggregated from the saved matches, to avoid rescanning them.
        The saved counts are always read, so missing or duplicate rows show up as a mismatch between the stages.
        """
        source, weight_expr = (
            (self.matches.table, "1")
            if match_counts is None
            else (match_counts, "occurrences")
        )
        matches = source.selectExpr(
            "'matches'",
            "station_name",
            f"{self.matches.reused}",
            weight_expr,
            weight_expr,
        )
        counts = self.counts.table.selectExpr(
            "'counts'", "station_name", f"{self.counts.reused}", "1", "occurrences"
        )
        combined = matches.union(counts).toDF(
            "stage", "station_name", "reused", "saved_rows", "calls"
        )
        by_station = combined.groupBy("stage", "station_name", "reused")
        return by_station.agg(
            F.sum("saved_rows").alias("saved_rows"), F.sum("calls").alias("calls")
        )


def run_stages(
    spark: SparkSession,
    folder: str,
    match: Callable[[], DataFrame],
    force: bool = True,
    names: StageNames = StageNames(),
    single_files: bool = False,
    keep_year: bool = True,
    count_matches: Callable[[DataFrame], DataFrame] | None = None,
) -> Stages:
    """Write the matches and monthly counts as CSV in `folder`. `match` is called only if the matches must be built.

    Each stage is a directory of part files, or a single file if `single_files` is set. If `keep_year` is False,
    the counts are written as a training table: still grouped by year, but without the year column. If the counts
    must be built, `count_matches` (default: `count_by_month`) aggregates them from the saved matches.
    """

    def build_counts() -> DataFrame:
        counts = (count_matches or matching.count_by_month)(matches.table)
        return counts if keep_year else counts.drop("call_year")

    matches_path, counts_path = (f"{folder}/{name}.csv" for name in names)
    matches = load_or_build_stage(
        spark,
        matches_path,
        matching.MATCH_SCHEMA,
        match,
        force,
        single_file=single_files,
    )
    counts = load_or_build_stage(
        spark,
        counts_path,
        matching.COUNT_SCHEMA,
        build_counts,
        force,
        matches,
        single_files,
        ["call_year"],
    )
    return Stages(matches, counts)


def match_nearest_station(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Match each incident to its nearest station, write the result to `<out_dir>/matches.csv` and read it back."""
    path = output_path(spark, out_dir, "matches.csv")
    return load_or_build_stage(
        spark, path, matching.MATCH_SCHEMA, InputTables(spark, data_dir).matches
    ).table


def monthly_counts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write counts per year, month, type and station to `<out_dir>/counts.csv` and return them without the year."""
    inputs = InputTables(spark, data_dir)
    path = output_path(spark, out_dir, "counts.csv")
    counts = load_or_build_stage(
        spark,
        path,
        matching.COUNT_SCHEMA,
        lambda: matching.count_by_month(inputs.matches()),
    )
    return counts.table.select(*TRAINING_COLUMNS)


def reuse_or_rebuild_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved counts after each of three runs: initial, unforced on the updated map, and forced.

    The second run demonstrates that saved stages are reused even though the map has changed.
    """
    inputs = InputTables(spark, data_dir)
    folder = scratch_folder(spark, "stages")

    def match_on_new_map() -> DataFrame:
        return matching.match_calls(inputs.calls(), SiteIndex(inputs.new_stations()))

    def run(run_no: int, match: Callable[[], DataFrame], force: bool) -> DataFrame:
        counts = run_stages(spark, folder, match, force).counts
        snapshot = counts.table.selectExpr(
            f"{run_no} AS run_no", f"{counts.reused} AS reused", *TRAINING_COLUMNS
        )
        return materialize(snapshot, "saved-counts")

    return (
        run(1, inputs.matches, False)
        .union(run(2, match_on_new_map, False))
        .union(run(3, match_on_new_map, True))
    )


def resume_stages(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Resume an interrupted run in `out_dir`, reusing its complete stages, and return a summary of the saved data.

    The saved matches are scanned only once: if the counts are rebuilt, the summary reuses that aggregation.
    """
    folder, match_counts = out_dir or scratch_folder(spark, "stages"), None

    def materialize_counts(matches: DataFrame) -> DataFrame:
        nonlocal match_counts
        match_counts = materialize(matching.count_by_month(matches), "tally")
        return match_counts

    stages = run_stages(
        spark,
        folder,
        InputTables(spark, data_dir).matches,
        force=False,
        count_matches=materialize_counts,
    )
    return stages.summary(match_counts)


def sql_over_stages(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    question: str | None = None,
    names: StageNames = StageNames(),
) -> DataFrame:
    """Write the stages, register them under `names`, and run the SQL query `question` (default: station overview)."""
    folder = out_dir or scratch_folder(spark, "stages")
    run_stages(
        spark, folder, InputTables(spark, data_dir).matches, names=names
    ).register(names)
    return spark.sql(question or STATION_OVERVIEW_SQL.format(**names._asdict()))


def merge_feed_into_log(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the feed's new and corrected calls into the log in `out_dir`, running an initial load if it is empty."""
    inputs = InputTables(spark, data_dir)
    log_store = CallLogStore(spark, out_dir or scratch_folder(spark, "log"))
    if log_store.is_empty():
        log_store.load(inputs.table("call_log"))
    log_store.merge(inputs.table("call_feed"))
    return log_store.calls().select(*CALL_COLUMNS, "delivery_id")


def refresh_stages_from_feed(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Apply the feed incrementally to the matches and counts in `out_dir` and return the counts before and after.

    The full call log is matched only if the store has not been initialized.
    """
    inputs = InputTables(spark, data_dir)
    count_store = IncrementalCountStore(
        spark, out_dir or scratch_folder(spark, "stages"), inputs.station_index
    )
    if count_store.version() < 0:
        count_store.load(inputs.calls())
    previous_counts = count_store.counts()
    count_store.apply(inputs.table("call_feed"))
    return compare_counts(previous_counts, count_store.counts())
