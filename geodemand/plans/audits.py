"""Data quality jobs that report problems in the input and their impact on the results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geodemand.operators import cleaning, quality
from geodemand.plans.inputs import InputTables
from geodemand.sources.replacing import write_parquet
from geodemand.storage import output_path


def quarantine_rejected_calls(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the raw calls that cleaning rejects, with their rejection flags.

    Writes full rows in one pass to the `rejected=false` and `rejected=true` partitions of `<out_dir>/validated_calls`.
    """
    path = output_path(spark, out_dir, "validated_calls")
    validated = cleaning.with_rejection_flags(InputTables(spark, data_dir).calls())
    validated = validated.withColumn("rejected", cleaning.is_rejected())
    write_parquet(validated, path, partition_by="rejected")
    rejected = spark.read.schema(validated.schema).parquet(path).filter("rejected")
    return rejected.select(
        "incident_number", "call_type", "datetime_text", *cleaning.REJECTION_FLAGS
    )


def repeated_incident_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report incident numbers with multiple clean calls, and how matching drops or duplicates those calls."""
    inputs = InputTables(spark, data_dir)
    return quality.audit_repeated_numbers(
        inputs.table("call_log"), inputs.station_index
    )


def reconcile_calls_and_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the number of matches with the number of raw calls for each month."""
    inputs = InputTables(spark, data_dir)
    return quality.reconcile_row_counts(inputs.calls(), inputs.station_index)


def recover_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing call coordinates from the location text or the address."""
    return quality.impute_missing_coordinates(
        InputTables(spark, data_dir).table("call_log")
    )


def misplaced_call_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report clean call locations far from the city, with the station they are attributed to and the likely cause."""
    inputs = InputTables(spark, data_dir)
    return quality.diagnose_far_points(inputs.clean_calls(), inputs.station_index)


def dropped_station_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how matches would change if stations with a missing value in an unused column were kept."""
    inputs = InputTables(spark, data_dir)
    return quality.compare_with_dropped_stations(
        inputs.calls(), inputs.table("city_map")
    )
