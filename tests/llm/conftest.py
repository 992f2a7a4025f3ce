import pytest


@pytest.fixture
def as_folder(tmp_path):
    """Return a function that writes named DataFrames as Parquet tables and returns the data directory."""

    def write_tables(**tables):
        for name, df in tables.items():
            df.write.parquet(f"{tmp_path}/{name}.parquet")
        return str(tmp_path)

    return write_tables


@pytest.fixture
def small_batches(settings):
    """Force multiple Arrow batches per task and the shuffle joins that large tables would use."""
    settings(
        {
            "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
