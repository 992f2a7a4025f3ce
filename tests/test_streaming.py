"""Tests that streaming jobs produce the same tables despite out-of-order input, duplicates and crashes."""

import os

import pytest

from geodemand.ml import demand_model
from geodemand.plans import sql
from geodemand.plans.inputs import InputTables
from geodemand.streaming.alerts import DemandAlerts, compute_monthly_peaks
from geodemand.streaming.file_ingest import FileIngest, read_call_file_stream
from geodemand.streaming.live_counts import LiveCounts
from geodemand.streaming.live_matches import LiveMatches
from geodemand.streaming.model_refresh import ModelRefresh
from geodemand.streaming.replay import run_available_now, read_feed_stream
from geodemand.streaming.station_load import StationLoad
from tests.compare import run_query, assert_same_rows, collect_sorted_rows, run_sql
from tests.stops import stopped_at_write


@pytest.fixture(scope="module")
def inputs(spark, odd_city):
    return InputTables(spark, odd_city)


@pytest.fixture
def deliver(spark, inputs, tmp_path):
    """Return a function that appends filtered feed rows to the landing directory and runs a job on all available data."""

    def land_and_run(job, condition):
        inputs.table("call_feed").filter(condition).write.mode("append").parquet(
            f"{tmp_path}/landing"
        )
        run_available_now(job.writer(read_feed_stream(spark, f"{tmp_path}/landing")))

    return land_and_run


def deliver_with_failures(deliver, job, writes_per_batch):
    deliver(job, "year(received_at) >= 2020")
    with stopped_at_write(writes_per_batch):
        deliver(job, "delivery_id % 2 = 0")
    deliver(job, "delivery_id % 2 = 1")


def delete_checkpoint_commit(job_dir, batch_id):
    """Delete a batch's commit log entry to simulate a crash right after the sink wrote the batch."""
    for filename in (f"{batch_id}", f".{batch_id}.crc"):
        (job_dir / "checkpoint/commits" / filename).unlink()


def test_counts_retract_corrected_calls(spark, odd_city, inputs, deliver, tmp_path):
    job = LiveCounts(spark, str(tmp_path), inputs.station_index)
    deliver_with_failures(deliver, job, writes_per_batch=2)
    assert_same_rows(
        job.stored.counts(),
        run_sql(odd_city, sql.load_statement("stream_monthly_counts")),
    )


def test_windows_stay_correct_and_late_deliveries_are_quarantined(
    spark, odd_city, inputs, deliver, tmp_path
):
    job = StationLoad(spark, str(tmp_path), inputs.station_index)
    deliver_with_failures(deliver, job, writes_per_batch=3)
    assert_same_rows(
        job.loads(), run_sql(odd_city, sql.load_statement("stream_station_load"))
    )
    expected_late = run_query(
        odd_city,
        "FROM local_deliveries WHERE received_at > call_time + INTERVAL 24 HOURS",
    )
    assert (
        sorted(row.delivery_id for row in job.late_deliveries().collect())
        == sorted(expected_late.delivery_id)
        != []
    )


def test_alerts_are_reevaluated_on_out_of_order_deliveries(
    spark, odd_city, inputs, deliver, tmp_path
):
    job = DemandAlerts(
        spark,
        str(tmp_path),
        inputs.station_index,
        compute_monthly_peaks(inputs.local_calls()),
    )
    deliver_with_failures(deliver, job, writes_per_batch=2)
    assert_same_rows(
        job.alerts(), run_sql(odd_city, sql.load_statement("stream_demand_alerts"))
    )
    assert not job.alerts().isEmpty()


def test_redelivered_calls_are_matched_exactly_once(
    spark, odd_city, inputs, deliver, tmp_path
):
    job = LiveMatches(spark, str(tmp_path), inputs.station_index)
    deliver_with_failures(deliver, job, writes_per_batch=1)
    delete_checkpoint_commit(tmp_path, 2)
    deliver(job, "true")
    assert_same_rows(
        job.matches(), run_sql(odd_city, sql.load_statement("stream_match_calls"))
    )


def test_each_landed_file_is_ingested_exactly_once(spark, tmp_path):
    # Synthetic call files: one valid call, one with a missing timestamp and one truncated line.
    csv_template = 'header\na,Aid,2020-01-04T10:00:00 Z,1,2,"(1, 2)",F{0}\na,Aid,,1,2,,R{0}\na,"cut {0}\n'
    landing_dir = tmp_path / "landing"
    job = FileIngest(spark, str(tmp_path))
    landing_dir.mkdir()
    # The second file arrives later, but its modification time is years earlier than the first file's.
    for batch_id, mtime in enumerate([1_700_000_000, 1_000_000_000]):
        (landing_dir / f"{batch_id}.csv").write_text(csv_template.format(batch_id))
        os.utime(landing_dir / f"{batch_id}.csv", (mtime, mtime))
        run_available_now(job.writer(read_call_file_stream(spark, str(landing_dir))))
        delete_checkpoint_commit(tmp_path, batch_id)
    incidents_df = job.incidents().select("incident_number", "week_day", "hour_of_day")
    assert collect_sorted_rows(incidents_df) == [("F0", 6, 10), ("F1", 6, 10)]
    quarantined_df = (
        job.quarantine()
        .filter("file LIKE '%/1.csv'")
        .select("outcome", "line", "incident_number")
    )
    assert collect_sorted_rows(quarantined_df) == [
        ("malformed", 'a,"cut 1', None),
        ("rejected", None, "R1"),
    ]


def test_model_is_published_only_if_validation_error_improves(
    spark, odd_city, inputs, deliver, tmp_path
):
    def make_job(epochs):
        return ModelRefresh(
            spark, str(tmp_path), inputs.station_index, maxEpochs=epochs
        )

    make_job(0).start_from(inputs.calls())
    with stopped_at_write(3):
        deliver(make_job(15), "year(received_at) < 2020")
    assert make_job(0).trials().count() == 1
    run_available_now(
        make_job(15).writer(read_feed_stream(spark, f"{tmp_path}/landing"))
    )
    deliver(make_job(0), "year(received_at) >= 2020")

    trials = sorted(make_job(0).trials().collect())
    assert [(trial.published, trial.serving_version) for trial in trials] == [
        (True, 1),
        (True, 2),
        (False, 2),
    ]
    assert (
        trials[1].candidate_mse < trials[1].incumbent_mse
        and trials[2].candidate_mse > trials[2].incumbent_mse
    )
    expected_counts = run_sql(odd_city, sql.load_statement("refresh_stages_from_feed"))
    assert trials[2].total_occurrences == sum(
        expected_counts["occurrences_after"].to_pylist()
    )
    serving_model = make_job(0).serving_model()
    assert serving_model.history[
        -1
    ].epochs == 15 and serving_model.encoding.columns == list(
        demand_model.INPUT_COLUMNS
    )
