from geodemand.__main__ import main
from geodemand.functions.times import CALL_TIME_FORMATS, LOCAL_TIME_FORMATS
from geodemand.ml.model import NeuralRegressionModel
from geodemand.plans import full_run, sql
from geodemand.sources.csv_tables import read_any_csv
from tests.compare import assert_same_rows, collect_sorted_rows, run_sql

# Synthetic files in the format that cities publish.
CALLS_CSV = """Address,Type,Datetime,Latitude,Longitude,ReportLocation,IncidentNumber
1 Elm Av,Aid,11/09/2011 11:33:00 PM +0000,10.01,20.01,"(10.01, 20.01)",F1
2 Elm Av,Aid,2011-11-10T01:00:00 +0000,10.02,20.01,"(10.02, 20.01)",F2
,Fire,12/01/2011 01:00:00 AM +0000,10.3,20.3,"(10.3, 20.3)",F3
4 Elm Av,Fire,not yet,10.3,20.3,"(10.3, 20.3)",F4
"""
CITY_MAP_CSV = """City Feature,Common Name,Longitude,Latitude
Fire Stations,01,20,10
Fire Stations,02,20.4,10.4
Libraries,Central,20.3,10.3
"""


def test_pipeline_builds_stages_model_and_reports_from_csv(spark, tmp_path, capsys):
    (tmp_path / "911.csv").write_text(CALLS_CSV)
    (tmp_path / "city_map.csv").write_text(CITY_MAP_CSV)
    output_args = [
        "--save-model",
        f"{tmp_path}/model",
        "--sql",
        "SELECT max(incident_number) FROM matches",
    ]
    main(["train", str(tmp_path), "--calls-file", "911.csv", *output_args], spark)
    assert "|F3 " in capsys.readouterr().out
    assert (
        "call_type=Aid"
        in NeuralRegressionModel.load(f"{tmp_path}/model").encoding.input_names
    )

    rerun = full_run.run_from_files(
        spark, str(tmp_path), calls_file="not read", force=False, maxEpochs=1
    )
    assert collect_sorted_rows(rerun.stages.counts.table) == [
        (2011, 11, "Aid", "01", 2),
        (2011, 12, "Fire", "02", 1),
    ]
    for report, column in [
        ("model_metrics.csv", "rmse"),
        ("model_importances.csv", "importance"),
    ]:
        assert column in read_any_csv(spark, f"{tmp_path}/{report}").columns


def write_calls_at(data_dir, timestamps):
    """Write the city map and one synthetic call near station 01 for each timestamp."""
    records = [
        f"Elm Av,Aid,{timestamp},10.01,20.01,,F{i}"
        for i, timestamp in enumerate(timestamps)
    ]
    (data_dir / "calls.csv").write_text(
        "\n".join([CALLS_CSV.splitlines()[0], *records])
    )
    (data_dir / "city_map.csv").write_text(CITY_MAP_CSV)


def test_custom_time_format_and_zone_propagate_from_cli_to_model(spark, tmp_path):
    write_calls_at(tmp_path, ["31.01.2020 23:30", "01.02.2020 00:10", "2.2.2020 8:00"])
    options = [
        "--time-format",
        ".",
        "dd.MM.yyyy HH:mm",
        "--zone",
        "Asia/Tokyo",
        "--save-model",
        f"{tmp_path}/model",
    ]
    main(["train", str(tmp_path), *options], spark)
    assert collect_sorted_rows(spark.table("counts")) == [
        (2020, 1, "Aid", "01", 1),
        (2020, 2, "Aid", "01", 2),
    ]
    assert (
        "station_name=01"
        in NeuralRegressionModel.load(f"{tmp_path}/model").encoding.input_names
    )


def test_local_times_keep_their_month_and_rerun_overwrites_single_file_outputs(
    spark, tmp_path
):
    options = {
        "formats": (*CALL_TIME_FORMATS, *LOCAL_TIME_FORMATS),
        "zone": "America/Los_Angeles",
        "maxEpochs": 1,
    }
    (tmp_path / "counts.csv").write_text("from,an,older,run\n")
    june_times = ["2017-07-01T03:00:00 Z", "6/30/2017 11:59:59 pm ", "2017-6-30"]
    march_times = ["2017-03-12T02:30:00", " 03/01/2017"]
    invalid_times = [
        "7/04/2017 13:00:00 PM",
        "2017-07-04T10:00:00 +25",
        "2017-07-04 noon",
        "2017-02-30",
        "soon",
    ]
    write_calls_at(tmp_path, [*june_times, *march_times, *invalid_times, ""])
    run = full_run.run_from_files(spark, str(tmp_path), single_files=True, **options)
    assert run.unreadable_times == len(invalid_times)
    assert sorted((tmp_path / "counts.csv").read_text().split()[1:]) == [
        "2017,3,Aid,01,2",
        "2017,6,Aid,01,3",
    ]
    assert len((tmp_path / "matches.csv").read_text().split()) == 6


def test_trains_on_user_supplied_counts_without_year_column(spark, odd_city, tmp_path):
    (tmp_path / "counts.csv").write_text(
        "Ocurrences,Month,Type,Station_Name\n5,1,Aid,01\n7,2,Aid,01\n"
    )
    scored_df = full_run.train_from_saved_stages(spark, odd_city, str(tmp_path))
    assert collect_sorted_rows(scored_df.drop("subset", "predicted")) == [
        (None, 1, "Aid", "01", 5),
        (None, 2, "Aid", "01", 7),
    ]


def test_demand_model_from_files_trains_on_archived_file_counts(spark, small_city):
    file_counts_sql = """
        SELECT call_year, call_month, call_type, station_name, count(*) AS occurrences
        FROM (
            SELECT call_year, call_month, call_type, station_name, distance_km(s, c) AS km
            FROM all_calls c, new_stations s
            WHERE source = 'files' AND is_clean
            QUALIFY km = min(km) OVER (PARTITION BY incident_number)
        )
        GROUP BY ALL
    """
    scored_df = full_run.demand_model_from_files(spark, small_city)
    assert_same_rows(
        scored_df.drop("subset", "predicted"),
        run_sql(small_city, sql.with_shared_ctes(file_counts_sql)),
    )
    train, validation = (
        scored_df.where(scored_df.subset == name).toPandas()
        for name in ("train", "validation")
    )
    baseline_mse = ((train.occurrences.mean() - validation.occurrences) ** 2).mean()
    assert (
        (validation.predicted - validation.occurrences) ** 2
    ).mean() <= 0.75 * baseline_mse


def test_job_runs_from_cli(spark, odd_city, tmp_path):
    main(
        [
            "job",
            "monthly_counts",
            odd_city,
            "--out-dir",
            str(tmp_path),
            "--result",
            f"{tmp_path}/result",
        ],
        spark,
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/result"),
        run_sql(odd_city, sql.load_statement("monthly_counts")),
    )
    assert (tmp_path / "counts.csv/_SUCCESS").exists()
