from datetime import UTC, datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from geodemand.operators.forerunners import REPORTS_PER_SALT, find_latest_predecessors
from geodemand.storage import create_small_table
from tests.compare import distances_km, collect_sorted_rows

SCHEMA = (
    "incident_number string, call_time timestamp, latitude double, longitude double"
)


def make_skewed_reports(center, spread, seconds):
    """Generate reports in which one incident number, one location and one timestamp each cover a third of the rows."""
    rng = np.random.default_rng(8)
    is_hot_incident, is_hot_point, is_hot_second = rng.random((3, 1500)) < 1 / 3
    incidents = [
        f"F{number}"
        for number in np.where(is_hot_incident, 500, rng.integers(1000, size=1500))
    ]
    points = center + rng.uniform(-1, 1, (1500, 2)) * spread * ~is_hot_point[:, None]
    times = rng.choice(seconds, 1500) * ~is_hot_second
    return sorted(set(zip(incidents, times.tolist(), *points.T.tolist())))


def brute_force_predecessors(reports):
    points = [report[2:] for report in reports]
    for report, distances in zip(reports, distances_km(points, points)):
        neighbors = (reports[index] for index in np.flatnonzero(distances <= 0.2))
        candidates = [
            (report[1] - second, incident)
            for incident, second, *_ in neighbors
            if incident != report[0]
        ]
        if candidates := [
            candidate for candidate in candidates if 0 <= candidate[0] <= 600
        ]:
            yield *report, *min(candidates)[::-1]


@pytest.mark.parametrize(
    "reports",
    [
        pytest.param(make_skewed_reports((0, 0), 0.01, range(-20, 20)), id="burst"),
        pytest.param(
            make_skewed_reports((44.2, -131.5), 0.02, range(-9000, 9000, 300)),
            id="at the time limit",
        ),
        pytest.param(
            make_skewed_reports((89.995, 0), (0.005, 180), range(-9000, 9000)),
            id="around the pole",
        ),
    ],
)
@pytest.mark.parametrize("lane_reports", [REPORTS_PER_SALT, 150])
def test_latest_predecessors_match_brute_force(spark, settings, reports, lane_reports):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "100"})
    rows = [
        (incident, datetime.fromtimestamp(second, UTC), *point)
        for incident, second, *point in reports
    ]
    calls_df = create_small_table(spark, rows * 2, SCHEMA)
    result_df = find_latest_predecessors(
        calls_df, lane_reports=lane_reports
    ).withColumn("call_time", F.unix_seconds("call_time"))
    assert collect_sorted_rows(result_df) == list(brute_force_predecessors(reports))


def test_two_large_clusters_in_one_block_avoid_all_pairs_comparison(spark):
    """The clusters are 550 m apart and share a timestamp. Comparing their ten billion pairs would take 15 minutes."""
    calls_df = spark.range(200_000).selectExpr(
        "format_string('F%06d', id) AS incident_number",
        "timestamp_seconds(3000) AS call_time",
        "44.2D + 0.005 * (id div 100000) + id % 400 * 1e-6 AS latitude",
        "-131.5D + (id % 100000 div 400) * 1e-6 AS longitude",
    )
    counts_df = find_latest_predecessors(calls_df).groupBy("earlier_incident").count()
    assert collect_sorted_rows(counts_df) == [
        ("F000000", 99_999),
        ("F000001", 1),
        ("F100000", 99_999),
        ("F100001", 1),
    ]
