import math

import pytest

from geodemand.operators import sketches
from geodemand.plans import geography, reports
from tests.compare import run_query, collect_sorted_rows


def test_distinct_address_estimates_are_within_five_percent(spark, small_city):
    exact = run_query(
        small_city,
        """
        SELECT station_name, coalesce(call_year::VARCHAR, 'all'), count(*), count(DISTINCT address_key)
        FROM matches WHERE address_key IS NOT NULL GROUP BY station_name, ROLLUP (call_year) ORDER BY ALL
        """,
    )
    estimates = collect_sorted_rows(
        reports.approx_distinct_addresses(spark, small_city)
    )
    assert estimates == [
        (*row[:3], pytest.approx(row[3], rel=0.05, abs=2))
        for row in exact.itertuples(index=False)
    ]


def test_high_cardinality_estimates_ignore_row_order_and_duplicates(spark):
    def estimate(ids_df):
        matches_df = ids_df.selectExpr(
            "'A' AS station_name",
            "2020 AS call_year",
            "concat(id % 50000, ' Elm') AS address",
        )
        return {
            row.addresses
            for row in sketches.estimate_distinct_addresses(matches_df).collect()
        }

    (baseline,) = estimate(spark.range(0, 50_000, numPartitions=1))
    assert estimate(spark.range(170_000, 0, -1, numPartitions=4)) == {baseline}
    assert baseline == pytest.approx(50_000, rel=0.03)


def test_percentile_rank_error_is_within_half_a_percent(spark, small_city):
    exact = dict(
        run_query(
            small_city,
            "SELECT call_type, list(km ORDER BY km) FROM local_calls GROUP BY ALL",
        ).to_numpy()
    )
    estimates = collect_sorted_rows(
        geography.approx_distance_percentiles(spark, small_city)
    )
    assert [row[:2] for row in estimates] == [
        (call_type, len(exact[call_type])) for call_type in sorted(exact)
    ]
    for call_type, call_count, *values in estimates:
        for quantile, value in zip((0.5, 0.9, 0.99), values):
            min_rank = max(math.floor((quantile - 0.005) * call_count), 1)
            max_rank = min(math.ceil((quantile + 0.005) * call_count), call_count)
            assert (
                exact[call_type][min_rank - 1] - 1e-9
                <= value
                <= exact[call_type][max_rank - 1] + 1e-9
            )


def test_finds_frequent_addresses_in_long_tailed_data(spark):
    address_sql = "if(id % 200 = 0, ' Just ', if(id % 251 = 1, 'short', if(id % 3 = 0, 'HOT', string(id))))"
    actual = collect_sorted_rows(
        sketches.estimate_frequent_addresses(
            spark.range(300_000).selectExpr(f"{address_sql} AS address")
        )
    )
    assert actual == [
        ("hot", pytest.approx(99_104, abs=300), 300_000),
        ("just", pytest.approx(1500, abs=300), 300_000),
    ]


def test_frequent_address_counts_are_exact_for_small_input(spark, odd_city):
    exact = run_query(
        odd_city, "SELECT address_key FROM clean_calls"
    ).address_key.value_counts()
    expected = sorted((*row, exact.sum()) for row in exact.items())
    assert (
        collect_sorted_rows(reports.approx_frequent_addresses(spark, odd_city))
        == expected
    )
