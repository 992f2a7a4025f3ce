"""Test that work that is large relative to its input is balanced across tasks, regardless of source file size."""

import pytest
from pyspark.sql import functions as F

from geodemand.operators import demand, matching, regions, skew
from geodemand.operators.site_index import SiteIndex
from geodemand.storage import input_bytes, materialize
from tests.compare import largest_partition_share


@pytest.fixture(scope="module")
def stations(spark):
    coordinate_exprs = (
        "id % 7 / 50D AS station_latitude",
        "id / 300D AS station_longitude",
    )
    return spark.range(40).selectExpr("string(id) AS station_name", *coordinate_exprs)


@pytest.fixture(scope="module")
def large_log(spark):
    coordinate_exprs = "id % 40 / 400D AS latitude", "id % 51 / 400D AS longitude"
    log_df = materialize(
        spark.range(100_000).selectExpr(
            *coordinate_exprs, "sha2(string(id), 512) AS address"
        ),
        "log",
    )
    assert input_bytes(log_df) > 8 << 20
    return log_df


def test_distance_matrix_and_nearest_site_lookup_are_evenly_partitioned(
    large_log, stations
):
    assert largest_partition_share(matching.distance_matrix(large_log, stations)) < 0.27
    assert (
        largest_partition_share(
            SiteIndex(stations).nearest(matching.call_points(large_log))
        )
        < 0.27
    )


def test_type_station_cross_join_is_evenly_partitioned_before_adding_months(
    spark, stations
):
    counts_df = spark.range(3).selectExpr("string(id) AS call_type")
    assert (
        largest_partition_share(
            demand.cross_join_types_and_stations(counts_df, stations)
        )
        < 0.3
    )


@pytest.mark.parametrize("sizes", [None, "count"], ids=["sampled", "counted"])
def test_skew_aware_join_spreads_hot_key_across_partitions(
    spark, everything_is_large, settings, sizes
):
    settings({"spark.sql.shuffle.partitions": "11"})
    df = spark.range(0, 1200, numPartitions=12).selectExpr(
        "if(id % 4 = 0, id, -1) AS key"
    )
    joined_df = skew.skew_aware_join(
        df, materialize(df.groupBy("key").count(), "counts"), ["key"], sizes=sizes
    )
    assert dict(joined_df.groupBy("count").agg(F.count("*")).collect()) == {
        1: 300,
        900: 900,
    }
    assert largest_partition_share(joined_df) < 0.35


def test_city_spans_many_first_level_tiles(large_log):
    cells_df = regions.find_dense_cells(large_log, factor=0)
    cell_ids_df = cells_df.selectExpr(
        f"cell_row * {regions._ROW_STRIDE}L + cell_col AS cell"
    )
    assert (
        cell_ids_df.select(regions._tile_id("cell", regions._FIRST_TILE_CELLS))
        .distinct()
        .count()
        >= 16
    )


def test_shuffled_index_has_no_hot_key_at_coarse_levels(
    large_log, stations, everything_is_large
):
    index = SiteIndex(stations, broadcast_sites=0)
    salt_counts_df = index._leaves.groupBy("_cell").agg(
        F.count_distinct("_salt").alias("copies")
    )
    assert salt_counts_df.agg(F.min("copies")).first()[0] >= 16
    assert largest_partition_share(index.nearest(large_log.drop("address"))) < 0.5
