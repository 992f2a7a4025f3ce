import numpy as np
import pytest
from pyspark.sql import functions as F

from geodemand.operators.proximity import RangeIndex
from geodemand.operators.site_index import SiteIndex
from geodemand.storage import create_small_table
from tests.compare import distances_km, get_physical_plan, collect_sorted_rows

SITE_SCHEMA = "station_name string, station_latitude double, station_longitude double"
POINT_SCHEMA = "point_no int, latitude double, longitude double"


def sample_points(rng, count, centre, std_dev):
    return np.asarray(centre) + rng.normal(size=(count, 2)) * std_dev


def make_site_layouts():
    rng = np.random.default_rng(4)
    angles = np.linspace(0, 6.28, 40)
    return {
        "city": sample_points(rng, 150, (44.2, -131.5), 0.05),
        "globe": sample_points(rng, 150, (0, 0), (40, 100)),
        "pole": np.column_stack([90 - rng.random(30) / 10, rng.uniform(-180, 180, 30)]),
        "date line": sample_points(rng, 30, (-17, 180), 0.05),
        "street": np.column_stack([np.linspace(10, 10.1, 40), np.full(40, -0.0001)]),
        "ring": np.column_stack([np.sin(angles), np.cos(angles)]) / 50,
        "one spot": np.tile([3.0, 4.0], (40, 1)),
    }


def make_query_points(sites):
    """Return points at the sites and at log-uniformly scaled offsets from them, including out-of-range coordinates."""
    rng = np.random.default_rng(5)
    anchors = sites[rng.integers(len(sites), size=3000)]
    return np.vstack(
        [
            sites,
            anchors
            + rng.normal(size=anchors.shape)
            * 10 ** rng.uniform(-4, 2.7, (len(anchors), 1)),
        ]
    )


def create_site_and_point_tables(spark, sites):
    names = [f"site {i % 23:02}" for i in range(len(sites))]
    points = make_query_points(sites)
    sites_df = create_small_table(spark, zip(names, *sites.T), SITE_SCHEMA)
    return (
        sites_df,
        create_small_table(spark, zip(range(len(points)), *points.T), POINT_SCHEMA),
        names,
        points,
    )


def assert_correct_ranking(spark, sites, names_wanted, **options):
    sites_df, points_df, names, points = create_site_and_point_tables(spark, sites)
    distinct_names = sorted(set(names))
    site_distances = distances_km(points, sites)
    name_distances = np.column_stack(
        [
            site_distances[:, np.equal(names, name)].min(axis=1)
            for name in distinct_names
        ]
    )
    expected_order = np.argsort(name_distances, axis=1, kind="stable")[:, :names_wanted]

    ranked_df = SiteIndex(sites_df, names_wanted=names_wanted, **options).ranked(
        points_df
    )
    actual = sorted(
        ranked_df.select("point_no", "ranked.name", "ranked.distance_km").collect()
    )
    assert [row.name for row in actual] == np.array(distinct_names)[
        expected_order
    ].tolist()
    np.testing.assert_allclose(
        [row.distance_km for row in actual],
        np.take_along_axis(name_distances, expected_order, 1),
        atol=1e-8,
    )
    return ranked_df


@pytest.mark.parametrize("names_wanted", [1, 3])
@pytest.mark.parametrize("layout", make_site_layouts())
def test_nearest_names_match_brute_force(spark, layout, names_wanted):
    assert_correct_ranking(spark, make_site_layouts()[layout], names_wanted)


def test_ranking_is_correct_above_broadcast_threshold(spark, monkeypatch):
    monkeypatch.setattr("geodemand.operators.skew.BROADCAST_ROWS", 10)
    ranked_df = assert_correct_ranking(
        spark, make_site_layouts()["globe"], names_wanted=2, broadcast_sites=10
    )
    assert "Broadcast" not in get_physical_plan(ranked_df)


def test_nearest_breaks_ties_by_name_and_all_nearest_keeps_ties(spark):
    sites = [("b", 0.0, 0.0), ("a", 0.0, 2.0), ("b", 0.0, 0.0), ("c", 9.0, 9.0)]
    index = SiteIndex(create_small_table(spark, sites, SITE_SCHEMA))
    point_df = create_small_table(spark, [(1, 0.0, 1.0)], POINT_SCHEMA)
    assert collect_sorted_rows(index.nearest(point_df).select("station_name")) == [
        ("a",)
    ]
    ties_df = index.all_nearest(point_df).select("station_name", "first_match")
    assert collect_sorted_rows(ties_df) == [("a", True), ("b", False), ("b", False)]


@pytest.mark.parametrize("layout", ["city", "pole", "date line"])
def test_range_join_with_per_point_radius_matches_brute_force(spark, layout):
    sites = make_site_layouts()[layout]
    sites_df, points_df, _, points = create_site_and_point_tables(spark, sites)
    index = RangeIndex(
        sites_df, "station_latitude", "station_longitude", least_km=0.0, most_km=4.0
    )
    counts_df = (
        index.within(points_df, F.col("point_no") % 97 / 10).groupBy("point_no").count()
    )
    expected_counts = (
        distances_km(points, sites) <= (np.arange(len(points)) % 97 / 10)[:, None]
    ).sum(axis=1)
    assert collect_sorted_rows(counts_df) == [
        (point_no, count) for point_no, count in enumerate(expected_counts) if count
    ]
