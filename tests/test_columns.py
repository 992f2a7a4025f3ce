import math

import pytest

from geodemand.functions.values import parse_number
from geodemand.operators import cleaning, columns
from geodemand.sources.tables import MAP_SCHEMA
from geodemand.storage import create_small_table
from tests.compare import collect_sorted_rows
from tests.odd_city import map_row


def test_headers_are_trimmed_and_spaces_replaced_with_underscores(spark):
    df = create_small_table(spark, [], "a int, b int").toDF(
        " Common Name ", "Two  Gaps"
    )
    assert columns.with_normalized_headers(df).columns == ["Common_Name", "Two__Gaps"]


def test_colliding_normalized_headers_raise():
    with pytest.raises(ValueError, match="a_b"):
        columns.normalize_headers(["a b", "A_b"])


def test_rename_columns_swaps_names_and_reports_missing_column(spark):
    df = create_small_table(spark, [], "a int, b int")
    assert columns.rename_columns(df, {"a": "b", "b": "a"}).columns == ["b", "a"]
    with pytest.raises(columns.MissingColumnError, match="lacks c"):
        columns.rename_columns(df, {"c": "d"})


def test_columns_are_dropped_by_position(spark):
    assert columns.drop_by_position(
        create_small_table(spark, [], "a int, b int, c int"), [0, 2]
    ).columns == ["b"]


def test_null_empty_nan_and_infinite_values_are_treated_as_missing(spark):
    rows = [
        (" ", 0.0, 1),
        ("", 0.0, 2),
        (None, 0.0, 3),
        ("a", math.nan, 4),
        ("a", -math.inf, 5),
        ("a", 1.0, None),
    ]
    df = create_small_table(spark, rows, "a string, b double, c int").toDF(
        "odd.`name", "b", "c"
    )
    assert collect_sorted_rows(columns.drop_incomplete(df)) == [(" ", 0.0, 1)]
    assert columns.drop_incomplete(df, ["b"]).count() == 4
    assert collect_sorted_rows(columns.missing_to_null(df).filter("c IN (2, 4)")) == [
        ("a", None, 4),
        (None, 0.0, 2),
    ]


def test_parse_number_accepts_only_plain_decimals(spark):
    expected = {
        " +1.50 ": 1.5,
        "-007": -7.0,
        **dict.fromkeys(["1e3", "1,5", ".5", "5.", "NaN", "1d", "", "1\n", "٣"]),
    }
    df = create_small_table(spark, [(text,) for text in expected], "text string")
    assert dict(df.select("text", parse_number("text")).collect()) == expected


def test_station_filter_uses_case_sensitive_like_pattern(spark):
    features = ["Fire Stations", "fire stations", "Fire Stations Annex"]
    city_map = create_small_table(
        spark, [map_row(feature, 0.0, 0.0, feature) for feature in features], MAP_SCHEMA
    )
    assert collect_sorted_rows(cleaning.stations(city_map).select("station_name")) == [
        ("Fire Stations",)
    ]
    assert cleaning.stations(city_map, "Fire%").count() == 2
