import random

import pytest
from pyspark.sql import functions as F

from geodemand.ml.codes import CategoryIndexer
from geodemand.ml.splitting import split_by_hash, split_exactly
from geodemand.operators.ranking import values_at_ranks, with_row_index
from geodemand.plans import models
from geodemand.storage import create_small_table
from tests.compare import run_query, sort_rows, collect_sorted_rows


@pytest.mark.usefixtures("everything_is_large")
def test_row_index_is_contiguous_across_range_partitions(spark):
    indexed_df, count = with_row_index(
        spark.range(1000).selectExpr("id * 7 % 1000 AS value"), ["value"], "position"
    )
    assert count == 1000 and collect_sorted_rows(indexed_df) == [
        (value, value) for value in range(1000)
    ]


@pytest.mark.parametrize("sortable_rows", [1, 300, 10_000])
def test_values_at_ranks_match_full_sort(spark, sortable_rows):
    rng = random.Random(6)
    values = {
        "hot": [rng.choice([2.5, rng.uniform(-9, 9)]) for _ in range(500)],
        "lone": [4.0],
    }
    df = create_small_table(
        spark,
        [(key, value) for key in values for value in values[key]],
        "key string, value double",
    )
    ranks = [("lone", 1), *(("hot", rank) for rank in (1, 2, 100, 250, 251, 499, 500))]
    target_ranks = [(key, rank, rank, len(values[key])) for key, rank in ranks]
    target_ranks = create_small_table(
        spark, target_ranks, "key string, asked int, rank bigint, group_rows bigint"
    )
    buckets = [F.floor("value"), F.expr("floor(value * 10)")]
    result_df = values_at_ranks(
        df, ["key"], "value", target_ranks, buckets, sortable_rows
    )
    assert collect_sorted_rows(result_df) == sort_rows(
        (key, rank, sorted(values[key])[rank - 1]) for key, rank in ranks
    )


def test_exact_split_has_requested_sizes_regardless_of_order_and_partitioning(spark):
    ratios = {"a": 0.5, "b": 0.3, "c": 0.2}
    first_df, second_df = (
        split_exactly(df, ["id"], ratios)
        for df in (spark.range(1001), spark.range(1000, -1, -1, 7))
    )
    assert collect_sorted_rows(first_df) == collect_sorted_rows(second_df)
    assert collect_sorted_rows(first_df.groupBy("subset").count()) == [
        ("a", 500),
        ("b", 301),
        ("c", 200),
    ]


def test_hash_split_is_stable_for_existing_rows_and_depends_on_seed(spark):
    small_split, large_split = (
        collect_sorted_rows(split_by_hash(spark.range(count), ["id"]))
        for count in (900, 2500)
    )
    assert (
        small_split
        == large_split[:900]
        != collect_sorted_rows(split_by_hash(spark.range(900), ["id"], seed=1))
    )
    assert abs(sum(subset == "train" for _, subset in large_split) - 2000) <= 100


def test_split_monthly_counts_preserves_rows_and_splits_80_20(spark, odd_city):
    split = collect_sorted_rows(models.split_monthly_counts(spark, odd_city))
    assert [row[:-1] for row in split] == sort_rows(
        run_query(odd_city, "FROM counts").itertuples(index=False, name=None)
    )
    assert abs(sum(row[-1] == "train" for row in split) - 0.8 * len(split)) < 1


def test_loaded_indexer_maps_unseen_categories_to_one_extra_index(spark, tmp_path):
    schema = "name string, kind string"
    rows = [("\U0001f692", "x"), ("Ａ", None), ("10", "x"), ("9", "x")]
    CategoryIndexer.fit(create_small_table(spark, rows, schema), str(tmp_path))
    new_df = create_small_table(
        spark, [("\U0001f692", "x"), ("9", "y"), ("new", None)], schema
    )
    encoded_df = CategoryIndexer.load(spark, str(tmp_path)).encode(
        new_df, {"name": "name_code", "kind": "kind_code"}
    )
    assert collect_sorted_rows(encoded_df.select("name_code", "kind_code")) == [
        (1, 1),
        (3, 0),
        (4, 1),
    ]
