from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from geodemand.operators.corrections import (
    IncrementalCountStore,
    CallLogStore,
    compare_counts,
)
from geodemand.operators.matching import count_by_month
from geodemand.plans import sql, staging
from geodemand.plans.inputs import InputTables
from geodemand.sources.tables import CALL_COLUMNS, CALL_SCHEMA, FEED_SCHEMA
from geodemand.sources.versioned import KeyedTable
from geodemand.storage import materialize, create_small_table
from tests.compare import run_query, assert_same_rows, collect_sorted_rows, run_sql
from tests.odd_city import call_row, generate_edge_case_tables, write_tables
from tests.stops import stopped_at_write
from tests.unreadable import unreadable


@pytest.fixture(scope="module")
def inputs(spark, odd_city):
    return InputTables(spark, odd_city)


def test_upsert_replaces_all_rows_for_key_before_and_after_compaction(spark, tmp_path):
    schema = "key string, value int"
    table = KeyedTable(spark, str(tmp_path), schema, ["key"], layers_per_tier=2)
    table.replace(
        create_small_table(spark, [("a", 0), ("a", 0), ("b", 0), (None, 0)], schema), 0
    )
    for version, keys in enumerate(["a", "aac", "b", "c"], 1):
        table.upsert(
            create_small_table(spark, [(key, version) for key in keys], schema), version
        )
    assert collect_sorted_rows(table.read()) == [
        ("a", 2),
        ("a", 2),
        ("b", 3),
        ("c", 4),
        (None, 0),
    ]
    assert collect_sorted_rows(table.read(3)) == [
        ("a", 2),
        ("a", 2),
        ("b", 3),
        ("c", 2),
        (None, 0),
    ]
    with pytest.raises(ValueError, match="expired"):
        table.read(2)


def test_files_read_and_retained_stay_bounded_over_fifty_batches(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), "id long, value int", ["id"], F.floor(F.col("id") / 10)
    )
    file_counts = []
    for version in range(50):
        ids_df = spark.range(10 * version, 10 * version + 11, numPartitions=1)
        table.upsert(ids_df.withColumn("value", F.lit(version)), version)
        file_counts.append(len(table.ever_stored(version).inputFiles()))
    assert (
        max(file_counts) <= 12
        and len(list(tmp_path.glob("tier=*/batch=*"))) == file_counts[-1]
    )
    lookup_keys_df = create_small_table(spark, [(5,), (80,), (500,)], "id long")
    assert collect_sorted_rows(table.read(only=lookup_keys_df)) == [
        (5, 0),
        (80, 8),
        (500, 49),
    ]


def test_layers_from_previous_runs_are_never_deleted(spark, tmp_path):
    for version in range(4):
        table = KeyedTable(spark, str(tmp_path), "id long", ["id"])
        table.replace(spark.range(version), version)
    assert len(list(tmp_path.glob("tier=*/batch=*"))) == 4 and table.read().count() == 3


def test_successive_feeds_accumulate_in_same_store(spark, odd_city, tmp_path_factory):
    tables = generate_edge_case_tables()
    out_dir = tmp_path_factory.mktemp("store")
    first_batch = {**tables, "call_feed": tables["call_feed"][::2]}
    second_batch = {**tables, "call_feed": tables["call_feed"][1::2], "call_log": []}
    for input_dir in (
        write_tables(tmp_path_factory.mktemp("city"), batch)
        for batch in (first_batch, second_batch)
    ):
        log_df = staging.merge_feed_into_log(spark, input_dir, f"{out_dir}/log")
        counts_df = staging.refresh_stages_from_feed(
            spark, input_dir, f"{out_dir}/stages"
        )
    assert_same_rows(
        log_df, run_sql(odd_city, sql.load_statement("merge_feed_into_log"))
    )
    refresh_sql = sql.load_statement("refresh_stages_from_feed")
    final_counts_sql = f"SELECT * EXCLUDE occurrences_before FROM ({refresh_sql}) WHERE occurrences_after > 0"
    assert_same_rows(
        counts_df.drop("occurrences_before").filter("occurrences_after > 0"),
        run_sql(odd_city, final_counts_sql),
    )


def test_merge_is_atomic_idempotent_and_order_independent(
    spark, odd_city, inputs, tmp_path
):
    feed_df = inputs.table("call_feed")
    store = CallLogStore(spark, str(tmp_path))
    store.load(inputs.calls())
    with stopped_at_write(2):
        store.merge(feed_df)
    assert collect_sorted_rows(store.calls().groupBy("delivery_id").count()) == [
        (None, inputs.calls().count())
    ]

    for predicate in (
        "year(received_at) >= 2020",
        "year(received_at) < 2020",
        "delivery_id % 2 = 0",
    ):
        store.merge(feed_df.filter(predicate))
    expected = run_sql(odd_city, sql.load_statement("merge_feed_into_log"))
    assert_same_rows(store.calls().select(*CALL_COLUMNS, "delivery_id"), expected)
    unnumbered = run_query(
        odd_city, "FROM deliveries WHERE coalesce(incident_number, '') = ''"
    )
    assert store.unnumbered().count() == len(unnumbered) > 0


def create_calls_df(spark, incident_numbers):
    return create_small_table(
        spark, [call_row(number, 0.0, 0.0) for number in incident_numbers], CALL_SCHEMA
    )


def create_deliveries_df(spark, *deliveries):
    """Create synthetic deliveries from (delivery_id, incident_number) pairs. Arrival time increases with the ID."""
    rows = [
        (
            delivery_id,
            datetime(2024, 1, delivery_id, tzinfo=UTC),
            *call_row(number, 1.0, 1.0),
        )
        for delivery_id, number in deliveries
    ]
    return create_small_table(spark, rows, FEED_SCHEMA)


def collect_call_delivery_ids(store):
    return collect_sorted_rows(store.calls().select("incident_number", "delivery_id"))


@pytest.mark.parametrize("large", [False, True], ids=["broadcast", "shuffled"])
def test_merge_does_not_read_loaded_calls(spark, request, tmp_path, large):
    if large:
        request.getfixturevalue("everything_is_large")
    store = CallLogStore(spark, str(tmp_path))
    store.load(create_calls_df(spark, ["A", "A", "B", "C", "C", "", None, None]))
    with unreadable(tmp_path):
        store.merge(
            create_deliveries_df(
                spark, (5, "A"), (5, "A"), (3, "A"), (6, "D"), (7, None), (8, "")
            )
        )
        store.merge(create_deliveries_df(spark))
        store.merge(
            create_deliveries_df(spark, (4, "A"), (1, "B"), (9, "D"), (7, None))
        )
    assert collect_call_delivery_ids(store) == [
        ("", None),
        ("A", 5),
        ("B", 1),
        *[("C", None)] * 2,
        ("D", 9),
        *[(None, None)] * 2,
    ]
    assert collect_sorted_rows(store.unnumbered().select("delivery_id")) == [(7,), (8,)]


def test_full_load_discards_previously_merged_deliveries(spark, tmp_path):
    store = CallLogStore(spark, str(tmp_path))
    store.merge(create_deliveries_df(spark, (8, "A"), (9, "B")))
    store.load(create_calls_df(spark, ["A", "B"]))
    store.merge(create_deliveries_df(spark, (1, "A")))
    store.merge(create_deliveries_df(spark, (2, "B")))
    assert collect_call_delivery_ids(store) == [("A", 1), ("B", 2)]


def test_counts_stay_consistent_with_matches_after_interrupted_updates(
    spark, odd_city, inputs, tmp_path
):
    feed_df = inputs.table("call_feed")
    store = IncrementalCountStore(spark, str(tmp_path), inputs.station_index)
    with stopped_at_write(2):
        store.load(inputs.calls())
    with stopped_at_write(3):
        store.apply(feed_df)
    initial_counts_df = materialize(store.counts(), "counts")
    assert_same_rows(initial_counts_df, count_by_month(store.matches()))

    store.apply(feed_df.filter("year(received_at) >= 2020"))
    store.apply(feed_df)
    expected = run_sql(odd_city, sql.load_statement("refresh_stages_from_feed"))
    assert_same_rows(compare_counts(initial_counts_df, store.counts()), expected)
    assert_same_rows(store.counts(), count_by_month(store.matches()))
