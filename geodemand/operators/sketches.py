"""Approximate aggregations that shuffle mergeable sketches instead of raw values."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geodemand.functions.values import address_key


def estimate_distinct_addresses(
    matches: DataFrame, log2_registers: int = 14
) -> DataFrame:
    """Estimate distinct addresses per station, by year and overall. 2^14 HLL registers give about 0.8% error."""
    yearly = (
        _with_address_key(matches)
        .groupBy("station_name", "call_year")
        .agg(
            F.count("*").alias("matches"),
            F.hll_sketch_agg("address_key", log2_registers).alias("sketch"),
        )
    )
    sketch = F.hll_union_agg("sketch")
    # Union the sketch with itself, because the estimate of an unmerged sketch depends on row order.
    address_count = F.hll_sketch_estimate(F.hll_union(sketch, sketch))
    return (
        yearly.withColumn("period", F.expr("explode(array(string(call_year), 'all'))"))
        .groupBy("station_name", "period")
        .agg(F.sum("matches").alias("matches"), address_count.alias("addresses"))
    )


def estimate_distance_percentiles(
    local_calls: DataFrame,
    percentiles: Sequence[int] = (50, 90, 99),
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate percentiles of home-station distance per call type, with relative rank error at most `rank_error`."""
    estimates = F.percentile_approx(
        "distance_km", [p / 100 for p in percentiles], math.ceil(1 / rank_error)
    )
    by_type = local_calls.groupBy("call_type").agg(
        F.count("*").alias("calls"), estimates.alias("estimates")
    )
    percentile_cols = [
        F.col("estimates")[i].alias(f"p{p}_km") for i, p in enumerate(percentiles)
    ]
    return by_type.select("call_type", "calls", *percentile_cols)


def estimate_frequent_addresses(
    calls: DataFrame, min_share: float = 0.005, max_error: float = 0.001
) -> DataFrame:
    """Find all addresses with at least `min_share` of calls in one pass, and none below `min_share - max_error`."""
    # The error of a frequent-items sketch with m counters is at most 3.5 / m of the row count.
    num_counters = math.ceil(3.5 / (max_error / 2))
    threshold = min_share - max_error / 2
    top_k = F.expr(
        f"approx_top_k(address_key, {math.ceil(1 / (min_share - max_error))}, {num_counters})"
    )
    return (
        _with_address_key(calls)
        .agg(F.count("*").alias("total_calls"), top_k.alias("commonest"))
        .selectExpr(
            "inline(commonest) AS (address_key, estimated_calls)", "total_calls"
        )
        .filter(F.col("estimated_calls") >= threshold * F.col("total_calls"))
    )


def _with_address_key(calls: DataFrame) -> DataFrame:
    return calls.filter("trim(address) <> ''").withColumn(
        "address_key", address_key("address")
    )
