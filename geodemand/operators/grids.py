"""Cross joins for inherently dense tables, such as distance matrices and zero-filled counts."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from geodemand.operators.skew import core_count

MAX_INLINE_MEMBERS = 2_000


def cross_join_members(
    df: DataFrame, members: DataFrame, max_inline_members: int = MAX_INLINE_MEMBERS
) -> DataFrame:
    """Cross join `df` with the distinct rows of `members`, appending their columns.

    Up to `max_inline_members` members are inlined as an array literal that each task explodes, avoiding a
    join and a shuffle. Otherwise both sides are salted and replicated, so that each join key pairs one
    bucket of `df` with one bucket of `members`.
    """
    members = members.distinct()
    json_rows = members.select(F.to_json(F.struct("*"))).take(max_inline_members + 1)
    if len(json_rows) <= max_inline_members:
        json_array = F.lit(f"[{','.join(row[0] for row in json_rows)}]")
        return df.select(
            "*", F.inline(F.from_json(json_array, ArrayType(members.schema)))
        )

    num_member_buckets = math.ceil(members.count() / max_inline_members)
    num_row_buckets = core_count(df)
    return (
        _salt_and_replicate(df, "_lane", num_row_buckets, "_block", num_member_buckets)
        .join(
            _salt_and_replicate(
                members, "_block", num_member_buckets, "_lane", num_row_buckets
            ).hint("merge"),
            ["_lane", "_block"],
        )
        .select(*df.columns, *members.columns)
    )


def _salt_and_replicate(
    df: DataFrame,
    salt_column: str,
    num_salts: int,
    replica_column: str,
    num_replicas: int,
) -> DataFrame:
    salted = df.withColumn(salt_column, F.pmod(F.hash(*df.columns), num_salts))
    return salted.withColumn(
        replica_column, F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1)))
    )
