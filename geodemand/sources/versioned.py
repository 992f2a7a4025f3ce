"""Versioned Parquet tables that store each write as a numbered partition directory.

A directory becomes visible only after its write commits, so readers never see partial writes and retrying
with the same number is safe. Each table supports only one writer at a time.
"""

from __future__ import annotations

import math
import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from geodemand.operators.skew import build_pushdown_filter, skew_aware_join
from geodemand.sources.replacing import SUCCESS_MARKER, write_parquet
from geodemand.storage import (
    resolve_hadoop_path,
    materialize,
    modification_times,
    create_small_table,
)

LAYERS_PER_TIER = 8

_SNAPSHOT_TIER = 99


class BatchTable:
    """A table partitioned by batch ID and written one batch at a time."""

    def __init__(self, spark: SparkSession, folder: str, schema: str):
        self._spark = spark
        self._folder = folder
        self._schema = schema

    def batches(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        markers = modification_times(
            self._spark, self._folder, f"batch=*/{SUCCESS_MARKER}"
        )
        return sorted(_parse_partition_value("batch", marker) for marker in markers)

    def latest(self, max_batch: float = math.inf) -> int:
        """Return the highest committed batch ID up to and including `max_batch`, or -1 if there is none."""
        return max(
            (batch for batch in self.batches() if batch <= max_batch), default=-1
        )

    def write(self, df: DataFrame, batch: int) -> None:
        """Write a batch, overwriting any existing batch with the same ID."""
        write_parquet(
            df.select(*StructType.fromDDL(self._schema).names),
            f"{self._folder}/batch={batch}",
        )

    def read(self, batches: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches, or all committed batches by default, including the `batch` column."""
        partitions = [
            f"batch={batch}"
            for batch in (self.batches() if batches is None else batches)
        ]
        return _read_partitions(
            self._spark, self._folder, partitions, f"{self._schema}, batch bigint"
        )


class _Layer(NamedTuple):
    version: int
    tier: int

    def __str__(self) -> str:
        return f"tier={self.tier}/batch={self.version}"


class KeyedTable:
    """A merge-on-read table that supports upserts by key without a full rewrite.

    An upsert writes only the new rows, as a delta layer. When a tier reaches `layers_per_tier` layers, they are
    compacted into one layer of the next tier, so n upserts leave about log n layers and rewrite each row about log n times.
    Files are sorted by `bucket`, a string shared by neighbouring keys, so that lookups can skip all other buckets.

    The latest two versions stay readable. Expired layers are deleted only if this instance wrote them.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        keys: Sequence[str],
        bucket: Column | None = None,
        layers_per_tier: int = LAYERS_PER_TIER,
    ):
        self._spark = spark
        self._folder = folder
        self._schema = schema
        self._keys = list(keys)
        self._columns = StructType.fromDDL(schema).names
        self._bucket = (F.lit("") if bucket is None else bucket.cast("string")).alias(
            "bucket"
        )
        self._layers_per_tier = layers_per_tier
        self._own_layers = set()

    def version(self) -> int:
        """Return the latest committed version, or -1 if nothing has been written."""
        return max((layer.version for layer in self._stored_layers()), default=-1)

    def has_upserts(self, version: int) -> bool:
        """Return whether `version` includes any upserts since the last `replace` snapshot."""
        return any(layer.tier != _SNAPSHOT_TIER for layer in self._layers(version))

    def read(
        self,
        version: int | None = None,
        only: DataFrame | None = None,
        upserts_only: bool = False,
    ) -> DataFrame:
        """Read the table as of `version`, defaulting to the latest.

        `only` is a materialized DataFrame with one row per key to look up. Other keys are filtered out at the scan,
        and its non-key columns are appended. With `upserts_only`, rows from the last `replace` snapshot are excluded.
        """
        layers = self._layers(self.version() if version is None else version)
        delta_layers = [layer for layer in layers if layer.tier != _SNAPSHOT_TIER]
        layers = delta_layers if upserts_only else layers
        snapshot_df, delta_df = self._rows(layers[len(delta_layers) :]), self._rows(
            delta_layers
        )
        if only is not None:
            bucket_filter = build_pushdown_filter(only.select(self._bucket))
            snapshot_df, delta_df = (
                skew_aware_join(df.filter(bucket_filter), only, self._keys)
                for df in (snapshot_df, delta_df)
            )
        if delta_layers and delta_layers != layers:
            delta_df = delta_df if only is None else materialize(delta_df, "changes")
            snapshot_df = skew_aware_join(
                snapshot_df, delta_df.select(*self._keys), self._keys, "left_anti"
            ).select(*snapshot_df.columns)
        return snapshot_df.union(
            self._newest(delta_df) if len(delta_layers) > 1 else delta_df
        ).drop("bucket", "tier", "batch")

    def ever_stored(self, version: int) -> DataFrame:
        """Return the rows as of `version`, plus superseded rows not yet compacted. Unlike `read`, any filter is pushed down."""
        return self._rows(self._layers(version)).select(*self._columns)

    def replace(self, df: DataFrame, version: int) -> None:
        """Write `df` as a full snapshot of the table at `version`."""
        self._write(df, _Layer(version, _SNAPSHOT_TIER))

    def upsert(self, df: DataFrame, version: int) -> None:
        """Upsert `df` at `version`, replacing all existing rows with a matching key."""
        previous_layers, tier = self._layers(version - 1), 0
        while (
            sum(layer.tier == tier for layer in previous_layers) + 1
            >= self._layers_per_tier
        ):
            tier += 1
        if tier:
            lower_tiers_df = self._rows(
                [layer for layer in previous_layers if layer.tier < tier]
            ).select(*self._columns, "batch")
            df = self._newest(
                lower_tiers_df.union(df.select(*self._columns, F.lit(version)))
            )
        self._write(df, _Layer(version, tier))

    def _write(self, df: DataFrame, layer: _Layer) -> None:
        tier_table = BatchTable(
            self._spark,
            f"{self._folder}/tier={layer.tier}",
            f"{self._schema}, bucket string",
        )
        tier_table.write(
            df.select(*self._columns, self._bucket).sortWithinPartitions("bucket"),
            layer.version,
        )
        self._own_layers.add(layer)
        for expired_layer in self._own_layers - {
            *self._layers(layer.version),
            *self._layers(layer.version - 1),
        }:
            fs, path = resolve_hadoop_path(
                self._spark.sparkContext, f"{self._folder}/{expired_layer}"
            )
            fs.delete(path, True)
            self._own_layers.remove(expired_layer)

    def _stored_layers(self) -> list[_Layer]:
        markers = modification_times(
            self._spark, self._folder, f"tier=*/batch=*/{SUCCESS_MARKER}"
        )
        return sorted(
            (
                _Layer(
                    _parse_partition_value("batch", marker),
                    _parse_partition_value("tier", marker),
                )
                for marker in markers
            ),
            reverse=True,
        )

    def _layers(self, version: int) -> list[_Layer]:
        """Return the active layers of `version`, newest first. A layer supersedes all older layers in lower tiers."""
        stored_layers = self._stored_layers()
        active_layers = []
        if (
            len({layer.version for layer in stored_layers if layer.version > version})
            > 1
        ):
            raise ValueError(f"Version {version} of {self._folder} has expired.")
        for layer in stored_layers:
            if layer.version <= version and (
                not active_layers
                or _SNAPSHOT_TIER != active_layers[-1].tier <= layer.tier
            ):
                active_layers.append(layer)
        return active_layers

    def _rows(self, layers: Sequence[_Layer]) -> DataFrame:
        return _read_partitions(
            self._spark,
            self._folder,
            layers,
            f"{self._schema}, bucket string, tier int, batch bigint",
        )

    def _newest(self, df: DataFrame) -> DataFrame:
        recency_rank = F.rank().over(
            Window.partitionBy(*self._keys).orderBy(F.desc("batch"))
        )
        return df.withColumn("_age", recency_rank).filter("_age = 1").drop("_age")


def _read_partitions(
    spark: SparkSession, folder: str, parts: Sequence, schema: str
) -> DataFrame:
    if not parts:
        return create_small_table(spark, [], schema)
    return (
        spark.read.schema(schema)
        .option("basePath", folder)
        .parquet(*(f"{folder}/{partition}" for partition in parts))
    )


def _parse_partition_value(name: str, path: str) -> int:
    return int(re.findall(rf"/{name}=(\d+)", path)[-1])
