"""Shared scratch storage, DataFrame materialization and file system utilities."""

from __future__ import annotations

import contextlib
import functools
import re
import tempfile
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextvars import ContextVar

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SMALL_TABLE_ROWS = 10_000

_SMALL_TABLE_BYTES = 1 << 20
_block_folder: ContextVar[str | None] = ContextVar("block_folder", default=None)


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch directory path accessible to all executors. It is cleaned up by application exit."""
    parent_dir = _block_folder.get() or _application_folder(
        spark.sparkContext, _shared_folder(spark)
    )
    return f"{parent_dir}/{prefix}-{uuid.uuid4().hex[:12]}"


@contextlib.contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Place the block's scratch directories under one temporary directory, and delete it when the block exits."""
    scratch_dir = scratch_folder(spark, "block")
    token = _block_folder.set(scratch_dir)
    try:
        yield
    finally:
        _block_folder.reset(token)
        fs, hadoop_path = resolve_hadoop_path(spark.sparkContext, scratch_dir)
        fs.delete(hadoop_path, True)


def output_path(spark: SparkSession, out_dir: str | None, name: str) -> str:
    """Return the path for the output `name`, under `out_dir` if given and in scratch space otherwise."""
    return f"{out_dir or scratch_folder(spark, 'output')}/{name}"


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Write `df` to scratch space and read it back.

    The result is computed once, has no lineage and survives executor loss. It also has known size
    statistics, which Spark uses to decide whether to broadcast it in a join.
    """
    path = scratch_folder(df.sparkSession, prefix)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def collect_or_materialize(
    df: DataFrame, prefix: str, small_rows: int = SMALL_TABLE_ROWS
) -> DataFrame:
    """Materialize `df`, and collect it into driver memory if it is small on disk and has at most `small_rows` rows."""
    materialized_df = materialize(df, prefix)
    if (
        input_bytes(materialized_df) > _SMALL_TABLE_BYTES
        or len(head := materialized_df.limit(small_rows + 1).toArrow()) > small_rows
    ):
        return materialized_df
    return df.sparkSession.createDataFrame(head, materialized_df.schema)


def create_small_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows. Using Arrow avoids a Python stage in downstream queries."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    )


def input_bytes(df: DataFrame) -> int:
    """Return the total size of a DataFrame's source files and in-memory inputs, without triggering a Spark job."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaves.apply(index).stats().sizeInBytes()))
        for index in range(leaves.size())
    )


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is reasonably accurate for a projection of a stored table."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def modification_times(
    spark: SparkSession, folder: str, pattern: str
) -> dict[str, int]:
    """Map each path under `folder` that matches the glob `pattern` to its modification time in epoch milliseconds."""
    escaped_folder = re.sub(r"[*?\[\]{}]", r"\\\g<0>", folder)
    fs, glob_path = resolve_hadoop_path(
        spark.sparkContext, f"{escaped_folder}/{pattern}"
    )
    return {
        status.getPath().toString(): status.getModificationTime()
        for status in fs.globStatus(glob_path) or []
    }


def resolve_hadoop_path(context: SparkContext, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for a path string."""
    hadoop_path = context._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(context._jsc.hadoopConfiguration()), hadoop_path


def _shared_folder(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if spark.sparkContext.master.split("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
        )
    return tempfile.gettempdir()


@functools.cache
def _application_folder(context: SparkContext, shared_folder: str) -> str:
    """Create a per-application subdirectory of `shared_folder`. Only this subdirectory is deleted on exit."""
    fs, hadoop_path = resolve_hadoop_path(
        context, f"{shared_folder}/geodemand-{uuid.uuid4().hex}"
    )
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return hadoop_path.toString()
