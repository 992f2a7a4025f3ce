"""Overwrite output at a fixed path while keeping a backup of the previous contents.

Output is written to a hidden staging directory next to the target and renamed to the target once complete. The
previous contents move to the sibling `_replaced/<name>/<time>`, which readers ignore and this library never deletes.
Readers therefore see only the new rows, a failed write leaves the target unchanged, and a mistyped target loses no data.
"""

from __future__ import annotations

import contextlib
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from geodemand.storage import resolve_hadoop_path

SUCCESS_MARKER = "_SUCCESS"

_TABLE_ENTRY_PATTERN = re.compile(r"_temporary$|\..+\.crc$|part-|\w+=")


@contextlib.contextmanager
def replacing(
    spark: SparkSession, target: str, single_file: bool = False
) -> Iterator[str]:
    """Yield a staging directory to write to, and replace `target` with it if the block succeeds.

    With `single_file`, the target is replaced by the directory's only part file. Raises `FileExistsError` before
    the block runs if the target is a directory containing anything other than a table or previous output.
    """
    fs, path = resolve_hadoop_path(spark.sparkContext, target)
    path = fs.makeQualified(path)
    _require_replaceable(fs, path)
    _, staging_dir = resolve_hadoop_path(
        spark.sparkContext, f"{path.getParent().toString()}/_draft-{uuid.uuid4().hex}"
    )
    try:
        yield staging_dir.toString()
        fs.createNewFile(staging_dir.suffix(f"/{SUCCESS_MARKER}"))
        staged_output = (
            _extract_single_part(fs, staging_dir) if single_file else staging_dir
        )
        if fs.exists(path):
            timestamp = datetime.now(UTC).strftime("%Y%m%dT%H%M%S.%fZ")
            _rename(
                spark,
                path.toString(),
                f"{path.getParent().toString()}/_replaced/{path.getName()}/{timestamp}",
            )
        _rename(spark, staged_output.toString(), path.toString())
    finally:
        fs.delete(staging_dir, True)


def write_parquet(
    table: DataFrame, target: str, partition_by: str | None = None
) -> None:
    """Write a table as Parquet, replacing any existing output at `target`."""
    with replacing(table.sparkSession, target) as staging_dir:
        table.write.parquet(staging_dir, partitionBy=partition_by)


def is_plain_file(spark: SparkSession, target: str) -> bool:
    """Return whether `target` is a single file rather than a directory of part files."""
    fs, path = resolve_hadoop_path(spark.sparkContext, target)
    return fs.isFile(path)


def get_completion_time(spark: SparkSession, target: str) -> int | None:
    """Return when the write to `target` completed, in epoch milliseconds, or None if it is missing or incomplete."""
    fs, path = resolve_hadoop_path(spark.sparkContext, target)
    marker_path = path if fs.isFile(path) else path.suffix(f"/{SUCCESS_MARKER}")
    return (
        fs.getFileStatus(marker_path).getModificationTime()
        if fs.exists(marker_path)
        else None
    )


def _require_replaceable(fs, path) -> None:
    if fs.isDirectory(path) and not fs.exists(path.suffix(f"/{SUCCESS_MARKER}")):
        for status in fs.listStatus(path):
            if not _TABLE_ENTRY_PATTERN.match(name := status.getPath().getName()):
                raise FileExistsError(
                    f"{path.toString()} holds {name}, which is no saved result. Choose another path."
                )


def _extract_single_part(fs, staging_dir):
    """Return the only staged part file and delete its checksum file, which would break reads after an external edit."""
    (part_path,) = (
        status.getPath()
        for status in fs.listStatus(staging_dir)
        if status.getPath().getName().startswith("part-")
    )
    fs.delete(staging_dir.suffix(f"/.{part_path.getName()}.crc"), False)
    return part_path


def _rename(spark: SparkSession, source: str, destination: str) -> None:
    (fs, source_path), (_, destination_path) = (
        resolve_hadoop_path(spark.sparkContext, path) for path in (source, destination)
    )
    if not (
        fs.mkdirs(destination_path.getParent())
        and fs.rename(source_path, destination_path)
    ):
        raise OSError(f"Could not move {source} to {destination}.")
