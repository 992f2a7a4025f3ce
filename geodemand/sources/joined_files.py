"""Concatenate Spark part files into a single file without collecting or coalescing their rows."""

from __future__ import annotations

import itertools
import os
import shutil
from collections.abc import Sequence
from contextlib import closing

from pyspark import SparkContext
from pyspark.sql import SparkSession

from geodemand.operators import skew
from geodemand.shipping import register_pickle_by_value
from geodemand.storage import resolve_hadoop_path

register_pickle_by_value(__name__)

_BUFFER_BYTES = 1 << 20


def concatenate_part_files(
    spark: SparkSession, folders: Sequence[str], target: str
) -> None:
    """Concatenate the part files in `folders`, in order, into the new file `target`.

    On a mounted file system, each part is copied to its offset by a separate task. Other stores allow only one
    writer per file, so the driver streams the bytes through a small buffer. Small outputs always use the driver.
    """
    sc = spark.sparkContext
    fs, target_path = resolve_hadoop_path(sc, target)
    part_files = [part for folder in folders for part in _list_part_files(sc, folder)]
    if (
        fs.getUri().getScheme() == "file"
        and sum(part.getLen() for part in part_files) > skew.ONE_TASK_BYTES
    ):
        _copy_parts_in_parallel(
            sc, part_files, fs.makeQualified(target_path).toUri().getPath()
        )
    else:
        _copy_in_turn(sc, fs, part_files, target_path)


def _list_part_files(sc: SparkContext, folder: str) -> list:
    fs, path = resolve_hadoop_path(sc, folder)
    status_by_name = {
        status.getPath().getName(): status for status in fs.listStatus(path)
    }
    return [
        status_by_name[name]
        for name in sorted(status_by_name)
        if name.startswith("part-")
    ]


def _copy_in_turn(sc: SparkContext, fs, part_files: list, target_path) -> None:
    with closing(fs.create(target_path, False)) as destination:
        for part in part_files:
            with closing(fs.open(part.getPath())) as source:
                sc._jvm.org.apache.hadoop.io.IOUtils.copyBytes(
                    source, destination, _BUFFER_BYTES
                )


def _copy_parts_in_parallel(
    sc: SparkContext, part_files: list, target_path: str
) -> None:
    """Copy each part in its own task. Offsets depend only on the preceding part sizes, so retries are idempotent."""

    def copy_part(copy_task: tuple[str, int]) -> None:
        part_path, offset = copy_task
        with open(part_path, "rb") as source, open(
            os.open(target_path, os.O_WRONLY), "wb"
        ) as destination:
            destination.seek(offset)
            shutil.copyfileobj(source, destination, _BUFFER_BYTES)

    offsets = itertools.accumulate((part.getLen() for part in part_files), initial=0)
    copy_tasks = [
        (part.getPath().toUri().getPath(), offset)
        for part, offset in zip(part_files, offsets)
    ]
    open(target_path, "xb").close()
    sc.parallelize(copy_tasks, len(copy_tasks)).foreach(copy_part)
