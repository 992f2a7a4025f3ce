"""Fault injection for simulating a job failure in the middle of a write."""

from __future__ import annotations

import contextlib

import pytest

from geodemand.sources import versioned


@contextlib.contextmanager
def stopped_at_write(number: int):
    """Fail the enclosed job's n-th table write and expect the error. That write leaves data files but no _SUCCESS marker."""
    original_write = versioned.write_parquet
    attempts = []

    def write_or_fail(df, path):
        attempts.append(path)
        if len(attempts) == number:
            df.write.option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
            ).parquet(path)
            raise RuntimeError("stopped on purpose")
        original_write(df, path)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        patch.setattr(versioned, "write_parquet", write_or_fail)
        yield
