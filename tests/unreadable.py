"""Test helper for verifying that a job does not read a saved table."""

from __future__ import annotations

import contextlib
from pathlib import Path


@contextlib.contextmanager
def unreadable(folder: Path):
    """Corrupt the existing part files under `folder` so that reads fail, and restore them on exit."""
    original_contents = {path: path.read_bytes() for path in folder.rglob("part-*")}
    assert original_contents
    for path, content in original_contents.items():
        # Simulate corruption: a zero-filled file fails both format and checksum validation.
        path.write_bytes(bytes(len(content)))
    try:
        yield
    finally:
        for path, content in original_contents.items():
            path.write_bytes(content)
