"""Archive file I/O. Tasks access the files directly because Spark supports neither byte-range writes nor reads."""

from __future__ import annotations

import functools
import hashlib
import uuid
import zlib
from urllib.parse import quote

from pyarrow import fs
from pyspark.sql import SparkSession

_GZIP_WBITS = 31
_COMPRESSION_LEVEL = 3


def qualify_path(spark: SparkSession, directory: str) -> str:
    """Return the fully qualified URI of `directory`, resolved with Spark's Hadoop configuration."""
    path = spark._jvm.org.apache.hadoop.fs.Path(directory)
    return (
        path.getFileSystem(spark._jsc.hadoopConfiguration())
        .makeQualified(path)
        .toString()
    )


class GzipMemberWriter:
    """Writes a multi-member gzip file in which each member can be read independently.

    The file is renamed to its content hash only once it is complete. An interrupted task therefore leaves only a
    hidden `.open` file, and two task attempts can never write different content under the same name.
    """

    def __init__(self, directory: str, suffix: str):
        self._files, self._folder = _resolve_filesystem(directory)
        self._files.create_dir(self._folder)
        self._draft = f"{self._folder}/.{uuid.uuid4().hex}.open"
        self._suffix = suffix
        self._stream = self._files.open_output_stream(
            self._draft, compression=None, buffer_size=1 << 20
        )
        self._content = hashlib.sha256()
        self.size = 0

    def append(self, data: bytes) -> tuple[int, int]:
        """Append `data` as a gzip member and return its byte offset and compressed length."""
        member = zlib.compress(data, _COMPRESSION_LEVEL, _GZIP_WBITS)
        self._stream.write(member)
        self._content.update(member)
        self.size += len(member)
        return self.size - len(member), len(member)

    def finish(self) -> str:
        """Close the file, rename it to its content hash and return the final name."""
        self._stream.close()
        filename = self._content.hexdigest()[:32] + self._suffix
        self._files.move(self._draft, f"{self._folder}/{filename}")
        return filename


class GzipMemberReader:
    """Reads gzip members by byte range, with an LRU cache of open files."""

    def __init__(self, directory: str):
        filesystem, path = _resolve_filesystem(directory)
        self._open = functools.lru_cache(maxsize=8)(
            lambda filename: filesystem.open_input_file(f"{path}/{filename}")
        )

    def read(self, filename: str, offset: int, length: int) -> bytes:
        """Read and decompress one member. Raises `zlib.error` if it is corrupt."""
        return zlib.decompress(
            self._open(filename).read_at(length, offset), _GZIP_WBITS
        )


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    scheme, _, rest = uri.partition(":")
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
    )
