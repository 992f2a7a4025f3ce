"""Write web pages to deduplicated WARC files with a capture index, and read them back by URL.

An archive is a directory containing `records/*.warc.gz`, with one gzip member per record, and `index/`
(see `capture_index`). Executors access it through PyArrow, so it can be on a shared disk, HDFS, S3 or GCS.
"""

from __future__ import annotations

import functools
import hashlib
import json
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from geodemand.llm.archive_files import GzipMemberReader, GzipMemberWriter, qualify_path
from geodemand.llm.arrays import CHUNK_BYTES, chunk_slices
from geodemand.llm.capture_index import BLOCK_LINES, search_index, url_key, write_index
from geodemand.llm.columns import WHITESPACE, text_or_empty
from geodemand.llm.warc_records import REVISIT_PROFILE, format_record, parse_record
from geodemand.operators.skew import skew_aware_join, task_count
from geodemand.storage import materialize, modification_times

MIN_REVISIT_BYTES = 100
MAX_FILE_BYTES = 1 << 30

_MAX_RECORDS_PER_FILE = 100_000
_OFFSET_BUCKET_BITS = 18
_STRING, _LONG = pa.string(), pa.int64()
_LOCATION_TYPE = pa.struct({"file": _STRING, "offset": _LONG, "length": _LONG})
_CAPTURE_SCHEMA = pa.schema(
    {
        "url": _STRING,
        "record_type": _STRING,
        "shared_id": _STRING,
        "record": _LOCATION_TYPE,
    }
)
_PAGE_SCHEMA = pa.schema(
    {
        "page_id": _LONG,
        "url": _STRING,
        "record_type": _STRING,
        "refers_to": _LONG,
        "payload": pa.binary(),
    }
)


def write_archive(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    block_lines: int = BLOCK_LINES,
    file_bytes: int = MAX_FILE_BYTES,
) -> Archive:
    """Write one WARC record per row of `pages` (`page_id`, `url`, `html`) to a new archive in `folder`.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the smallest id (nulls last)
    becomes a response and the others become revisits. Rows tied on that id are all responses. A null `html` becomes
    an empty payload, a null or empty `url` becomes `about:blank`, and whitespace in URLs is percent-encoded. Exact
    duplicate rows are all written and share a record id. Other columns are ignored. Empty input gives an empty archive.
    """
    spark = pages.sparkSession
    if modification_times(spark, folder, "*"):
        raise FileExistsError(f"{folder} is not empty; an archive needs a new folder.")
    archive = Archive(spark, folder)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write_partition = functools.partial(
        _write_files, f"{archive.folder}/records", date, file_bytes
    )
    captures = _plan_records(pages, min_revisit_bytes).mapInArrow(
        write_partition, from_arrow_schema(_CAPTURE_SCHEMA)
    )
    captures = materialize(captures, "captures")

    responses = captures.where(F.col("record_type") == "response")
    originals = (
        responses.where(F.isnotnull("shared_id"))
        .groupBy("shared_id")
        .agg(F.min("record").alias("original"))
    )
    revisits = captures.where(F.col("record_type") == "revisit")
    revisits = skew_aware_join(
        revisits, materialize(originals, "originals"), ["shared_id"]
    )
    entries = responses.unionByName(revisits, allowMissingColumns=True).select(
        url_key(F.col("url")).alias("key"),
        F.to_json(F.struct("url", "record", "original")).alias("entry"),
    )
    write_index(entries, f"{archive.folder}/index", block_lines)
    return archive


class Archive:
    """Reader for a WARC archive. Reads return `page_id`, `url`, `record_type`, `refers_to` and the full `payload`.

    A revisit resolves to the payload of the response it references, with that response's page id as `refers_to`.
    Reading fails if a payload does not match the digest in its record.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = qualify_path(spark, folder)

    def read_urls(self, urls: DataFrame) -> DataFrame:
        """Read the captures whose key (see `url_key`) matches any `url` in `urls`. Each capture is returned once."""
        key = url_key(_target_uri(F.col("url")))
        return self._read(
            urls.select(key.alias("low")).withColumn("high", F.col("low"))
        )

    def read_domains(self, domains: DataFrame) -> DataFrame:
        """Read all captures for each distinct `domain`, including its subdomains."""
        host = F.substring_index(url_key(F.concat(F.lit("http://"), "domain")), ")", 1)
        prefixes = domains.select(
            F.explode(
                F.array(*(F.concat(host, F.lit(separator)) for separator in "),:"))
            ).alias("low")
        )
        return self._read(
            prefixes.withColumn("high", F.concat("low", F.lit(chr(0x10FFFF))))
        )

    def _read(self, ranges: DataFrame) -> DataFrame:
        file = F.get_json_object("entry", "$.record.file")
        offset = F.get_json_object("entry", "$.record.offset").cast("long")
        entries = search_index(ranges, f"{self.folder}/index").withColumns(
            {"file": file, "offset": offset}
        )
        partitioned = entries.repartition(
            task_count(entries), "file", F.shiftright("offset", _OFFSET_BUCKET_BITS)
        )
        read_partition = functools.partial(_read_pages, f"{self.folder}/records")
        return partitioned.sortWithinPartitions("file", "offset").mapInArrow(
            read_partition, from_arrow_schema(_PAGE_SCHEMA)
        )


def _target_uri(url: Column) -> Column:
    uri = F.coalesce(F.nullif(url, F.lit("")), F.lit("about:blank"))
    for char in WHITESPACE:
        uri = F.replace(uri, F.lit(char), F.lit(f"%{ord(char):02X}"))
    return uri


def _plan_records(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Assign each page a record type. Pages with a duplicate payload get its response's record id as `shared_id`."""
    payload = text_or_empty("html").cast("binary").alias("payload")
    pages = pages.select(
        F.col("page_id").cast("long"), _target_uri(F.col("url")).alias("url"), payload
    )
    pages = pages.withColumns(
        {"payload_bytes": F.length("payload"), "digest": F.sha2("payload", 256)}
    )
    record_hash = F.md5(F.concat_ws(" ", "digest", "url", "page_id"))
    record_id = F.regexp_replace(
        record_hash, "(.{8})(.{4}).(.{3}).(.{3})(.+)", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
    pages = pages.withColumn("record_id", record_id)

    first_page = F.min(
        F.struct(F.isnull("page_id"), "page_id", "url", "record_id")
    ).alias("first")
    dedup_candidates = pages.where(F.col("payload_bytes") >= min_revisit_bytes)
    groups = dedup_candidates.groupBy("digest").agg(
        first_page, F.count("*").alias("copies")
    )
    shared_columns = (
        "first.page_id AS shared_page",
        "first.url AS shared_url",
        "first.record_id AS shared_id",
    )
    duplicates = materialize(
        groups.where(F.col("copies") > 1).selectExpr(
            "digest", "copies", *shared_columns
        ),
        "payloads",
    )
    is_revisit = F.isnotnull("shared_id") & ~F.col("page_id").eqNullSafe(
        F.col("shared_page")
    )
    return skew_aware_join(
        pages, duplicates, ["digest"], "left", sizes="copies"
    ).withColumns(
        {
            "record_type": F.when(is_revisit, "revisit").otherwise("response"),
            "payload": F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload")),
        }
    )


def _write_files(
    folder: str, date: str, file_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    pages = (
        page
        for batch in batches
        for chunk in chunk_slices(batch["payload"])
        for page in batch[chunk].to_pylist()
    )
    for first_page in pages:
        writer, captures = GzipMemberWriter(folder, ".warc.gz"), []
        for page in chain([first_page], pages):
            record = format_record(
                _build_warc_headers(page, date),
                page["payload_bytes"],
                page.pop("payload"),
            )
            captures.append(
                (
                    page["url"],
                    page["record_type"],
                    page["shared_id"],
                    writer.append(record),
                )
            )
            if writer.size >= file_bytes or len(captures) >= _MAX_RECORDS_PER_FILE:
                break
        file_name = writer.finish()
        capture_rows = [
            (*metadata, (file_name, *byte_range)) for *metadata, byte_range in captures
        ]
        yield pa.RecordBatch.from_struct_array(
            pa.array(capture_rows, pa.struct(_CAPTURE_SCHEMA))
        )


def _build_warc_headers(page: dict, date: str) -> dict[str, object]:
    fields = {
        "WARC-Type": page["record_type"],
        "WARC-Record-ID": page["record_id"],
        "WARC-Date": date,
        "WARC-Target-URI": page["url"],
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
    }
    if page["record_type"] == "revisit":
        fields["WARC-Profile"] = REVISIT_PROFILE
        fields["WARC-Refers-To"] = page["shared_id"]
        fields["WARC-Refers-To-Target-URI"] = page["shared_url"]
        fields["WARC-Refers-To-Date"] = date
    return fields


def _read_pages(
    folder: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    reader = GzipMemberReader(folder)
    pages, buffered_bytes = [], 0
    for entry in (entry for batch in batches for entry in batch["entry"].to_pylist()):
        pages.append(_read_page(reader, json.loads(entry)))
        buffered_bytes += len(entry) + len(pages[-1]["payload"])
        if buffered_bytes >= CHUNK_BYTES:
            yield pa.RecordBatch.from_pylist(pages, _PAGE_SCHEMA)
            pages, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(pages, _PAGE_SCHEMA)


def _read_page(reader: GzipMemberReader, entry: dict) -> dict:
    record = parse_record(reader.read(*entry["record"].values()))
    is_revisit = record.fields["WARC-Type"] == "revisit"
    response = (
        parse_record(reader.read(*entry["original"].values())) if is_revisit else record
    )
    if (
        record.fields["WARC-Payload-Digest"]
        != f"sha256:{hashlib.sha256(response.payload).hexdigest()}"
    ):
        raise ValueError(
            f"The payload of {entry} does not have the digest that its record states."
        )
    page_id, response_id = (
        warc_record.fields.get("WARC-Page-ID") for warc_record in (record, response)
    )
    return {
        "page_id": page_id and int(page_id),
        "url": record.fields["WARC-Target-URI"],
        "record_type": record.fields["WARC-Type"],
        "refers_to": int(response_id) if is_revisit else None,
        "payload": response.payload,
    }
