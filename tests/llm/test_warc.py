import gzip
import re

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from geodemand.llm import jobs, sql
from geodemand.llm.archive_files import GzipMemberReader
from geodemand.llm.capture_index import ShardSearcher, url_key
from geodemand.llm.tables import read_corpus_table
from geodemand.llm.warc import Archive, write_archive
from geodemand.storage import create_small_table
from tests.compare import assert_same_rows, collect_sorted_rows
from tests.llm.corpus import (
    data_dir,
    create_documents_df,
    generate_prose,
    run_corpus_sql,
)

SCHEMA = "page_id long, url string, html string"
# Synthetic pages. One payload mimics a record boundary, and one URL attempts header injection.
EDGE_CASE_PAGES = [
    (1, None, None),
    (2, "", ""),
    (
        3,
        "http://example.org/a b\r\nWARC-Type: revisit",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n",
    ),
    (4, "no url ", generate_prose(100_000, 0)),
    *((page_id, "http://example.org/short", "é" * 49 + "x") for page_id in (5, 6)),
    *(
        (page_id, f"http://example.org/{page_id}", "é" * 50)
        for page_id in (9, 7, 7, 8, 8, None)
    ),
]
MANY_PAGES = [
    (
        page_id,
        f"https://{host}/{page_id * (page_id % 3 > 0)}",
        generate_prose(30, page_id % 150),
    )
    for page_id, host in enumerate(
        ["example.com", "blog.example.com", "example.com:8080", "examples.com"] * 100
    )
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("warc") / "an archive"
    coalesce_config_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(coalesce_config_key, False)
    write_archive(
        create_documents_df(spark, MANY_PAGES, SCHEMA),
        str(path),
        block_lines=5,
        file_bytes=20_000,
    )
    spark.conf.unset(coalesce_config_key)
    return path


@pytest.mark.parametrize("rows", [EDGE_CASE_PAGES, []], ids=["odd", "none"])
def test_archive_round_trip_matches_reference_sql(
    spark, as_folder, small_batches, rows
):
    pages = create_documents_df(spark, rows, SCHEMA)
    assert_same_rows(
        jobs.archive_pages(spark, as_folder(pages=pages)),
        run_corpus_sql(sql.ARCHIVED_PAGES, pages=pages),
    )


def test_job_matches_reference_sql(spark):
    pages = read_corpus_table(spark, data_dir("sf0.01"), "pages")
    assert_same_rows(
        jobs.archive_pages(spark, data_dir("sf0.01")),
        run_corpus_sql(sql.ARCHIVED_PAGES, pages=pages),
    )


def test_files_are_standard_gzip_with_deduplicated_payloads(folder):
    files = list(folder.glob("records/*"))
    text = b"".join(gzip.decompress(path.read_bytes()) for path in files).decode()
    assert len(files) > 4 and all(path.name.endswith(".warc.gz") for path in files)
    assert (
        text.count("WARC/1.1\r\nWARC-Type: response\r\n"),
        text.count("WARC-Type: revisit\r\n"),
    ) == (150, 250)
    assert text.count(generate_prose(30, 7)) == 1
    assert set(re.findall("WARC-Refers-To: (.*)", text)) == set(
        re.findall("response\r\nWARC-Record-ID: (.*)", text)
    )


def test_url_lookup_spans_blocks_and_domain_lookup_includes_all_hosts(spark, folder):
    archive = Archive(spark, str(folder))
    lookup_urls = [
        "http://WWW.example.com:80/0#top",
        "http://example.com/0",
        "http://absent.example.org",
    ]
    urls_df = create_small_table(spark, zip(lookup_urls), "url string")
    assert collect_sorted_rows(archive.read_urls(urls_df).select("page_id")) == [
        (page_id,) for page_id in range(0, 400, 12)
    ]
    actual = archive.read_domains(
        create_small_table(spark, [("example.com",)], "domain string")
    )
    expected = [page for page in MANY_PAGES if "examples.com" not in page[1]]
    assert (
        collect_sorted_rows(
            actual.select("page_id", "url", F.col("payload").cast("string"))
        )
        == expected
    )


def test_lookup_reads_one_directory_and_one_block(spark, folder):
    class CountingReader(GzipMemberReader):
        reads = 0

        def read(self, *args):
            self.reads += 1
            return super().read(*args)

    shards = sorted(spark.read.parquet(f"{folder}/index/shards").collect())
    reader = CountingReader(f"file:{folder}/index")
    key = "com,examples)/7"
    assert len(list(ShardSearcher(reader).entries(shards[-1][2:], key, key))) == 1
    assert reader.reads == 2 and len(shards) > 1


def test_url_key_reverses_host_and_canonicalizes_url(spark):
    expected = {
        "https://user@WWW2.Blog.example.org.:443/A?b=1#c": "org,example,blog)/a?b=1",
        "http://example.org:8080?x": "org,example:8080)/?x",
        "http://example.org": "org,example)/",
        "about:Blank": "about:blank",
    }
    assert (
        dict(
            create_small_table(spark, zip(expected), "url string")
            .select("url", url_key(F.col("url")))
            .collect()
        )
        == expected
    )


def test_reading_corrupt_file_and_overwriting_archive_both_raise(spark, tmp_path):
    pages = create_documents_df(spark, MANY_PAGES[:1], SCHEMA)
    archive = write_archive(pages, str(tmp_path))
    with pytest.raises(FileExistsError):
        write_archive(pages, str(tmp_path))
    (path,) = tmp_path.glob("records/*")
    # Deliberately corrupt the file by zeroing the gzip member's trailer, which holds the checksum.
    path.write_bytes(path.read_bytes()[:-8] + bytes(8))
    with pytest.raises(PySparkException, match="zlib.error"):
        archive.read_urls(pages).collect()
