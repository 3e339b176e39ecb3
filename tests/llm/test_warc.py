"""All pages in these tests are synthetic."""

import io
import struct

import pytest
import zstandard
from pyspark.sql import functions as F

from dialtone.llm.queries import archived_pages
from dialtone.llm.sql import ARCHIVED_PAGES
from dialtone.llm.warc.archive import (
    read_index,
    read_records,
    resolve_revisits,
    write_archive,
)
from dialtone.llm.warc.seekable import SeekableReader
from dialtone.llm.workers import open_file
from tests.llm.corpus import assert_matches_corpus_sql, prose, with_clashing_columns
from tests.support import frame, collect_tuples

PAGE_SCHEMA = "page_id long, url string, html string"
AT_LIMIT, BELOW_LIMIT = "é" * 500, "x" * 999
PAGES = [
    *[(n, f"http://example.com/{n}", prose(200, n)) for n in range(40)],
    *[
        (n, "http://example.com/copy", AT_LIMIT)
        for n in (*range(100, 130), 129, 100, None)
    ],
    (200, None, BELOW_LIMIT),
    (201, "", BELOW_LIMIT),
    (202, "http://example.com/a b\r\nWARC-Type: revisit", None),
    (203, "urn:x-page:no-url", ""),
    (204, "http://example.com/ü?q=%20+: x", "\r\n\r\nWARC/1.1\r\n\r\n%s\x00"),
    (205, "http://example.com/long", prose(300_000, 0)),
]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("warc") / "archive"
    pages = with_clashing_columns(frame(spark, PAGES, PAGE_SCHEMA))
    write_archive(pages, str(archive_dir), frame_bytes=6000, bundle_bytes=5000)
    return archive_dir


def test_pages_round_trip(spark, archive):
    # Partial output from a failed task attempt is not indexed, so it is never read.
    (archive / "bundles" / "lost-attempt.warc.zst").write_bytes(b"cut off")
    pages = resolve_revisits(
        read_records(spark, str(archive)), html=F.col("payload").cast("string")
    )
    expected = [(page_id, url, html or "") for page_id, url, html in PAGES]
    assert sorted(
        collect_tuples(pages.select("page_id", "url", "html")), key=repr
    ) == sorted(expected, key=repr)


def test_index_points_to_complete_records_in_independent_frames(spark, archive):
    entries = read_index(spark, str(archive)).collect()
    assert len(entries) == len(PAGES)
    assert len({entry.bundle for entry in entries}) > 1
    assert any(entry.frame for entry in entries) and any(
        entry.offset for entry in entries
    )
    for entry in entries:
        with open_file(str(archive / "bundles" / entry.bundle)) as file:
            record = SeekableReader(file).frame(entry.frame)[entry.offset :][
                : entry.length
            ]
        header, _, block = record.partition(b"\r\n\r\n")
        assert header.startswith(b"WARC/1.1\r\n") and block.endswith(b"\r\n\r\n")
        assert f"WARC-Record-ID: <{entry.record_id}>".encode() in header
        assert header.endswith(b"Content-Length: %d" % (len(block) - 4))


def test_bundle_is_valid_zstandard_with_standard_seek_table(spark, archive):
    content = (
        archive / "bundles" / read_index(spark, str(archive)).first().bundle
    ).read_bytes()
    reader = zstandard.ZstdDecompressor().stream_reader(
        io.BytesIO(content), read_across_frames=True
    )
    num_frames, _, magic = struct.unpack("<IBI", content[-9:])
    sizes = list(struct.iter_unpack("<II", content[-9 - 8 * num_frames : -9]))
    assert magic == 0x8F92EAB1
    assert sum(decompressed for _, decompressed in sizes) == len(reader.read())
    assert sum(compressed for compressed, _ in sizes) + 8 + 8 * num_frames + 9 == len(
        content
    )


def test_reads_individual_records_by_id(spark, archive):
    index_df = read_index(spark, str(archive)).filter("page_id IN (7, 31)")
    payloads = {
        row.page_id: row.payload
        for row in read_records(spark, str(archive), index_df).collect()
    }
    assert payloads == {n: prose(200, n).encode() for n in (7, 31)}


@pytest.mark.parametrize("pages", [PAGES, []], ids=["odd", "empty"])
def test_revisits_match_reference_sql(spark, like_a_cluster, tmp_path, pages):
    frame(spark, pages, PAGE_SCHEMA).write.parquet(f"{tmp_path}/pages.parquet")
    assert_matches_corpus_sql(
        archived_pages(spark, str(tmp_path)), tmp_path, "pages", ARCHIVED_PAGES
    )


def test_query_matches_reference_sql(spark, medium_data):
    assert_matches_corpus_sql(
        archived_pages(spark, medium_data), medium_data, "pages", ARCHIVED_PAGES
    )
