"""Test WARC archive round trips. The pages and URLs are synthetic."""

import gzip
from hashlib import sha256

import pytest
from pyspark import TaskContext
from pyspark.errors import PythonException

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_df,
    read_sample_column,
    with_extra_columns,
)
from tests.support import row_multiset, local
from turnstile.llm.tables import SCHEMAS
from turnstile.llm.warc.archive import (
    archived_pages,
    index_files,
    measure_payloads,
    read_index,
    read_records,
    write_archive,
)
from turnstile.llm.warc.ranges import Extent, coalesce
from turnstile.session import settings

FAKE_WARC_HEADERS = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n" * 4
HTML = [
    *EDGE_CASE_TEXTS,
    FAKE_WARC_HEADERS,
    "é" * 50,
    "x" * 99,
    "long " * 1_000_000,
] * 2
PAGES = [
    (page_id, [None, f"http://a.test/{page_id}", "é\r\nPage-ID: 7"][page_id % 3], html)
    for page_id, html in enumerate(HTML)
]


def expected_records(pages):
    payloads = [(page_id, (html or "").encode()) for page_id, html in pages]
    for page_id, payload in payloads:
        first_id = min(other_id for other_id, content in payloads if content == payload)
        is_revisit = len(payload) >= 100 and first_id != page_id
        yield page_id, len(payload), sha256(payload).hexdigest(), *(
            ("revisit", first_id) if is_revisit else ("response", None)
        )


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    pages_df = with_extra_columns(
        create_df(spark, SCHEMAS["pages"], PAGES), "payload", "capture", "file"
    )
    return write_archive(
        pages_df, str(tmp_path_factory.mktemp("web archives")), max_file_bytes=1500
    )


def test_all_payloads_round_trip(spark, archive):
    assert row_multiset(measure_payloads(read_index(spark, archive))) == row_multiset(
        expected_records(enumerate(HTML))
    )


def test_index_ranges_cover_files_with_complete_records(spark, archive):
    entries = read_index(spark, archive).collect()
    warc_files = list(local(archive).glob("*.warc.gz"))
    assert len(warc_files) > 2 and sum(e.length for e in entries) == sum(
        f.stat().st_size for f in warc_files
    )
    for entry in entries:
        record = gzip.decompress(
            local(entry.file).read_bytes()[entry.offset :][: entry.length]
        )
        assert record.startswith(
            f"WARC/1.1\r\nWARC-Type: {entry.record_type}\r\n".encode()
        )
        assert (
            entry.url == PAGES[entry.page_id][1]
            and entry.payload_digest.encode() in record
        )


def test_scanned_index_matches_written_index(spark, archive):
    scanned_df = index_files(spark, archive)
    written_df = read_index(spark, archive)
    assert row_multiset(scanned_df.drop("url")) == row_multiset(written_df.drop("url"))
    assert row_multiset(measure_payloads(scanned_df)) == row_multiset(
        expected_records(enumerate(HTML))
    )


def make_external_record(record_type, block, *headers):
    header_lines = [
        "WARC/1.0",
        f"WARC-Type: {record_type}",
        "WARC-Record-ID: <urn:made-up>",
        *headers,
    ]
    lines = [*header_lines, f"content-length: {len(block)}", "", block, "", ""]
    return gzip.compress("\r\n".join(lines).encode())


def test_indexes_and_fetches_external_crawler_records(spark, tmp_path):
    assert index_files(spark, str(tmp_path)).collect() == []
    response = make_external_record(
        "response",
        "HTTP/1.1 200 OK\r\n\r\n<p>hello",
        "WARC-Target-URI: <http://b.test/>",
        "WARC-Payload-Digest: sha1:MADEUP",
        "Content-Type: application/http; msgtype=response",
    )
    (tmp_path / "day=1").mkdir()
    (tmp_path / "day=1/a.warc.gz").write_bytes(
        make_external_record("warcinfo", "about") + 2 * response
    )
    (tmp_path / "empty.warc.gz").touch()
    index_df = index_files(spark, str(tmp_path))
    assert row_multiset(index_df.select("url", "payload_digest")) == row_multiset(
        [(None, sha256(b"about").hexdigest()), *[("http://b.test/", "sha1:MADEUP")] * 2]
    )
    fetched_df = read_records(index_df.where("record_type = 'response'"))
    assert [row.payload for row in fetched_df.collect()] == [b"<p>hello"] * 2


@pytest.mark.parametrize(
    "spoil",
    [
        lambda data: data[:-3],
        lambda data: data + b"no gzip",
        lambda data: gzip.compress(gzip.decompress(data)),
    ],
    ids=["cut off", "trailing bytes", "one member for all records"],
)
def test_corrupt_file_error_includes_file_name(spark, tmp_path, spoil):
    # The file is corrupted on purpose.
    (tmp_path / "bad.warc.gz").write_bytes(
        spoil(2 * make_external_record("resource", "text"))
    )
    with pytest.raises(PythonException, match="bad.warc.gz is damaged"):
        index_files(spark, str(tmp_path)).collect()


def test_only_selected_records_are_returned(spark, archive):
    rows_by_id = collect_by_id(
        read_records(read_index(spark, archive).where("page_id IN (3, 7, 18)")),
        "page_id",
    )
    assert {page_id: row.payload for page_id, row in rows_by_id.items()} == {
        3: b"one",
        7: FAKE_WARC_HEADERS.encode(),
        18: b"",
    }
    assert (rows_by_id[18].refers_to_record, rows_by_id[3].target_uri) == (
        rows_by_id[7].record_id,
        "about:blank",
    )


def test_truncated_byte_range_raises(spark, archive):
    index_df = read_index(spark, archive)
    with pytest.raises(PythonException):
        read_records(index_df.withColumn("length", index_df["length"] - 5)).collect()


def test_task_retry_does_not_lose_or_duplicate_records(spark, tmp_path):
    def fail_once_at_the_end(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("this stands for a lost executor")

    pages = [(page_id, None, f"page {page_id}") for page_id in range(500)]
    flaky_df = create_df(spark, SCHEMAS["pages"], pages).mapInArrow(
        fail_once_at_the_end, SCHEMAS["pages"]
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 10}):
        index_df = read_index(
            spark, write_archive(flaky_df, str(tmp_path), max_file_bytes=5000)
        )
    assert row_multiset(measure_payloads(index_df)) == row_multiset(
        expected_records((page_id, html) for page_id, _, html in pages)
    )


def test_coalesces_nearby_extents_into_one_read():
    byte_ranges = [
        ("a", 0, 10),
        ("a", 15, 10),
        ("a", 31, 10),
        ("a", 41, 95),
        ("b", 136, 1),
    ]
    groups = coalesce(
        (Extent(*byte_range) for byte_range in byte_ranges), max_gap=5, max_read=100
    )
    assert [[extent.offset for extent in group] for group in groups] == [
        [0, 15],
        [31],
        [41],
        [136],
    ]


@pytest.mark.parametrize("ids", [[], [1, 1, 2, 2], [None]])
def test_handles_empty_input_duplicate_rows_and_null_id(spark, tmp_path, ids):
    pages_df = create_df(
        spark,
        SCHEMAS["pages"],
        [(page_id, "http://a.test/", FAKE_WARC_HEADERS) for page_id in ids],
    )
    index_df = read_index(spark, write_archive(pages_df, str(tmp_path)))
    assert row_multiset(measure_payloads(index_df)) == row_multiset(
        expected_records((page_id, FAKE_WARC_HEADERS) for page_id in ids)
    )


def test_sample_corpus(spark, samples):
    pages = read_sample_column(samples / "sf0.01", "pages", "page_id", "html")
    assert row_multiset(archived_pages(spark, str(samples / "sf0.01"))) == row_multiset(
        expected_records(pages.items())
    )
