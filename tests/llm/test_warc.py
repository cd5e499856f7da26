"""Test lossless WARC round trips and the handling of deliberately corrupted records."""

import gzip
import hashlib
import io
import random
from datetime import datetime

import pytest
from pyspark.errors import PythonException

from stewardry.llm.queries import archived_pages
from stewardry.llm.warc import list_archives, read_archives, write_archives
from stewardry.llm.warc_records import encode_record, read_records
from tests.llm.corpus import (
    assert_query_matches_sql,
    make_df,
    random_text,
    with_conflicting_columns,
)
from tests.support import to_multiset, sample_dir, values

PAGES_SCHEMA = "page_id long, url string, html string"
NOON = datetime(2024, 1, 2, 12)
VALID_RECORD = encode_record({"WARC-Type": "resource"}, b"sound")


def outcomes(*members):
    records = read_records(io.BytesIO(b"".join(members)))
    return [record.problem or record.payload for record in records]


def mutate_record(old, new):
    return gzip.compress(gzip.decompress(VALID_RECORD).replace(old, new))


def test_content_length_delimits_records_and_offsets_point_to_gzip_members():
    blocks = [
        b"",
        b"\r\n\r\nWARC/1.1\r\n",
        random.Random(0).randbytes(100_000),
        bytes(10**6),
        VALID_RECORD,
    ]
    archive = b"".join(encode_record({}, block) for block in blocks)
    records = list(read_records(io.BytesIO(archive)))
    assert [record.payload for record in records] == blocks
    assert [outcomes(archive[record.offset :])[0] for record in records] == blocks


def test_reads_older_versions_folded_headers_and_sha256_digests():
    digest = hashlib.sha256(b"hi").hexdigest()
    header = f"WARC/1.0\r\ncontent-length:2\r\nNote: a\r\n  b\r\nWARC-Block-Digest: sha256:{digest}"
    (record,) = read_records(
        io.BytesIO(gzip.compress(f"{header}\r\n\r\nhi\r\n\r\n".encode()))
    )
    assert (record.payload, record.fields["note"], record.problem) == (
        b"hi",
        "a b",
        None,
    )


@pytest.mark.parametrize(
    "member, problem",
    [
        (mutate_record(b"sound", b"round"), "block-digest does not match"),
        (mutate_record(b"Length: 5", b"Length: 4"), "does not end where"),
        (mutate_record(b"Length: 5", b"Length: 50"), "does not end where"),
        (mutate_record(b"Length: 5", b"Length: -5"), "unusable Content-Length"),
        (mutate_record(b"sha1:", b"sha0:"), "unreadable digest"),
        (mutate_record(b"WARC/1.1", b"HTML"), "WARC version"),
        (
            encode_record({"WARC-Payload-Digest": "sha1:" + "0" * 40}, b"x"),
            "payload-digest",
        ),
    ],
    ids=["block", "short", "long", "negative", "algorithm", "version", "payload"],
)
def test_reports_corrupt_record_and_continues_reading(member, problem):
    before, error, after = outcomes(VALID_RECORD, member, VALID_RECORD)
    assert before == after == b"sound" and problem in error


@pytest.mark.parametrize(
    "end",
    [VALID_RECORD[:-3], VALID_RECORD[:-8] + bytes(8), b"junk"],
    ids=["cut", "checksum", "junk"],
)
def test_reports_corrupt_gzip_member_and_stops_reading(end):
    before, error = outcomes(VALID_RECORD, end)
    assert before == b"sound" and "unreadable" in error


def test_corrupt_record_raises_in_strict_mode_and_is_reported_otherwise(
    spark, tmp_path
):
    (tmp_path / "a b+c%20.warc.gz").write_bytes(
        mutate_record(b"sound", b"round") + VALID_RECORD
    )
    files_df = list_archives(spark, str(tmp_path))
    assert to_multiset(
        read_archives(files_df, strict=False), "payload", "problem"
    ) == to_multiset([(None, "warc-block-digest does not match"), (b"sound", None)])
    with pytest.raises(PythonException, match="at byte 0"):
        read_archives(files_df).collect()


def test_pages_round_trip_with_revisit_records_for_long_duplicates_only(
    spark, tmp_path, large_data_plans
):
    long_html = "é" * 500
    short_html = "x" * 999
    huge_html = random_text(0, 200_000)
    pages = [(n, f"http://example.com/{n}", long_html) for n in [*range(100), None, 99]]
    pages += [
        (200, None, short_html),
        (201, "http://example.com/a b\r\nX: é", short_html),
    ]
    pages += [(202, "", None), (203, "", ""), (-5, "http://example.com/", huge_html)]
    files_df = write_archives(
        with_conflicting_columns(make_df(spark, pages, PAGES_SCHEMA)),
        f"{tmp_path}/w",
        NOON,
    )
    records = read_archives(files_df).collect()

    actual = to_multiset(
        (row.page_id, row.record_type, row.refers_to, row.payload) for row in records
    )
    assert actual == to_multiset(
        (
            (n, "revisit", 99, b"")
            if html == long_html and n != 99
            else (n, "response", None, payload)
        )
        for n, _, html in pages
        for payload in [(html or "").encode()]
    )
    by_id = {row.page_id: row for row in records}
    assert by_id[0].fields["warc-refers-to"] == by_id[99].fields["warc-record-id"]
    assert (
        by_id[0].payload_bytes == 1000
        and by_id[0].fields["warc-date"] == "2024-01-02T12:00:00Z"
    )
    assert by_id[0].payload_digest == hashlib.sha1(long_html.encode()).hexdigest()
    assert by_id[200].url == "about:blank" and by_id[201].url.endswith(
        "/a%20b%0D%0AX:%20%C3%A9"
    )
    decompressed = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.glob("w/*.warc.gz")
    )
    assert (
        decompressed.count(b"WARC/1.1\r\n")
        == len(pages)
        == sum(values(files_df, "records"))
    )
    with pytest.raises(FileExistsError):
        write_archives(make_df(spark, pages, PAGES_SCHEMA), f"{tmp_path}/w", NOON)


def test_query_matches_reference_sql(spark):
    assert_query_matches_sql(spark, archived_pages, "pages", sample_dir("sf0.01"))


@pytest.mark.parametrize("ids", [[None, 1, 2, 2], []], ids=["awkward", "empty"])
def test_query_matches_reference_sql_on_duplicates_and_empty_input(
    spark, tmp_path, ids
):
    pages = [(n, None, html) for n in ids for html in (None, "a" * 999, "b" * 1000)]
    make_df(spark, pages, PAGES_SCHEMA).write.parquet(f"{tmp_path}/pages.parquet")
    assert_query_matches_sql(spark, archived_pages, "pages", str(tmp_path))
