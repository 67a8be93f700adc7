"""The pages and corrupt archives in this module are synthetic test data."""

import base64
import gzip
import hashlib
import io
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ordermill.llm.warc import read_archives, resolve_revisits, write_archives
from ordermill.llm.warc_records import Archive, encode_record
from tests.llm.corpus import (
    id_order,
    generate_text,
    count_rows_by,
    add_conflicting_columns,
)

DATE = "2024-05-01T00:00:00Z"
PAGES = [
    (page_id, f"http://example.org/{page_id}", generate_text(page_id % 20, 300))
    for page_id in range(30)
] + [
    (40, None, None),
    (41, "http://example.org/a b\r\nWARC-Type: x", ""),
    (None, "http://example.org/é", "<p>é</p>\r\n\r\nWARC/1.1\r\n"),
    (42, "http://example.org/é", "<p>é</p>\r\n\r\nWARC/1.1\r\n"),
    (None, None, "only once"),
    *[(43, "http://example.org/long", generate_text(43, 60_000))] * 3,
]


def pages(spark):
    return add_conflicting_columns(
        spark.createDataFrame(PAGES, "page_id long, url string, html string")
    )


def read_in_ranges(content, split_bytes):
    archive = Archive(io.BytesIO(content), len(content))
    starts = range(0, len(content), split_bytes)
    return [
        record
        for start in starts
        for record in archive.records(start, min(start + split_bytes, len(content)))
    ]


@pytest.mark.parametrize("least", [0, 100])
def test_pages_round_trip_with_deduplicated_payloads(
    spark, tmp_path, as_if_large, least
):
    folder = tmp_path / "crawl 100%"
    write_archives(pages(spark), str(folder), DATE, min_revisit_bytes=least)
    records = read_archives(spark, str(folder), split_bytes=5000)

    expected_records = Counter()
    expected_payloads = Counter()
    first_id_by_payload = {}
    for page_id, _, html in sorted(PAGES, key=lambda page: id_order(page[0])):
        payload = (html or "").encode()
        type_and_ref = (
            ("revisit", first_id_by_payload[payload])
            if payload in first_id_by_payload and len(payload) >= least
            else ("response", None)
        )
        first_id_by_payload.setdefault(payload, page_id)
        expected_records[
            page_id,
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
            *type_and_ref,
        ] += 1
        expected_payloads[
            page_id, html or "" if type_and_ref[0] == "response" else ""
        ] += 1
    resolved_df = resolve_revisits(records)
    assert (
        count_rows_by(
            resolved_df,
            "page_id",
            "payload_bytes",
            "payload_digest",
            "record_type",
            "refers_to",
        )
        == expected_records
    )
    assert (
        count_rows_by(records, "page_id", F.col("payload").cast("string"))
        == expected_payloads
    )
    assert (
        records.where("page_id = 41").first().url
        == "http://example.org/a%20b%0D%0AWARC-Type:%20x"
    )
    assert all(
        gzip.decompress(file.read_bytes()).startswith(b"WARC/1.1\r\n")
        for file in folder.iterdir()
    )


def test_write_fails_if_output_folder_exists(spark, tmp_path):
    with pytest.raises(FileExistsError):
        write_archives(pages(spark), str(tmp_path), DATE)


@pytest.mark.parametrize("split", [997, 8192, 70_000, 10**9])
def test_archive_nested_in_payload_is_not_parsed_as_records(split):
    rng = random.Random(7)
    nested_records = [
        encode_record({"WARC-Type": "inner"}, rng.randbytes(3000), 6) for _ in range(50)
    ]
    blocks = [
        b"first",
        b"".join(nested_records),
        b"\x1f\x8b\x08" * 50,
        nested_records[0],
        b"",
        nested_records[1],
    ]
    content = b"".join(
        encode_record({"WARC-Type": "resource"}, block, 0) for block in blocks
    )
    assert [record.block for record in read_in_ranges(content, split)] == blocks


def test_reads_each_record_exactly_once_for_any_split_size():
    blocks = [b"a", b"bb", b"ccc"]
    content = b"".join(encode_record({}, block, 6) for block in blocks)
    assert all(
        [record.block for record in read_in_ranges(content, split)] == blocks
        for split in range(1, len(content))
    )


@pytest.mark.parametrize("split", [4000, 50_000, 10**9])
def test_corrupt_record_is_reported_once_without_affecting_others(split):
    rng = random.Random(8)
    members = [
        encode_record({"Number": number}, rng.randbytes(5000), 6)
        for number in range(60)
    ]
    members[30], members[59] = members[30][:100] + members[30][200:], members[59][:-10]
    numbers = [
        record.fields.get("number")
        for record in read_in_ranges(b"".join(members), split)
    ]
    assert numbers == [
        None if number in (30, 59) else str(number) for number in range(60)
    ]
