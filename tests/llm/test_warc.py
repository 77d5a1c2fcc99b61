"""WARC archives round-trip exactly, regardless of byte-range split boundaries."""

import base64
import gzip
import hashlib
import random

import pytest

from stockledger.frames import create_small_table
from stockledger.llm import queries, warc
from tests.llm.support import read_rows
from tests.support import collect_sorted_rows


def make_pages(spark, rows):
    return create_small_table(spark, rows, "page_id long, url string, html string")


def digest(html):
    return base64.b32encode(hashlib.sha1(html.encode()).digest()).decode()


def make_gzip_member(payload, level=6):
    header = b"WARC/1.0\r\nWARC-Type: resource\r\nContent-Length: %d\r\n\r\n" % len(
        payload
    )
    return gzip.compress(header + payload + b"\r\n\r\n", level)


def test_duplicate_payloads_are_stored_once(spark, tmp_path):
    large_html = "é" * 1_500_000
    rows = [
        (1, "http://a.test/1", "same"),
        (9, "http://a.test/9\r\nWARC-Type: x", "same"),
        (None, "http://a.test/", "same"),
        (2, None, None),
        (3, "", ""),
        *[(4, "http://a.test/4", "two\r\n\r\nparts")] * 2,
        (5, "http://a.test/é", large_html),
    ]
    folder = str(tmp_path / "odd [name] 100%")
    manifest_df = warc.write_archives(
        make_pages(spark, rows).selectExpr("*", "1 AS payload", "2 AS original"), folder
    )
    assert sum(row.n_records for row in manifest_df.collect()) == len(rows)
    records_df = warc.read_archives(spark, folder, split_bytes=2000)
    assert collect_sorted_rows(warc.index_pages(records_df)) == [
        (None, 4, digest("same"), "revisit", 9),
        (1, 4, digest("same"), "revisit", 9),
        (2, 0, digest(""), "revisit", 3),
        (3, 0, digest(""), "response", None),
        *[(4, 12, digest("two\r\n\r\nparts"), "response", None)] * 2,
        (5, 3_000_000, digest(large_html), "response", None),
        (9, 4, digest("same"), "response", None),
    ]
    payloads = [bytes(row.payload).decode() for row in records_df.collect()]
    assert sorted(filter(None, payloads)) == [
        "same",
        "two\r\n\r\nparts",
        "two\r\n\r\nparts",
        large_html,
    ]
    with pytest.raises(FileExistsError):
        warc.write_archives(make_pages(spark, rows), folder)


def test_respects_min_revisit_bytes_and_writes_standard_gzip(spark, tmp_path):
    rows = [
        (page_id, "http://a.test/", html)
        for page_id, html in enumerate(["abc", "abc", "abcd", "abcd"])
    ]
    warc.write_archives(make_pages(spark, rows), str(tmp_path), min_revisit_bytes=4)
    content = b"".join(
        gzip.decompress(path.read_bytes()) for path in tmp_path.glob("*.warc.gz")
    )
    assert [
        content.count(b"WARC/1.1\r\nWARC-Type: " + warc_type)
        for warc_type in (b"response", b"revisit")
    ] == [3, 1]


@pytest.mark.parametrize("split_bytes", [4099, 30_000, 10**9])
def test_reads_each_record_once_when_payloads_contain_archives(
    spark, tmp_path, split_bytes
):
    rng = random.Random(6)
    nested = b"".join(make_gzip_member(rng.randbytes(300)) for _ in range(200))
    payloads = [
        b"first",
        nested,
        b"\x1f\x8b\x08" * 2000,
        *(rng.randbytes(700) for _ in range(30)),
        nested[:9000],
    ]
    (tmp_path / "nested.warc.gz").write_bytes(
        b"".join(make_gzip_member(payload, level=0) for payload in payloads)
    )
    records_df = warc.read_archives(spark, str(tmp_path), split_bytes)
    assert [
        payload for _, payload in collect_sorted_rows(records_df, "offset", "payload")
    ] == payloads


@pytest.mark.parametrize("shift", [-1, 0, 1, 2])
def test_handles_split_boundary_inside_gzip_magic_bytes(spark, tmp_path, shift):
    (tmp_path / "even.warc.gz").write_bytes(make_gzip_member(b"payload") * 4)
    member_size = len(make_gzip_member(b"payload"))
    records_df = warc.read_archives(spark, str(tmp_path), member_size + shift)
    assert collect_sorted_rows(records_df, "offset") == [
        (i * member_size,) for i in range(4)
    ]


@pytest.mark.parametrize("place", [0, 450, 950])
def test_corrupt_archive_raises(spark, tmp_path, place):
    # The archive is corrupted on purpose for this test.
    archive = b"".join(make_gzip_member(b"payload %d" % i) for i in range(13))
    (tmp_path / "damaged.warc.gz").write_bytes(archive[:place] + archive[place + 5 :])
    with pytest.raises(Exception, match="DamagedArchive"):
        warc.read_archives(spark, str(tmp_path), 400).collect()


def test_empty_input(spark, tmp_path):
    assert warc.write_archives(make_pages(spark, []), str(tmp_path / "new")).isEmpty()
    assert (
        collect_sorted_rows(
            warc.index_pages(warc.read_archives(spark, str(tmp_path / "new")))
        )
        == []
    )


def test_archive_round_trip_returns_every_page(spark, sample_dir):
    actual = collect_sorted_rows(
        queries.archive_round_trip(spark, sample_dir),
        "page_id",
        "payload_bytes",
        "payload_digest",
    )
    expected = [
        (row["page_id"], len(row["html"].encode()), digest(row["html"]))
        for row in read_rows(sample_dir, "pages")
    ]
    assert actual == sorted(expected)


def test_responses_and_revisits_match_python_reference(spark, tmp_path):
    rng = random.Random(7)
    rows = [
        (page_id, "http://a.test/", "x" * rng.randrange(60))
        for page_id in rng.sample(range(999), 200)
    ]
    max_ids = {html: page_id for page_id, _, html in sorted(rows)}
    warc.write_archives(make_pages(spark, rows).repartition(3), str(tmp_path))
    assert collect_sorted_rows(
        warc.index_pages(warc.read_archives(spark, str(tmp_path)))
    ) == sorted(
        (
            page_id,
            len(html),
            digest(html),
            *(("revisit", max_ids[html]), ("response", None))[max_ids[html] == page_id],
        )
        for page_id, _, html in rows
    )
