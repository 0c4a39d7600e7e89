"""Tests for web archive round trips and read/write compatibility with other tools."""

import gzip
import io
import json
import struct
import zipfile
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from lodgeclime.llm import queries, sql, warc, zip_directory
from lodgeclime.llm.web_archives import (
    locate_records,
    read_archives,
    read_records,
    resolve_revisits,
    write_archives,
)
from tests.llm.support import (
    SCHEMAS,
    assert_matches_corpus_sql,
    generate_text,
    write_corpus,
)
from tests.support import partition_sizes, to_sorted_tuples

PAGES_SCHEMA = SCHEMAS["pages"]
URL = "https://www.example.org/a?b=1"
# Synthetic pages, including a body that mimics a WARC record and a URL that attempts header injection.
EDGE_CASE_PAGES = [
    *[(n, URL, "é" * 50) for n in (7, 3, None, 3)],
    *[(n, URL, "x" * 99) for n in (10, 11)],
    (12, None, None),
    (13, "", ""),
    (
        -14,
        "http://a.example/ä b\r\nWARC-Type: revisit",
        "\r\n\r\nWARC/1.1\r\n\r\nPK\x05\x06\x00",
    ),
    (15, URL, generate_text(1, 400_000)),
]


def make_warc_record(kind, body, **extra_headers):
    headers = {"WARC-Type": kind, "Content-Length": len(body)} | extra_headers
    header_lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    return f"WARC/1.0\r\n{header_lines}\r\n".encode() + body + b"\r\n\r\n"


def read_zip_members(file):
    members = zip_directory.read_directory(file)
    return {
        member.name: b"".join(zip_directory.stream_member(file, member))
        for member in members
    }


@pytest.mark.parametrize("zip64", [False, True])
def test_reads_zip_members_when_comment_contains_eocd_signature(monkeypatch, zip64):
    if zip64:
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
    members = {"a": b"stored" * 9, "dir/ü": b"deflated" * 999, "empty": b""}
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for method, (name, content) in zip([0, 8, 0], members.items()):
            archive.writestr(name, content, method)
        archive.comment = b"PK\x05\x06 is not the end of this file's directory"
    assert (b"PK\x06\x06" in buffer.getvalue()) == zip64
    assert read_zip_members(pa.BufferReader(buffer.getvalue())) == members
    for corrupted in (
        buffer.getvalue()[:-60],
        buffer.getvalue().replace(b"stored", b"STORED"),
        b"",
    ):
        with pytest.raises(ValueError):
            read_zip_members(pa.BufferReader(corrupted))


def test_reads_zip_member_at_offset_beyond_4_gib(tmp_path):
    with open(tmp_path / "sparse.zip", "wb") as file:
        file.seek(5 << 30)
        with zipfile.ZipFile(file, "w") as archive:
            archive.writestr("far", b"away")
    with pa.OSFile(str(tmp_path / "sparse.zip")) as file:
        assert struct.pack("<Q", 5 << 30) in file.read_at(200, file.size() - 200)
        assert read_zip_members(file) == {"far": b"away"}


@pytest.mark.parametrize("part_bytes", [1, 7, 10_000])
def test_inflate_yields_bounded_chunks_and_rejects_truncated_streams(
    monkeypatch, part_bytes
):
    def inflate_in_chunks(data):
        chunks = (
            data[offset : offset + part_bytes]
            for offset in range(0, len(data), part_bytes)
        )
        return list(zip_directory.inflate(chunks, warc.GZIP_WBITS))

    monkeypatch.setattr(zip_directory, "READ_BYTES", 100)
    payloads = [b"a" * 50_000, b"", b"b" * 100, b"end"]
    compressed = b"".join(map(gzip.compress, payloads))
    assert b"".join(inflate_in_chunks(compressed)) == b"".join(payloads)
    assert max(map(len, inflate_in_chunks(compressed))) == 100
    with pytest.raises(ValueError, match="cut short"):
        inflate_in_chunks(compressed[:-9])


@pytest.mark.usefixtures("either_size")
def test_edge_case_pages_round_trip(spark, frame, with_clashing_columns, tmp_path):
    output_dir = tmp_path / "crawl 1+1 at 100%"
    pages = with_clashing_columns(frame(EDGE_CASE_PAGES, PAGES_SCHEMA))
    write_summary = write_archives(pages, str(output_dir), member_bytes=700)
    assert sum(row.records for row in write_summary.collect()) == len(EDGE_CASE_PAGES)
    records = resolve_revisits(read_archives(spark, str(output_dir))).collect()
    expected_payloads = Counter(
        (page_id, (html or "").encode()) for page_id, _, html in EDGE_CASE_PAGES
    )
    assert (
        Counter((row.page_id, bytes(row.payload)) for row in records)
        == expected_payloads
    )
    revisits = [
        (row.page_id, row.refers_to) for row in records if row.record_type == "revisit"
    ]
    assert to_sorted_tuples(revisits) == [(3, 3), (7, 3), (None, 3)]
    escaped_url = "http://a.example/%C3%A4%20b%0D%0AWARC-Type:%20revisit"
    assert {row.url for row in records} == {URL, "about:blank", escaped_url}


def test_written_archive_is_readable_by_standard_tools(frame, tmp_path):
    write_archives(frame(EDGE_CASE_PAGES[:2], PAGES_SCHEMA).coalesce(1), str(tmp_path))
    (path,) = tmp_path.iterdir()
    with zipfile.ZipFile(path) as archive:
        assert archive.testzip() is None
        manifest = json.loads(archive.read("datapackage.json"))
        resource_paths = [entry["path"] for entry in manifest["resources"]]
        assert resource_paths == [
            "archive/data-00000.warc.gz",
            "indexes/data-00000.cdxj",
        ]
        assert archive.read(resource_paths[1]).startswith(b"org,example)/a?b=1 2")
        records = gzip.decompress(archive.read(resource_paths[0]))
    assert records.count(b"WARC/1.1\r\n") == 2 and records.count("é".encode()) == 50


def test_single_archive_supports_parallel_and_partial_reads(
    spark, frame, tmp_path, monkeypatch
):
    monkeypatch.setattr("lodgeclime.llm.web_archives.SPAN_BYTES", 2000)
    write_archives(
        frame([(n, URL, generate_text(n)) for n in range(90)], PAGES_SCHEMA).coalesce(
            1
        ),
        str(tmp_path),
    )
    assert max(partition_sizes(read_archives(spark, str(tmp_path)))) < 45
    last_location = (
        locate_records(spark, str(tmp_path)).orderBy("offset", ascending=False).limit(1)
    )
    assert to_sorted_tuples(
        read_records(last_location).select("page_id", "payload")
    ) == [(89, generate_text(89).encode())]


def test_reads_third_party_archive(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
    headers = {"Content-Type": "application/http;\r\n msgtype=response"}
    warcinfo = make_warc_record("warcinfo", b"about")
    response = make_warc_record("response", b"HTTP/1.1 200\r\n\r\nhi", **headers)
    orphan_revisit = gzip.compress(
        make_warc_record("revisit", b"", **{"WARC-Refers-To": "<urn:elsewhere>"})
    )
    location = {
        "filename": "a.warc",
        "offset": str(len(warcinfo)),
        "length": str(len(response)),
    }
    index = gzip.compress(b"!meta 0 {}\n") + gzip.compress(
        f"key 2024 {json.dumps(location)}".encode()
    )
    with zipfile.ZipFile(tmp_path / "other.zip", "w") as archive:
        archive.writestr("archive/a.warc", warcinfo + response)
        archive.writestr("archive/b.warc.gz", orphan_revisit)
        archive.writestr("indexes/a.cdx.gz", index)
        archive.writestr(
            "indexes/b.cdx",
            f" CDX N\nk 2024 u m 200 d - - {len(orphan_revisit)} 0 b.warc.gz\n",
        )
    records = resolve_revisits(read_archives(spark, str(tmp_path)))
    payloads = to_sorted_tuples(records.select("record_type", "payload"))
    assert payloads == [("response", b"hi"), ("revisit", None)]


@pytest.mark.usefixtures("either_size")
def test_revisit_resolves_by_record_id_with_digest_fallback(frame):
    rows = [
        (None, "response", "<a>", None, "sha1:X", b"x"),
        (5, "response", "<b>", None, "sha1:X", b"x"),
        (6, "response", "<c>", None, "sha1:X", b"x"),
        (7, "response", "<d>", None, None, b"y"),
        (1, "revisit", "<e>", None, "sha1:X", b""),
        (2, "revisit", "<f>", "<c>", "sha1:X", b""),
        (3, "revisit", "<g>", None, None, b""),
        (4, "revisit", "<h>", "<e>", None, b""),
    ]
    string_fields = "record_type string, record_id string, refers_to_record string, stated_digest string"
    resolved = resolve_revisits(
        frame(rows, f"page_id long, {string_fields}, payload binary")
    ).collect()
    assert len(resolved) == len(rows)
    assert {row.page_id: (row.refers_to, row.payload) for row in resolved} == {
        **dict.fromkeys([None, 5, 6], (None, b"x")),
        **dict.fromkeys([3, 4], (None, None)),
        7: (None, b"y"),
        1: (5, b"x"),
        2: (6, b"x"),
    }


def test_member_missing_from_index_raises(spark, tmp_path):
    record = make_warc_record("resource", b"data")
    with zipfile.ZipFile(tmp_path / "half.wacz", "w") as archive:
        archive.writestr("archive/a.warc", record)
        archive.writestr("archive/b.warc", record)
        archive.writestr(
            "indexes/a.cdx", f"k 2024 u m 200 d - - {len(record)} 0 a.warc\n"
        )
    with pytest.raises(
        PythonException, match="half.wacz: no index lists the records of b.warc"
    ):
        read_archives(spark, str(tmp_path)).collect()


def test_archive_without_index_raises(spark, tmp_path):
    with zipfile.ZipFile(tmp_path / "bare.wacz", "w") as archive:
        archive.writestr("archive/a.warc", make_warc_record("resource", b"data"))
    with pytest.raises(
        PythonException, match="bare.wacz: archive/a.warc must .* have an index"
    ):
        read_archives(spark, str(tmp_path)).collect()


@pytest.mark.parametrize("pages", ["sample", "odd", "none"])
def test_query_matches_sql(spark, data_dir, tmp_path, pages):
    page_rows = EDGE_CASE_PAGES if pages == "odd" else []
    tables_dir = (
        data_dir if pages == "sample" else write_corpus(tmp_path, pages=page_rows)
    )
    assert_matches_corpus_sql(
        queries.archived_pages(spark, tables_dir), tables_dir, sql.ARCHIVED_PAGES
    )
