"""Write web pages to WACZ-style ZIP archives of WARC files and read them without extraction.

An archive holds WARC files as uncompressed members under `archive/` and their indexes under
`indexes/`. The reader converts the indexes into byte ranges of the ZIP file and distributes them
across tasks, so even a single huge archive is read in parallel.

Every input row becomes one record. A null `html` becomes an empty payload and a null `url` becomes
`about:blank`. During payload deduplication, ties are broken so that exactly one row becomes the
response, and a null `page_id` sorts last. A corrupt archive raises an error; nothing is skipped.
"""

import hashlib
import json
import uuid
import zipfile
import zlib
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime, timezone
from itertools import chain, groupby, islice

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    floor,
    isnull,
    lit,
    min_by,
    monotonically_increasing_id,
    octet_length,
    sha2,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from lodgeclime.llm import warc, zip_directory
from lodgeclime.llm.batches import iter_chunks, map_batches
from lodgeclime.llm.carried import carried, restore_columns
from lodgeclime.llm.files import (
    atomic_write,
    create_output_dir,
    open_random_access,
    read_range,
)
from lodgeclime.operators.joins import repartition_by_keys, materialized_join
from lodgeclime.sources.scratch import materialize

MIN_REVISIT_BYTES = 100
MEMBER_BYTES = 32 << 20
SPAN_BYTES = 1 << 20
BATCH_BYTES = 8 << 20

RANGES_SCHEMA = pa.schema(
    {"archive": pa.string(), "offset": pa.int64(), "length": pa.int64()}
)
RECORDS_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to_record": pa.string(),
        "stated_digest": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "date": pa.string(),
        "payload": pa.binary(),
    }
)


def write_archives(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    member_bytes: int = MEMBER_BYTES,
) -> DataFrame:
    """Write `pages(page_id, url, html)` to a new directory; return `records` counts per `archive`.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the page with the smallest
    `page_id` is stored as a response, and the others become revisit records that refer to it.
    """
    output_dir = create_output_dir(pages.sparkSession, output_dir)
    crawl_id = uuid.uuid4()
    now = datetime.now(timezone.utc)

    def write_archive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        batches = chain([first_batch], batches)
        chunks = (
            batch[rows] for batch in batches for rows in iter_chunks(batch["payload"])
        )
        records = (
            _build_record(page, crawl_id, now)
            for chunk in chunks
            for page in chunk.to_pylist()
        )
        uri = f"{output_dir}/pages-{TaskContext.get().partitionId():06d}.wacz"
        with atomic_write(uri) as file:
            record_count = _write_zip_archive(file, records, now, member_bytes)
        yield pa.record_batch({"archive": [uri], "records": [record_count]})

    deduplicated = _deduplicate_payloads(pages, min_revisit_bytes)
    return materialize(
        map_batches(deduplicated, write_archive, "archive string, records long")
    )


def read_archives(
    spark: SparkSession, path: str, pattern: str = "*.{wacz,zip}"
) -> DataFrame:
    """Read all indexed records from the archives at a path or glob, using `RECORDS_SCHEMA`."""
    return read_records(locate_records(spark, path, pattern))


def locate_records(
    spark: SparkSession, path: str, pattern: str = "*.{wacz,zip}"
) -> DataFrame:
    """Return each record's `archive`, `offset` and `length` from ZIP directories and indexes only."""

    def read_indexes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for uri in chain.from_iterable(
            batch["archive"].to_pylist() for batch in batches
        ):
            with _open_archive(uri) as file:
                byte_ranges = _read_indexed_ranges(file)
                while chunk := list(islice(byte_ranges, 10_000)):
                    offsets, lengths = map(list, zip(*chunk))
                    yield pa.record_batch(
                        [[uri] * len(chunk), offsets, lengths], schema=RANGES_SCHEMA
                    )

    archive_files = (
        spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(path)
    )
    archives = repartition_by_keys(
        archive_files.select(col("path").alias("archive")), "archive"
    )
    return archives.mapInArrow(read_indexes, from_arrow_schema(RANGES_SCHEMA))


def read_records(ranges: DataFrame) -> DataFrame:
    """Read the records at the given byte ranges. Records starting in the same span share one read."""

    def fetch_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        byte_ranges = chain.from_iterable(batch.to_pylist() for batch in batches)
        buffer, buffered_bytes = [], 0
        for (uri, _), span_ranges in groupby(
            byte_ranges, lambda row: (row["archive"], row["span"])
        ):
            for record in _read_records_in_span(uri, list(span_ranges)):
                buffer.append(record)
                buffered_bytes += len(record["payload"]) + 1000
                if buffered_bytes > BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(buffer, RECORDS_SCHEMA)
                    buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, RECORDS_SCHEMA)

    spans = ranges.select(
        *RANGES_SCHEMA.names, floor(col("offset") / SPAN_BYTES).alias("span")
    )
    sorted_ranges = repartition_by_keys(spans, "archive", "span").sortWithinPartitions(
        "archive", "offset"
    )
    return sorted_ranges.mapInArrow(fetch_records, from_arrow_schema(RECORDS_SCHEMA))


def resolve_revisits(
    records: DataFrame, columns: Sequence[str] = ("payload",)
) -> DataFrame:
    """Fill each revisit's `columns` from its response, adding that `page_id` as `refers_to`.

    Some crawlers write revisits without a record reference. These resolve to the response with the
    same stated digest and the smallest `page_id`. The values are null if the response is missing.
    """
    is_revisit = col("record_type").eqNullSafe("revisit")
    join_key = when(is_revisit, coalesce("refers_to_record", "stated_digest")).alias(
        "link"
    )
    lookup_keys = when(~is_revisit, array("record_id", "stated_digest")).alias("names")
    own_values = struct("page_id", *columns).alias("own")
    keyed_records = materialize(
        records.select(
            carried(records), "record_type", join_key, lookup_keys, own_values
        )
    )

    candidates = keyed_records.select(explode("names").alias("link"), "own").dropna(
        subset=["link"]
    )
    referenced = materialized_join(
        candidates,
        keyed_records.select("link").dropna().distinct(),
        ["link"],
        "left_semi",
    )
    first_response = min_by("own", struct(isnull("own.page_id"), "own.page_id"))
    originals = referenced.groupBy("link").agg(first_response.alias("original"))
    source = when(is_revisit, col("original")).otherwise(col("own"))
    return restore_columns(
        materialized_join(keyed_records, originals, ["link"], "left"),
        records,
        **{name: source[name] for name in columns},
        refers_to=col("original.page_id"),
    )


def _deduplicate_payloads(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Return every page, replacing duplicate payloads with a reference to the `original` page."""
    payload = coalesce(col("html"), lit("")).cast("binary")
    page = struct(
        isnull("page_id").alias("unnamed"),
        col("page_id").cast("long").alias("page_id"),
        col("url").cast("string").alias("url"),
        monotonically_increasing_id().alias("row"),
    )
    metadata_columns = [
        sha2(payload, 256).alias("digest"),
        octet_length(payload).alias("bytes"),
    ]
    hashed_pages = materialize(
        pages.select(page.alias("page"), payload.alias("payload"), *metadata_columns)
    )
    by_digest = hashed_pages.where(col("bytes") >= min_bytes).groupBy("digest")
    originals = by_digest.agg(
        F.min("page").alias("first"), count("*").alias("n")
    ).where("n > 1")
    is_revisit = col("first.row") != col("page.row")
    return materialized_join(
        hashed_pages, originals.drop("n"), ["digest"], "left"
    ).select(
        "page",
        "digest",
        "bytes",
        when(is_revisit, col("first")).alias("original"),
        when(is_revisit, lit(b"")).otherwise(col("payload")).alias("payload"),
    )


def _build_record(
    row: dict, crawl_id: uuid.UUID, captured_at: datetime
) -> tuple[str, bytes]:
    page = row["page"]
    original = row["original"]
    date = f"{captured_at:%Y-%m-%dT%H:%M:%SZ}"
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": f"<{uuid.uuid5(crawl_id, str(page['row'])).urn}>",
        "WARC-Date": date,
        "WARC-Target-URI": warc.encode_target_uri(page["url"]),
        "WARC-Page-ID": page["page_id"],
        "WARC-Payload-Digest": f"sha256:{row['digest']}",
    }
    if original:
        headers |= {
            "WARC-Profile": warc.REVISIT_PROFILE,
            "WARC-Refers-To": f"<{uuid.uuid5(crawl_id, str(original['row'])).urn}>",
            "WARC-Refers-To-Target-URI": warc.encode_target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
        }
    return headers["WARC-Target-URI"], warc.format_record(
        headers, row["payload"], row["bytes"]
    )


def _write_zip_archive(
    file: pa.NativeFile,
    records: Iterator[tuple[str, bytes]],
    now: datetime,
    member_bytes: int,
) -> int:
    """Write records as a ZIP file of indexed WARC members and return the record count."""
    resources, record_count = [], 0
    with zipfile.ZipFile(file, "w") as zip_file:

        def add_member(path: str, content: bytes, compression: int) -> None:
            zip_file.writestr(path, content, compression)
            digest = f"sha256:{hashlib.sha256(content).hexdigest()}"
            name = path.partition("/")[2]
            resources.append(
                {"name": name, "path": path, "hash": digest, "bytes": len(content)}
            )

        for first_record in records:
            stem, content, index_lines = (
                f"data-{len(resources) // 2:05d}",
                bytearray(),
                [],
            )
            for uri, record in chain([first_record], records):
                location = f"{stem}.warc.gz", len(content), len(record)
                index_lines.append(warc.format_index_line(uri, now, *location))
                content += record
                if len(content) >= member_bytes:
                    break
            add_member(f"archive/{stem}.warc.gz", content, zipfile.ZIP_STORED)
            add_member(
                f"indexes/{stem}.cdxj",
                "".join(sorted(index_lines)).encode(),
                zipfile.ZIP_DEFLATED,
            )
            record_count += len(index_lines)
        manifest = {"profile": "data-package", "resources": resources}
        zip_file.writestr("datapackage.json", json.dumps(manifest))
    return record_count


@contextmanager
def _open_archive(uri: str) -> Iterator[pa.NativeFile]:
    try:
        with open_random_access(uri) as file:
            yield file
    except (ValueError, zlib.error) as error:
        raise ValueError(f"{uri}: {error}") from error


def _read_indexed_ranges(file: pa.NativeFile) -> Iterator[tuple[int, int]]:
    """Yield the ZIP file offset and the length of each indexed record."""
    members = zip_directory.read_directory(file)
    indexes = [
        m for m in members if m.name.removesuffix(".gz").endswith((".cdx", ".cdxj"))
    ]
    extents = {}
    for member in members:
        if member.name.removesuffix(".gz").endswith(".warc"):
            if member.method != zip_directory.STORED or not indexes:
                raise ValueError(
                    f"{member.name} must be stored uncompressed and have an index"
                )
            start = zip_directory.read_data_offset(file, member)
            extents[member.name.removeprefix("archive/")] = start, member.stored_bytes

    unindexed = {name for name, (_, size) in extents.items() if size}
    for index in indexes:
        chunks = zip_directory.stream_member(file, index)
        if index.name.endswith(".gz"):
            chunks = zip_directory.inflate(chunks, warc.GZIP_WBITS)
        for name, offset, length in filter(
            None, map(warc.parse_index_line, _iter_lines(chunks))
        ):
            name = name.removeprefix("archive/")
            start, size = extents.get(name, (0, -1))
            if not 0 <= offset <= offset + length <= size:
                raise ValueError(f"{index.name} points outside {name}")
            unindexed.discard(name)
            yield start + offset, length
    if unindexed:
        raise ValueError(f"no index lists the records of {min(unindexed)}")


def _iter_lines(chunks: Iterable[bytes]) -> Iterator[bytes]:
    partial_line = b""
    for chunk in chunks:
        *lines, partial_line = (partial_line + chunk).split(b"\n")
        yield from lines
    yield partial_line


def _read_records_in_span(uri: str, byte_ranges: list[dict]) -> Iterator[dict]:
    start = byte_ranges[0]["offset"]
    end = max(r["offset"] + r["length"] for r in byte_ranges)
    with _open_archive(uri) as file:
        data = read_range(file, start, end - start)
        for byte_range in byte_ranges:
            pos = byte_range["offset"] - start
            headers, payload = warc.parse_record(data[pos : pos + byte_range["length"]])
            page_id = headers.get("warc-page-id", "")
            yield {
                "archive": uri,
                "offset": byte_range["offset"],
                "record_type": headers.get("warc-type"),
                "record_id": headers.get("warc-record-id"),
                "refers_to_record": headers.get("warc-refers-to"),
                "stated_digest": headers.get("warc-payload-digest"),
                "page_id": (
                    int(page_id) if page_id.removeprefix("-").isdecimal() else None
                ),
                "url": headers.get("warc-target-uri"),
                "date": headers.get("warc-date"),
                "payload": payload,
            }
