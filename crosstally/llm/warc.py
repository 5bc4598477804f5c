"""Write and read web pages in indexed WARC 1.1 archives.

Each record is a separate gzip member. The tasks that write the archives also emit each record's offset, length, URL
and digest, which are stored as a Parquet index. To read, filter the index with Spark: only the byte ranges of the
selected rows are fetched, in offset order, with nearby ranges coalesced into one request.
"""

import base64
import hashlib
import itertools
import string
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, octet_length, sha1, struct, when
from pyspark.sql.pandas.types import from_arrow_schema

from crosstally.llm import arrays, task_files
from crosstally.llm.cluster import (
    qualify_path,
    scratch,
    shuffle_partitions,
    salted_join,
    materialize,
)
from crosstally.llm.columns import text_bytes

MIN_REVISIT_BYTES = 1000
ARCHIVE_BYTES = 2**30
MAX_GAP_BYTES = 2**16
READ_BYTES = 2**21

_ENTRIES_PER_BATCH = 10_000
_GZIP_WBITS = 31
_COMPRESSION_LEVEL = 3
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_METADATA_FIELDS = {
    "page_id": pa.int64(),
    "url": pa.string(),
    "record_type": pa.string(),
    "refers_to": pa.int64(),
    "payload_digest": pa.string(),
}
_INDEX_SCHEMA = pa.schema(
    {"archive": pa.string(), "offset": pa.int64(), "length": pa.int64()}
    | _METADATA_FIELDS
)
_RECORD_SCHEMA = pa.schema(
    _METADATA_FIELDS | {"payload_bytes": pa.int64(), "payload": pa.binary()}
)


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html`` to a new ``folder``, and return the index.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is written as a response
    record, and the others as revisit records that refer to it and have no payload. Null html is treated as empty, and
    a null URL is written as ``about:blank``. A page with a null id is always a response, duplicate rows produce
    duplicate records, and other columns are ignored.
    """
    spark = pages.sparkSession
    archive_dir = qualify_path(spark, f"{folder}/archives")
    payload = text_bytes("html").alias("payload")
    pages = pages.select(
        col("page_id").cast("long"), col("url").cast("string"), payload
    )
    pages = pages.withColumn("payload_digest", sha1("payload"))
    with scratch(spark) as materialize_temp:
        large_pages = materialize_temp(
            pages.where(octet_length("payload") >= min_revisit_bytes).drop("payload")
        )
        originals = large_pages.groupBy("payload_digest").agg(
            F.max(struct("page_id", "url")).alias("original"), count("*").alias("pages")
        )
        duplicates = salted_join(
            large_pages, originals.where("pages > 1"), ["payload_digest"]
        )
        duplicates = duplicates.where("page_id < original.page_id")
        refers_to_cols = col("original.page_id").alias("refers_to"), col(
            "original.url"
        ).alias("refers_to_url")
        revisits = materialize_temp(
            duplicates.select("page_id", "payload_digest", *refers_to_cols).distinct()
        )
        write_partition = partial(
            _write_records,
            archive_dir,
            f"{datetime.now(UTC):%Y-%m-%dT%H:%M:%SZ}",
            archive_bytes,
        )
        records = pages.join(revisits, ["page_id", "payload_digest"], "left")
        records = records.withColumn(
            "record_type", when(isnull("refers_to"), "response").otherwise("revisit")
        )
        return materialize(
            records.mapInArrow(write_partition, from_arrow_schema(_INDEX_SCHEMA)),
            f"{folder}/index",
        )


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index that ``write_archives`` wrote to ``folder``."""
    return spark.read.parquet(f"{folder}/index")


def read_records(
    index_rows: DataFrame, max_gap: int = MAX_GAP_BYTES, read_bytes: int = READ_BYTES
) -> DataFrame:
    """Fetch the record at each ``archive``, ``offset`` and ``length``. All output columns are parsed from the archive.

    ``payload`` is null for a revisit, but ``payload_bytes`` and ``payload_digest`` describe the full payload. A
    payload that does not match its digest fails the job.
    """
    locations = index_rows.select("archive", "offset", "length")
    locations = locations.repartitionByRange(
        shuffle_partitions(index_rows.sparkSession), "archive", "offset"
    )
    fetch = partial(_fetch_records, max_gap, read_bytes)
    return locations.sortWithinPartitions("archive", "offset").mapInArrow(
        fetch, from_arrow_schema(_RECORD_SCHEMA)
    )


def read_pages(index_rows: DataFrame, index: DataFrame) -> DataFrame:
    """Return ``page_id``, ``url`` and ``html`` for a subset of ``index``, resolving revisits to the response's html."""
    responses = index.where("record_type = 'response'").groupBy("payload_digest")
    locations = responses.agg(
        F.min(struct("archive", "offset", "length")).alias("place")
    )
    to_fetch = locations.join(
        index_rows.select("payload_digest").distinct(), "payload_digest"
    ).select("place.*")
    payloads = read_records(to_fetch).select(
        "payload_digest", col("payload").cast("string").alias("html")
    )
    pages = salted_join(
        index_rows.select("payload_digest", "page_id", "url"),
        payloads,
        ["payload_digest"],
    )
    return pages.drop("payload_digest")


def coalesce_ranges(
    offsets: np.ndarray, lengths: np.ndarray, max_gap: int, read_bytes: int
) -> list[slice]:
    """Group one file's sorted records into reads of about ``read_bytes``, with no gap over ``max_gap`` bytes."""
    is_read_start = arrays.change_mask(offsets // read_bytes)
    is_read_start[1:] |= offsets[1:] - (offsets + lengths)[:-1] > max_gap
    return arrays.slices_from_mask(is_read_start)


def _write_records(
    folder: str, date: str, archive_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    pages = (
        page
        for batch in batches
        for rows in arrays.slices_by_bytes(batch["payload"])
        for page in batch[rows].to_pylist()
    )
    for file_number, first_page in enumerate(pages):
        filename = f"{task_files.attempt_file_name('pages', file_number)}.warc.gz"
        uri, entries = f"{folder}/{filename}", []
        with task_files.create(uri) as archive:
            offset = archive.write(_build_warcinfo_record(filename, date))
            for page in itertools.chain([first_page], pages):
                length = archive.write(_build_page_record(page, date))
                entries.append(
                    page
                    | {
                        "archive": uri,
                        "offset": offset,
                        "length": length,
                        "payload": b"",
                    }
                )
                offset += length
                if offset >= archive_bytes:
                    break
                if len(entries) == _ENTRIES_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(entries, _INDEX_SCHEMA)
                    entries = []
        yield pa.RecordBatch.from_pylist(entries, _INDEX_SCHEMA)


def _fetch_records(
    max_gap: int, read_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        uris, offsets, lengths = (
            column.to_numpy(zero_copy_only=False) for column in batch.columns
        )
        for file_slice in arrays.slices_from_mask(arrays.change_mask(uris)):
            with task_files.open_file(uris[file_slice][0]) as archive:
                for read_slice in coalesce_ranges(
                    offsets[file_slice], lengths[file_slice], max_gap, read_bytes
                ):
                    starts, sizes = (
                        offsets[file_slice][read_slice],
                        lengths[file_slice][read_slice],
                    )
                    data = archive.read_at(
                        starts[-1] + sizes[-1] - starts[0], starts[0]
                    )
                    members = (
                        data[start : start + size]
                        for start, size in zip(starts - starts[0], sizes)
                    )
                    yield pa.RecordBatch.from_pylist(
                        list(map(_parse_record, members)), _RECORD_SCHEMA
                    )


def _build_warcinfo_record(filename: str, date: str) -> bytes:
    headers = {"WARC-Filename": filename, "Content-Type": "application/warc-fields"}
    return _build_record(
        "warcinfo",
        _record_id(filename),
        date,
        headers,
        b"format: WARC File Format 1.1\r\n",
    )


def _build_page_record(page: dict, date: str) -> bytes:
    payload = page["payload"]
    digest = page["payload_digest"]
    headers = {
        "WARC-Target-URI": _target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    block = _serialize_headers(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    if page["record_type"] == "response":
        block += payload
    else:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(
                page["refers_to"], page["refers_to_url"], digest, date
            ),
            "WARC-Refers-To-Target-URI": _target_uri(page["refers_to_url"]),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": page["refers_to"],
        }
    return _build_record(
        page["record_type"],
        _record_id(page["page_id"], page["url"], digest, date),
        date,
        headers,
        block,
    )


def _build_record(
    record_type: str, record_id: str, date: str, headers: dict, block: bytes
) -> bytes:
    required = {
        "WARC-Type": record_type,
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        "Content-Length": len(block),
    }
    return zlib.compress(
        _serialize_headers("WARC/1.1", required | headers) + block + b"\r\n\r\n",
        _COMPRESSION_LEVEL,
        _GZIP_WBITS,
    )


def _serialize_headers(start_line: str, headers: dict) -> bytes:
    lines = (f"{name}: {value}" for name, value in headers.items() if value is not None)
    return "\r\n".join([start_line, *lines, "", ""]).encode()


def _record_id(*key_parts: object) -> str:
    """Derive a deterministic record id, so that a revisit can reference a response written by another task."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts))}>"


def _target_uri(url: str | None) -> str:
    return quote(url, safe=string.punctuation) if url else "about:blank"


def _parse_record(member: bytes) -> dict:
    headers, body = _parse_headers(zlib.decompress(member, _GZIP_WBITS))
    http_headers, payload = _parse_headers(body[: int(headers["Content-Length"])])
    digest = base64.b32decode(headers["WARC-Payload-Digest"].removeprefix("sha1:"))
    is_response = headers["WARC-Type"] == "response"
    if is_response and hashlib.sha1(payload).digest() != digest:
        raise ValueError(
            f"The payload of record {headers['WARC-Record-ID']} does not match its digest."
        )
    page_id, refers_to = (
        int(headers[name]) if name in headers else None
        for name in ("Page-ID", "Refers-To-Page-ID")
    )
    return {
        "page_id": page_id,
        "url": headers["WARC-Target-URI"],
        "record_type": headers["WARC-Type"],
        "refers_to": refers_to,
        "payload_digest": digest.hex(),
        "payload_bytes": (
            len(payload) if is_response else int(http_headers["Content-Length"])
        ),
        "payload": payload if is_response else None,
    }


def _parse_headers(message: bytes) -> tuple[dict[str, str], bytes]:
    head, _, body = message.partition(b"\r\n\r\n")
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:]), body
