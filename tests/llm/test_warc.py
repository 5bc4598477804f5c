import gzip
import random
from pathlib import Path

import duckdb
import numpy as np
import pytest
from pyspark.errors import PythonException

from crosstally.llm import cluster, queries
from crosstally.llm.warc import (
    coalesce_ranges,
    read_index,
    read_pages,
    read_records,
    write_archives,
)
from tests.llm.corpora import sorted_rows, prose, with_conflicting_columns

PAGES_SCHEMA = "page_id long, url string, html string"
METADATA_COLUMNS = [
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
]


def run_reference_sql(pages_df):
    connection = duckdb.connect()
    connection.register("pages", pages_df.toArrow())
    return sorted_rows(connection.execute(queries.WARC_RECORDS_SQL).fetchall())


def test_round_trip_with_revisits(spark, tmp_path, monkeypatch, many_partitions):
    monkeypatch.setattr(cluster, "MIN_ROWS_PER_LANE", 5)
    rng = random.Random(0)
    # The last payload and the last URL deliberately mimic WARC record headers.
    payloads = ["é" * 500] * 40 + ["x" * 999] * 2 + [prose(rng, 300) for _ in range(30)]
    payloads += [
        None,
        "",
        prose(rng, 300_000),
        "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n",
    ]
    rows = [
        (page_id, f"https://example.org/{page_id}", html)
        for page_id, html in enumerate(payloads)
    ]
    rows += [
        (100, None, "a"),
        (101, "https://example.org/ü x\r\nWARC-Type: revisit", "b"),
    ]
    pages_df = spark.createDataFrame(rows, PAGES_SCHEMA)
    output_dir = str(tmp_path / "new archives")
    write_archives(with_conflicting_columns(pages_df), output_dir, archive_bytes=4000)
    index_df = read_index(spark, output_dir)
    assert sorted_rows(
        read_records(index_df, read_bytes=2000).select(METADATA_COLUMNS).collect()
    ) == run_reference_sql(pages_df)

    subset_df = read_pages(index_df.where("page_id % 3 = 2"), index_df)
    assert sorted_rows(subset_df.collect()) == sorted_rows(
        (n, url, html or "") for n, url, html in rows if n % 3 == 2
    )

    archives = [
        gzip.decompress(path.read_bytes())
        for path in Path(output_dir).glob("archives/*")
    ]
    assert len(archives) > 8 and all(
        archive.startswith(b"WARC/1.1\r\nWARC-Type: warcinfo") for archive in archives
    )
    lines = b"".join(archives).split(b"\r\n")
    (referenced_id,) = {
        line.split(b": ")[1] for line in lines if line.startswith(b"WARC-Refers-To: ")
    }
    assert (
        lines.count(b"WARC-Type: revisit") == 39
        and lines.count(b"WARC-Record-ID: " + referenced_id) == 1
    )


def test_null_and_duplicate_ids(spark, tmp_path):
    rows = [(page_id, "u", "x" * 1000) for page_id in (1, 1, 2, 2, None)]
    records_df = read_records(
        write_archives(spark.createDataFrame(rows, PAGES_SCHEMA), str(tmp_path))
    )
    assert sorted_rows(
        records_df.select("page_id", "refers_to").collect()
    ) == sorted_rows([(1, 2), (1, 2), (2, None), (2, None), (None, None)])


def test_coalesces_nearby_byte_ranges():
    offsets = np.array([0, 10, 25, 60, 70, 100])
    lengths = np.array([10, 10, 10, 10, 30, 5])
    assert coalesce_ranges(offsets, lengths, max_gap=5, read_bytes=100) == [
        slice(0, 3),
        slice(3, 5),
        slice(5, 6),
    ]


def test_corrupt_archive_raises(spark, tmp_path):
    index_df = write_archives(
        spark.createDataFrame([(1, "u", "text")], PAGES_SCHEMA), str(tmp_path)
    )
    (archive,) = tmp_path.glob("archives/*")
    archive.write_bytes(archive.read_bytes()[:-20] + bytes(20))
    with pytest.raises(PythonException, match="decompress"):
        read_records(index_df).collect()


def test_empty_table(spark, tmp_path):
    assert (
        read_records(
            write_archives(spark.createDataFrame([], PAGES_SCHEMA), str(tmp_path))
        ).collect()
        == []
    )


def test_query_matches_reference_sql(spark, sample_dir):
    expected = run_reference_sql(queries.read_table(spark, sample_dir, "pages"))
    assert sorted_rows(queries.warc_round_trip(spark, sample_dir).collect()) == expected
