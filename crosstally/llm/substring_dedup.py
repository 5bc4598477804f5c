"""Exact substring deduplication using a partitioned suffix array.

Corpus suffixes are partitioned by anchor (see ``windows``), and each partition is ordered with a deep-shallow sort.

1. Each block emits its anchors. Text whose anchor occurs in no other block is deduplicated locally, without a shuffle.
2. The remaining text is shuffled by its anchor's ``home``, a partition key derived from one of the anchor's
   occurrences. The anchors of a copied passage share a home, so it is shuffled whole and co-located with its original.
3. Text with a hot anchor is first deduplicated against its exact copies. The remainder is salted by window hash into
   a number of buckets (``lanes``) proportional to the anchor's frequency.

Each stage forwards only the first occurrence of a window, so a task receives each window at most once per upstream
task. Hashes are used only for partitioning; duplicates are always confirmed by comparing bytes.
"""

import sys
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    isnull,
    lit,
    pmod,
    shiftright,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_type

from crosstally.llm import arrays
from crosstally.llm.blocks import BLOCK_BYTES, POSITION_BITS, Blocks, global_addresses
from crosstally.llm.cluster import group_round_robin
from crosstally.llm.columns import named
from crosstally.llm.suffix_sort import Suffixes, has_earlier_duplicate
from crosstally.llm.windows import (
    find_repeated_windows,
    build_segments,
    substring_hashes,
)

MIN_LENGTH = 100

# A home is a fixed-size byte range of one document. To bound its load, anchors above SEGMENTS_PER_HOME are salted.
HOME_RANGE_BYTES = 2**13
SEGMENTS_PER_HOME = 64
SEGMENTS_PER_LANE = 1024

_ANCHOR_SCHEMA = pa.schema(
    {
        "anchor": pa.int64(),
        "block": pa.int64(),
        "segments": pa.int64(),
        "home": pa.int64(),
    }
)

# Each row is a run of ``windows`` starting at consecutive addresses. Rows with ``text`` are pending comparison, and
# rows with null ``text`` are confirmed duplicates. ``lanes`` is the salt bucket count, positive only for hot anchors.
_PASSAGE_SCHEMA = pa.schema(
    {
        name: pa.int64()
        for name in ("route", "doc_id", "address", "windows", "lanes", "lane")
    }
    | {"text": pa.binary()}
)
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))


def find_duplicate_substrings(
    documents: DataFrame, min_length: int = MIN_LENGTH, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Find and remove every UTF-8 byte covered by a ``min_length``-byte substring that has an earlier occurrence.

    Occurrences are ordered by ``doc_id`` and then by offset. Substrings are matched against the original input, may
    overlap, and never cross document boundaries. Each output row has ``doc_id``, ``n_bytes``, ``spans`` (the maximal
    removed ranges as ``start`` and ``end``) and ``kept`` (the remaining bytes).

    Null text is treated as empty. Ties on ``doc_id`` are broken by ``row_hash``, so a duplicate row is handled like
    any other copy, and null ids sort last. Other columns are ignored.
    """
    blocks = Blocks.of(documents, block_bytes)
    schema = pa.schema(
        {
            "doc_id": pa.int64(),
            "n_bytes": pa.int64(),
            "spans": _SPANS_TYPE,
            "kept": pa.binary(),
        }
    )
    return blocks.apply_with(
        _find_duplicate_windows(blocks, min_length),
        partial(_describe_removed_spans, min_length),
        schema,
    )


def remove_duplicate_substrings(
    documents: DataFrame, min_length: int = MIN_LENGTH, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove the spans found by ``find_duplicate_substrings`` from ``text``, preserving all other columns.

    A multi-byte character is removed entirely if any of its bytes is. Documents that lose all their text are dropped,
    while those whose text was already null or empty are retained.
    """
    other_columns = [name for name in documents.columns if name != "text"]
    passthrough = struct(
        isnull("text").alias("text"), *map(named, other_columns)
    ).alias("carried")
    blocks = Blocks.of(documents, block_bytes, passthrough)
    schema = pa.schema(
        {
            "carried": to_arrow_type(blocks.rows.schema["carried"].dataType),
            "kept": pa.binary(),
        }
    )
    deduped = blocks.apply_with(
        _find_duplicate_windows(blocks, min_length),
        partial(_remove_duplicate_characters, min_length),
        schema,
    )
    columns = {name: col("carried")[name] for name in other_columns}
    columns["text"] = when(~col("carried.text"), col("kept").cast("string"))
    return deduped.select(*(columns[name].alias(name) for name in documents.columns))


def _find_duplicate_windows(blocks: Blocks, length: int) -> DataFrame:
    """Return ``block``, ``address`` and ``windows`` for each run of windows that have an earlier occurrence."""
    if length < 1:
        raise ValueError("min_length must be positive.")

    def shuffle_and_dedup(
        passages: DataFrame, dedup_fn: Callable[[int, pa.Table], pa.Table]
    ) -> DataFrame:
        grouped = group_round_robin(
            passages.withColumn("part", pmod(xxhash64("route"), lit(blocks.count))),
            "part",
        )
        return grouped.applyInArrow(
            lambda partition: _dedup_partition(dedup_fn, length, partition),
            from_arrow_schema(_PASSAGE_SCHEMA),
        )

    anchor_window = Window.partitionBy("anchor")
    anchors = blocks.apply(
        partial(_collect_block_anchors, length), _ANCHOR_SCHEMA
    ).select(
        "block",
        "anchor",
        count("*").over(anchor_window).alias("blocks"),
        F.sum("segments").over(anchor_window).alias("segments"),
        F.min("home").over(anchor_window).alias("home"),
    )
    lanes = when(
        col("segments") > SEGMENTS_PER_HOME, ceil(col("segments") / SEGMENTS_PER_LANE)
    ).otherwise(0)
    shared = anchors.where("blocks > 1").select(
        "block", "anchor", "home", lanes.alias("lanes")
    )
    passages = blocks.apply_with(shared, partial(_dedup_block, length), _PASSAGE_SCHEMA)
    duplicates = shuffle_and_dedup(
        shuffle_and_dedup(passages, _dedup_home_partitions), _dedup_salted_partitions
    )
    return duplicates.select(
        shiftright("address", POSITION_BITS).alias("block"), "address", "windows"
    )


def _collect_block_anchors(length: int, block: int, documents: pa.Table) -> dict:
    """Return the block's distinct anchors, each with its segment count and minimum home key."""
    text, bounds = arrays.flatten_bytes(documents["text"])
    segments = build_segments(text, bounds, length)
    segments = segments.where(np.argsort(segments.anchor))
    offset_in_home = (
        segments.start - bounds[_find_range_index(bounds, segments.start)]
    ) % HOME_RANGE_BYTES
    home_keys = (
        arrays.mix64(
            global_addresses(block, segments.start - offset_in_home).view(np.uint64)
        )
        >> 32
    )
    group_starts = np.flatnonzero(arrays.change_mask(segments.anchor))
    return {
        "anchor": segments.anchor[group_starts],
        "block": np.full(len(group_starts), block),
        "segments": np.diff(group_starts, append=len(home_keys)),
        "home": np.minimum.reduceat(home_keys, group_starts).view(np.int64),
    }


def _dedup_block(
    length: int, block: int, documents: pa.Table, shared: pa.Table
) -> dict:
    """Find duplicates within a block, and emit the remaining text whose anchors are ``shared`` with other blocks."""
    text, bounds = arrays.flatten_bytes(documents["text"])
    origin = _Origin(
        bounds,
        documents["doc_id"].fill_null(sys.maxsize).to_numpy(),
        global_addresses(block, bounds[:-1]),
    )
    segments = build_segments(text, bounds, length)
    repeated = find_repeated_windows(text, segments, length)

    shared_index = (
        pc.index_in(segments.anchor, shared["anchor"].combine_chunks())
        .fill_null(-1)
        .to_numpy()
    )
    repeat_cumsum = arrays.sizes_to_offsets(repeated)
    needs_shuffle = (shared_index >= 0) & (
        repeat_cumsum[segments.start + segments.size] - repeat_cumsum[segments.start]
        < segments.size
    )
    (starts, sizes, _), shared_index = (
        segments.where(needs_shuffle),
        shared_index[needs_shuffle],
    )
    shuffle_keys = shared["home"].to_numpy()[shared_index]
    lanes = shared["lanes"].to_numpy()[shared_index]
    is_hot = lanes > 0
    shuffle_keys[is_hot] = arrays.hash_ranges(
        text, starts[is_hot], (starts + sizes)[is_hot] + length - 1
    ).view(np.int64)

    is_run_start = arrays.change_mask(shuffle_keys) | is_hot
    is_run_start[1:] |= starts[1:] != (starts + sizes)[:-1]
    run_starts = np.flatnonzero(is_run_start)
    pending = origin.passages(
        text,
        starts[run_starts],
        np.add.reduceat(sizes, run_starts),
        length,
        shuffle_keys[run_starts],
        lanes[run_starts],
    )
    return dict(
        zip(
            _PASSAGE_SCHEMA.names,
            pa.concat_tables([origin.findings(repeated), pending]).columns,
        )
    )


def _dedup_partition(
    dedup_fn: Callable[[int, pa.Table], pa.Table], length: int, partition: pa.Table
) -> pa.Table:
    """Apply ``dedup_fn`` to the pending passages in corpus order, and pass confirmed duplicates through."""
    passages = partition.filter(partition["text"].is_valid()).sort_by(
        [("doc_id", "ascending"), ("address", "ascending")]
    )
    duplicates = (
        partition.filter(partition["text"].is_null())
        .select(_PASSAGE_SCHEMA.names)
        .cast(_PASSAGE_SCHEMA)
    )
    return (
        pa.concat_tables([duplicates, dedup_fn(length, passages)])
        if passages.num_rows
        else duplicates
    )


def _dedup_home_partitions(length: int, passages: pa.Table) -> pa.Table:
    """Find duplicates among the passages, and assign the remaining windows of hot anchors to salt buckets."""
    text, origin = _Origin.of(passages)
    segments = build_segments(text, origin.bounds, length)
    repeated = find_repeated_windows(text, segments, length)

    segment_lanes = passages["lanes"].to_numpy()[
        _find_range_index(origin.bounds, segments.start)
    ]
    hot_segments = segments.where(segment_lanes > 0)
    starts = arrays.concat_ranges(hot_segments.start, hot_segments.size)
    segment_index = arrays.parent_indices(hot_segments.size)
    starts, segment_index = starts[~repeated[starts]], segment_index[~repeated[starts]]
    lanes = segment_lanes[segment_lanes > 0][segment_index]
    lane = _window_hashes(text, starts, length) % lanes

    # Emit one substring per contiguous run and salt bucket, spanning the bucket's first to last window in that run.
    run_id = np.cumsum(
        arrays.change_mask(segment_index)
        | arrays.change_mask(starts - np.arange(len(starts)))
    )
    order = np.lexsort((lane, run_id))
    group_starts = np.flatnonzero(
        arrays.change_mask(run_id[order]) | arrays.change_mask(lane[order])
    )
    first = order[group_starts]
    last = np.maximum.reduceat(order, group_starts)
    shuffle_keys = hot_segments.anchor[segment_index[first]] ^ lane[first]
    pending = origin.passages(
        text,
        starts[first],
        last - first + 1,
        length,
        shuffle_keys,
        lanes[first],
        lane[first],
    )
    return pa.concat_tables([origin.findings(repeated), pending])


def _dedup_salted_partitions(length: int, passages: pa.Table) -> pa.Table:
    """Find duplicates among the windows that hash to their passage's salt bucket."""
    text, origin = _Origin.of(passages)
    window_counts, lanes, lane = (
        passages[name].to_numpy() for name in ("windows", "lanes", "lane")
    )
    starts = arrays.concat_ranges(origin.bounds[:-1], window_counts)
    hashes = _window_hashes(text, starts, length)
    in_bucket = hashes % lanes.repeat(window_counts) == lane.repeat(window_counts)
    repeated = np.zeros(len(text), bool)
    repeated[starts[in_bucket]] = has_earlier_duplicate(
        Suffixes(text, starts[in_bucket], np.full(in_bucket.sum(), length)),
        hashes[in_bucket],
    )
    return origin.findings(repeated)


def _describe_removed_spans(
    length: int, block: int, documents: pa.Table, repeats: pa.Table
) -> dict:
    text, bounds = arrays.flatten_bytes(documents["text"])
    removed = _duplicate_byte_mask(length, block, len(text), repeats)
    starts, ends = arrays.find_runs(removed, bounds)
    doc_starts = bounds[_find_range_index(bounds, starts)]
    spans = arrays.struct_column(start=starts - doc_starts, end=ends - doc_starts)
    return {
        "doc_id": documents["doc_id"],
        "n_bytes": np.diff(bounds),
        "spans": arrays.list_column(spans, np.searchsorted(starts, bounds)),
        "kept": _drop_masked_bytes(removed, text, bounds),
    }


def _remove_duplicate_characters(
    length: int, block: int, documents: pa.Table, repeats: pa.Table
) -> dict:
    text, bounds = arrays.flatten_bytes(documents["text"])
    removed = _duplicate_byte_mask(length, block, len(text), repeats)
    is_continuation = np.append((np.frombuffer(text, np.uint8) & 0xC0) == 0x80, False)
    is_continuation[bounds] = False
    continuations = np.flatnonzero(is_continuation)
    while len(
        mid_char_splits := continuations[
            removed[continuations] != removed[continuations - 1]
        ]
    ):
        removed[mid_char_splits] = removed[mid_char_splits - 1] = True
    deduped_text = _drop_masked_bytes(removed, text, bounds)
    keep_mask = (pc.binary_length(deduped_text).to_numpy() > 0) | (np.diff(bounds) == 0)
    return {
        "carried": documents["carried"].filter(keep_mask),
        "kept": deduped_text.filter(keep_mask),
    }


def _duplicate_byte_mask(
    length: int, block: int, size: int, repeats: pa.Table
) -> np.ndarray:
    removed = np.zeros(size, bool)
    starts = repeats["address"].to_numpy() - global_addresses(block, 0)
    for start, n_windows in zip(
        starts.tolist(), repeats["windows"].to_numpy().tolist()
    ):
        removed[start : start + n_windows + length - 1] = True
    return removed


def _drop_masked_bytes(
    removed: np.ndarray, text: bytes, bounds: np.ndarray
) -> pa.Array:
    return arrays.binary_column(
        np.frombuffer(text, np.uint8)[~removed],
        arrays.sizes_to_offsets(~removed)[bounds],
    )


def _window_hashes(text: bytes, starts: np.ndarray, length: int) -> np.ndarray:
    return (substring_hashes(text, length)[starts] >> 32).view(np.int64)


def _find_range_index(bounds: np.ndarray, positions: np.ndarray) -> np.ndarray:
    return np.searchsorted(bounds, positions, "right") - 1


class _Origin:
    """Maps positions in a task's concatenated text back to their source document and global address."""

    def __init__(
        self, bounds: np.ndarray, doc_ids: np.ndarray, first_addresses: np.ndarray
    ):
        self.bounds = bounds
        self.doc_ids = doc_ids
        self.first_addresses = first_addresses

    @classmethod
    def of(cls, passages: pa.Table) -> tuple[bytes, "_Origin"]:
        """Return the concatenated text of the passages and its source mapping."""
        text, bounds = arrays.flatten_bytes(passages["text"])
        return text, cls(
            bounds, passages["doc_id"].to_numpy(), passages["address"].to_numpy()
        )

    def findings(self, repeated: np.ndarray) -> pa.Table:
        """Return one confirmed-duplicate row per run of repeated windows."""
        starts, ends = arrays.find_runs(repeated, self.bounds)
        doc_ids, addresses = self._locate(starts)
        zeros = np.zeros(len(starts), np.int64)
        return pa.table(
            [
                addresses,
                doc_ids,
                addresses,
                ends - starts,
                zeros,
                zeros,
                pa.nulls(len(starts)),
            ],
            schema=_PASSAGE_SCHEMA,
        )

    def passages(
        self,
        text: bytes,
        starts: np.ndarray,
        window_counts: np.ndarray,
        length: int,
        shuffle_keys: np.ndarray,
        lanes: np.ndarray,
        lane: np.ndarray | int = 0,
    ) -> pa.Table:
        """Return one pending row per run of windows, including its bytes for comparison after the shuffle."""
        substrings = arrays.extract_substrings(
            text, starts, starts + window_counts + length - 1
        )
        lane = np.full(len(starts), lane)
        return pa.table(
            [
                shuffle_keys,
                *self._locate(starts),
                window_counts,
                lanes,
                lane,
                substrings,
            ],
            schema=_PASSAGE_SCHEMA,
        )

    def _locate(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        passage_index = _find_range_index(self.bounds, positions)
        return (
            self.doc_ids[passage_index],
            self.first_addresses[passage_index]
            + positions
            - self.bounds[passage_index],
        )
