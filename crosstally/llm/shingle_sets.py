"""Build per-document word shingle sets, globally ordered by ascending frequency and vertically partitioned."""

from fractions import Fraction
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from crosstally.llm import arrays
from crosstally.llm.blocks import Blocks, global_addresses
from crosstally.llm.cluster import group_round_robin, shuffle_partitions

PARITY_WORDS = 8

_BLOCKS_PER_SHARD = 4
_IS_WORD_BYTE = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))

_HASHES = pa.list_(pa.int64())
_NUMBERS = pa.list_(pa.int32())
_COUNTS_SCHEMA = pa.schema(
    {
        "shard": pa.int64(),
        "block": pa.int64(),
        "shingles": _NUMBERS,
        "documents": _NUMBERS,
    }
)
_LEVELS_SCHEMA = pa.schema(
    {"shard": pa.int64(), "block": pa.int64(), "levels": pa.list_(pa.int8())}
)
_SETS_SCHEMA = pa.schema(
    {
        "node": pa.int64(),
        "doc_id": pa.int64(),
        "row_hash": pa.int64(),
        "size": pa.int64(),
        "unshared": pa.int64(),
        "digest": pa.binary(),
        "prefix": _HASHES,
        "parity": _HASHES,
        "segments": pa.list_(pa.struct({"fragment": pa.int64(), "shingles": _HASHES})),
    }
)


class _BlockShingles(NamedTuple):
    """A block's sorted distinct shingle ``hashes``, with (``document``, ``index``) pairs mapping documents to them."""

    hashes: np.ndarray
    document: np.ndarray
    index: np.ndarray


def build_ordered_sets(
    documents: DataFrame, words: int, threshold: Fraction, block_bytes: int
) -> DataFrame:
    """Return one row per document with a unique ``node`` id, its set ``size`` and its ``unshared`` shingle count.

    Shingles are 64-bit hashes, ordered by level (the logarithm of their document frequency) and then by hash. Each
    level is split into two fragments. A document with too many unshared shingles cannot reach the similarity
    threshold with any other document, so these columns are populated only for the remaining candidates:

    * ``digest``: a 128-bit fingerprint of the set;
    * ``prefix``: the shared shingles in the set's prefix, at least one of which is in the prefix of any similar set;
    * ``parity``: a bitmap in which each shared shingle flips one bit;
    * ``segments``: the shared shingles, grouped by fragment.
    """
    blocks = Blocks.of(documents, block_bytes)
    shards = max(
        blocks.count // _BLOCKS_PER_SHARD, shuffle_partitions(documents.sparkSession)
    )
    counts = blocks.apply(partial(_count_block_shingles, words, shards), _COUNTS_SCHEMA)
    levels = group_round_robin(counts, "shard").applyInArrow(
        _compute_shard_levels, from_arrow_schema(_LEVELS_SCHEMA)
    )
    return blocks.apply_with(
        levels, partial(_build_block_sets, words, threshold), _SETS_SCHEMA
    )


def _compute_shingles(documents: pa.Table, words: int) -> _BlockShingles:
    text, bounds = arrays.flatten_bytes(documents["text"])
    starts, ends = arrays.find_runs(
        np.frombuffer(text.translate(_IS_WORD_BYTE), bool), bounds
    )
    word_hashes = arrays.hash_ranges(text.lower(), starts, ends)
    word_bounds = np.searchsorted(starts, bounds)
    n_words = np.diff(word_bounds)
    counts = np.maximum(n_words - words + 1, n_words > 0)
    shingle_starts = arrays.concat_ranges(word_bounds[:-1], counts)
    doc_lengths = n_words.repeat(counts)
    hashes = np.zeros(len(shingle_starts), np.uint64)
    for i in range(words):
        hashes = np.where(
            i < doc_lengths,
            arrays.mix64(hashes + word_hashes.take(shingle_starts + i, mode="clip")),
            hashes,
        )
    hashes, index = np.unique(hashes, return_inverse=True)
    packed_pairs = np.sort(arrays.parent_indices(counts) << 32 | index)
    packed_pairs = packed_pairs[arrays.change_mask(packed_pairs)]
    return _BlockShingles(hashes, packed_pairs >> 32, packed_pairs & 0xFFFFFFFF)


def _count_block_shingles(
    words: int, shards: int, block: int, documents: pa.Table
) -> dict:
    """Compute each shingle's document frequency within the block.

    The upper 32 bits of a hash select the shard, and only the lower 32 bits are shuffled. The resulting collisions
    inflate frequencies consistently across documents, so they affect the shingle order but not the results.
    """
    shingles = _compute_shingles(documents, words)
    shard = ((shingles.hashes >> 32) * shards >> 32).view(np.int64)
    shard_starts = np.flatnonzero(arrays.change_mask(shard))
    bounds = np.append(shard_starts, len(shard))
    return {
        "shard": shard[shard_starts],
        "block": np.full(len(shard_starts), block),
        "shingles": arrays.list_column(shingles.hashes.astype(np.int32), bounds),
        "documents": arrays.list_column(
            np.bincount(shingles.index).astype(np.int32), bounds
        ),
    }


def _compute_shard_levels(counts: pa.Table) -> pa.Table:
    """Return the frequency levels of each block's shingles, preserving their input order."""
    shingles, bounds = arrays.flatten_lists(counts["shingles"])
    _, index = np.unique(shingles, return_inverse=True)
    doc_frequencies = np.bincount(index, arrays.flatten_lists(counts["documents"])[0])
    levels = np.ceil(np.log2(doc_frequencies)).astype(np.int8)
    return pa.table(
        [counts["shard"], counts["block"], arrays.list_column(levels[index], bounds)],
        schema=_LEVELS_SCHEMA,
    )


def _build_block_sets(
    words: int, threshold: Fraction, block: int, documents: pa.Table, answers: pa.Table
) -> dict:
    n_documents = documents.num_rows
    hashes, doc_index, hash_index = _compute_shingles(documents, words)
    level = arrays.flatten_lists(answers.sort_by("shard")["levels"])[0][
        hash_index
    ].astype(np.int64)
    size = np.bincount(doc_index, minlength=n_documents)
    n_shared = np.bincount(doc_index[level > 0], minlength=n_documents)
    min_overlap = -(-size * threshold.numerator // threshold.denominator)
    prefix_size = np.where(size > 0, np.maximum(n_shared - min_overlap + 1, 0), 0)

    selected = np.flatnonzero((level > 0) & (prefix_size[doc_index] > 0))
    selected = selected[
        np.argsort(doc_index[selected] << 8 | level[selected], kind="stable")
    ]
    doc_index = doc_index[selected]
    hashes = hashes[hash_index[selected]]
    fragment = 2 * level[selected] + (hashes >> 63).view(np.int64)
    bounds = np.searchsorted(doc_index, np.arange(n_documents + 1))
    segment_starts = np.flatnonzero(
        arrays.change_mask(doc_index) | arrays.change_mask(fragment)
    )
    shingles = arrays.list_column(
        hashes.view(np.int64), np.append(segment_starts, len(hashes))
    )
    prefixes = hashes.view(np.int64)[arrays.concat_ranges(bounds[:-1], prefix_size)]
    return {
        "node": global_addresses(block, np.arange(n_documents)),
        "doc_id": documents["doc_id"],
        "row_hash": documents["row_hash"],
        "size": size,
        "unshared": size - n_shared,
        "digest": _compute_set_digests(
            hashes,
            bounds,
            np.where(
                size > n_shared, global_addresses(block, np.arange(n_documents)) + 1, 0
            ),
        ),
        "prefix": arrays.list_column(prefixes, arrays.sizes_to_offsets(prefix_size)),
        "parity": _compute_parity_bitmaps(hashes, doc_index, prefix_size > 0),
        "segments": arrays.list_column(
            arrays.struct_column(fragment=fragment[segment_starts], shingles=shingles),
            np.searchsorted(segment_starts, bounds),
        ),
    }


def _compute_set_digests(
    hashes: np.ndarray, bounds: np.ndarray, salts: np.ndarray
) -> pa.Array:
    """Fingerprint each set with two sums of its shared shingles. Sets with unshared ones are unique, so get a salt."""
    raw_sums, mixed_sums = (
        arrays.range_sums(values, bounds) for values in (hashes, arrays.mix64(hashes))
    )
    digest_words = np.column_stack((raw_sums + salts.view(np.uint64), mixed_sums))
    digests = arrays.binary_column(digest_words.tobytes(), 16 * np.arange(len(bounds)))
    return digests.take(pa.array(np.arange(len(digests)), mask=np.diff(bounds) == 0))


def _compute_parity_bitmaps(
    hashes: np.ndarray, doc_index: np.ndarray, is_candidate: np.ndarray
) -> pa.Array:
    n_bits = 64 * PARITY_WORDS
    row_offsets = arrays.sizes_to_offsets(is_candidate)
    bit_counts = np.bincount(
        row_offsets[doc_index] * n_bits + (hashes % n_bits).view(np.int64),
        minlength=row_offsets[-1] * n_bits,
    )
    return arrays.list_column(
        np.packbits(bit_counts & 1).view(np.int64), row_offsets * PARITY_WORDS
    )
