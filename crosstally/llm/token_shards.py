"""Write packed token ids as binary shards that a training data loader can memory-map.

Each task tokenizes its documents, packs them one shard at a time with best-fit decreasing, and writes the shards
directly, so no tokens are shuffled. Based on Ding et al., "Fewer Truncations Improve Language Modeling" (2024).
A shard is a folder of NumPy files:

``input_ids.npy``
    a matrix with one sequence per row, using 16-bit ids if they fit and 32-bit ids otherwise;
``cu_seqlens.npy``
    the cumulative segment lengths in row-major order, starting at 0 and excluding padding;
``row_segments.npy``
    the index of each row's first segment, followed by the total segment count;
``position_resets.npy``
    a bit-packed matrix marking where position ids reset to 0: at the start of each segment and of the padding;
``segments.npy``
    each segment's ``doc_id`` (valid if ``has_id``) and ``piece`` index.
"""

import io
from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from crosstally.llm import arrays, task_files
from crosstally.llm.cluster import qualify_path, shuffle_partitions, materialize
from crosstally.llm.tokens import (
    ID_TYPE,
    PIECE_SCHEMA,
    SEQUENCE_LENGTH,
    Vocabulary,
    prepare_encoder_input,
    encode_pieces,
)

SHARD_TOKENS = 2**22

_MANIFEST_SCHEMA = pa.schema(
    {"folder": pa.string()}
    | dict.fromkeys(["shard", "sequences", "segments", "tokens"], pa.int64())
)
_SEGMENT_SCHEMA = pa.schema(
    [
        *PIECE_SCHEMA,
        ("shard", pa.int64()),
        ("sequence", pa.int64()),
        ("offset", pa.int64()),
    ]
)


class Shard(NamedTuple):
    """The arrays of one shard."""

    input_ids: np.ndarray
    cu_seqlens: np.ndarray
    row_segments: np.ndarray
    position_resets: np.ndarray
    segments: np.ndarray

    @classmethod
    def load(cls, folder: str) -> "Shard":
        """Read a shard from the ``folder`` URI."""

        def load_array(name: str) -> np.ndarray:
            with task_files.open_file(f"{folder}/{name}.npy") as file:
                return np.load(io.BytesIO(file.read()))

        return cls(*map(load_array, cls._fields))

    def save(self, folder: str) -> None:
        """Write the shard to the ``folder`` URI."""
        for name, array in zip(self._fields, self):
            with task_files.create(f"{folder}/{name}.npy") as file:
                np.save(file, array)

    def position_ids(self) -> np.ndarray:
        """Return each token's position within its segment, in the same shape as ``input_ids``."""
        columns = np.arange(self.input_ids.shape[1], dtype=np.int32)
        resets = np.unpackbits(self.position_resets, axis=1, count=len(columns))
        return columns - np.maximum.accumulate(columns * resets, axis=1)


def write_token_shards(
    documents: DataFrame,
    vocabulary: Vocabulary,
    folder: str,
    sequence_length: int = SEQUENCE_LENGTH,
    shard_tokens: int = SHARD_TOKENS,
) -> DataFrame:
    """Tokenize the documents, write the shards and a manifest to a new ``folder``, and return the manifest.

    The manifest lists each ``shard`` number with its ``folder`` and its counts of ``sequences``, ``segments`` and
    ``tokens``; only listed shards are valid. See ``tokenize_into_pieces`` for how documents are split and edge cases
    are handled. Rows are padded with the end token id. Empty input produces an empty manifest.
    """
    spark = documents.sparkSession
    shards_uri = qualify_path(spark, f"{folder}/shards")
    write_partition = partial(
        _write_shards,
        vocabulary.broadcast(spark),
        shards_uri,
        sequence_length,
        shard_tokens,
    )
    return materialize(
        prepare_encoder_input(documents).mapInArrow(
            write_partition, from_arrow_schema(_MANIFEST_SCHEMA)
        ),
        f"{folder}/manifest",
    )


def read_segments(manifest: DataFrame) -> DataFrame:
    """Read the manifest's shards as ``tokenize_into_pieces`` rows, adding ``shard``, ``sequence`` and ``offset``."""
    shards = manifest.select("shard", "folder").repartition(
        shuffle_partitions(manifest.sparkSession)
    )
    return shards.mapInArrow(_read_shards, from_arrow_schema(_SEGMENT_SCHEMA))


class CapacityTree:
    """A segment tree of rows keyed by free space. Each node stores the maximum free space of any row in its range."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.largest = [0] * (2 * self.leaves)
        self.rows: dict[int, list[int]] = defaultdict(list)

    def put(self, free_space: int, row: int) -> None:
        """Insert ``row`` with the given free space."""
        self.rows[free_space].append(row)
        self._refresh(free_space)

    def take(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fitting row for ``length`` and return ``(free_space, row)``, or None if no row fits."""
        if self.largest[1] < length:
            return None
        node = 1
        while node < self.leaves:
            node = 2 * node + (self.largest[2 * node] < length)
        free_space = node - self.leaves
        row = self.rows[free_space].pop()
        self._refresh(free_space)
        return free_space, row

    def _refresh(self, free_space: int) -> None:
        node = self.leaves + free_space
        value = free_space if self.rows[free_space] else 0
        while node and self.largest[node] != value:
            self.largest[node] = value
            node, value = node // 2, max(value, self.largest[node ^ 1])


def best_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Bin-pack pieces longest first, each into the fullest row it fits. Return each piece's row and offset."""
    tree, n_rows = CapacityTree(capacity), 0
    rows, offsets = np.zeros((2, len(lengths)), np.int64)
    order = np.argsort(-lengths, kind="stable")
    for piece, length in zip(order.tolist(), lengths[order].tolist()):
        free_space, row = tree.take(length) or (capacity, n_rows)
        n_rows = max(n_rows, row + 1)
        rows[piece], offsets[piece] = row, capacity - free_space
        tree.put(free_space - length, row)
    return rows, offsets


def _write_shards(
    encoder: Broadcast,
    folder: str,
    capacity: int,
    shard_tokens: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    pad_id = np.array(
        encoder.value.vocabulary.end_id,
        "<u2" if encoder.value.largest_id < 2**16 else ID_TYPE,
    )
    for file_index, pieces in enumerate(
        _buffer_pieces(encode_pieces(encoder, capacity, batches), shard_tokens)
    ):
        uri = f"{folder}/{task_files.attempt_file_name('tokens', file_index)}"
        shard = _pack_shard(pieces, capacity, pad_id)
        shard.save(uri)
        entry = (
            uri,
            task_files.file_number(file_index),
            len(shard.input_ids),
            len(shard.segments),
            shard.cu_seqlens[-1],
        )
        yield pa.record_batch([[value] for value in entry], schema=_MANIFEST_SCHEMA)


def _buffer_pieces(
    batches: Iterator[pa.RecordBatch], shard_tokens: int
) -> Iterator[pa.Table]:
    """Buffer pieces, yielding a table each time they reach ``shard_tokens`` tokens, then flush any remainder."""
    buffer = PIECE_SCHEMA.empty_table()
    for batch in batches:
        buffer = pa.concat_tables([buffer, pa.table(batch)])
        while (
            last_row := np.searchsorted(
                np.cumsum(buffer["length"].to_numpy()), shard_tokens
            )
        ) < buffer.num_rows:
            yield buffer[: last_row + 1]
            buffer = buffer[last_row + 1 :]
    if buffer.num_rows:
        yield buffer


def _pack_shard(pieces: pa.Table, capacity: int, pad_id: np.ndarray) -> Shard:
    lengths = pieces["length"].to_numpy()
    rows, offsets = best_fit_decreasing(lengths, capacity)
    input_ids = np.full((rows.max() + 1, capacity), pad_id)
    for row, offset, length, ids in zip(rows, offsets, lengths, pieces["ids"]):
        input_ids[row, offset : offset + length] = np.frombuffer(
            ids.as_buffer(), ID_TYPE
        )
    resets = np.zeros((len(input_ids), capacity + 1), bool)
    resets[:, 0] = resets[rows, offsets + lengths] = True
    metadata_columns = (
        pieces["doc_id"].fill_null(0),
        pieces["doc_id"].is_valid(),
        pieces["piece"],
    )
    order = np.lexsort((offsets, rows))
    return Shard(
        input_ids,
        arrays.sizes_to_offsets(lengths[order]),
        arrays.sizes_to_offsets(np.bincount(rows)),
        np.packbits(resets[:, :capacity], axis=1),
        np.rec.fromarrays(
            [column.to_numpy()[order] for column in metadata_columns],
            names=["doc_id", "has_id", "piece"],
        ),
    )


def _read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        input_ids, cu_seqlens, row_segments, _, segments = Shard.load(entry["folder"])
        capacity = input_ids.shape[1]
        rows = arrays.parent_indices(np.diff(row_segments))
        ids = input_ids[
            np.arange(capacity) < np.diff(cu_seqlens[row_segments])[:, None]
        ].astype(ID_TYPE)
        columns = {
            "doc_id": pa.array(segments["doc_id"].copy(), mask=~segments["has_id"]),
            "piece": segments["piece"].copy(),
            "start": segments["piece"].astype(np.int64) * capacity,
            "length": np.diff(cu_seqlens),
            "ids": arrays.binary_column(ids, cu_seqlens * ID_TYPE.itemsize),
            "shard": np.full(len(rows), entry["shard"]),
            "sequence": rows,
            "offset": cu_seqlens[:-1] - cu_seqlens[row_segments[rows]],
        }
        yield pa.record_batch(columns, schema=_SEGMENT_SCHEMA)
