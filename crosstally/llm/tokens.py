"""Tokenize documents and split the token ids, without truncation, into pieces that fit a training sequence."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer

from crosstally.llm import arrays
from crosstally.llm.cluster import broadcast_object

SEQUENCE_LENGTH = 2048

# Size limit of each Python worker's word cache. An entry takes about 150 bytes.
MAX_CACHED_WORDS = 680_000

ID_TYPE = np.dtype("<u4")
PIECE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
    }
)

_WORDS_PER_CALL = 200
_SEPARATOR = "\x01"


@dataclass(frozen=True)
class Vocabulary:
    """The path of a ``tokenizers`` definition file and the end-of-document token id.

    Set ``drops_white_space`` if the tokenizer encodes whitespace-separated words independently and emits no tokens
    for the whitespace. Each distinct word is then encoded only once, which is several times faster.
    """

    path: str
    end_id: int
    drops_white_space: bool = False

    def broadcast(self, spark: SparkSession) -> Broadcast:
        """Broadcast an ``Encoder`` so that executors do not need access to the tokenizer file."""
        return broadcast_object(
            spark, Encoder(Path(self.path).read_text(encoding="utf-8"), self)
        )


def tokenize_into_pieces(
    documents: DataFrame, vocabulary: Vocabulary, max_length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Tokenize each ``text``, append the end id, and split into pieces of ``max_length`` (the last may be shorter).

    Each output row has ``doc_id``, the ``piece`` index, its ``start`` token offset in the document, its ``length``,
    and ``ids`` packed as little-endian uint32. Null text is treated as empty and yields only the end id. Every row is
    encoded, even if its ``doc_id`` is null or duplicated. Other columns are ignored.
    """
    encode_partition = partial(
        encode_pieces, vocabulary.broadcast(documents.sparkSession), max_length
    )
    return prepare_encoder_input(documents).mapInArrow(
        encode_partition, from_arrow_schema(PIECE_SCHEMA)
    )


def prepare_encoder_input(documents: DataFrame) -> DataFrame:
    """Select the input columns for ``encode_pieces``. Invalid UTF-8 bytes become replacement characters."""
    text = make_valid_utf8(coalesce(col("text").cast("string"), lit("")))
    return documents.select(col("doc_id").cast("long"), text.alias("text"))


def encode_pieces(
    encoder: Broadcast, max_length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Tokenize and split the documents of one partition for ``tokenize_into_pieces``."""
    for documents in (
        batch[rows]
        for batch in batches
        for rows in arrays.slices_by_bytes(batch["text"])
    ):
        ids, doc_offsets = encoder.value.encode(documents["text"])
        piece_counts = -(-np.diff(doc_offsets) // max_length)
        doc_indices = arrays.parent_indices(piece_counts)
        piece_indices = arrays.concat_ranges(0, piece_counts)
        piece_offsets = np.append(
            doc_offsets[doc_indices] + piece_indices * max_length, len(ids)
        )
        columns = {
            "doc_id": documents["doc_id"].take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": piece_indices * max_length,
            "length": np.diff(piece_offsets),
            "ids": arrays.binary_column(ids, piece_offsets * ID_TYPE.itemsize),
        }
        yield pa.record_batch(columns, schema=PIECE_SCHEMA)


class Encoder:
    """A tokenizer that caches the ids of the first words it sees, which include nearly all frequent words."""

    def __init__(self, tokenizer_json: str, vocabulary: Vocabulary):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.vocabulary = vocabulary
        self.known: dict[bytes, bytes] = {}

    @property
    def largest_id(self) -> int:
        """The upper bound on token ids in an encoded document."""
        return max(self.vocabulary.end_id, *self.tokenizer.get_vocab().values())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with the end id after each text, and the offsets delimiting the texts."""
        ids, offsets = (
            self._by_word(texts)
            if self.vocabulary.drops_white_space
            else self._whole(texts.to_pylist())
        )
        return np.insert(ids, offsets[1:], self.vocabulary.end_id), offsets + np.arange(
            len(offsets)
        )

    def _whole(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        id_lists = [
            encoding.ids
            for encoding in self.tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]
        return np.fromiter(
            chain.from_iterable(id_lists), ID_TYPE
        ), arrays.sizes_to_offsets(list(map(len, id_lists)))

    def _by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten().dictionary_encode()
        unique_words = (
            words.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False).tolist()
        )
        encoded = list(map(self.known.get, unique_words))
        cache_misses = [i for i, ids in enumerate(encoded) if ids is None]
        for batch_start in range(0, len(cache_misses), _WORDS_PER_CALL):
            indices = cache_misses[batch_start : batch_start + _WORDS_PER_CALL]
            for i, ids in zip(
                indices, self._new_words([unique_words[i].decode() for i in indices])
            ):
                encoded[i] = ids
        self.known.update(
            (unique_words[i], encoded[i])
            for i in cache_misses[: MAX_CACHED_WORDS - len(self.known)]
        )
        data, byte_offsets = arrays.flatten_bytes(
            pa.array(encoded, pa.large_binary()).take(words.indices)
        )
        word_offsets = arrays.sizes_to_offsets(word_lists.value_lengths().to_numpy())
        return (
            np.frombuffer(data, ID_TYPE),
            byte_offsets[word_offsets] // ID_TYPE.itemsize,
        )

    def _new_words(self, words: list[str]) -> list[bytes]:
        """Return the packed token ids of each word.

        Encoding one separator-joined string is faster than encoding the words individually, which is the fallback
        when the result cannot be split reliably, such as when a word contains the separator.
        """
        ids, _ = self._whole([f" {_SEPARATOR} ".join(["", *words, ""])])
        separator_positions = np.flatnonzero(ids == ids[:1])
        if (
            len(separator_positions) == len(words) + 1
            and len(self._whole([_SEPARATOR])[0]) == 1
        ):
            starts, ends = separator_positions[:-1] + 1, separator_positions[1:]
        else:
            ids, offsets = self._whole(words)
            starts, ends = offsets[:-1], offsets[1:]
        data, itemsize = ids.tobytes(), ID_TYPE.itemsize
        return [
            data[start:end]
            for start, end in zip(
                (starts * itemsize).tolist(), (ends * itemsize).tolist()
            )
        ]
