"""Detect and remove benchmark passages in training documents using a generalized suffix automaton.

Texts are tokenized into words: runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A match
counts once it is ``min_words`` long or covers ``min_coverage`` of its item, whichever is shorter. An item's n-grams
of that length are called its windows.

The automaton is broadcast and the documents are scanned map-side. A benchmark too large for one automaton is split
into shards of bounded size, with one pass per shard.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    octet_length,
    pmod,
    sha2,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from crosstally.llm import arrays
from crosstally.llm.cluster import broadcast_object, materialize
from crosstally.llm.columns import (
    text_bytes,
    text_udf,
    temp_column_name,
    with_struct_fields,
)
from crosstally.llm.suffix_automaton import SuffixAutomaton

MIN_WORDS = 10

# An automaton uses roughly 100 times the size of its items in memory.
PART_BYTES = 2**20

_IS_WORD_BYTE = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))

_SPAN_TYPE = pa.struct({"start": pa.int64(), "end": pa.int64()})
_FINDINGS_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "n_hit": pa.int64(),
        "longest_match": pa.int64(),
        "item_ids": pa.list_(pa.string()),
        "spans": pa.list_(_SPAN_TYPE),
        "remainder": pa.binary(),
    }
)


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    min_words: int = MIN_WORDS,
    min_coverage: float = 1.0,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Annotate documents with the overlap between their ``text`` and ``benchmark`` (``item_id``, ``text``).

    Adds these columns, replacing any with the same names: ``n_words``; ``n_hit``, the number of words inside a matched
    window; ``longest_match`` in words, or 0; the sorted ``item_ids`` as strings; the matched ``spans`` as UTF-8 byte
    offsets; and ``clean_text``, the text with those spans removed.

    Each row is evaluated independently. Null text has no words, and an item without words has no windows. Rows with
    the same ``item_id`` count as one item. An item with a null ID still matches but is omitted from ``item_ids``.
    """
    findings_col = temp_column_name()
    annotated_df = _with_findings(
        documents, benchmark, findings_col, min_words, min_coverage, part_bytes
    )
    annotated_df = with_struct_fields(
        annotated_df,
        col(findings_col),
        ["n_words", "n_hit", "longest_match", "item_ids", "spans"],
    )
    return annotated_df.withColumn("clean_text", _clean_text(findings_col)).drop(
        findings_col
    )


def decontaminate(
    documents: DataFrame,
    benchmark: DataFrame,
    min_words: int = MIN_WORDS,
    min_coverage: float = 1.0,
    max_hit_share: float = 0.5,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Remove the spans detected by ``find_contamination`` from each document, without adding columns.

    A document is dropped if the fraction of matched words exceeds ``max_hit_share``; with 0, any match drops it.
    """
    findings_col = temp_column_name()
    annotated_df = _with_findings(
        documents, benchmark, findings_col, min_words, min_coverage, part_bytes
    )
    filtered_df = annotated_df.where(
        col(findings_col)["n_hit"] <= max_hit_share * col(findings_col)["n_words"]
    )
    return filtered_df.withColumn("text", _clean_text(findings_col)).drop(findings_col)


def _clean_text(findings_col: str) -> Column:
    return coalesce(col(findings_col)["remainder"].cast("string"), col("text"))


def _with_findings(
    documents: DataFrame,
    benchmark: DataFrame,
    findings_col: str,
    min_words: int,
    min_coverage: float,
    part_bytes: int,
) -> DataFrame:
    """Add the findings as ``findings_col``. Between passes, only findings for texts with a match are materialized."""
    if min_words < 1 or not 0 < min_coverage <= 1:
        raise ValueError(
            "A match needs a word, and its coverage must lie above 0 and not above 1."
        )
    items = benchmark.select(
        col("item_id").cast("string"), text_bytes().alias("text")
    ).distinct()
    num_shards = math.ceil(
        (items.agg(F.sum(octet_length("text") + 1)).first()[0] or 1) / part_bytes
    )
    digest = sha2(text_bytes(), 256)
    key_col = temp_column_name()
    annotated_df = documents.withColumn(
        findings_col, lit(None).cast(from_arrow_type(_FINDINGS_TYPE))
    )
    for shard in range(num_shards):
        shard_items = items.where(
            pmod(xxhash64("item_id", "text"), lit(num_shards)) == shard
        ).collect()
        matcher = broadcast_object(
            documents.sparkSession,
            _BenchmarkMatcher(shard_items, min_words, min_coverage),
        )
        scan_udf = text_udf(
            lambda texts, prior, matcher=matcher: matcher.value.scan(texts, prior),
            _FINDINGS_TYPE,
        )
        annotated_df = annotated_df.withColumn(
            findings_col, scan_udf(text_bytes(), col(findings_col))
        )
        if shard < num_shards - 1:
            # Salt the join key to avoid skew from heavily duplicated texts.
            join_key = struct(
                digest.alias("digest"),
                pmod(xxhash64("doc_id"), lit(2**16)).alias("lane"),
            )
            hits_df = annotated_df.where(col(findings_col)["n_hit"] > 0).select(
                join_key.alias(key_col), findings_col
            )
            hits_df = materialize(hits_df.dropDuplicates([key_col]))
            matcher.destroy()
            annotated_df = documents.join(
                hits_df, join_key == col(key_col), "left"
            ).drop(key_col)
    return annotated_df


def _tokenize_words(
    text: bytes, offsets: np.ndarray
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the normalized words of the concatenated texts, with their start and end byte offsets."""
    is_word_byte = np.frombuffer(text.translate(_IS_WORD_BYTE), bool)
    starts, ends = arrays.find_runs(is_word_byte, offsets)
    word_bytes = np.frombuffer(text.lower(), np.uint8)[is_word_byte]
    return (
        arrays.binary_column(word_bytes, arrays.sizes_to_offsets(ends - starts)),
        starts,
        ends,
    )


class _BenchmarkMatcher:
    """Matches texts against benchmark items using a suffix automaton.

    ``windows[state]`` lists the length and item IDs of the windows that end in that state.
    """

    def __init__(
        self, items: list[tuple[str | None, bytes]], min_words: int, min_coverage: float
    ):
        text, offsets = arrays.flatten_bytes(
            pa.array([text for _, text in items], pa.binary())
        )
        words, starts, _ = _tokenize_words(text, offsets)
        encoded = words.dictionary_encode()
        item_ends = np.searchsorted(starts, offsets[1:])
        sequences = [
            word_ids.tolist()
            for word_ids in np.split(encoded.indices.to_numpy(), item_ends)
        ]
        self.vocabulary = encoded.dictionary
        self.automaton = SuffixAutomaton(sequences)

        coverage = Fraction(min_coverage).limit_denominator(10**6)
        state_windows = defaultdict(lambda: defaultdict(set))
        for (item_id, _), sequence in zip(items, sequences):
            window_size = min(min_words, math.ceil(coverage * len(sequence)))
            for state, match_length in self.automaton.match(sequence, window_size):
                if match_length == window_size:
                    state_windows[state][window_size].add(item_id)
        self.shortest = min(
            (size for sizes in state_windows.values() for size in sizes),
            default=min_words,
        )
        self.windows = [()] * len(self.automaton.link)
        for state in np.argsort(self.automaton.longest)[1:].tolist():
            self.windows[state] = self.windows[self.automaton.link[state]] + tuple(
                state_windows.get(state, {}).items()
            )

    def scan(self, texts: pa.Array, prior_findings: pa.Array) -> pa.Array:
        """Return the findings for each text, merged with its ``prior_findings`` from earlier shards."""
        text, offsets = arrays.flatten_bytes(texts)
        words, starts, ends = _tokenize_words(text, offsets)
        word_offsets = np.searchsorted(starts, offsets)
        is_hit = np.zeros(len(words), bool)
        longest = np.zeros(len(texts), np.int64)
        items_by_row = defaultdict(set)
        for row in np.flatnonzero(prior_findings.is_valid()).tolist():
            prior = prior_findings[row].as_py()
            longest[row], items_by_row[row] = prior["longest_match"], set(
                prior["item_ids"]
            )
            for span in prior["spans"]:
                is_hit[
                    slice(
                        *np.searchsorted(
                            starts, offsets[row] + [span["start"], span["end"]]
                        )
                    )
                ] = True
        for row, end, match_length, window_size, item_ids in self._occurrences(
            words, word_offsets
        ):
            is_hit[end - window_size : end] = True
            longest[row] = max(longest[row], match_length)
            items_by_row[row] |= item_ids

        run_starts, run_ends = arrays.find_runs(is_hit, word_offsets)
        span_offsets = np.searchsorted(run_starts, word_offsets)
        span_starts = starts[run_starts]
        span_ends = ends[run_ends - 1]
        row_starts = offsets[:-1].repeat(np.diff(span_offsets))
        remainders = [None] * len(texts)
        item_lists = [[]] * len(texts)
        for row, item_ids in items_by_row.items():
            row_spans = slice(span_offsets[row], span_offsets[row + 1])
            gaps = zip(
                [offsets[row], *span_ends[row_spans]],
                [*span_starts[row_spans], offsets[row + 1]],
            )
            remainders[row] = b"".join(text[start:end] for start, end in gaps)
            item_lists[row] = sorted(item_ids - {None})
        return arrays.struct_column(
            n_words=np.diff(word_offsets),
            n_hit=arrays.range_sums(is_hit, word_offsets),
            longest_match=longest,
            item_ids=pa.array(item_lists, pa.list_(pa.string())),
            spans=arrays.list_column(
                arrays.struct_column(
                    start=span_starts - row_starts, end=span_ends - row_starts
                ),
                span_offsets,
            ),
            remainder=pa.array(remainders, pa.binary()),
        )

    def _occurrences(
        self, words: pa.Array, word_offsets: np.ndarray
    ) -> Iterator[tuple[int, int, int, int, set]]:
        """Yield the row, end position, match length, window size and item IDs of each window occurrence.

        An out-of-vocabulary word resets the automaton, so only runs of known words long enough to contain a window
        are scanned.
        """
        word_ids = pc.index_in(words, self.vocabulary).fill_null(-1).to_numpy()
        starts, ends = arrays.find_runs(word_ids >= 0, word_offsets)
        fits_window = ends - starts >= self.shortest
        rows = np.searchsorted(word_offsets, starts[fits_window], "right") - 1
        for row, start, end in zip(
            rows.tolist(), starts[fits_window].tolist(), ends[fits_window].tolist()
        ):
            for match_end, (state, match_length) in enumerate(
                self.automaton.match(word_ids[start:end].tolist()), start + 1
            ):
                for window_size, item_ids in self.windows[state]:
                    if window_size <= match_length:
                        yield row, match_end, match_length, window_size, item_ids
