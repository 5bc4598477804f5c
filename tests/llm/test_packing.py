import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from crosstally.llm import queries
from crosstally.llm.histogram_packing import pack_pieces, plan_slots
from crosstally.llm.token_shards import (
    Shard,
    best_fit_decreasing,
    read_segments,
    write_token_shards,
)
from crosstally.llm.tokens import Encoder, Vocabulary, tokenize_into_pieces
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    documents,
    sorted_rows,
    prose,
    with_conflicting_columns,
)

LENGTHS_STRATEGY = st.integers(1, 40).flatmap(
    lambda size: st.tuples(st.just(size), st.lists(st.integers(1, size), max_size=80))
)
EDGE_CASE_FRAGMENTS = [
    "a",
    "B",
    "é",
    "é",
    "́",
    "Σ",
    "İ",
    "'s",
    "'",
    "12",
    "!",
    "\x01",
    "\x1c",
    "\0",
    "😀",
    "漢",
]
EDGE_CASE_FRAGMENTS += [
    " ",
    "\n",
    "\t",
    "\x0b",
    "\x0c",
    "\r",
    "\x85",
    "\xa0",
    " ",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


@pytest.fixture(scope="module")
def encoder():
    vocabulary = queries.load_word_vocabulary()
    return Encoder(Tokenizer.from_file(vocabulary.path).to_str(), vocabulary)


def reference_chunks(rows, vocabulary, size):
    tokenizer = Tokenizer.from_file(vocabulary.path)
    for doc_id, text in rows:
        ids = np.array(
            [
                *tokenizer.encode(text or "", add_special_tokens=False).ids,
                vocabulary.end_id,
            ],
            "<u4",
        )
        for chunk_index, start in enumerate(range(0, len(ids), size)):
            yield doc_id, chunk_index, start, len(ids[start : start + size]), ids[
                start : start + size
            ].tobytes()


def reference_best_fit(lengths, capacity):
    bin_loads = []
    for length in sorted(lengths, reverse=True):
        best_load = max(
            (load for load in bin_loads if load + length <= capacity), default=0
        )
        if best_load:
            bin_loads.remove(best_load)
        bin_loads.append(best_load + length)
    return sorted(bin_loads)


def get_sequence_lengths(placements):
    """Return the sorted token counts of the sequences, asserting that each one's chunks are contiguous."""
    sequence_lengths = defaultdict(int)
    for sequence, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence]
        sequence_lengths[sequence] += length
    return sorted(sequence_lengths.values())


def edge_case_rows():
    rng = random.Random(0)
    rows = [(doc_id, prose(rng, rng.randint(0, 40))) for doc_id in range(150)]
    return [
        *rows,
        rows[5],
        (None, "no id"),
        (200, None),
        (201, " "),
        (202, "a " * 63),
        (203, prose(rng, 5000)),
    ]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=12).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_per_word_encoding_matches_tokenizer(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts))
    expected = [
        [*encoder.tokenizer.encode(text, add_special_tokens=False).ids, 0]
        for text in texts
    ]
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


@settings(deadline=None, max_examples=300)
@given(LENGTHS_STRATEGY)
def test_both_packers_match_reference_best_fit_decreasing(case):
    capacity, lengths = case
    histogram_placements = [
        (first_sequence + i // per_sequence, offset + i % per_sequence * length, length)
        for length, first_rank, end_rank, first_sequence, offset, per_sequence in plan_slots(
            Counter(lengths), capacity
        )
        for i in range(end_rank - first_rank)
    ]
    shard_placements = zip(
        *best_fit_decreasing(np.array(lengths, int), capacity), lengths
    )
    assert (
        get_sequence_lengths(histogram_placements)
        == get_sequence_lengths(shard_placements)
        == reference_best_fit(lengths, capacity)
    )


def test_plan_size_is_bounded_for_large_corpus():
    rng = random.Random(0)
    histogram = {length: rng.randrange(10**9) for length in range(1, 2049)}
    plan = plan_slots(histogram, 2048)
    assert len(plan) < 20_000
    assert sum(slots.end_rank - slots.first_rank for slots in plan) == sum(
        histogram.values()
    )


def test_assigns_chunks_to_best_fit_slots(spark, many_partitions):
    rows = edge_case_rows()
    vocabulary = queries.load_word_vocabulary()
    packed = pack_pieces(
        with_conflicting_columns(
            tokenize_into_pieces(documents(spark, rows), vocabulary, 64)
        ),
        64,
    ).collect()
    expected = list(reference_chunks(rows, vocabulary, 64))
    assert sorted_rows(row[:-2] for row in packed) == sorted_rows(
        (*chunk, *CONFLICTING_COLUMN_NAMES) for chunk in expected
    )
    placements = [(row.sequence_id, row.offset, row.length) for row in packed]
    assert get_sequence_lengths(placements) == reference_best_fit(
        [chunk[3] for chunk in expected], 64
    )


def test_invalid_lengths_get_null_placement(spark):
    rows = [(1, 0, None), (2, 0, 0), (3, 0, 9), (4, 0, 8)]
    packed_df = pack_pieces(
        spark.createDataFrame(rows, "doc_id long, piece int, length long"), 8
    )
    assert [row[3:] for row in sorted(packed_df.collect())] == [(None, None)] * 3 + [
        (0, 0)
    ]


@pytest.mark.parametrize(("end_id", "kind"), [(50256, "uint16"), (70_000, "uint32")])
def test_shards_contain_all_tokens(spark, tmp_path, end_id, kind):
    rows = edge_case_rows()
    vocabulary = Vocabulary(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), end_id
    )
    df = with_conflicting_columns(documents(spark, rows))
    manifest_df = write_token_shards(
        df, vocabulary, str(tmp_path), sequence_length=60, shard_tokens=2000
    )
    segments = read_segments(manifest_df).collect()
    assert sorted_rows(row[:5] for row in segments) == sorted_rows(
        reference_chunks(rows, vocabulary, 60)
    )

    for entry in manifest_df.collect():
        shard = Shard.load(entry.folder)
        placements = sorted(
            (row.sequence, row.offset, row.length)
            for row in segments
            if row.shard == entry.shard
        )
        lengths = [length for _, _, length in placements]
        assert get_sequence_lengths(placements) == reference_best_fit(lengths, 60)
        assert (shard.input_ids.shape, shard.input_ids.dtype) == (
            (entry.sequences, 60),
            kind,
        )
        assert (
            shard.cu_seqlens.tolist() == [0, *np.cumsum(lengths)]
            and entry.tokens == sum(lengths) < 2060
        )
        positions = shard.position_ids()
        assert all(
            positions[row, offset : offset + length].tolist() == list(range(length))
            for row, offset, length in placements
        )


def test_empty_table(spark, tmp_path):
    empty_df = documents(spark, [])
    assert queries.build_packing_plan(empty_df).collect() == []
    assert (
        read_segments(
            write_token_shards(empty_df, queries.load_word_vocabulary(), str(tmp_path))
        ).collect()
        == []
    )


def test_queries_match_tokenizer(spark, sample_dir, sample_rows):
    chunks = reference_chunks(
        sample_rows("documents", "doc_id", "text"), queries.load_word_vocabulary(), 2048
    )
    expected = sorted_rows((*chunk[:4], zlib.crc32(chunk[4])) for chunk in chunks)
    planned = queries.best_fit_packing(spark, sample_dir).collect()
    written = queries.token_id_output(spark, sample_dir).collect()
    assert (
        sorted_rows(row[:5] for row in planned)
        == sorted_rows(row[:5] for row in written)
        == expected
    )
    expected_lengths = reference_best_fit([chunk[3] for chunk in expected], 2048)
    assert (
        get_sequence_lengths(
            (row.sequence_id, row.offset, row.length) for row in planned
        )
        == expected_lengths
    )
    assert (
        max(
            get_sequence_lengths(
                ((row.shard, row.sequence), row.offset, row.length) for row in written
            )
        )
        <= 2048
    )
