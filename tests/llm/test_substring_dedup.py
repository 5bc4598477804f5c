import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from crosstally.llm import queries, substring_dedup
from crosstally.llm.arrays import sizes_to_offsets
from crosstally.llm.blocks import Blocks, row_hash
from crosstally.llm.substring_dedup import (
    find_duplicate_substrings,
    remove_duplicate_substrings,
)
from crosstally.llm.suffix_sort import Suffixes, sort_suffixes
from crosstally.llm.windows import find_repeated_windows, build_segments
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    documents,
    apply_random_edits,
    sorted_rows,
    prose,
    with_conflicting_columns,
)


def brute_force_dedup(rows, length):
    seen, result = set(), []
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        data = (text or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                duplicate_mask[start : start + length] = b"\1" * length
            seen.add(data[start : start + length])
        deduped = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        result.append(
            (
                doc_id,
                len(data),
                [match.span() for match in re.finditer(b"\1+", duplicate_mask)],
                deduped,
            )
        )
    return sorted_rows(result)


def run_dedup(spark, rows, length, **options):
    result = find_duplicate_substrings(
        documents(spark, rows), length, **options
    ).collect()
    return sorted_rows(
        (row.doc_id, row.n_bytes, list(map(tuple, row.spans)), bytes(row.kept))
        for row in result
    )


@settings(deadline=None, max_examples=150)
@given(
    st.lists(
        st.sampled_from([b"a", b"b", b"\0", b"\xff", b"ab" * 20, b"a" * 33]),
        max_size=30,
    ),
    st.integers(1, 70),
)
def test_sorts_suffixes_lexicographically(parts, depth):
    text = b"".join(parts)
    starts = np.arange(max(len(text) - depth + 1, 0))
    order, differs = sort_suffixes(
        Suffixes(text, starts, np.full(len(starts), depth)), np.zeros(len(starts), int)
    )
    expected = sorted(text[start : start + depth] for start in starts)
    assert sorted(order) == list(starts)
    assert [text[start : start + depth] for start in order] == expected
    assert list(differs) == [
        i == 0 or expected[i] != expected[i - 1] for i in range(len(expected))
    ]


@settings(deadline=None, max_examples=150)
@given(st.lists(st.text("ab", max_size=60), max_size=6), st.integers(1, 20))
def test_repeated_windows_do_not_cross_passage_boundaries(passages, length):
    text = "".join(passages).encode()
    offsets = sizes_to_offsets([len(passage) for passage in passages])
    starts = [
        start
        for begin, end in zip(offsets, offsets[1:])
        for start in range(begin, end - length + 1)
    ]
    windows = [text[start : start + length] for start in starts]
    expected = [start for i, start in enumerate(starts) if windows[i] in windows[:i]]
    assert (
        list(
            np.flatnonzero(
                find_repeated_windows(
                    text, build_segments(text, offsets, length), length
                )
            )
        )
        == expected
    )


def test_matches_hand_computed_example(spark):
    rows = [
        (2, "xxABCDyy"),
        (1, "ABCDE"),
        (3, "zzzzzz"),
        (4, "AB"),
        (5, "CDE"),
        (6, None),
        (7, "BCDEABCD"),
    ]
    assert run_dedup(spark, rows, 4) == [
        (1, 5, [], b"ABCDE"),
        (2, 8, [(2, 6)], b"xxyy"),
        (3, 6, [(1, 6)], b"z"),
        (4, 2, [], b"AB"),
        (5, 3, [], b"CDE"),
        (6, 0, [], b""),
        (7, 8, [(0, 8)], b""),
    ]


@pytest.mark.parametrize("length", [12, 100])
def test_matches_brute_force_with_duplicates_skew_and_edge_cases(
    spark, many_partitions, monkeypatch, length
):
    monkeypatch.setattr(substring_dedup, "SEGMENTS_PER_HOME", 6)
    monkeypatch.setattr(substring_dedup, "SEGMENTS_PER_LANE", 10)
    rng = random.Random(length)
    original = prose(rng, 120)
    line = prose(rng, 11)
    passage = prose(rng, 30)
    texts = [original] * 60 + [apply_random_edits(rng, original, 3) for _ in range(60)]
    texts += [
        f"{prose(rng, 20)} {rng.choice([line, passage])} {prose(rng, 20)}"
        for _ in range(200)
    ]
    texts += [
        None,
        "",
        "é" * 300,
        "ab " * 500,
        original[:99],
        original[:100],
        prose(rng, 20_000) + original,
    ]
    rng.shuffle(texts)
    rows = [
        *enumerate(texts, -5),
        (7, passage),
        (8, texts[13]),
        (None, original),
        (None, None),
    ]
    rows += [(-9, apply_random_edits(rng, original, 2)) for _ in range(10)]
    hash_ordered_rows = documents(spark, rows).orderBy(row_hash()).collect()
    assert run_dedup(spark, rows, length, block_bytes=4000) == brute_force_dedup(
        hash_ordered_rows, length
    )


def test_null_id_rows_are_distributed_across_blocks(spark):
    blocks = Blocks.of(
        documents(spark, [(None, str(i)) for i in range(800)]), block_bytes=2**20
    )
    assert max(size for _, size in blocks.rows.groupBy("block").count().collect()) < 150


def test_removal_preserves_schema_and_utf8_boundaries(spark):
    rows = [(1, "abcdé"), (2, "-abcdè-"), (3, "abcdé"), (4, None), (5, "")]
    df = with_conflicting_columns(documents(spark, rows))
    actual_df = remove_duplicate_substrings(df, 5)
    assert actual_df.dtypes == df.dtypes
    expected = [(1, "abcdé"), (2, "--"), (4, None), (5, "")]
    assert sorted_rows(actual_df.collect()) == [
        (*row, *CONFLICTING_COLUMN_NAMES) for row in expected
    ]


def test_empty_table(spark):
    assert run_dedup(spark, [], 100) == []
    assert remove_duplicate_substrings(documents(spark, [])).collect() == []


def test_query_matches_brute_force_and_shuffles_texts_once(
    spark, sample_dir, sample_rows
):
    expected = [
        (
            doc_id,
            size,
            size - len(deduped),
            len(spans),
            hashlib.sha256(deduped).hexdigest(),
        )
        for doc_id, size, spans, deduped in brute_force_dedup(
            sample_rows("documents", "doc_id", "text"), 100
        )
    ]
    actual_df = queries.suffix_array_dedup(spark, sample_dir)
    assert sorted_rows(actual_df.collect()) == sorted_rows(expected)
    assert (
        actual_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("ReusedExchange")
        == 2
    )
