import hashlib
import math
import random
import re
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from crosstally.llm import queries
from crosstally.llm.decontamination import decontaminate, find_contamination
from crosstally.llm.suffix_automaton import SuffixAutomaton
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    documents,
    sorted_rows,
    with_conflicting_columns,
)


def tokenize_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_decontaminate(rows, items, min_words=10, coverage=1.0):
    ngram_index = defaultdict(set)
    for item_id, text in items:
        if words := tokenize_words(text):
            size = min(min_words, math.ceil(coverage * len(words)))
            for start in range(len(words) - size + 1):
                ngram_index[tuple(words[start : start + size])].add(item_id)
    ngram_sizes = set(map(len, ngram_index))
    result = []
    for doc_id, text in rows:
        words = tokenize_words(text)
        hit_positions = set()
        matched_ids = set()
        for size in ngram_sizes:
            for start in range(len(words) - size + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + size])):
                    hit_positions.update(range(start, start + size))
                    matched_ids |= item_ids
        result.append(
            (
                doc_id,
                len(words),
                len(hit_positions),
                sorted(map(str, matched_ids - {None})),
            )
        )
    return sorted_rows(result)


def benchmark(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


@settings(deadline=None, max_examples=200)
@given(st.lists(st.text("abc", max_size=12), max_size=5), st.text("abcd", max_size=25))
def test_suffix_automaton_finds_longest_match(items, text):
    automaton = SuffixAutomaton(item.encode() for item in items)
    expected = [
        max(
            size
            for size in range(end + 1)
            if not size or any(text[end - size : end] in item for item in items)
        )
        for end in range(1, len(text) + 1)
    ]
    assert [length for _, length in automaton.match(text.encode())] == expected
    assert len(automaton.link) <= 2 * sum(map(len, items)) + 1


def test_find_contamination_matches_known_example(spark):
    items = [(10, "One two three four"), (9, "two, three; four five"), (3, "É")]
    rows = [(1, "é Zero ONE-two three_four? six É"), (2, "one two"), (3, None)]
    result_df = find_contamination(
        documents(spark, rows), benchmark(spark, items), min_words=3
    ).orderBy("doc_id")
    assert [tuple(row)[2:] for row in result_df.collect()] == [
        (8, 5, 4, ["10", "3", "9"], [(8, 26), (32, 34)], "é Zero ? six "),
        (2, 0, 0, [], [], "one two"),
        (0, 0, 0, [], [], None),
    ]


@pytest.mark.parametrize(
    ("part_bytes", "coverage"), [(2**20, 1.0), (150, 1.0), (2**20, 0.5)]
)
def test_edge_cases_and_sharded_benchmark_match_brute_force(
    spark, part_bytes, coverage
):
    rng = random.Random(part_bytes)

    def random_text(num_words):
        return " ".join(rng.choices(["a", "B", "c3", "ñ"], k=num_words))

    items = [(item_id, random_text(rng.randint(4, 14))) for item_id in range(20)]
    items += [
        items[0],
        (1, random_text(9)),
        (None, random_text(5)),
        (30, None),
        (31, "?!"),
        (32, items[2][1]),
    ]
    rows = [(doc_id, random_text(rng.randint(0, 300))) for doc_id in range(60)]
    rows += [
        rows[0],
        (1, random_text(50)),
        (None, items[3][1]),
        (70, None),
        (71, random_text(100_000)),
    ]
    result_df = find_contamination(
        documents(spark, rows), benchmark(spark, items), 6, coverage, part_bytes
    )
    assert sorted_rows(
        result_df.select("doc_id", "n_words", "n_hit", "item_ids").collect()
    ) == brute_force_decontaminate(rows, items, 6, coverage)


@pytest.mark.parametrize(("share", "cut"), [(0.5, [(1, "x y . z")]), (0, [])])
def test_removes_spans_and_drops_documents_above_max_hit_share(spark, share, cut):
    docs_df = with_conflicting_columns(
        documents(spark, [(1, "x y a b. z"), (2, "a b x"), (3, "x"), (4, None)])
    )
    result_df = decontaminate(
        docs_df, benchmark(spark, [(1, "a b")]), max_hit_share=share
    )
    assert result_df.dtypes == docs_df.dtypes
    assert sorted_rows(result_df.collect()) == [
        (*row, *CONFLICTING_COLUMN_NAMES) for row in [*cut, (3, "x"), (4, None)]
    ]


def test_empty_tables(spark):
    assert (
        find_contamination(documents(spark, []), benchmark(spark, [(1, "a")])).collect()
        == []
    )
    assert find_contamination(
        documents(spark, [(1, "a b")]), benchmark(spark, [])
    ).first()[2:4] == (2, 0)


def test_query_matches_brute_force(spark, sample_dir, sample_rows):
    reference_rows = brute_force_decontaminate(
        sample_rows("documents", "doc_id", "text"),
        sample_rows("benchmark", "item_id", "text"),
    )
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(item_ids),
            hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
            n_hit > 0,
        )
        for doc_id, n_words, n_hit, item_ids in reference_rows
    ]
    assert any(row[-1] for row in expected)
    assert sorted_rows(
        queries.benchmark_decontamination(spark, sample_dir).collect()
    ) == sorted_rows(expected)
