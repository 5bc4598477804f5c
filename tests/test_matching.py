"""Test edit-distance matching and clustering against brute-force reference implementations."""

import random

import pytest

from crosstally.operators import joins, name_matching
from crosstally.operators.clusters import connected_components
from crosstally.operators.name_matching import (
    assign_emails,
    fuzzy_match_names,
    suggest_emails,
)
from tests.support.compare import assert_same_rows

ALPHABET = "abé\U0001f600"


def distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def apply_random_edits(rng, text, num_edits):
    for _ in range(num_edits):
        position = rng.randint(0, len(text))
        text = (
            text[:position]
            + rng.choice(["", *ALPHABET])
            + text[position + rng.randint(0, 1) :]
        )
    return text


@pytest.fixture(scope="module")
def crowd():
    """Generate aliases, people and candidate pairs from few distinct names, so many compete for the same matches."""
    rng = random.Random(3)
    aliases = {
        apply_random_edits(rng, "abba ba", rng.randint(0, 3)) + " " * rng.randint(0, 3)
        for _ in range(30)
    }
    people = [
        (
            f"p{i}@example.com",
            apply_random_edits(rng, "abba ba", rng.choice([0, 0, 3, 4])),
        )
        for i in range(24)
    ]
    pairs = (
        (distance(" ".join(alias.split()), " ".join(name.split())), alias, email, name)
        for alias in aliases
        for email, name in people
    )
    return (
        [(alias,) for alias in aliases],
        people,
        sorted(pair for pair in pairs if pair[0] <= 2),
    )


def create_matching_dfs(spark, aliases, people):
    aliases_df = spark.createDataFrame(aliases, "alias string")
    return aliases_df, spark.createDataFrame(people, "email string, full_name string")


@pytest.mark.parametrize("crowded", [False, True])
def test_fuzzy_match_finds_all_close_pairs_at_any_name_length(
    spark, monkeypatch, crowded
):
    if crowded:
        monkeypatch.setattr(joins, "PAIRS_PER_LANE", 2)
        monkeypatch.setattr(name_matching, "PAIRS_PER_LANE", 10**9)
    rng = random.Random(1)
    known_names = {
        "".join(rng.choices(ALPHABET, k=length)) for length in [*range(20)] * 4 + [60]
    }
    query_names = {
        apply_random_edits(rng, name, num_edits)
        for name in sorted(known_names)
        for num_edits in (1, 2, 2, 2, 3)
    }
    candidates = (
        (a, b) for a in query_names for b in known_names if abs(len(a) - len(b)) <= 2
    )
    expected = [
        (a, b, edit_distance)
        for a, b in candidates
        if (edit_distance := distance(a, b)) <= 2
    ]
    matches_df = fuzzy_match_names(
        spark.createDataFrame([(name,) for name in query_names], "sought string"),
        spark.createDataFrame([(name,) for name in known_names], "known string"),
    )
    assert_same_rows(matches_df, expected)


def test_suggest_emails_ranks_people_with_duplicate_names(spark, crowd):
    aliases, people, candidates = crowd
    expected = [
        (alias, rank, email, edit_distance)
        for (alias,) in aliases
        for rank, (edit_distance, _, email, _) in enumerate(
            [pair for pair in candidates if pair[1] == alias][:3], 1
        )
    ]
    assert_same_rows(
        suggest_emails(*create_matching_dfs(spark, aliases, people), per_alias=3),
        expected,
    )


def assign_matches_greedily(candidates):
    assigned = set()
    for edit_distance, alias, email, name in sorted(candidates):
        if not assigned & {alias, email}:
            assigned |= {alias, email}
            yield alias, email, name, edit_distance


def test_assign_emails_matches_sequential_greedy_assignment(spark, crowd):
    aliases, people, candidates = crowd
    assert_same_rows(
        assign_emails(*create_matching_dfs(spark, aliases, people)),
        assign_matches_greedily(candidates),
    )


def test_assign_emails_needs_few_iterations_for_many_similar_names(spark, monkeypatch):
    names = [
        f"worker {first}{second}"
        for first in "abcdefghijklmnopq"
        for second in "abcdefghijklmnopq"
    ]
    random.Random(4).shuffle(names)
    aliases = names[:200]
    people = [(f"p{i}@example.com", name) for i, name in enumerate(names[-200:])]
    candidates = [
        (distance(alias, name), alias, email, name)
        for alias in aliases
        for email, name in people
    ]
    df_class, checkpoints = type(spark.range(1)), []
    monkeypatch.setattr(
        df_class,
        "checkpoint",
        lambda df, original=df_class.checkpoint: checkpoints.append(df) or original(df),
    )
    assigned_df = assign_emails(
        *create_matching_dfs(spark, [(alias,) for alias in aliases], people)
    )
    assert_same_rows(assigned_df, assign_matches_greedily(candidates))
    assert len(checkpoints) < 20


def test_connected_components_handles_long_chain_star_and_random_edges(spark):
    rng = random.Random(2)
    chain = rng.sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((999, node) for node in range(400, 700)),
        (5000, 5000),
    ]
    edges += [(rng.randint(1000, 1200), rng.randint(1000, 1200)) for _ in range(120)]
    components = []
    for edge in map(set, edges):
        overlapping = [component for component in components if component & edge]
        components = [component for component in components if not component & edge] + [
            edge.union(*overlapping)
        ]
    expected = [
        (node, min(component))
        for component in components
        for node in component - {min(component)}
    ]
    assert_same_rows(
        connected_components(spark.createDataFrame(edges, "a long, b long")), expected
    )
