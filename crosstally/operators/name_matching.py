"""Fuzzy-match unmapped aliases to people by the edit distance between their names."""

from collections import defaultdict, deque
from collections.abc import Iterator
from itertools import combinations, groupby, islice, product
from operator import attrgetter

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    left,
    length,
    levenshtein,
    lit,
    overlay,
    right,
    sequence,
    substr,
    xxhash64,
)

from crosstally.functions.text import normalize_text, given_name_first
from crosstally.operators.clusters import connected_components
from crosstally.operators.joins import (
    PAIRS_PER_LANE,
    join_lookup,
    estimate_join_fanout,
    pair_up,
    union_all,
)
from crosstally.operators.ranking import with_row_number, top_n_per_group
from crosstally.workspace import checkpoint, checkpoint_all

MAX_EDIT_DISTANCE = 2

# More segments mean more blocking keys per name, but fewer names per key.
_NUM_SEGMENTS = 8


def fuzzy_match_names(query_df: DataFrame, reference_df: DataFrame) -> DataFrame:
    """Return all pairs of a ``sought`` query and a ``known`` reference within two edits, with their ``distance``."""
    pairs = generate_candidate_pairs(query_df, reference_df).withColumn(
        "distance", levenshtein("sought", "known", MAX_EDIT_DISTANCE)
    )
    return pairs.where(col("distance") >= 0).distinct()


def generate_candidate_pairs(query_df: DataFrame, reference_df: DataFrame) -> DataFrame:
    """Generate candidate pairs for ``fuzzy_match_names``. Pairs may be duplicated, but no match is missed.

    Each reference string is split into segments. Two edits affect at most two segments, so for some choice of two
    omitted segments (gaps), the remainder appears unchanged in the query string, shifted by at most one position per
    gap. These remainders are the blocking keys.

    Names that differ only by a number all share a blocking key. When a key would give a string more candidates than
    it has deletion variants, the join uses those variants instead (symmetric delete): two strings within two edits
    become equal after deleting at most two characters from each.
    """
    index = _with_gap_keys(reference_df, "known", shifts=(0,))
    probes = _with_gap_keys(query_df, "sought", shifts=(-1, 0, 1))
    is_hot_key = (col("lanes") > 1) & (
        col("lanes") * PAIRS_PER_LANE > F.pow(col("length") / 2, 4)
    )
    keys = estimate_join_fanout(index, probes, "gap_key", "length")
    keys = checkpoint(keys.select("gap_key", "lanes", is_hot_key.alias("is_crowded")))
    index, probes = index.drop("length"), probes.drop("length")
    pairs = pair_up(
        index, probes, "gap_key", keys.where("NOT is_crowded").drop("is_crowded")
    )
    if not keys.where("is_crowded").isEmpty():
        hot_key_dfs = (
            join_lookup(df, keys.where("is_crowded"), "gap_key", "left_semi")
            for df in (index, probes)
        )
        deletion_variants = checkpoint_all(
            *map(_with_deletion_variants, hot_key_dfs, ("known", "sought"))
        )
        pairs = union_all([pairs, pair_up(*deletion_variants, "remnant")])
    return pairs.select("sought", "known")


def suggest_emails(aliases: DataFrame, people: DataFrame, per_alias: int) -> DataFrame:
    """Return the best-matching emails for each ``alias``. ``people`` must have ``email`` and ``full_name`` columns."""
    aliases, people = _normalize_names(aliases, people)
    # Ties in distance are broken by email, so only the first ``per_alias`` emails of each name can qualify.
    candidates = top_n_per_group(
        people.select("known", "email").distinct(), ["known"], ["email"], per_alias
    )
    pairs = join_lookup(
        fuzzy_match_names(aliases, people), candidates, "known", "inner"
    )
    distances = pairs.groupBy("sought", "email").agg(
        F.min("distance").alias("distance")
    )
    top_matches = top_n_per_group(
        distances, ["sought"], ["distance", "email"], per_alias
    )
    return join_lookup(aliases, top_matches, "sought", "inner").select(
        "alias", "rank_no", "email", "distance"
    )


def assign_emails(aliases: DataFrame, people: DataFrame) -> DataFrame:
    """Match aliases one-to-one to ``people``, which must have one row per email.

    The result equals a greedy matching that visits the fuzzy matches in order of distance, alias and email, and
    accepts a pair if both sides are still unassigned. Connected components of the match graph are independent, so
    each is processed separately in a single pass over its sorted pairs. To avoid a cross join between aliases and
    people who share a name, those people are ranked by email (``seat``) and limited to the number of aliases that
    match the name.
    """
    aliases, people = _normalize_names(aliases, people)
    matches = checkpoint(fuzzy_match_names(aliases, people))
    node_id = xxhash64("known")
    components = connected_components(
        matches.select(node_id.alias("a"), xxhash64("sought").alias("b"))
    )
    matches = join_lookup(
        matches.withColumn("node", node_id), components, "node"
    ).withColumn("root", coalesce("root", "node"))
    alias_matches = checkpoint(
        join_lookup(aliases, matches, "sought", "inner").select(
            "root", "known", "distance", "alias"
        )
    )
    alias_counts = alias_matches.groupBy("root", "known").count()
    candidates = with_row_number(
        join_lookup(people, alias_counts, "known", "inner"),
        ["email"],
        "seat",
        within=["known"],
    )
    # The sentinel distance of -1 sorts a component's candidates before its alias matches.
    candidates = candidates.where("seat <= count").select(
        "root", "known", lit(-1).alias("distance"), "email", "full_name"
    )

    def assign_component(component: Iterator[tuple]) -> Iterator[tuple]:
        available, assigned = defaultdict(deque), set()
        for (distance, alias), rows in groupby(
            component, attrgetter("distance", "alias")
        ):
            if distance < 0:
                for candidate in rows:
                    available[candidate.known].append(
                        (candidate.email, candidate.full_name)
                    )
            elif alias not in assigned and (
                queues := [available[row.known] for row in rows if available[row.known]]
            ):
                assigned.add(alias)
                yield alias, *min(
                    queues, key=lambda queue: queue[0]
                ).popleft(), distance

    def assign_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for batch in batches for row in batch.itertuples(index=False))
        assignments = (
            pair
            for _, component in groupby(rows, attrgetter("root"))
            for pair in assign_component(component)
        )
        while pairs := list(islice(assignments, 10_000)):
            yield pd.DataFrame(pairs)

    sorted_df = (
        union_all([alias_matches, candidates])
        .repartition("root")
        .sortWithinPartitions("root", "distance", "alias", "email")
    )
    return sorted_df.mapInPandas(
        assign_partition, "alias STRING, email STRING, full_name STRING, distance INT"
    )


def _normalize_names(aliases: DataFrame, people: DataFrame) -> list[DataFrame]:
    return checkpoint_all(
        aliases.select(
            "alias", normalize_text(given_name_first(col("alias"))).alias("sought")
        ),
        people.select("email", "full_name")
        .dropna()
        .distinct()
        .withColumn("known", normalize_text(col("full_name"))),
    )


def _with_gap_keys(texts: DataFrame, column: str, shifts: tuple[int, ...]) -> DataFrame:
    """Generate a blocking key (``gap_key``) for each pair of gaps and each way the edits may have resized them.

    Each key is specific to reference strings of one ``length``.
    """
    gap_configs = product(
        combinations(range(_NUM_SEGMENTS), 2), product(shifts, repeat=2)
    )
    structs_sql = ", ".join(
        f"struct{gaps + gap_shifts}" for gaps, gap_shifts in gap_configs
    )
    texts = _repartition_distinct(texts, column)
    exploded = texts.selectExpr(
        column,
        f"inline(array({structs_sql})) AS (first_gap, second_gap, first_shift, second_shift)",
    )

    text = col(column)
    first_gap = col("first_gap")
    second_gap = col("second_gap")
    reference_length = length(text) - col("first_shift") - col("second_shift")

    def segment_start(segment: Column) -> Column:
        return (segment * reference_length / _NUM_SEGMENTS).cast("int")

    middle_start = segment_start(first_gap + 1)
    key = xxhash64(
        reference_length,
        first_gap,
        second_gap,
        left(text, segment_start(first_gap)),
        substr(
            text,
            middle_start + col("first_shift") + 1,
            segment_start(second_gap) - middle_start,
        ),
        right(text, reference_length - segment_start(second_gap + 1)),
    )
    return exploded.where(reference_length >= 0).select(
        column, key.alias("gap_key"), reference_length.alias("length")
    )


def _repartition_distinct(texts: DataFrame, column: str) -> DataFrame:
    """Deduplicate the strings and spread them across all partitions. They are small, but each yields hundreds of keys."""
    num_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return texts.select(column).distinct().repartition(num_partitions, xxhash64(column))


def _with_deletion_variants(texts: DataFrame, column: str) -> DataFrame:
    """Return one row per string and distinct variant with up to two characters deleted, hashed as ``remnant``."""
    text, end = col(column), length(column) + 1
    after_first_deletion = overlay(text, lit(""), col("first"), lit(1))
    return (
        _repartition_distinct(texts, column)
        .withColumn("first", explode(sequence(lit(1), end)))
        .withColumn("second", explode(sequence("first", end)))
        .select(
            column,
            xxhash64(
                overlay(after_first_deletion, lit(""), col("second"), lit(1))
            ).alias("remnant"),
        )
        .distinct()
    )
