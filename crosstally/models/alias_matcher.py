"""Train an alias-to-name matcher on the existing mapping and predict an email for each unmapped alias.

Aliases and names are both reduced to blocking keys (the ``clue`` column), such as initial and surname. Each key has a
global variant and one per unit whose sheets contain the name. A key's weight is the inverse of the number of people
who have it. Every candidate is scored on all keys it shares with the alias, and a logistic regression learns a
coefficient for each kind of key.

Candidates are generated by blocking, and always include the top-scoring person among those who share a key. Every
strong match is a candidate: an exact or near-exact spelling, or the same given name plus one more word. So is everyone
with multiple names or units, since each may match different keys. For anyone else, one shared key implies all the
others. Coefficients are non-negative, so that block's smallest email scores at least as high and wins ties.

A common name may be shared by thousands of people with multiple names. In such an oversized block, they are candidates
only if they could outscore a block's smallest email: they must match both given name and surname, or the surname
within a unit.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_sort,
    avg,
    col,
    concat_ws,
    count,
    count_if,
    create_map,
    desc,
    explode,
    expr,
    get,
    length,
    lit,
    lower,
    overlay,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    substring,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from crosstally.functions.cells import cells_from
from crosstally.functions.text import given_name_first, normalize_unicode
from crosstally.models.linear import fit_logistic
from crosstally.operators.identities import find_unmapped_aliases
from crosstally.operators.joins import join_lookup, pair_up, union_all
from crosstally.operators.mapping import get_alias_links
from crosstally.operators.normalize import named
from crosstally.operators.ranking import top_n_per_group
from crosstally.operators.sheets import PrimarySheets, SecondarySheets
from crosstally.workspace import checkpoint, checkpoint_all

# An alias is held out for evaluation if the number of its first mapping line is divisible by this.
HOLDOUT_MODULUS = 5
MIN_SCORE = 0.02

_STRONG_MATCH_KINDS = (
    "whole_name",
    "words_in_any_order",
    "all_but_one_letter",
    "given_name_and_word",
)
# A block is oversized (``is_crowded``) if more than this many of its members have multiple names or units.
_MAX_BLOCK_SIZE = 4
# Cross given names with surnames for people with up to this many names. Anyone with more is blocked on surname only.
_MAX_CROSS_MATCH_NAMES = 16


def predict_emails(
    primary: PrimarySheets, secondary: SecondarySheets, mapping: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the most likely ``email`` and its ``score`` per held-out or unmapped alias, and one row of metrics."""
    people, alias_units, unmapped = checkpoint_all(
        named(primary.lines()).select("email", "full_name", "unit_id").distinct(),
        secondary.lines().select("alias", "unit_id").distinct(),
        find_unmapped_aliases(secondary, mapping).select(
            "alias", lit("unmapped").alias("origin")
        ),
    )
    origin = when(F.min("ord") % HOLDOUT_MODULUS == 0, "held_out").otherwise("training")
    aliases = (
        mapping.dropna(subset="alias")
        .groupBy("alias")
        .agg(origin.alias("origin"))
        .unionByName(unmapped)
    )
    is_training = col("origin") == "training"

    features = checkpoint(
        _build_match_features(aliases.join(alias_units, "alias", "left"), people)
    )
    links = get_alias_links(mapping).withColumn("is_linked", lit(True))
    training_df = features.where(is_training).join(links, ["alias", "email"], "left")
    feature_cols = [
        col(name)
        for name in features.columns
        if name not in ("alias", "origin", "email")
    ]
    score = fit_logistic(
        training_df, feature_cols, col("is_linked").isNotNull(), non_negative=True
    )

    scored = features.where(~is_training).select("alias", "email", score.alias("score"))
    above_threshold = scored.where(col("score") >= MIN_SCORE)
    best_matches = top_n_per_group(
        above_threshold, ["alias"], [desc("score"), "email"], 1
    ).drop("rank_no")
    predictions = checkpoint(
        aliases.where(~is_training).join(best_matches, "alias", "left")
    )
    return predictions, _compute_holdout_accuracy(
        predictions,
        join_lookup(links, people.select("email").distinct(), "email", "left_semi"),
    )


def _compute_holdout_accuracy(predictions: DataFrame, links: DataFrame) -> DataFrame:
    """Compute accuracy over held-out aliases linked to a known person. Any linked email counts as correct."""
    labeled = predictions.where("origin = 'held_out'").join(
        links.withColumnRenamed("email", "linked_email"), "alias"
    )
    outcomes = labeled.groupBy("alias").agg(
        expr("bool_or(email <=> linked_email)").alias("is_right")
    )
    return outcomes.agg(
        count("*").alias("held_out_aliases"),
        avg(col("is_right").cast("int")).alias("accuracy"),
    )


def _build_match_features(aliases: DataFrame, people: DataFrame) -> DataFrame:
    """Build features per alias and candidate email: the weight of the rarest shared key of each kind and scope."""
    key_exprs = _blocking_key_expressions()
    alias = given_name_first(col("alias"))
    person_keys = _extract_blocking_keys(people, col("full_name"), key_exprs).groupBy(
        "clue", "kind", "email"
    )
    person_keys = checkpoint(person_keys.agg(F.min("in_unit").alias("local")))
    blocks = person_keys.groupBy("clue").agg(
        F.min("email").alias("email"), (1 / count("*")).alias("weight")
    )
    alias_keys = _extract_blocking_keys(aliases, alias, key_exprs).select(
        "alias", "origin", "clue", "kind", "in_unit"
    )
    alias_keys = checkpoint(
        join_lookup(alias_keys, blocks.hint("merge"), "clue", "inner")
    )

    pair_cols = ["alias", "origin", "email"]
    feature_exprs = {
        f"{kind}_{'in_unit' if in_unit else 'anywhere'}": when(
            (col("kind") == kind) & (col("in_unit") == in_unit), col("weight")
        ).otherwise(0.0)
        for kind in key_exprs
        for in_unit in (False, True)
    }
    max_weights = [F.max(name).alias(name) for name in feature_exprs]

    # Single-person blocks are already covered by the block's smallest email.
    ambiguous_keys = alias_keys.where("weight < 1").drop("email")
    matches = union_all(
        [
            alias_keys,
            pair_up(_scored_singly(person_keys), ambiguous_keys, "clue"),
            _match_across_names(person_keys, ambiguous_keys),
        ]
    )
    candidates = checkpoint(
        matches.withColumns(feature_exprs).groupBy(*pair_cols).agg(*max_weights)
    )
    # Strong-match blocks were fully expanded above, so only the weak keys still need to be looked up.
    weak_keys = join_lookup(
        candidates.select("alias", "email"),
        ambiguous_keys.where(~_is_strong_match()).hint("merge"),
        "alias",
        "inner",
    )
    weak_matches = weak_keys.join(
        person_keys.where(~_is_strong_match()).hint("merge"),
        ["email", "clue"],
        "left_semi",
    )
    return (
        union_all([candidates, weak_matches.withColumns(feature_exprs)])
        .groupBy(*pair_cols)
        .agg(*max_weights)
    )


def _scored_singly(person_keys: DataFrame) -> DataFrame:
    """Return the block members that must be scored individually because the smallest email cannot represent them.

    Belonging to multiple units matters only in unit-scoped (``local``) blocks.
    """
    multi_name_keys = _get_multi_name_keys(person_keys)
    block_flags = multi_name_keys.groupBy("clue").agg(
        (count("*") > _MAX_BLOCK_SIZE).alias("is_crowded")
    )
    match_by_surname = (col("kind") == "surname") & (
        col("local") | (col("names") > _MAX_CROSS_MATCH_NAMES)
    )
    eligible_keys = join_lookup(
        multi_name_keys, block_flags.hint("merge"), "clue", "inner"
    ).where(~col("is_crowded") | match_by_surname)
    return (
        person_keys.where(_is_strong_match())
        .select("clue", "email")
        .union(checkpoint(eligible_keys.select("clue", "email")))
    )


def _match_across_names(person_keys: DataFrame, alias_keys: DataFrame) -> DataFrame:
    """Pair each alias with multi-name people who have both its given name and surname, possibly in different names."""

    def build_composite_keys(keys: DataFrame, *id_cols: str) -> DataFrame:
        given_names, surnames = (
            keys.where(col("kind") == kind).select(*id_cols, col("clue").alias(kind))
            for kind in ("given_name", "surname")
        )
        name_pairs = given_names.join(surnames.hint("merge"), list(id_cols))
        return name_pairs.select(
            *id_cols, xxhash64("given_name", "surname").alias("both")
        ).distinct()

    people = _get_multi_name_keys(person_keys).where(
        ~col("local") & (col("names") <= _MAX_CROSS_MATCH_NAMES)
    )
    aliases = alias_keys.where("NOT in_unit").distinct()
    return pair_up(
        *checkpoint_all(
            build_composite_keys(people, "email"),
            build_composite_keys(aliases, "alias", "origin"),
        ),
        "both",
    )


def _get_multi_name_keys(person_keys: DataFrame) -> DataFrame:
    """Return the weak keys of people with multiple ``names``, and the unit-scoped ones of people in multiple units."""
    people = person_keys.where("kind = 'given_name_and_surname'").groupBy("email")
    name_counts = people.agg(
        count_if(~col("local")).alias("names"), count_if("local").alias("local_names")
    )
    multi_name_people = name_counts.where("names > 1 OR local_names > 1").hint("merge")
    return join_lookup(
        person_keys.where(~_is_strong_match()), multi_name_people, "email", "inner"
    ).where("names > 1 OR local")


def _is_strong_match() -> Column:
    return col("kind").isin(*_STRONG_MATCH_KINDS)


def _extract_blocking_keys(
    df: DataFrame, name: Column, key_exprs: dict[str, Column]
) -> DataFrame:
    """Explode each name into one row per blocking key, ignoring accents, parenthesized text and quoted nicknames."""
    normalized = regexp_replace(
        lower(normalize_unicode(name, "NFKD")), r'\p{M}|\([^()]*\)|"[^"]*"', ""
    )
    keys_by_kind = create_map(
        *(part for kind, keys in key_exprs.items() for part in (lit(kind), keys))
    )
    return (
        df.withColumn("words", regexp_extract_all(normalized, lit(r"[\p{L}\p{N}]+"), 0))
        .withColumn("letters", array_join("words", ""))
        .select(
            *df.columns,
            explode(when(size("words") > 0, keys_by_kind)).alias("kind", "texts"),
        )
        .withColumn("text", explode("texts"))
        .withColumn("in_unit", explode(lit([False, True])))
        .withColumn(
            "clue", xxhash64("kind", "text", when(col("in_unit"), col("unit_id")))
        )
    )


def _blocking_key_expressions() -> dict[str, Column]:
    letters = col("letters")
    given_name = get("words", 0)
    surname = try_element_at("words", lit(-1))
    return {
        "whole_name": array(letters),
        "words_in_any_order": array(array_join(array_sort("words"), " ")),
        "given_name_and_word": transform(
            cells_from("words", 2), lambda word: concat_ws(" ", given_name, word)
        ),
        "given_name_and_surname": array(concat_ws(" ", given_name, surname)),
        "initial_and_surname": array(
            concat_ws(" ", substring(given_name, 1, 1), surname)
        ),
        "surname": array(surname),
        "given_name": array(given_name),
        "all_but_one_letter": transform(
            sequence(lit(1), length(letters) + 1),
            lambda pos: overlay(letters, lit(""), pos, lit(1)),
        ),
    }
