"""Detect exact and near-duplicate sheet files, whose hours are double-counted in the report."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    bit_xor,
    call_function,
    col,
    count,
    desc,
    expr,
    floor,
    greatest,
    least,
    lit,
    log2,
    pmod,
    struct,
    to_json,
    when,
    xxhash64,
)

from crosstally.operators.joins import join_lookup, pair_up
from crosstally.operators.normalize import named
from crosstally.operators.sheets import PrimarySheets, Sheets
from crosstally.workspace import checkpoint

# Number of independent 64-bit hashes in a fingerprint.
_NUM_FINGERPRINT_HASHES = 3
# Token ordering: buckets to break ties between equally frequent tokens, and buckets per doubling of frequency.
_TIE_BREAK_BUCKETS = 16
_BUCKETS_PER_DOUBLING = 4
_MASK_BITS = 64
_DUPLICATE_SALT_BUCKETS = 256


def exact_copies(sheets: Sheets) -> DataFrame:
    """Find files with the same rows as a file with a lower ID. Only per-file fingerprints are shuffled."""
    rows = sheets.rows.select(
        "file_id", to_json(struct("row_no", "cells")).alias("row")
    )
    files = checkpoint(
        rows.groupBy("file_id").agg(
            _fingerprint("row").alias("content"), count("*").alias("n_rows")
        )
    )
    return (
        _with_canonical_files(files)
        .where("file_id <> original_file_id")
        .select("file_id", "original_file_id", "n_rows")
    )


def find_near_duplicates(primary: PrimarySheets, min_similarity: float) -> DataFrame:
    """Find file pairs whose (email, name, column, hours) sets have a Jaccard similarity of at least ``min_similarity``.

    There are no false negatives. Files with identical content are represented by one canonical file, which is
    compared only with files that share one of its rarest tokens. A token is a (person, hours) pair, stored with the
    set of columns it occurs in.
    """
    if not 0 < min_similarity <= 1:
        raise ValueError("min_similarity must be above 0 and at most 1.")
    threshold = Fraction(min_similarity).limit_denominator(10_000)

    tokens = checkpoint(_tokenize_sheets(primary))
    fingerprints = tokens.groupBy("file_id").agg(
        _fingerprint("token", "columns").alias("content"),
        F.sum(bit_count("columns")).alias("size"),
    )
    files = checkpoint(_with_canonical_files(checkpoint(fingerprints)).drop("content"))
    canonical_files = files.where("file_id = original_file_id").select(
        "file_id", "size"
    )
    tokens = checkpoint(
        _find_shared_tokens(join_lookup(tokens, canonical_files, "file_id", "inner"))
    )

    overlaps = _count_shared_tokens(
        checkpoint(_generate_candidate_pairs(tokens, threshold)), tokens
    )
    union_size = col("size_a") + col("size_b") - col("n_shared")
    similar_pairs = overlaps.where(
        _meets_threshold(col("n_shared"), threshold, union_size)
    ).select(
        "id_a", "id_b", "n_shared", (col("n_shared") / union_size).alias("similarity")
    )
    self_pairs = canonical_files.selectExpr(
        "file_id AS id_a", "file_id AS id_b", "size AS n_shared", "1D AS similarity"
    )
    return _expand_to_duplicates(similar_pairs.unionByName(self_pairs), files)


def _fingerprint(*columns: str) -> Column:
    """Aggregate a set of distinct rows into an order-independent 192-bit hash."""
    return array(
        *(
            bit_xor(xxhash64(lit(seed), *columns))
            for seed in range(_NUM_FINGERPRINT_HASHES)
        )
    )


def _with_canonical_files(files: DataFrame) -> DataFrame:
    canonical_ids = files.groupBy("content").agg(
        F.min("file_id").alias("original_file_id")
    )
    return join_lookup(files, canonical_ids, "content", "inner")


def _meets_threshold(
    numerator: Column, threshold: Fraction, denominator: Column
) -> Column:
    return numerator * threshold.denominator >= denominator * threshold.numerator


def _tokenize_sheets(primary: PrimarySheets) -> DataFrame:
    """Return, per file and ``token``, a bitmask of the ``columns`` in which that person has those hours.

    Tokens are hashed to 64 bits. A result can be wrong only if two tokens collide within one pair of files.
    """
    col_no = col("col_no")
    token = xxhash64("person", "micros", floor(col_no / _MASK_BITS))
    column_bit = call_function("shiftleft", lit(1).cast("bigint"), col_no % _MASK_BITS)
    lines = named(primary.lines()).withColumn("person", xxhash64("email", "full_name"))
    return (
        primary.dated_cells(lines)
        .groupBy("file_id", token.alias("token"))
        .agg(bit_or(when(col("micros") != 0, column_bit)).alias("columns"))
        .where(col("columns").isNotNull())
    )


def _find_shared_tokens(tokens: DataFrame) -> DataFrame:
    """Keep tokens that occur in multiple files and add ``rarity``, a frequency bucket that is lower for rarer ones."""
    frequency = (
        tokens.groupBy("token").agg(count("*").alias("n_files")).where("n_files > 1")
    )
    tie_breaker = pmod("token", lit(_TIE_BREAK_BUCKETS))
    rarity = (
        floor(log2("n_files") * _BUCKETS_PER_DOUBLING) * _TIE_BREAK_BUCKETS
        + tie_breaker
    )
    return join_lookup(
        tokens, frequency.select("token", rarity.alias("rarity")), "token", "inner"
    )


def _generate_candidate_pairs(tokens: DataFrame, threshold: Fraction) -> DataFrame:
    """Generate the file pairs that could meet the similarity threshold, using prefix and size filtering.

    Tokens are ordered by rarity. A file shares at least ``threshold`` of its size with any similar file, so at
    least that fraction lies at or after their first common token. The ordering has a bounded number of buckets,
    so each file's prefix cutoff comes from a small histogram instead of a sort of its tokens.
    """
    histogram = tokens.groupBy("file_id", "size", "rarity").agg(
        F.sum(bit_count("columns")).alias("weight")
    )
    suffix_weight = F.sum("weight").over(
        Window.partitionBy("file_id").orderBy(desc("rarity"))
    )
    cutoffs = (
        histogram.withColumn("from_here_on", suffix_weight)
        .where(_meets_threshold(col("from_here_on"), threshold, col("size")))
        .groupBy("file_id")
        .agg(F.max("rarity").alias("cutoff"))
    )
    prefix_tokens = checkpoint(
        join_lookup(tokens, cutoffs, "file_id", "inner").where("rarity <= cutoff")
    )
    left, right = (
        prefix_tokens.selectExpr(
            "token", f"file_id AS id_{side}", f"size AS size_{side}"
        )
        for side in "ab"
    )
    size_filter = _meets_threshold(
        least("size_a", "size_b"), threshold, greatest("size_a", "size_b")
    )
    return (
        pair_up(left, right, "token")
        .where((col("id_a") < col("id_b")) & size_filter)
        .drop("token")
        .distinct()
    )


def _count_shared_tokens(pairs: DataFrame, tokens: DataFrame) -> DataFrame:
    left, right = (
        tokens.selectExpr(
            f"file_id AS id_{side}", "token", f"columns AS columns_{side}"
        )
        for side in "ab"
    )
    shared_tokens = pair_up(left, pairs, "id_a").join(right, ["id_b", "token"])
    return shared_tokens.groupBy(*pairs.columns).agg(
        expr("sum(bit_count(columns_a & columns_b))").alias("n_shared")
    )


def _expand_to_duplicates(pairs: DataFrame, files: DataFrame) -> DataFrame:
    """Expand pairs of canonical files into pairs of all the files they represent.

    The result includes every pair within a group of duplicates, so a large group causes skew. The second file is
    therefore joined on a salted key, which spreads those pairs across many tasks.
    """
    left, right = (
        files.selectExpr(f"original_file_id AS id_{side}", f"file_id AS copy_{side}")
        for side in "ab"
    )
    right = right.withColumn(
        "salt", pmod(F.hash("copy_b"), lit(_DUPLICATE_SALT_BUCKETS))
    )
    salted_pairs = join_lookup(
        pairs, right.select("id_b", "salt").distinct(), "id_b", "inner"
    )
    file_pairs = join_lookup(left, salted_pairs, "id_a", "inner").join(
        right.hint("merge"), ["id_b", "salt"]
    )
    return file_pairs.where("id_a <> id_b OR copy_a < copy_b").select(
        least("copy_a", "copy_b").alias("file_a"),
        greatest("copy_a", "copy_b").alias("file_b"),
        "n_shared",
        "similarity",
    )
