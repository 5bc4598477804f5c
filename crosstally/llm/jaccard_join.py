"""Exact Jaccard similarity self-join on word shingles, using vertical partitioning.

Based on Rong et al., "Fast and Scalable Distributed Set Similarity Joins for Big Data Analytics" (2017). The global
shingle ordering is split into fragments. A pair's overlap is counted per fragment and then summed. Candidate pairs
come from prefix, position and bitmap filters, which produce no false negatives.

Words are runs of bytes other than ASCII whitespace, with A-Z lowercased. A text with fewer words than the shingle size
forms a single shingle. Null or blank text has no shingles and matches nothing. Every row is treated as a separate
document, even if its ``doc_id`` is null or duplicated.
"""

from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    bit_count,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    inline,
    isnull,
    least,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    shiftright,
    size,
    struct,
    xxhash64,
)

from crosstally.llm.blocks import BLOCK_BYTES, row_hash
from crosstally.llm.cluster import (
    SkewedKeys,
    MaterializeFn,
    scratch,
    shuffle_partitions,
    salted_join,
    materialize,
)
from crosstally.llm.columns import text_bytes, temp_column_name
from crosstally.llm.shingle_sets import PARITY_WORDS, build_ordered_sets
from crosstally.operators.clusters import connected_components

SHINGLE_WORDS = 5
THRESHOLD = 0.8
SETS_PER_SALT = 128


class SimilarityGraph(NamedTuple):
    """Similar ``pairs`` of distinct shingle sets, and the ``members`` table mapping documents to their sets."""

    pairs: DataFrame
    members: DataFrame


def find_similar_groups(
    documents: DataFrame,
    words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest ID in its connected component.

    Two documents are connected if the Jaccard similarity of their shingle sets is at least ``threshold``. Other
    columns are ignored.
    """
    return _assign_components(documents, words, threshold, block_bytes).select(
        "doc_id", "n_shingles", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Keep the document with the smallest ID in each group of near-duplicates, preserving all columns."""
    # Rows with the same ID and hash are distinguished by their row number in text order, which matches node order.
    # The row number is not an equi-join key, so the join reuses the shuffle from the window function.
    key_col, rank_col, dup_key_col, dup_rank_col = (
        temp_column_name() for _ in range(4)
    )
    key_window = Window.partitionBy(key_col)
    doc_id = col("doc_id").cast("long")
    components = _assign_components(
        documents, words, threshold, block_bytes
    ).withColumn(key_col, array(doc_id, "row_hash"))
    duplicates = components.withColumn(
        dup_rank_col, row_number().over(key_window.orderBy("node"))
    ).where("NOT is_first")
    keyed_df = documents.withColumn(key_col, array(doc_id, row_hash()))
    ranked_df = keyed_df.withColumn(
        rank_col, row_number().over(key_window.orderBy(text_bytes()))
    )
    is_same_row = (col(key_col) == col(dup_key_col)) & (
        col(rank_col) - col(dup_rank_col) == 0
    )
    return ranked_df.join(
        duplicates.select(col(key_col).alias(dup_key_col), dup_rank_col),
        is_same_row,
        "left_anti",
    ).drop(key_col, rank_col)


def find_similar_pairs(
    documents: DataFrame,
    words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    block_bytes: int = BLOCK_BYTES,
) -> SimilarityGraph:
    """Return all similar pairs of distinct shingle sets. The output is quadratic in the near-duplicate group size.

    ``pairs`` has ``left_id``, ``right_id``, ``n_common`` and ``similarity``, where each set is identified by the
    smallest ID among its documents. ``members`` maps each ``doc_id`` to that ``set_id``.
    """
    with scratch(documents.sparkSession) as materialize_temp:
        join = _JaccardJoin(documents, words, threshold, block_bytes, materialize_temp)
        edges = join.verified(
            join.pairs_across(join.distinct.withColumn("root", col("node")))
        )
        for side in "ab":
            doc_ids = join.distinct.select(
                col("node").alias(side), col("doc_id").alias(f"{side}_id")
            )
            edges = salted_join(edges, doc_ids, [side])
        pairs = edges.select(
            least("a_id", "b_id").alias("left_id"),
            greatest("a_id", "b_id").alias("right_id"),
            "n_common",
            (col("n_common") / (col("sizes") - col("n_common"))).alias("similarity"),
        )
        members = join.labelled(
            join.distinct.select("digest", _document_sort_key().alias("first"))
        )
        return SimilarityGraph(
            materialize(pairs),
            materialize(members.select("doc_id", col("component_id").alias("set_id"))),
        )


def _assign_components(
    documents: DataFrame, words: int, threshold: float, block_bytes: int
) -> DataFrame:
    """Assign each document to a connected component in two passes.

    The first pass compares each set with the leaders of its prefix shingles. The second compares only sets that are
    still in different components. A large group of near-duplicates therefore costs about one comparison per member.
    """
    with scratch(documents.sparkSession) as materialize_temp:
        join = _JaccardJoin(documents, words, threshold, block_bytes, materialize_temp)
        roots = connected_components(join.verified(join.pairs_with_leaders()))
        cross_edges = join.verified(join.pairs_across(join.rooted(roots))).select(
            "a", "b"
        )
        if not cross_edges.isEmpty():
            roots = connected_components(
                cross_edges.union(roots.select("node", "root"))
            )
        sets = materialize_temp(
            join.rooted(roots).select("digest", "root", "node", "doc_id")
        )
        representatives = sets.groupBy("root").agg(
            F.min(_document_sort_key()).alias("first")
        )
        return materialize(
            join.labelled(
                salted_join(
                    sets.select("root", "digest"), representatives, ["root"]
                ).drop("root")
            )
        )


def _document_sort_key() -> Column:
    """Return a struct that orders documents by ID, with nulls last."""
    return struct(isnull("doc_id").alias("unnamed"), "doc_id", "node")


class _JaccardJoin:
    """Holds the ordered shingle sets of a corpus and implements the stages of the join.

    A pair consists of the nodes ``a`` and ``b`` and ``sizes``, the sum of their set sizes.
    """

    def __init__(
        self,
        documents: DataFrame,
        words: int,
        threshold: float,
        block_bytes: int,
        materialize_temp: MaterializeFn,
    ):
        if words < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "A shingle needs a word, and the threshold must lie above 0 and not above 1."
            )
        self.threshold = Fraction(threshold).limit_denominator(10**6)
        self.keep = materialize_temp
        self.sets = materialize_temp(
            build_ordered_sets(documents, words, self.threshold, block_bytes)
        )
        self.linkable = self.sets.where(col("digest").isNotNull())
        representatives = self.linkable.groupBy("digest").agg(
            F.min(_document_sort_key())["node"].alias("node")
        )
        self.distinct = materialize_temp(
            self.linkable.drop("segments").join(representatives, "node", "left_semi")
        )
        self.postings = self._postings(self.distinct)
        self.crowded_shingles = SkewedKeys(self.postings, "shingle")

    def rooted(self, roots: DataFrame) -> DataFrame:
        """Return the distinct sets, each with the ``root`` of its connected component."""
        return self.distinct.join(roots, "node", "left").withColumn(
            "root", coalesce("root", "node")
        )

    def labelled(self, representatives: DataFrame) -> DataFrame:
        """Label every document with the ID of the ``first`` document in ``representatives`` for its ``digest``."""
        columns = ["node", "doc_id", "row_hash", "size"]
        nonempty_df = salted_join(
            self.linkable.select("digest", *columns), representatives, ["digest"]
        ).select(*columns, "first")
        empty_text_df = self.sets.where(isnull("digest")).select(
            *columns, _document_sort_key().alias("first")
        )
        return nonempty_df.unionByName(empty_text_df).select(
            "node",
            "doc_id",
            "row_hash",
            col("size").alias("n_shingles"),
            col("first.doc_id").alias("component_id"),
            (col("first.node") == col("node")).alias("is_first"),
        )

    def pairs_with_leaders(self) -> DataFrame:
        """Pair each set with the leader of each shingle in its prefix: the set with the fewest rarer shingles."""
        sort_key = struct(
            (col("size") - col("rest")).alias("rarer"), "node", "size", "rest"
        )
        leaders = self.postings.groupBy("shingle").agg(
            F.min(sort_key).alias("leader"), count("*").alias("sets")
        )
        candidates = self.crowded_shingles.join(
            self.postings, leaders.where("sets > 1"), ["shingle"]
        )
        total_size = col("size") + col("leader.size")
        candidates = candidates.where("node <> leader.node").where(
            self._suffices(least("rest", "leader.rest"), total_size)
        )
        return candidates.select(
            col("node").alias("a"),
            col("leader.node").alias("b"),
            total_size.alias("sizes"),
        ).distinct()

    def pairs_across(self, sets: DataFrame) -> DataFrame:
        """Return all candidate pairs of sets that have different ``root`` values and pass the filters.

        For each shingle, sets in the leader's component appear on only one side of the self-join, so they are never
        paired with each other. Frequent shingles are salted to avoid skew.
        """
        postings = self._postings(sets, "root", "unshared", "parity")
        num_salts = least(
            ceil(count("*") / SETS_PER_SALT), lit(shuffle_partitions(sets.sparkSession))
        )
        shingle_stats = postings.groupBy("shingle").agg(
            (F.min("root") != F.max("root")).alias("contested"),
            F.min(struct(col("size") - col("rest"), "root"))["root"].alias(
                "leading_root"
            ),
            F.min("size").alias("least_size"),
            num_salts.alias("lanes"),
        )
        cross_postings = self.crowded_shingles.join(
            postings, shingle_stats.where("contested"), ["shingle"]
        )
        cross_postings = self.keep(
            cross_postings.where(
                self._suffices(col("rest"), col("size") + col("least_size"))
            )
        )

        salted_df = cross_postings.withColumn(
            "lane", pmod(xxhash64("node"), col("lanes"))
        )
        replicated_df = cross_postings.where("root <> leading_root")
        replicated_df = replicated_df.withColumn(
            "lane", explode(sequence(lit(0), col("lanes") - 1))
        )
        total_size = col("a.size") + col("b.size")
        parity_xor = (
            col("a.parity")[i].bitwiseXOR(col("b.parity")[i])
            for i in range(PARITY_WORDS)
        )
        min_symmetric_diff = sum(
            map(bit_count, parity_xor), col("a.unshared") + col("b.unshared")
        )
        candidates = (
            replicated_df.alias("a")
            .join(salted_df.alias("b"), ["shingle", "lane"])
            .where("a.root <> b.root AND (b.root = b.leading_root OR a.node < b.node)")
            .where(
                self._suffices(
                    least(
                        "a.rest",
                        "b.rest",
                        shiftright(total_size - min_symmetric_diff, 1),
                    ),
                    total_size,
                )
            )
        )
        endpoints = greatest("a.node", "b.node").alias("a"), least(
            "a.node", "b.node"
        ).alias("b")
        return candidates.select(*endpoints, total_size.alias("sizes")).distinct()

    def verified(self, pairs: DataFrame) -> DataFrame:
        """Return the pairs that meet the threshold, with ``n_common``: their overlap summed across all fragments."""
        pairs = self.keep(pairs)
        if pairs.isEmpty():
            return pairs.withColumn("n_common", lit(0).cast("long"))
        nodes = self.keep(
            pairs.select(explode(array("a", "b")).alias("node")).distinct()
        )
        segments = self.keep(
            self.linkable.join(nodes, "node", "left_semi").select(
                "node", inline("segments")
            )
        )
        joined_df = salted_join(pairs, segments.toDF("a", "fragment", "of_a"), ["a"])
        joined_df = SkewedKeys(pairs, "b").join(
            joined_df, segments.toDF("b", "fragment", "of_b"), ["b", "fragment"]
        )
        partial_overlap = size(array_intersect("of_a", "of_b"))
        overlaps = joined_df.groupBy("a", "b", "sizes").agg(
            F.sum(partial_overlap).alias("n_common")
        )
        return self.keep(overlaps.where(self._suffices(col("n_common"), col("sizes"))))

    def _suffices(self, overlap: Column, total_size: Column) -> Column:
        """Return whether two sets with this overlap and combined size meet the Jaccard threshold."""
        return (
            overlap * self.threshold.denominator
            >= (total_size - overlap) * self.threshold.numerator
        )

    @staticmethod
    def _postings(sets: DataFrame, *columns: str) -> DataFrame:
        """Return one row per set and prefix ``shingle``. ``rest`` is an upper bound on an overlap starting there."""
        postings = sets.select("*", posexplode("prefix").alias("place", "shingle"))
        remaining_size = col("size") - col("unshared") - col("place")
        return postings.select(
            "shingle", "node", "size", remaining_size.alias("rest"), *columns
        )
