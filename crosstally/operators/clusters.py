"""Cluster the emails and aliases that the mapping links through renames and shared names."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    when,
)

from crosstally.functions.hours import sum_cell_micros
from crosstally.operators.joins import join_lookup, union_all
from crosstally.operators.normalize import primary_days
from crosstally.operators.reconcile import (
    total_micros_aggregates,
    hours_comparison_columns,
)
from crosstally.operators.sheets import PrimarySheets, SecondarySheets
from crosstally.workspace import checkpoint, measured

_MEMBER_KINDS = ("email", "alias")


def connected_components(edges: DataFrame) -> DataFrame:
    """Given edges (``a``, ``b``), map each ``node`` to ``root``, the minimum of its component. Roots have no row.

    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce
    and Beyond" (2014). A chain converges in logarithmically many iterations, the edge count never grows, and the
    neighbours of a high-degree node are only aggregated, never collected.
    """
    edges = edges.select(
        greatest("a", "b").alias("node"), least("a", "b").alias("root")
    )
    # With plain checkpoints, the number of digits in Spark's size estimate would quadruple on each iteration.
    edges = measured(edges.where("node <> root").distinct())
    while not _has_converged(edges):
        edges = measured(_small_star(_large_star(edges)))
    return edges


def build_cluster_members(mapping: DataFrame) -> DataFrame:
    """Return every email and alias as ``kind`` and ``member``, with ``cluster_ord``, its cluster's first mapping line.

    Each member's node ID is its first mapping line. A line that shares no email or alias with another therefore
    produces no edge, so only the interconnected part of the mapping enters the iteration.
    """
    occurrences = mapping.unpivot("ord", list(_MEMBER_KINDS), "kind", "member").where(
        col("member").isNotNull()
    )
    members = checkpoint(
        occurrences.groupBy("kind", "member").agg(F.min("ord").alias("node"))
    )
    endpoints = join_lookup(occurrences, members, ["kind", "member"], "inner")
    edges = endpoints.groupBy("ord").agg(
        F.min("node").alias("a"), F.max("node").alias("b")
    )
    members_with_root = members.join(connected_components(edges), "node", "left")
    return members_with_root.select(
        "kind", "member", coalesce("root", "node").alias("cluster_ord")
    )


def with_cluster_sizes(members: DataFrame) -> DataFrame:
    """Add each cluster's ``n_emails`` and ``n_aliases`` to the result of ``build_cluster_members``."""
    sizes = members.groupBy("cluster_ord").agg(
        count_if(col("kind") == "email").alias("n_emails"),
        count_if(col("kind") == "alias").alias("n_aliases"),
    )
    return join_lookup(members, sizes, "cluster_ord", "inner").select(
        *members.columns, "n_emails", "n_aliases"
    )


def compare_clusters(
    primary: PrimarySheets, secondary: SecondarySheets, members: DataFrame
) -> DataFrame:
    """Compare the two systems' monthly hours per cluster, counting each cell once."""
    secondary_cells = secondary.dated_cells(secondary.lines())
    member_months = union_all(
        cells.groupBy(col(sheets.identity).alias("member"), "work_month")
        .agg(sum_cell_micros("micros").alias(f"{sheets.side}_micros"))
        .dropna()
        .withColumn("kind", lit(sheets.identity))
        for sheets, cells in (
            (primary, primary_days(primary)),
            (secondary, secondary_cells),
        )
    )
    cluster_totals = (
        member_months.join(members, ["kind", "member"])
        .groupBy("cluster_ord", "work_month")
        .agg(*total_micros_aggregates())
    )
    return cluster_totals.select(
        "cluster_ord", "work_month", *hours_comparison_columns()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of its neighbourhood."""
    min_neighbours = edges.groupBy(col("node").alias("root")).agg(
        F.min("root").alias("lowest")
    )
    return join_lookup(edges, min_neighbours, "root").select(
        "node", coalesce("lowest", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("lowest"))
    relinked_node = when(col("root") == col("lowest"), col("node")).otherwise(
        col("root")
    )
    return (
        join_lookup(edges, min_neighbours, "node", "inner")
        .select(relinked_node.alias("node"), col("lowest").alias("root"))
        .distinct()
    )


def _has_converged(edges: DataFrame) -> bool:
    """Check that every node with a smaller neighbour has degree 1, so that each component is a star."""
    endpoints = edges.unpivot([], ["node", "root"], "role", "end")
    degrees = endpoints.groupBy("end").agg(
        bool_or(col("role") == "node").alias("is_leaf"), count("*").alias("degree")
    )
    return degrees.where("is_leaf AND degree > 1").isEmpty()
