"""Queries that find gaps and errors in the identity mapping, suggest fixes, or reconcile despite them."""

from pyspark.sql import DataFrame, SparkSession

from crosstally.layout import Layout
from crosstally.operators import clusters, identities, name_matching
from crosstally.plans.defaults import LAYOUT
from crosstally.sources.tables import SourceTables


def identity_lookup(
    spark: SparkSession, data_dir: str, layout: Layout = LAYOUT
) -> DataFrame:
    """Build a lookup table with one name, alias and team per email."""
    tables = SourceTables(spark, data_dir, layout)
    return identities.build_directory(tables.primary, tables.mapping)


def unmapped_primary_people(
    spark: SparkSession, data_dir: str, layout: Layout = LAYOUT
) -> DataFrame:
    """Find people on primary sheets who are missing from the mapping and therefore excluded from the summary."""
    tables = SourceTables(spark, data_dir, layout)
    return identities.find_unmapped_people(tables.primary, tables.mapping)


def unmapped_secondary_names(
    spark: SparkSession, data_dir: str, layout: Layout = LAYOUT
) -> DataFrame:
    """Find aliases on secondary sheets that are missing from the mapping, with the hours the report drops."""
    tables = SourceTables(spark, data_dir, layout)
    return identities.find_unmapped_aliases(tables.secondary, tables.mapping)


def audit_mapping(
    spark: SparkSession, data_dir: str, layout: Layout = LAYOUT
) -> DataFrame:
    """Find mapping lines that drop hours, duplicate them or are no longer used."""
    return identities.find_mapping_problems(
        *SourceTables(spark, data_dir, layout).inputs
    )


def name_variants(
    spark: SparkSession, data_dir: str, layout: Layout = LAYOUT
) -> DataFrame:
    """Find emails that appear under multiple names. Each extra name duplicates the person's secondary hours."""
    return identities.find_name_variants(SourceTables(spark, data_dir, layout).primary)


def suggest_aliases(
    spark: SparkSession, data_dir: str, layout: Layout = LAYOUT, per_alias: int = 3
) -> DataFrame:
    """Suggest people from the primary sheets for each unmapped alias, using fuzzy name matching."""
    primary, secondary, mapping = SourceTables(spark, data_dir, layout).inputs
    return name_matching.suggest_emails(
        identities.find_unmapped_aliases(secondary, mapping), primary.lines(), per_alias
    )


def assign_aliases(
    spark: SparkSession, data_dir: str, layout: Layout = LAYOUT
) -> DataFrame:
    """Propose mapping lines that match unmapped aliases to unmapped people one-to-one, closest names first."""
    primary, secondary, mapping = SourceTables(spark, data_dir, layout).inputs
    unmapped_aliases = identities.find_unmapped_aliases(secondary, mapping)
    return name_matching.assign_emails(
        unmapped_aliases, identities.find_unmapped_names(primary, mapping)
    )


def match_aliases_by_hours(
    spark: SparkSession, data_dir: str, layout: Layout = LAYOUT, min_days: int = 5
) -> DataFrame:
    """Match unmapped aliases to people with identical daily hours. This finds people whose names have changed."""
    return identities.links_by_hours(
        *SourceTables(spark, data_dir, layout).inputs, min_days
    )


def identity_clusters(
    spark: SparkSession, data_dir: str, layout: Layout = LAYOUT
) -> DataFrame:
    """Return the connected components of emails and aliases that the mapping links directly or transitively."""
    return clusters.with_cluster_sizes(
        clusters.build_cluster_members(SourceTables(spark, data_dir, layout).mapping)
    )


def reconcile_by_cluster(
    spark: SparkSession, data_dir: str, layout: Layout = LAYOUT
) -> DataFrame:
    """Compare monthly hours per identity cluster, so that name changes and shared names net out."""
    primary, secondary, mapping = SourceTables(spark, data_dir, layout).inputs
    return clusters.compare_clusters(
        primary, secondary, clusters.build_cluster_members(mapping)
    )


def reconcile_folded_identities(
    spark: SparkSession, data_dir: str, layout: Layout = LAYOUT
) -> DataFrame:
    """Return each person's totals after normalizing the case, whitespace and Unicode form of emails and aliases."""
    return identities.sum_by_normalized_identity(
        *SourceTables(spark, data_dir, layout).inputs
    )
