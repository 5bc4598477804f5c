"""The mapping table between the two systems, with columns ``ord``, ``email``, ``alias`` and ``project``.

It is maintained by hand, so any value may be missing or duplicated. It grows with the workforce, so joins do not
assume that it is small. ``scope`` lists additional key columns that separate independent mappings.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    min_by,
    pmod,
    sequence,
)

from crosstally.functions.text import null_if_missing
from crosstally.layout import Layout
from crosstally.operators.joins import join_lookup
from crosstally.operators.ranking import first_value

MAPPING_FIELDS = ("email", "alias", "project")

# Hours fan out once per mapping line. An email with more lines than this is salted to spread its join across tasks.
LINES_PER_LANE = 256

# Maximum number of salt buckets for the names that share an email.
_NAME_SALT_BUCKETS = 1024


def clean_mapping(mapping: DataFrame, layout: Layout) -> DataFrame:
    """Replace missing-value tokens with null, as all other operators expect."""
    return mapping.withColumns(
        {
            name: null_if_missing(col(name), layout.missing_tokens)
            for name in MAPPING_FIELDS
        }
    )


def build_email_directory(mapping: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Return each email's first ``alias``, the project on its first line as ``team``, and its ``mapping_lines`` count."""
    return (
        mapping.where(col("email").isNotNull())
        .groupBy(*scope, "email")
        .agg(
            first_value("alias", "ord").alias("alias"),
            min_by("project", "ord").alias("team"),
            count("*").alias("mapping_lines"),
        )
    )


def get_email_projects(mapping: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Return the lookup for primary hours: each email's projects, including null, with the line count as ``copies``."""
    mapped = mapping.where(col("email").isNotNull())
    return mapped.groupBy(*scope, "email", "project").agg(count("*").alias("copies"))


def get_alias_targets(mapping: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Return the lookup for secondary hours: emails, projects and ``copies`` per alias, including the null alias."""
    complete_lines = mapping.where(
        col("email").isNotNull() & col("project").isNotNull()
    )
    return complete_lines.groupBy(*scope, "alias", "email", "project").agg(
        count("*").alias("copies")
    )


def get_alias_links(mapping: DataFrame) -> DataFrame:
    """Return the distinct ``alias`` and ``email`` pairs, for comparisons that count each hour once per person."""
    return (
        mapping.where(col("alias").isNotNull() & col("email").isNotNull())
        .select("alias", "email")
        .distinct()
    )


def name_salt() -> Column:
    """Return a ``salt`` hashed from ``full_name``. As an extra join key, it spreads an email's names across tasks."""
    return pmod(F.hash("full_name"), lit(_NAME_SALT_BUCKETS)).alias("salt")


def fanout_salt_count() -> Column:
    """Return an email's number of salt buckets, based on its nullable ``mapping_lines`` count."""
    return ceil(coalesce("mapping_lines", lit(1)) / LINES_PER_LANE)


def with_fanout_salt_counts(
    mapping: DataFrame, *dfs: DataFrame, scope: Sequence[str] = ()
) -> list[DataFrame]:
    """Add each email's salt count (``lanes``) to the DataFrames, skipping the join if no email needs salting."""
    keys = [*scope, "email"]
    hot_emails = (
        build_email_directory(mapping, scope)
        .select(*keys, fanout_salt_count().alias("lanes"))
        .where("lanes > 1")
    )
    if hot_emails.isEmpty():
        # Match the type of ``fanout_salt_count``. Casting a join key would trigger another shuffle.
        return [df.withColumn("lanes", lit(1).cast("bigint")) for df in dfs]
    return [join_lookup(df, hot_emails, keys).fillna({"lanes": 1}) for df in dfs]


def explode_fanout_salts(df: DataFrame) -> DataFrame:
    """Replicate each row once per salt bucket, with ``lane`` ranging from 0 to ``lanes - 1``."""
    return df.withColumn("lane", explode(sequence(lit(0), col("lanes") - 1)))
