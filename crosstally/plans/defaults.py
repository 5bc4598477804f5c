"""Default parameter values for the named queries."""

from datetime import date

from pyspark.sql import SparkSession

from crosstally.layout import Layout
from crosstally.workspace import new_scratch_path

# A fixed year keeps reruns reproducible. Pass a different layout for sheets from another year.
LAYOUT = Layout(year=2024)
TARGET_MONTH = date(2024, 12, 1)
SHARED_EMAIL = "agency.pool@staff.example"


def resolve_output_folder(
    spark: SparkSession, output: str | None, query_name: str
) -> str:
    """Return ``output`` if set, otherwise a new scratch path for the query in the cluster's shared folder."""
    return str(output) if output else new_scratch_path(spark, query_name)
