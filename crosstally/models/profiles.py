"""Cluster people by their pattern of mismatches between the two systems."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, count

from crosstally.operators.joins import join_lookup
from crosstally.operators.person_days import is_active
from crosstally.operators.ranking import with_row_number
from crosstally.operators.reconcile import mismatch_kind
from crosstally.workspace import checkpoint, run_concurrently

MISMATCH_KINDS = (
    "only_primary",
    "only_secondary",
    "primary_higher",
    "secondary_higher",
)

# k-means can converge to a poor local optimum, so keep the best of several restarts.
_NUM_RESTARTS = 6


def cluster_profiles(person_days: DataFrame, cluster_count: int) -> DataFrame:
    """Compute each email's fraction of active days per mismatch kind and assign a ``cluster_no`` from those rates.

    ``person_days`` comes from ``compare_person_days``. Identical profiles are passed to k-means as one weighted point.
    """
    rate_aggs = (
        avg(mismatch_kind().eqNullSafe(kind).cast("int")).alias(kind)
        for kind in MISMATCH_KINDS
    )
    email_rates = checkpoint(
        person_days.where(is_active()).groupBy("email").agg(*rate_aggs)
    )
    profiles = checkpoint(
        email_rates.groupBy(*MISMATCH_KINDS)
        .agg(count("*").alias("weight"))
        .sortWithinPartitions(*MISMATCH_KINDS)
    )
    if profiles.count() <= cluster_count:
        numbered = join_lookup(
            email_rates,
            with_row_number(profiles, MISMATCH_KINDS, "number"),
            MISMATCH_KINDS,
            "inner",
        )
        return numbered.select(
            *email_rates.columns, (col("number") - 1).cast("int").alias("cluster_no")
        )

    features = array_to_vector(array(*MISMATCH_KINDS))

    def fit_kmeans(seed: int) -> KMeansModel:
        kmeans = KMeans(
            k=cluster_count,
            seed=seed,
            weightCol="weight",
            predictionCol="cluster_no",
            maxIter=15,
            tol=1e-3,
        )
        return kmeans.fit(profiles.withColumn("features", features))

    models = run_concurrently(
        person_days.sparkSession, fit_kmeans, range(_NUM_RESTARTS)
    )
    best_model = min(models, key=lambda model: round(model.summary.trainingCost, 6))
    return best_model.transform(email_rates.withColumn("features", features)).drop(
        "features"
    )
