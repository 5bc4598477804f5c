"""An interpretable quality classifier: a few rules over text statistics, evaluated as Spark column expressions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, xxhash64

from crosstally.llm.columns import temp_column_name
from crosstally.llm.rule_ensemble import RuleEnsemble, fit_rule_ensemble
from crosstally.llm.text_statistics import STATISTICS, text_statistics

MAX_TRAINING_DOCUMENTS = 20_000
THRESHOLD = 0.3


def fit_quality_model(
    documents: DataFrame, labels: DataFrame, max_documents: int = MAX_TRAINING_DOCUMENTS
) -> RuleEnsemble:
    """Train a model to predict the binary ``quality`` label from ``text`` statistics, joining on ``doc_id``.

    At most ``max_documents`` labelled documents are used, sampled by a hash of the id. Labels other than 0 or 1 and
    labels with no matching document are ignored. Rows are deduplicated. With no labels, the model scores all text 0.5.
    """
    labels = (
        labels.select("doc_id", col("quality").cast("int"))
        .where(col("quality").isin(0, 1))
        .distinct()
    )
    labels = labels.join(documents.select("doc_id"), "doc_id", "left_semi")
    sort_keys = xxhash64("doc_id"), "quality"
    sample = documents.select("doc_id", "text").join(
        broadcast(labels.orderBy(*sort_keys).limit(max_documents)), "doc_id"
    )
    sample = sample.select(
        "doc_id", "quality", text_statistics().alias("statistics")
    ).distinct()
    sample = (
        sample.orderBy(*sort_keys, "statistics")
        .limit(max_documents)
        .toArrow()
        .flatten()
    )
    features = {name: sample[f"statistics.{name}"].to_numpy() for name in STATISTICS}
    return fit_rule_ensemble(features, sample["quality"].to_numpy())


def score_quality(
    documents: DataFrame, model: RuleEnsemble, column: str = "score"
) -> DataFrame:
    """Add or overwrite ``column`` with the probability that each row's full ``text`` is high quality.

    The score depends only on the text, and null is treated as an empty string.
    """
    stats_col = temp_column_name()
    stats_df = documents.withColumn(stats_col, text_statistics())
    return stats_df.withColumn(column, model.probability(col(stats_col))).drop(
        stats_col
    )


def filter_by_quality(
    documents: DataFrame, model: RuleEnsemble, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score at least ``threshold``, with their columns unchanged."""
    score_col = temp_column_name()
    return (
        score_quality(documents, model, score_col)
        .where(col(score_col) >= threshold)
        .drop(score_col)
    )
