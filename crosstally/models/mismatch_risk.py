"""Predict each person's probability of a mismatch in the next month."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bool_or,
    col,
    collect_list,
    count,
    count_if,
    lit,
    log,
    log1p,
    max_by,
    sort_array,
    struct,
    try_divide,
)

from crosstally.models.linear import fit_logistic
from crosstally.operators.person_days import is_active
from crosstally.operators.reconcile import is_mismatch
from crosstally.workspace import checkpoint

# Rounding risk scores also bounds the size of the histogram used to evaluate them.
_RISK_DECIMALS = 4


def predict_risk(person_days: DataFrame, target_month: date) -> DataFrame:
    """Return each email's ``risk`` of a mismatch in the target month, with the actual outcome ``had_mismatch``.

    ``person_days`` comes from ``compare_person_days``. Each earlier person-month is one training example, with
    features computed from the months before it. Data from the target month onward never reaches the model.
    """
    is_past = col("work_month") < lit(target_month)
    is_target = col("work_month") == lit(target_month)
    person_months = checkpoint(
        person_days.where(is_active() & (is_past | is_target))
        .groupBy("email", "work_month")
        .agg(
            count("*").alias("active_days"),
            count_if(is_mismatch()).alias("mismatch_days"),
            bool_or(col("primary_micros") != 0).alias("has_primary_hours"),
        )
    )
    has_mismatch = col("mismatch_days") > 0
    history_aggs = {
        "n_months": count("*"),
        "mismatched_months": count_if(has_mismatch),
        "days_so_far": F.sum("active_days"),
        "mismatches_so_far": F.sum("mismatch_days"),
        "fewest_mismatches": F.min("mismatch_days"),
        "latest_mismatches": max_by("mismatch_days", "work_month"),
        "was_in_primary": bool_or("has_primary_hours"),
    }
    prior_window = (
        Window.partitionBy("email")
        .orderBy("work_month")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # People with no prior primary hours may be present only because of a later month. Exclude them to avoid leakage.
    examples = person_months.where(is_past).withColumns(
        {name: agg.over(prior_window) for name, agg in history_aggs.items()}
    )
    risk = fit_logistic(
        checkpoint(examples.where("was_in_primary")), _feature_columns(), has_mismatch
    )

    history = (
        person_months.where(is_past)
        .groupBy("email")
        .agg(*(agg.alias(name) for name, agg in history_aggs.items()))
    )
    outcomes = person_months.where(is_target).select(
        "email", has_mismatch.alias("had_mismatch")
    )
    return history.select("email", F.round(risk, _RISK_DECIMALS).alias("risk")).join(
        outcomes, "email", "left"
    )


def evaluate_risk_predictions(predictions: DataFrame) -> DataFrame:
    """Return one row with the class counts and the area under the ROC curve. Tied scores count as half."""
    label = col("had_mismatch")
    histogram = predictions.groupBy("risk").agg(
        count_if(label).alias("hits"), count_if(~label).alias("misses")
    )

    def accumulate_pairs(acc: Column, bucket: Column) -> Column:
        pair_count = acc["ordered_pairs"] + bucket["hits"] * (
            acc["misses"] + bucket["misses"] / 2
        )
        return struct(
            (acc["misses"] + bucket["misses"]).alias("misses"),
            pair_count.alias("ordered_pairs"),
        )

    initial = struct(lit(0.0).alias("misses"), lit(0.0).alias("ordered_pairs"))
    concordant_pairs = aggregate(
        sort_array(collect_list(struct(*histogram.columns))), initial, accumulate_pairs
    )["ordered_pairs"]
    return histogram.agg(
        F.sum("hits").alias("with_mismatch"),
        F.sum("misses").alias("without_mismatch"),
        try_divide(
            concordant_pairs, F.sum("hits").cast("double") * F.sum("misses")
        ).alias("area_under_roc"),
    )


def _feature_columns() -> list[Column]:
    def smoothed_log_odds(positives_col: str, total_col: str) -> Column:
        return log(
            (col(positives_col) + 0.5) / (col(total_col) - col(positives_col) + 0.5)
        )

    return [
        smoothed_log_odds("mismatched_months", "n_months"),
        smoothed_log_odds("mismatches_so_far", "days_so_far"),
        log1p("fewest_mismatches"),
        log1p("latest_mismatches"),
        log(col("days_so_far") / col("n_months")),
    ]
