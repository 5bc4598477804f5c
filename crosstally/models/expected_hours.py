"""Estimate daily secondary hours from primary hours, for accruals made before the secondary sheets arrive."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    greatest,
    inline,
    least,
    lit,
    percentile,
    regr_sxx,
    regr_sxy,
    sqrt,
    struct,
    var_pop,
    when,
)

from crosstally.models.linear import fit_linear
from crosstally.operators.reconcile import hours_comparison_columns
from crosstally.workspace import checkpoint

# Higher daily totals are outliers caused by shared emails and duplicate files rather than actual work.
MAX_REGULAR_HOURS = 12


def estimate_hours(days: DataFrame, target_month: date) -> DataFrame:
    """Return the target month's regular primary days with ``estimated_hours``, assuming each is booked in secondary.

    ``days`` comes from ``compare_person_days``. The model adjusts the primary hours using each person's patterns in
    earlier months, such as deducting a break or always booking the same hours. To avoid target leakage, it never sees
    secondary hours from the target month onward.
    """
    primary = col("hours_primary")
    secondary = col("hours_secondary")
    is_booked = _is_regular_hours(secondary)
    gap = when(is_booked, secondary - primary)
    monthly_stats = (
        days.select("email", "work_month", "work_date", *hours_comparison_columns())
        .where(_is_regular_hours(primary) & (col("work_month") <= lit(target_month)))
        .groupBy("email", "work_month")
        .agg(
            collect_list(struct("work_date", primary, secondary)).alias("days"),
            avg(primary).alias("mean_primary"),
            avg(when(is_booked, secondary)).alias("mean_secondary"),
            avg(gap).alias("mean_gap"),
            regr_sxy(gap, primary).alias("covariation"),
            regr_sxx(gap, primary).alias("variation"),
        )
    )
    prior_months = (
        Window.partitionBy("email")
        .orderBy("work_month")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    medians = {
        f"usual_{metric}": percentile(f"mean_{metric}", 0.5).over(prior_months)
        for metric in ("primary", "secondary", "gap")
    }
    n_booked_months = count("mean_gap").over(prior_months)
    history_stats = {
        "trust": n_booked_months
        / (n_booked_months + 1 + var_pop("mean_gap").over(prior_months)),
        "slope": F.sum("covariation").over(prior_months)
        / (F.sum("variation").over(prior_months) + 1),
    }
    monthly_stats = checkpoint(monthly_stats.withColumns(medians | history_stats))

    def explode_days(condition: Column) -> DataFrame:
        return monthly_stats.where(condition).select("*", inline("days"))

    correction = fit_linear(
        explode_days(col("work_month") < lit(target_month)).where(is_booked),
        _feature_columns(),
        gap,
    )
    estimate = F.round(least(greatest(primary + correction, lit(0.0)), lit(24.0)), 6)
    return explode_days(col("work_month") == lit(target_month)).select(
        "email", "work_date", primary, secondary, estimate.alias("estimated_hours")
    )


def evaluate_estimates(estimates: DataFrame) -> DataFrame:
    """Return one row with the RMSE on booked days for the model and for a baseline that copies the primary hours."""

    def rmse(prediction_col: str) -> Column:
        return sqrt(avg((col(prediction_col) - col("hours_secondary")) ** 2))

    return estimates.where(_is_regular_hours(col("hours_secondary"))).agg(
        count("*").alias("booked_days"),
        rmse("estimated_hours").alias("model_error"),
        rmse("hours_primary").alias("copying_error"),
    )


def _is_regular_hours(hours: Column) -> Column:
    return (hours > 0) & (hours <= MAX_REGULAR_HOURS)


def _feature_columns() -> list[Column]:
    """Build the regression features.

    History features are weighted by ``trust``, which grows with the number of prior months and shrinks with the
    variance of their mean gaps.
    """
    primary = col("hours_primary")
    history_features = [
        col("usual_gap"),
        col("slope") * (primary - col("usual_primary")),
        col("usual_secondary") - primary,
        greatest(col("mean_primary") - col("usual_primary"), lit(0.0)),
        least(col("mean_primary") - col("usual_primary"), lit(0.0)),
    ]
    hinge_features = [greatest(primary - knot, lit(0.0)) for knot in (0, 1, 4, 8, 10)]
    return [
        coalesce(col("trust") * feature, lit(0.0)) for feature in history_features
    ] + hinge_features
