"""Validate approximate aggregates against exact results and models against held-out data."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from crosstally.models import alias_matcher
from crosstally.models.alias_matcher import predict_emails
from crosstally.models.expected_hours import estimate_hours, evaluate_estimates
from crosstally.models.linear import fit_logistic
from crosstally.models.mismatch_risk import predict_risk, evaluate_risk_predictions
from crosstally.models.profiles import MISMATCH_KINDS, cluster_profiles
from crosstally.operators.person_days import compare_person_days
from crosstally.plans.analysis.queries import approx_delta_quantiles, approx_headcount
from crosstally.plans.defaults import TARGET_MONTH
from crosstally.plans.forecasts import queries
from crosstally.sinks.store import TableStore
from crosstally.sources.tables import SourceTables
from crosstally.workspace import checkpoint
from tests.support import example
from tests.support.build import LAYOUT, inputs, make_primary_sheet, make_secondary_sheet
from tests.support.compare import assert_same_rows, run_sql


@pytest.fixture(scope="module")
def folder(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def days(spark, folder):
    return checkpoint(compare_person_days(*SourceTables(spark, folder, LAYOUT).inputs))


@pytest.fixture(scope="module")
def few_days(spark):
    return checkpoint(
        compare_person_days(
            *inputs(spark, example.PRIMARY, example.SECONDARY, example.MAPPING_ROWS)
        )
    )


def with_altered_future_values(df, *columns):
    overrides = {
        name: when(col("work_month") >= TARGET_MONTH, 3_000_000).otherwise(col(name))
        for name in columns
    }
    return df.withColumns(overrides)


def test_held_out_aliases_are_matched_without_label_leakage(spark, folder, tmp_path):
    primary, secondary, mapping = SourceTables(spark, folder, LAYOUT).inputs
    predictions = queries.learn_alias_matcher(spark, folder, output=tmp_path).collect()
    mapping_rows = sorted(mapping.collect())
    first_ordinals = {row.alias: row.ord for row in reversed(mapping_rows) if row.alias}
    held_out = {alias for alias, ordinal in first_ordinals.items() if ordinal % 5 == 0}
    _, unmapped = run_sql(
        "unmapped_secondary_names", folder, "SELECT alias, 'unmapped' FROM result"
    )
    assert_same_rows(
        [row[:2] for row in predictions],
        [(alias, "held_out") for alias in held_out] + unmapped,
    )
    assert all(
        row.score is None if row.email is None else 0 <= row.score <= 1
        for row in predictions
    )

    known_emails = {
        row[0]
        for row in run_sql(
            "sheet_emails", folder, "FROM result WHERE full_name IS NOT NULL"
        )[1]
    }
    true_pairs = {
        (row.alias, row.email)
        for row in mapping_rows
        if row.alias in held_out and row.email in known_emails
    }
    accuracy = sum((row.alias, row.email) in true_pairs for row in predictions) / len(
        dict(true_pairs)
    )
    assert accuracy >= 0.85
    assert TableStore(spark, tmp_path).read(
        "quality"
    ).first().accuracy == pytest.approx(accuracy)

    mislabeled_df = mapping.withColumn(
        "email",
        when(col("alias").isin(*held_out), min(known_emails)).otherwise(col("email")),
    )
    assert_same_rows(predict_emails(primary, secondary, mislabeled_df)[0], predictions)


def test_matches_person_who_is_not_the_min_email_of_any_block(spark):
    # The Ana Ito in units 1 and 2 shares each of her blocking keys with at least one of the people c through g.
    people = [(f"Given{i} Family{i}", f"p{i}@example.com", (1, 2)) for i in range(4)]
    people += [
        ("Given0 Other", "a@example.com", (3,)),
        ("Other Family1", "b@example.com", (3,)),
    ]
    people += [
        ("Ana Ito", "c@example.com", (3,)),
        ("Ana Ito Ray", "d@example.com", (1, 2)),
    ]
    people += [
        ("Ito Ana", "e@example.com", (1, 2)),
        ("Ana Ito", "z@example.com", (1, 2)),
    ]
    people += [
        ("An A Ito", "f@example.com", (1, 2)),
        ("Ana Ray Ito", "g@example.com", (1, 2)),
    ]
    primary = [
        row
        for unit in (1, 2, 3)
        for row in make_primary_sheet(
            unit,
            [],
            [[name, email] for name, email, units in people if unit in units],
            unit,
        )
    ]
    mappings = [(f"p{i}@example.com", f"Family{i}, Given{i}", "P") for i in range(4)]
    mappings.append(("z@example.com", "Ito, Ana", "P"))
    secondary = make_secondary_sheet(4, ["Name"], [[alias] for _, alias, _ in mappings])
    predictions, _ = predict_emails(*inputs(spark, primary, secondary, mappings))
    assert_same_rows(
        predictions.drop("score"), [("Ito, Ana", "held_out", "z@example.com")]
    )


def test_candidate_pruning_preserves_best_match(spark, monkeypatch):
    # Synthetic people, many with multiple names or units.
    rng = np.random.default_rng(0)
    given_names = ["Ana", "Alberto", "Bo", "Brigitte", "Cy"]
    surnames = ["Ito", "Ray", "Doe", "Wu", "Okafor", "Lindqvist"]

    def sample_name():
        return " ".join(
            [rng.choice(given_names), *rng.choice(surnames, rng.integers(1, 4))]
        )

    def sample_units():
        return rng.choice([None, 1, 2, 3, 4, 5], rng.integers(1, 3)).tolist()

    identities = [(f"p{i % 90}@example.com", sample_name()) for i in range(110)]
    people = [(*person, unit) for person in identities for unit in sample_units()]
    aliases = [
        (alias, "unmapped", unit)
        for alias in sorted({sample_name() for _ in range(120)})
        for unit in sample_units()
    ]
    people = spark.createDataFrame(
        people, "email string, full_name string, unit_id long"
    )
    aliases = spark.createDataFrame(
        aliases, "alias string, origin string, unit_id long"
    )
    pruned_candidates = alias_matcher._build_match_features(aliases, people).toPandas()
    monkeypatch.setattr(
        alias_matcher, "_scored_singly", lambda df: df.select("clue", "email")
    )
    all_candidates = alias_matcher._build_match_features(aliases, people).toPandas()

    def get_best_matches(features, weights):
        scored = features.assign(
            loss=-sum(
                weight * features[column]
                for weight, column in zip(weights, features.columns[3:])
            )
        )
        return (
            scored.sort_values(["loss", "email"])
            .groupby("alias")
            .email.first()
            .to_dict()
        )

    assert len(pruned_candidates) < len(all_candidates)
    for weights in rng.random((100, 16)) * (rng.random((100, 16)) < 0.5):
        assert get_best_matches(pruned_candidates, weights) == get_best_matches(
            all_candidates, weights
        )


def test_candidates_include_person_matched_across_two_names(spark):
    # Synthetic people. The last one does not have the minimum email in any block.
    people = [
        ("a", "Ana Okafor", 1),
        ("b", "Cy Ito", 1),
        ("z", "Ana Lindqvist", 1),
        ("z", "Brigitte Ito", 1),
    ]
    people = spark.createDataFrame(
        people, "email string, full_name string, unit_id long"
    )
    aliases = spark.createDataFrame(
        [("Ito, Ana", "unmapped", 1)], "alias string, origin string, unit_id long"
    )
    features = alias_matcher._build_match_features(aliases, people).select(
        "email", "given_name_anywhere", "surname_anywhere"
    )
    assert_same_rows(features, [("a", 0.5, 0), ("b", 0, 0.5), ("z", 0.5, 0.5)])


def test_logistic_regression_supports_non_negative_weights(spark):
    training_df = spark.range(8)
    for label in (col("id") < 4, lit(True), lit(False)):
        probability = fit_logistic(training_df, [col("id")], label, non_negative=True)
        (row,) = training_df.select(probability).distinct().collect()
        assert 0 <= row[0] <= 1


def test_risk_model_meets_auc_threshold_without_target_leakage(
    spark, folder, days, tmp_path
):
    risks = queries.predict_mismatch_risk(spark, folder, output=tmp_path)
    labels_sql = """SELECT email, bool_or(d <> 0) FILTER (date_trunc('month', work_date) = '2024-12-01') FROM result
        WHERE p <> 0 OR s <> 0 GROUP BY email HAVING min(work_date) < '2024-12-01'"""
    assert_same_rows(risks.drop("risk"), run_sql("person_days", folder, labels_sql)[1])

    rows = risks.collect()
    positives, negatives = (
        np.array([row.risk for row in rows if row.had_mismatch is label])
        for label in (True, False)
    )
    auc = (np.sign(positives[:, None] - negatives).mean() + 1) / 2
    assert auc >= 0.65
    assert TableStore(spark, tmp_path).read(
        "quality"
    ).first().area_under_roc == pytest.approx(auc)

    masked_risks = predict_risk(
        with_altered_future_values(days, "primary_micros", "secondary_micros"),
        TARGET_MONTH,
    )
    assert_same_rows(masked_risks.drop("had_mismatch"), risks.drop("had_mismatch"))


def test_estimates_beat_naive_baseline_without_target_leakage(
    spark, folder, days, tmp_path
):
    estimates = queries.estimate_secondary_hours(spark, folder, output=tmp_path)
    eligible_days_sql = """SELECT * EXCLUDE (delta) FROM result
        WHERE date_trunc('month', work_date) = '2024-12-01' AND hours_primary > 0 AND hours_primary <= 12"""
    assert_same_rows(
        estimates.drop("estimated_hours"),
        run_sql("reconcile_person_day", folder, eligible_days_sql)[1],
    )

    pdf = estimates.toPandas()
    assert pdf.estimated_hours.between(0, 24).all()
    booked = pdf[pdf.hours_secondary.between(0, 12, inclusive="right")]
    prediction_columns = ("estimated_hours", "hours_primary")
    rmses = [
        np.sqrt(((booked[column] - booked.hours_secondary) ** 2).mean())
        for column in prediction_columns
    ]
    assert rmses[0] < rmses[1]
    assert TableStore(spark, tmp_path).read("quality").first()[1:] == pytest.approx(
        rmses
    )

    masked_estimates = estimate_hours(
        with_altered_future_values(days, "secondary_micros"), TARGET_MONTH
    )
    assert_same_rows(
        masked_estimates.drop("hours_secondary"), estimates.drop("hours_secondary")
    )


def test_profiles_form_five_compact_clusters(spark, folder):
    profiles = queries.cluster_discrepancy_profiles(spark, folder)
    mismatch_rates_sql = """SELECT email, avg((s = 0)::INT), avg((p = 0)::INT), avg((p <> 0 AND s <> 0 AND d > 0)::INT),
        avg((p <> 0 AND s <> 0 AND d < 0)::INT) FROM result WHERE p <> 0 OR s <> 0 GROUP BY email"""
    assert_same_rows(
        profiles.drop("cluster_no"),
        run_sql("person_days", folder, mismatch_rates_sql)[1],
    )

    pdf = profiles.toPandas()
    features = list(MISMATCH_KINDS)
    assert sorted(pdf.cluster_no.unique()) == [0, 1, 2, 3, 4]
    assert pdf.groupby(features).cluster_no.nunique().max() == 1
    inertia = (
        ((pdf[features] - pdf.groupby("cluster_no")[features].transform("mean")) ** 2)
        .to_numpy()
        .sum()
    )
    assert (
        inertia <= 0.25 * ((pdf[features] - pdf[features].mean()) ** 2).to_numpy().sum()
    )


def test_each_profile_gets_own_cluster_when_fewer_than_k(few_days):
    assert sorted(
        row.cluster_no for row in cluster_profiles(few_days, 5).collect()
    ) == [0, 1, 2, 3]


def test_models_handle_missing_history(few_days):
    estimates = estimate_hours(few_days, example.MARCH_1)
    assert all(row.estimated_hours == row.hours_primary for row in estimates.collect())
    assert evaluate_estimates(estimates).first().booked_days == 4
    risks = predict_risk(few_days, example.APRIL_1)
    assert {row.risk for row in risks.collect()} == {0.5}
    assert evaluate_risk_predictions(risks).first() == (2, 0, None)
