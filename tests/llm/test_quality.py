import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import struct

from crosstally.llm import queries
from crosstally.llm.quality import fit_quality_model, filter_by_quality, score_quality
from crosstally.llm.rule_ensemble import fit_rule_ensemble
from crosstally.llm.text_statistics import STATISTICS, text_statistics
from tests.llm.corpora import documents, prose, with_conflicting_columns

LABELS_SCHEMA = "doc_id long, quality int"


def test_text_statistics_match_hand_computed_values(spark):
    rows = [(1, "Go go go go.\n12 $$\n12 $$"), (2, None), (3, "")]
    actual = [
        row[1].asDict()
        for row in sorted(
            documents(spark, rows).select("doc_id", text_statistics()).collect()
        )
    ]
    expected = [
        8,
        17 / 8,
        8 / 3,
        8 / 17,
        1 / 8,
        4 / 17,
        1 / 17,
        4 / 17,
        1,
        4 / 8,
        2 / 8,
        4 / 8,
        0,
        1 / 3,
        1 / 3,
    ]
    assert actual == [
        pytest.approx(dict(zip(STATISTICS, expected))),
        *[dict.fromkeys(STATISTICS, 0)] * 2,
    ]


def test_sparse_ensemble_learns_interaction_and_scores_without_udf(spark):
    rng = np.random.default_rng(0)
    train_data, test_data = (
        {name: rng.random(3000) for name in "abcdef"} for _ in range(2)
    )

    def compute_labels(features):
        return (features["a"] > 0.5) & (features["b"] <= 0.6) | (features["c"] > 0.9)

    model = fit_rule_ensemble(
        train_data, (compute_labels(train_data) ^ (rng.random(3000) < 0.02)).astype(int)
    )
    assert len(model.weights) <= 20 and max(map(len, model.weights)) > 1
    scored_df = spark.createDataFrame(pa.table(test_data)).select(
        model.probability(struct(*test_data)).alias("score")
    )
    assert "Python" not in scored_df._jdf.queryExecution().executedPlan().toString()
    assert (
        np.mean(
            (scored_df.toArrow()["score"].to_numpy() > 0.5) == compute_labels(test_data)
        )
        > 0.98
    )


def test_filters_low_quality_documents_with_edge_case_rows_and_labels(spark):
    rng = random.Random(0)
    rows = [
        (n, prose(rng, 80) if n % 3 else " $$$ ".join(prose(rng, 80).split()))
        for n in range(90)
    ]
    labels = [(n, int(n % 3 > 0)) for n in range(60)] + [
        (1, 1),
        (2, None),
        (None, 0),
        (999, 0),
        (4, 7),
    ]
    rows += [rows[1], (None, prose(rng, 80)), (91, prose(rng, 80) + " $$$" * 300_000)]
    df = with_conflicting_columns(documents(spark, rows))
    filtered_df = filter_by_quality(
        df, fit_quality_model(df, spark.createDataFrame(labels, LABELS_SCHEMA))
    )
    assert filtered_df.dtypes == df.dtypes
    assert Counter(row.doc_id for row in filtered_df.collect()) == Counter(
        [*(n for n in range(90) if n % 3), 1, None]
    )


@pytest.mark.parametrize(
    ("labels", "expected"),
    [([], 0.5), ([(1, 1)], 0.75), ([(1, 0)], 0.25), ([(1, 0), (2, 1)], 0.5)],
)
def test_too_few_labels_yield_constant_score(spark, labels, expected):
    df = documents(spark, [(1, "a"), (2, None), (3, "")])
    model = fit_quality_model(df, spark.createDataFrame(labels, LABELS_SCHEMA))
    assert [row.score for row in score_quality(df, model).collect()] == pytest.approx(
        [expected] * 3
    )
    assert score_quality(documents(spark, []), model).collect() == []


def test_keeps_long_high_quality_document(spark, sample_dir, sample_rows):
    good_ids = {
        doc_id
        for doc_id, quality in sample_rows("labels", "doc_id", "quality")
        if quality
    }
    long_text = "\n".join(
        dict.fromkeys(
            text
            for n, text in sample_rows("documents", "doc_id", "text")
            if n in good_ids
        )
    )
    assert (
        filter_by_quality(
            documents(spark, [(1, long_text[:200_000])]),
            queries.train_quality_model(spark, sample_dir),
        ).count()
        == 1
    )


def test_held_out_accuracy(spark, sample_dir, sample_rows):
    labels = dict(sample_rows("labels", "doc_id", "quality"))
    actual = queries.quality_classifier(spark, sample_dir).collect()
    assert len(actual) == len(sample_rows("documents", "doc_id"))
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in actual
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in actual
    )
    is_correct = [
        row.predicted == labels[row.doc_id]
        for row in actual
        if row.held_out and row.doc_id in labels
    ]
    assert np.mean(is_correct) >= 0.95
