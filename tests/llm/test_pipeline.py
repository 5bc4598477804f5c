import pytest

import corpus_pipeline
from crosstally.llm.cluster import materialize
from tests.llm.corpora import with_conflicting_columns

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def run_stages(spark, df, data_dir):
    for _, stage in corpus_pipeline.STAGES:
        df = materialize(stage(spark, df, data_dir))
        yield df


@pytest.fixture(scope="module")
def clean_texts(sample_rows):
    """Return high-quality sample texts with each line's words reversed so they do not duplicate the sample data."""
    good_ids = {
        doc_id
        for doc_id, quality in sample_rows("labels", "doc_id", "quality")
        if quality
    }
    texts = [
        text
        for doc_id, text in sample_rows("documents", "doc_id", "text")
        if doc_id in good_ids and len(text) > 3000
    ]
    lines = dict.fromkeys(
        " ".join(line[:-1].split()[::-1]) + "."
        for text in texts[:12]
        for line in text.splitlines()
    )
    return ["\n".join(list(lines)[start::6]) for start in range(6)]


def test_each_stage_removes_only_its_target_content(
    spark, sample_dir, sample_rows, clean_texts
):
    first, second, third, fourth, fifth, sixth = clean_texts
    passage = first[500:1000]
    benchmark_text = sample_rows("benchmark", "text")[0][0]
    dirty_texts = [
        "BUY!! " * 300,
        first,
        f"{second} one more",
        f"{third}#{passage}#",
        f"{fourth}\n{benchmark_text}",
    ]
    rows = [
        (doc_id, text, "en", None, len(text))
        for doc_id, text in enumerate([first, second, *dirty_texts, fifth])
    ]
    df = with_conflicting_columns(
        spark.createDataFrame(
            [*rows, rows[7], (None, sixth, None, None, None)], DOCUMENTS_SCHEMA
        )
    )
    *cleaned_dfs, packed_df = run_stages(spark, df, sample_dir)
    assert all(stage_df.dtypes == df.dtypes for stage_df in cleaned_dfs)
    assert [
        [row.doc_id for row in stage_df.orderBy("doc_id").collect()]
        for stage_df in cleaned_dfs
    ] == [
        [None, 0, 1, 3, 4, 5, 6, 7, 7],
        [None, 0, 1, 5, 6, 7],
        [None, 0, 1, 5, 6, 7],
        [None, 0, 1, 5, 7],
    ]
    expected = {0: first, 1: second, 5: f"{third}##", 7: fifth, None: sixth}
    assert {
        row.doc_id: (row.text, row.n_chars) for row in cleaned_dfs[-1].collect()
    } == {doc_id: (text, len(text)) for doc_id, text in expected.items()}
    assert {row.doc_id for row in packed_df.collect()} == set(expected)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[1:])
def test_downstream_stages_keep_null_and_blank_texts(spark, sample_dir, name, stage):
    rows = [
        (1, None, None, None, None),
        (1, None, None, None, None),
        (None, "", "en", "a", 0),
        (2, " ", "en", "a", 1),
    ]
    assert stage(
        spark, spark.createDataFrame(rows, DOCUMENTS_SCHEMA), sample_dir
    ).count() == len(rows)


def test_empty_table(spark, sample_dir):
    assert [
        stage_df.count()
        for stage_df in run_stages(
            spark, spark.createDataFrame([], DOCUMENTS_SCHEMA), sample_dir
        )
    ] == [0] * 5


def test_run_packs_most_documents_without_duplicates(spark, sample_dir, sample_rows):
    texts = dict(sample_rows("documents", "doc_id", "text"))
    packed_texts = [
        texts[row.doc_id]
        for row in corpus_pipeline.run(spark, sample_dir).where("piece = 0").collect()
    ]
    assert len(texts) / 2 < len(packed_texts) == len(set(packed_texts))
