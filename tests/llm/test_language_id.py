import random
import zlib

import numpy as np
import pytest

from crosstally.llm import queries
from crosstally.llm.language_id import (
    LanguageModel,
    design_codewords,
    fit_language_model,
    identify_languages,
)
from tests.llm.corpora import documents, with_conflicting_columns

LABELLED_SCHEMA = "text string, lang string"


def generate_text(rng, language, num_words):
    """Generate text in a synthetic language, using a set of syllables seeded by the language name."""
    lang_rng = random.Random(language)
    syllables = [
        "".join(lang_rng.choices("abcdefghiklmnoprstuéö", k=2)) for _ in range(15)
    ]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )


@pytest.mark.parametrize("languages", [4, 6, 7, 40])
def test_decoding_corrects_single_bit_error(languages):
    codewords = design_codewords(languages)
    model = LanguageModel(
        list(map(str, range(languages))), codewords, None, np.ones_like(codewords)
    )
    for language, codeword in enumerate(codewords):
        for flipped in codeword * (1 - 2 * np.eye(len(codeword))):
            assert model.distances(flipped).argmin() == language


def test_decoding_weights_bits_by_reliability():
    codewords = np.array([[1.0, 1.0], [-1.0, -1.0]])
    margins = np.array([1.0, -2.0])
    assert (
        LanguageModel(["a", "b"], codewords, None, np.ones((2, 2)))
        .distances(margins)
        .argmin()
        == 1
    )
    assert (
        LanguageModel(["a", "b"], codewords, None, np.array([[1.9, 0.1]] * 2))
        .distances(margins)
        .argmin()
        == 0
    )


def test_identifies_many_languages_with_edge_case_rows(spark):
    rng = random.Random(1)
    languages = [f"l{i}" for i in range(9)]
    rows = [
        (generate_text(rng, lang, 40), lang) for lang in languages for _ in range(12)
    ]
    rows += [rows[0]] * 200 + [(None, "none"), ("12 34", "digits"), ("some text", None)]
    model = fit_language_model(spark.createDataFrame(rows, LABELLED_SCHEMA))
    assert model.languages == languages

    texts = [generate_text(rng, lang, 30) for lang in languages]
    long_text = "1 " * 500_000 + texts[3].upper()
    df = with_conflicting_columns(
        documents(
            spark, enumerate([*texts, long_text, None, "", "12 ½ ²!", " ".join(texts)])
        )
    )
    actual = (
        identify_languages(df, model)
        .orderBy("doc_id")
        .select("lang_pred", "score", "ambiguous")
        .collect()
    )
    assert [row.lang_pred for row in actual[:10]] == [*languages, "l3"]
    assert all(0.5 < row.score <= 1 and not row.ambiguous for row in actual[:10])
    assert actual[10:13] == [("und", 0.0, True)] * 3
    assert actual[13].ambiguous


def test_learns_rare_language_among_over_1000_classes(spark):
    rng = random.Random(2)
    rows = [(generate_text(rng, f"l{i}", 3), f"l{i}") for i in range(1000)]
    # Add a synthetic language that shares no characters with the others.
    model = fit_language_model(
        spark.createDataFrame([*rows, ("жщю ющж щжю", "rare")], LABELLED_SCHEMA)
    )
    assert len(model.languages) == 1001
    assert model.predict("жщю ющж щжю".encode(), 0.5)[0] == "rare"


@pytest.mark.parametrize(
    ("rows", "expected"),
    [([], ("und", 0.0, True)), ([("abc", "x")], ("x", 1.0, False))],
)
def test_fewer_than_two_languages(spark, rows, expected):
    model = fit_language_model(spark.createDataFrame(rows, LABELLED_SCHEMA))
    assert (
        identify_languages(documents(spark, [(None, "word")]), model).first()[2:]
        == expected
    )
    assert identify_languages(documents(spark, []), model).collect() == []


def test_held_out_accuracy(spark, sample_dir, sample_rows):
    labels = dict(sample_rows("documents", "doc_id", "lang"))
    actual = queries.language_id(spark, sample_dir).collect()
    assert {row.doc_id: row.held_out for row in actual} == {
        n: zlib.crc32(str(n).encode()) % 3 == 1 for n in labels
    }
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in actual if row.held_out])
        >= 0.97
    )
