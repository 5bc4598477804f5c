"""Language identification with error-correcting output codes.

Each language has a codeword of +1 and -1. One binary classifier per bit, a logistic regression on hashed byte n-grams,
predicts that bit. Loss-weighted decoding (Escalera, Pujol and Radeva, 2010) then selects the nearest codeword,
weighting each bit by its classifier's accuracy on that language.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count_distinct,
    count_if,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

from crosstally.llm import arrays
from crosstally.llm.cluster import broadcast_object, scratch
from crosstally.llm.columns import text_bytes, text_udf, with_struct_fields

UNDETERMINED = "und"
MAX_TRAINING_DOCUMENTS = 24_000
MIN_MARGIN = 0.5

_FEATURE_BITS = 17
_LONGEST_NGRAM = 4
_DOCUMENTS_PER_TASK = 2000
_EPOCHS = 6
_LEARNING_RATE = 0.5
_CODEBOOK_TRIALS = 50
_CODEWORDS_PER_BLOCK = 256
_INDEPENDENT_BITS = 4

_LETTERS_ONLY_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalpha() else ord(" ") for byte in range(256)
)
_PREDICTION_TYPE = pa.struct(
    {"lang_pred": pa.string(), "score": pa.float64(), "ambiguous": pa.bool_()}
)


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier.

    ``codewords`` and ``trust`` (the decoding weights) have shape (languages, bits). ``weights`` has shape
    (features, bits).
    """

    languages: list[str]
    codewords: np.ndarray
    weights: np.ndarray
    trust: np.ndarray

    def distances(self, margins: np.ndarray) -> np.ndarray:
        """Return the weighted logistic loss of the classifiers' margins against each codeword."""
        return (self.trust * np.logaddexp(0, -self.codewords * margins)).sum(axis=1)

    def predict(self, text: bytes, min_margin: float) -> tuple[str, float, bool]:
        """Return the best language, its normalised likelihood, and whether the runner-up is within ``min_margin``."""
        if not self.languages or not any(
            map(str.isalpha, text.decode(errors="ignore"))
        ):
            return UNDETERMINED, 0.0, True
        distances = self.distances(_margins(self.weights, text))
        # Scale by code length: all classifiers share the same n-gram features, so more bits add no evidence.
        likelihoods = np.exp(
            (distances.min() - distances)
            / max(self.codewords.shape[1] / _INDEPENDENT_BITS, 1)
        )
        runner_up, best = np.sort(np.append(likelihoods / likelihoods.sum(), 0))[-2:]
        return (
            self.languages[distances.argmin()],
            float(best),
            bool(best - runner_up < min_margin),
        )


def fit_language_model(
    labelled_df: DataFrame, max_documents: int = MAX_TRAINING_DOCUMENTS
) -> LanguageModel:
    """Train on ``text`` and ``lang``, using up to about ``max_documents`` rows split evenly across languages.

    Rows are deduplicated and sampled by a hash of their text. Rows with no language or no letters are ignored. Every
    language gets at least one training row, regardless of the number of languages. Each task trains all classifiers on
    its partition of the sample, and the resulting weights are averaged.
    """
    spark = labelled_df.sparkSession
    valid_df = labelled_df.where(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    valid_df = valid_df.select(
        col("lang").cast("string"),
        text_bytes().alias("text"),
        xxhash64("text").alias("draw"),
    )
    unit_hash = shiftrightunsigned("draw", 32) / 2.0**32
    lang_stats = (
        valid_df.groupBy("lang").agg(count_distinct("draw"), F.min(unit_hash)).collect()
    )
    text_counts = {lang: num_texts for lang, num_texts, _ in lang_stats}
    languages = sorted(text_counts)
    codewords = design_codewords(len(languages))
    if len(languages) < 2:
        return LanguageModel(
            languages, codewords, np.zeros((2**_FEATURE_BITS, 0)), codewords
        )

    quota = math.ceil(max_documents / len(languages))
    fractions = [
        max(quota / num_texts, math.nextafter(min_hash, 1))
        for _, num_texts, min_hash in sorted(lang_stats)
    ]
    sampling_rates = {
        "lang": languages,
        "language": range(len(languages)),
        "rate": fractions,
    }
    num_tasks = math.ceil(
        sum(min(quota, count) for count in text_counts.values()) / _DOCUMENTS_PER_TASK
    )
    sample_df = valid_df.join(
        broadcast(spark.createDataFrame(pa.table(sampling_rates))), "lang"
    )
    sample_df = sample_df.where(unit_hash < col("rate"))
    with scratch(spark) as persist:
        sample_df = persist(sample_df.select("draw", "language", "text").distinct())
        grouped = sample_df.groupBy(pmod("draw", lit(num_tasks)))
        trained_df = grouped.applyInArrow(
            lambda group: _train_classifiers(codewords, group),
            "bit long, weights array<float>",
        )
        averaged = (
            trained_df.groupBy("bit")
            .applyInArrow(_average_classifiers, trained_df.schema)
            .toArrow()
            .sort_by("bit")
        )
        weights = (
            arrays.flatten_lists(averaged["weights"])[0]
            .reshape(-1, 2**_FEATURE_BITS)
            .T.copy()
        )
        return LanguageModel(
            languages,
            codewords,
            weights,
            _estimate_bit_reliability(sample_df, codewords, weights),
        )


def identify_languages(
    documents: DataFrame, model: LanguageModel, min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Add ``lang_pred``, ``score`` (0 to 1) and ``ambiguous`` columns, based only on each row's full ``text``.

    Existing columns with those names are overwritten. Text that is null or has no letters gets ``und`` with score 0,
    as does all text if the model has no languages. Ties are broken alphabetically by language.
    """
    broadcast_model = broadcast_object(documents.sparkSession, model)

    def predict(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                broadcast_model.value.predict(text, min_margin)
                for text in texts.to_pylist()
            ],
            _PREDICTION_TYPE,
        )

    return with_struct_fields(
        documents,
        text_udf(predict, _PREDICTION_TYPE)(text_bytes()),
        _PREDICTION_TYPE.names,
    )


def design_codewords(num_languages: int) -> np.ndarray:
    """Return an exhaustive code for up to six languages, otherwise the best separated of several random codes."""
    if num_languages <= 6:
        splits = np.arange(1, 2 ** max(num_languages - 1, 0))
        return 2.0 * (splits >> np.arange(num_languages)[:, None] & 1) - 1
    balanced_code = np.tile(
        np.arange(num_languages)[:, None] % 2 * 2.0 - 1,
        math.ceil(10 * math.log2(num_languages)),
    )
    rng = np.random.default_rng(0)
    candidates = (rng.permuted(balanced_code, axis=0) for _ in range(_CODEBOOK_TRIALS))
    return min(candidates, key=_max_codeword_similarity)


def _max_codeword_similarity(code: np.ndarray) -> float:
    """Return the largest dot product between two codewords, computed in blocks to avoid quadratic memory use."""
    max_similarity = -np.inf
    for start in range(0, len(code), _CODEWORDS_PER_BLOCK):
        dot_products = code[start : start + _CODEWORDS_PER_BLOCK] @ code[start:].T
        np.fill_diagonal(dot_products, -np.inf)
        max_similarity = max(max_similarity, dot_products.max())
    return max_similarity


def _extract_features(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the lowercased words' hashed n-gram indices and their square-root frequencies (a unit vector)."""
    words = (
        text.decode(errors="ignore")
        .lower()
        .encode()
        .translate(_LETTERS_ONLY_TABLE)
        .split()
    )
    normalised_bytes = np.frombuffer(b" ".join([b"", *words, b""]), np.uint8)
    ngrams = [normalised_bytes.astype(np.uint32)]
    for offset in range(1, _LONGEST_NGRAM):
        ngrams.append(ngrams[-1][:-1] << 8 | normalised_bytes[offset:])
    hashes = np.concatenate(ngrams) * np.uint32(0x9E3779B1) >> (32 - _FEATURE_BITS)
    indices, counts = np.unique(hashes, return_counts=True)
    return indices, np.sqrt(counts / len(hashes), dtype=np.float32)


def _margins(weights: np.ndarray, text: bytes) -> np.ndarray:
    indices, values = _extract_features(text)
    return values @ weights.take(indices, axis=0)


def _train_classifiers(codewords: np.ndarray, partition: pa.Table) -> pa.Table:
    """Fit one classifier per bit using stochastic gradient descent with AdaGrad."""
    partition = partition.sort_by([("draw", "ascending"), ("language", "ascending")])
    examples = [_extract_features(text.as_py()) for text in partition["text"]]
    targets = codewords[partition["language"].to_numpy()].astype(np.float32)
    weights = np.zeros((2**_FEATURE_BITS, codewords.shape[1]), np.float32)
    grad_sq_sums = np.full_like(weights, 1e-6)
    rng = np.random.default_rng(0)
    for _ in range(_EPOCHS):
        for example_idx in rng.permutation(len(examples)):
            indices, values = examples[example_idx]
            active_weights = weights.take(indices, axis=0)
            gradient = np.outer(
                values,
                (np.tanh(values @ active_weights / 2) - targets[example_idx]) / 2,
            )
            grad_sq_sums[indices] = active_sq_sums = (
                grad_sq_sums.take(indices, axis=0) + gradient**2
            )
            weights[indices] = active_weights - _LEARNING_RATE * gradient / np.sqrt(
                active_sq_sums
            )
    return pa.table(
        {"bit": np.arange(weights.shape[1]), "weights": arrays.matrix_column(weights.T)}
    )


def _average_classifiers(classifiers: pa.Table) -> pa.Table:
    weights = arrays.flatten_lists(classifiers["weights"])[0].reshape(
        classifiers.num_rows, -1
    )
    mean = np.sort(weights, axis=0).mean(axis=0, keepdims=True)
    return pa.table(
        {"bit": classifiers["bit"][:1], "weights": arrays.matrix_column(mean)}
    )


def _estimate_bit_reliability(
    sample_df: DataFrame, codewords: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return each bit's per-language accuracy on the sample, normalised to a mean of 1 per language."""
    broadcast_weights = broadcast_object(sample_df.sparkSession, weights)

    def compute_margins(texts: pa.Array) -> pa.Array:
        return arrays.matrix_column(
            np.stack(
                list(map(partial(_margins, broadcast_weights.value), texts.to_pylist()))
            )
        )

    margins_df = sample_df.select(
        "language",
        text_udf(compute_margins, pa.list_(pa.float32()))("text").alias("margins"),
    )
    bits = range(codewords.shape[1])
    rate_exprs = (
        (count_if(col("margins")[bit] > 0) + 1) / (F.count("*") + 2) for bit in bits
    )
    positive_rates = np.full(codewords.shape, 0.5)
    for language, rates in (
        margins_df.groupBy("language").agg(array(*rate_exprs)).collect()
    ):
        positive_rates[language] = rates
    accuracy = np.where(codewords > 0, positive_rates, 1 - positive_rates)
    return accuracy / accuracy.mean(axis=1, keepdims=True)
