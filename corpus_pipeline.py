"""Pipeline from raw documents to packed training sequences: filter, deduplicate twice, decontaminate and pack.

Each stage takes the session, the previous stage's output and the data directory. Every stage except the last
preserves its input columns. Null or empty text, null or duplicate ids, duplicate rows, empty tables and extra
columns are handled as documented by each stage's operator.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length

from crosstally.llm.cluster import scratch, materialize
from crosstally.llm.decontamination import decontaminate
from crosstally.llm.jaccard_join import drop_near_duplicates
from crosstally.llm.quality import filter_by_quality
from crosstally.llm.queries import build_packing_plan, train_quality_model, read_table
from crosstally.llm.substring_dedup import remove_duplicate_substrings


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a quality model trained on the labels in ``sf_dir``. Null text is treated as empty."""
    return filter_by_quality(docs, train_quality_model(spark, sf_dir))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (5-word shingles, Jaccard threshold 0.8), keeping the smallest id in each group.

    Documents with no words are always kept.
    """
    return drop_near_duplicates(docs, words=5, threshold=0.8)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove substrings of 100 bytes or more that duplicate earlier text, and drop documents this leaves empty."""
    return _refresh_char_count(remove_duplicate_substrings(docs, min_length=100))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a 10-word n-gram with a benchmark item, or contain a shorter item in full.

    The surrounding text often leaks a test item's answer, so removing only the matching span is not enough.
    """
    return decontaminate(
        docs, read_table(spark, sf_dir, "benchmark"), min_words=10, max_hit_share=0
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a 2048-token sequence. Null text is treated as empty."""
    return build_packing_plan(docs)


STAGES = [
    ("quality_classifier", filter_quality),
    ("ngram_jaccard_join", drop_near_copies),
    ("suffix_array_dedup", cut_repeats),
    ("benchmark_decontamination", drop_contaminated),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each stage's output to the shared directory as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_stage) = STAGES
    with scratch(spark) as checkpoint:
        for _, stage in cleaning_stages:
            docs = checkpoint(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))


def _refresh_char_count(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars",
        coalesce(length("text").cast(docs.schema["n_chars"].dataType), "n_chars"),
    )
