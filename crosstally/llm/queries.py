"""Queries that run the corpus operators on the tables in a data directory, replacing large outputs with digests."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    length,
    octet_length,
    sha2,
    size,
)

from crosstally.llm import quality
from crosstally.llm.decontamination import find_contamination
from crosstally.llm.histogram_packing import pack_pieces
from crosstally.llm.html_extraction import extract_text, infer_wrappers
from crosstally.llm.jaccard_join import find_similar_groups
from crosstally.llm.language_id import fit_language_model, identify_languages
from crosstally.llm.neighbours import find_nearest_neighbours
from crosstally.llm.rule_ensemble import RuleEnsemble
from crosstally.llm.substring_dedup import find_duplicate_substrings
from crosstally.llm.token_shards import read_segments, write_token_shards
from crosstally.llm.tokens import Vocabulary, tokenize_into_pieces
from crosstally.llm.warc import read_records, write_archives
from crosstally.workspace import new_scratch_path

# DuckDB SQL that produces the expected output of ``warc_round_trip``.
WARC_RECORDS_SQL = """
WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages),
targets AS (
    SELECT *, if(strlen(payload) >= 1000, nullif(max(page_id) OVER (PARTITION BY payload), page_id), NULL) AS refers_to
    FROM payloads
)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
    CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type, refers_to
FROM targets
"""


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove spans of at least 100 bytes that repeat earlier text, returning counts and a digest per document."""
    return find_duplicate_substrings(
        read_table(spark, data_dir, "documents"), min_length=100
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by a 10-gram from a benchmark item, or by a full match of a shorter item."""
    documents, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(
        documents, benchmark, min_words=10, min_coverage=1
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a third of the documents from training."""
    documents = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _assign_fold(3) == 1
    )
    model = fit_language_model(documents.where("NOT held_out"))
    return identify_languages(documents, model).select(
        "doc_id", "held_out", "lang_pred", "score", "ambiguous"
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC files, read every record back through the index, and return the record metadata."""
    index = write_archives(
        read_table(spark, data_dir, "pages"),
        new_scratch_path(spark, "warc"),
        min_revisit_bytes=1000,
    )
    return read_records(index).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into 2048-token sequences with best-fit bin packing, and return each piece's position."""
    return build_packing_plan(read_table(spark, data_dir, "documents"))


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten approximate nearest neighbours of every embedding whose id is divisible by 100."""
    vectors = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        vectors, vectors.where("vec_id % 100 = 0"), k=10
    ).drop("leaf")


def ngram_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents, linking pairs whose four-word shingles have Jaccard similarity >= 0.85."""
    return find_similar_groups(
        read_table(spark, data_dir, "documents"), words=4, threshold=0.85
    )


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the article text of each page."""
    pages = read_table(spark, data_dir, "pages")
    return extract_text(pages, infer_wrappers(pages)).withColumn(
        "n_chars", length("text").cast("long")
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's quality, holding out a fifth of the labels from training."""
    scored_df = quality.score_quality(
        read_table(spark, data_dir, "documents"), train_quality_model(spark, data_dir)
    )
    predicted = (col("score") >= quality.THRESHOLD).cast("int")
    return scored_df.select(
        "doc_id",
        (_assign_fold(5) == 0).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def token_id_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents as packed token shards, read them back, and return each piece's position and checksum."""
    documents = read_table(spark, data_dir, "documents")
    manifest = write_token_shards(
        documents, load_word_vocabulary(), new_scratch_path(spark, "tokens")
    )
    return _with_checksums(read_segments(manifest))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from the data directory."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def load_word_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the word-level BPE vocabulary from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"
    )
    return Vocabulary(path, end_id=0, drops_white_space=True)


def train_quality_model(spark: SparkSession, data_dir: str) -> RuleEnsemble:
    """Train the quality model on the labels in the data directory, excluding the held-out fold."""
    labels = read_table(spark, data_dir, "labels").where(_assign_fold(5) != 0)
    return quality.fit_quality_model(read_table(spark, data_dir, "documents"), labels)


def build_packing_plan(documents: DataFrame) -> DataFrame:
    """Assign each token piece a sequence and offset. Token ids are replaced by a checksum to avoid shuffling them."""
    return pack_pieces(
        _with_checksums(tokenize_into_pieces(documents, load_word_vocabulary()))
    )


def _with_checksums(pieces: DataFrame) -> DataFrame:
    return pieces.withColumn("ids", crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def _assign_fold(num_folds: int) -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % num_folds
