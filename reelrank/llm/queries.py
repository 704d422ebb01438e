"""Queries that run the corpus operators with default settings on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    floor,
    sha2,
    size,
    sort_array,
    transform,
    when,
)

from reelrank.llm.decontamination import measure_contamination
from reelrank.llm.language_model import score_texts, train_language_model
from reelrank.llm.lines import remove_repeated_lines
from reelrank.llm.mixing import mix_with_capped_weights
from reelrank.llm.near_duplicates import near_duplicate_classes
from reelrank.llm.passages import remove_repeated_passages
from reelrank.llm.quality import MIN_QUALITY, score_quality, train_quality_model
from reelrank.llm.tables import read_corpus_table
from reelrank.llm.unigrams import compute_unigram_scores
from reelrank.llm.vector_search import top_inner_products

# Components are scaled by this and rounded down, so that scores are exact and ties well defined.
_VECTOR_SCALE = 1024
_VECTORS_PER_QUERY = 100


def passage_dedup_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that appear in an earlier document."""
    return remove_repeated_passages(read_corpus_table(spark, data_dir, "documents"))


def line_dedup_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that duplicate an earlier line, exactly or with one word changed."""
    return remove_repeated_lines(read_corpus_table(spark, data_dir, "documents"))


def near_duplicate_classes_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to its class of exact and near duplicates."""
    return near_duplicate_classes(read_corpus_table(spark, data_dir, "documents"))


def benchmark_overlap_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's benchmark contamination, with a digest of the matched item ids."""
    documents = read_corpus_table(spark, data_dir, "documents")
    overlap = measure_contamination(
        documents, read_corpus_table(spark, data_dir, "benchmark")
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return overlap.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def nearest_vectors_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 100th embedding, find the 10 other embeddings with the largest inner product."""

    def quantize(component: Column) -> Column:
        value = component.cast("double")
        return when(F.abs(value) < float("inf"), floor(_VECTOR_SCALE * value))

    vectors = read_corpus_table(spark, data_dir, "embeddings").select(
        "vec_id", transform("embedding", quantize).alias("embedding")
    )
    queries = vectors.filter(col("vec_id") % _VECTORS_PER_QUERY == 0)
    return top_inner_products(queries, vectors, skip_own_id=True)


def text_likelihoods_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute context-mixing and unigram log-probabilities for each text, holding out 10%."""
    documents = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", _is_in_fold(0, 10).alias("held_out"), "text"
    )
    scored = score_texts(
        documents, train_language_model(documents.filter(~col("held_out")))
    )
    return compute_unigram_scores(scored, trains=~col("held_out")).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        col("log10_probability").alias("score"),
        "bits_per_byte",
    )


def quality_scores_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out 25% of the labels from training."""
    documents = read_corpus_table(spark, data_dir, "documents")
    held_out = _is_in_fold(2, 4)
    labels = read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    return score_quality(documents, train_quality_model(documents, labels)).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= MIN_QUALITY).cast("int").alias("predicted"),
    )


def source_mixture_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's position in a mixture with source weights capped at the average."""
    return mix_with_capped_weights(read_corpus_table(spark, data_dir, "documents"))


def _is_in_fold(fold: int, num_folds: int) -> Column:
    """Return whether the CRC32 of ``doc_id`` assigns the row to ``fold``, or null for a null id."""
    return crc32(col("doc_id").cast("string")) % num_folds == fold
