"""From raw documents to a training mixture: filter, deduplicate, decontaminate and mix.

Each stage consumes the previous stage's output. All but the last preserve the ``documents`` schema.

    spark-submit corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct

from reelrank.llm.decontamination import drop_contaminated
from reelrank.llm.frames import materialize_step
from reelrank.llm.lines import remove_repeated_lines
from reelrank.llm.mixing import mix_with_capped_weights
from reelrank.llm.near_duplicates import drop_near_duplicates
from reelrank.llm.quality import drop_low_quality, train_quality_model
from reelrank.llm.tables import read_corpus_table
from reelrank.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Train a quality classifier on the labelled documents and drop low-quality documents."""
    model = train_quality_model(docs, read_corpus_table(spark, data_dir, "labels"))
    return drop_low_quality(docs, model)


def dedup_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove repeated lines and drop any documents left blank by the removal."""
    cleaned_df = remove_repeated_lines(
        docs.select(struct("*").alias("row"), "doc_id", "text")
    )
    filtered_df = cleaned_df.filter(
        (col("removed_lines") == 0) | col("text").rlike(r"\S")
    )
    row = col("row").withField("text", col("text"))
    row = row.withField("n_chars", length("text").cast("long"))
    return filtered_df.select(row.alias("row")).select("row.*")


def dedup_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the earliest document in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that share a word-level 10-gram with a benchmark item."""
    return drop_contaminated(docs, read_corpus_table(spark, data_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return the mixture in training order, with each document's ``position`` and source weight."""
    return (
        mix_with_capped_weights(docs)
        .filter("in_mix")
        .drop("in_mix")
        .orderBy("position")
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", dedup_lines),
    ("minhash_near_dedup", dedup_documents),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the documents in ``data_dir``, materializing each stage's output."""
    docs = read_corpus_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_step(stage(spark, docs, data_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="folder with the documents, labels and benchmark tables"
    )
    parser.add_argument("output", help="new folder for the mixture")
    arguments = parser.parse_args()
    run(build_session("corpus-pipeline"), arguments.data).orderBy(
        "position"
    ).write.parquet(arguments.output)
