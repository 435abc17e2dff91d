"""Corpus pipeline: filter, deduplicate, redact, mix and tokenize raw documents.

    spark-submit corpus_pipeline.py <directory with documents.parquet> <output directory>

Each stage takes the Spark session, the previous stage's output and the input table directory.
Stage outputs are persisted as Parquet, so losing an executor recomputes at most part of one stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwarden.llm import jaccard_join, mixing, pii, quality, queries
from stockwarden.session import build_session, new_scratch_path


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule or come from a host where most documents fail."""
    return quality.filter_quality_documents(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each cluster of exact and near duplicates."""
    return jaccard_join.drop_near_duplicates(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute `n_chars`."""
    return pii.redact_documents(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share and randomize the document order."""
    return mixing.mix_sources(docs).drop(*mixing.ADDED_COLUMNS)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as token ids, with digests to verify the encode/decode round trip."""
    return queries.encode_and_decode(docs)


STAGES = [
    ("quality_rules", filter_by_quality),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", redact_personal_data),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the final stage's output.

    Each stage writes to a subdirectory of `output_dir` named after the stage. `output_dir` defaults
    to a new shared scratch path. An existing stage directory raises an error and is not
    overwritten.
    """
    output_dir = (output_dir or new_scratch_path(spark)).rstrip("/")
    docs = queries.read_table(spark, sf_dir)
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("tables", help="the folder that holds documents.parquet")
    parser.add_argument(
        "output", help="the folder under which each stage writes its result"
    )
    arguments = parser.parse_args()
    run(build_session(), arguments.tables, arguments.output)
