"""Queries that run each corpus operator on a full table with its production parameters.

Each query takes the folder containing `documents.parquet`, `embeddings.parquet` and
`pages.parquet`. Where an operator's output is as large as its input, a digest is returned instead.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stockwarden.llm import (
    bpe,
    html_text,
    lm_scoring,
    mixing,
    pii,
    quality,
    token_counts,
)
from stockwarden.llm.embedding_dedup import group_embedding_duplicates
from stockwarden.llm.jaccard_join import near_duplicate_groups
from stockwarden.llm.substring_dedup import remove_repeated_passages

BYTE_PAIR_FILE = "byte_bpe_50k.json"
WORD_PIECE_FILE = "piece_bpe_32k.model"


def read_table(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    """Read a corpus Parquet table from `folder`."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in `tokenizer_dir` (default: `$TOKENIZER_DIR`)."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def encode_and_decode(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document's BPE token `ids`, with digests of the IDs and the decoded text."""
    tokenizer = bpe.read_tokenizer(tokenizer_file(BYTE_PAIR_FILE, tokenizer_dir))
    ids = F.col("ids")
    return bpe.encode_documents(docs, tokenizer, round_trip=True).select(
        "doc_id",
        F.size(ids).cast("long").alias("n_tokens"),
        _sha256(F.array_join(ids.cast("array<string>"), ",")).alias("ids_sha256"),
        _sha256(F.col("decoded")).alias("decoded_sha256"),
        ids,
    )


def bpe_round_trip(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document for comparison with another tokenizer's output."""
    return encode_and_decode(read_table(spark, folder), tokenizer_dir).drop("ids")


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group embeddings by cosine similarity within each label, and keep one per group."""
    return group_embedding_duplicates(read_table(spark, folder, "embeddings"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Train a language model with 1/7 of the documents held out, then score every document."""
    docs = read_table(spark, folder)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    model = lm_scoring.train_language_model(docs.filter(~held_out))
    scores = lm_scoring.score_documents(docs, model)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Report the bytes removed from each document as exact duplicates of earlier passages."""
    return remove_repeated_passages(read_table(spark, folder)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        _sha256(F.col("kept")).alias("kept_sha256"),
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """List each document's PII spans, with counts and a digest for the kinds marked `certain`."""
    certain_kinds = [
        recognizer.kind for recognizer in pii.RECOGNIZERS if recognizer.certain
    ]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(entries, ",")

    return pii.find_personal_data(read_table(spark, folder)).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in certain_kinds
        ),
        _sha256(serialize_spans(filter_by_kind(*certain_kinds))).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def shingle_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents using five-word shingles and a Jaccard threshold of 0.75."""
    return near_duplicate_groups(read_table(spark, folder)).drop("document_key")


def word_piece_counts(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count SentencePiece tokens per document, to budget training without full tokenization."""
    path = tokenizer_file(WORD_PIECE_FILE, tokenizer_dir)
    vocab = token_counts.load_sentencepiece_vocab(path)
    return token_counts.count_tokens(read_table(spark, folder), vocab)


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Sample one shuffled epoch, weighting each source by the square root of its size."""
    return mixing.mix_sources(read_table(spark, folder))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of every page."""
    pages = html_text.extract_main_text(read_table(spark, folder, "pages"))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's metrics and apply the quality rules and host failure rate check."""
    return quality.evaluate_document_quality(read_table(spark, folder)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        F.array_join("failed_rules", ",").alias("failed_rules"),
        "host_failure_rate",
        "host_blocked",
    )


def _sha256(value: Column) -> Column:
    return F.sha2(value, 256)
