"""Queries that run each corpus operator with production settings on the tables in a directory."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ballotstar.llm.columns import text_or_empty, words
from ballotstar.llm.licences import scan_licences
from ballotstar.llm.line_dedup import deduplicate_lines
from ballotstar.llm.mixing import count_copies, assign_cyclic_weights, plan_mixture
from ballotstar.llm.near_dedup import group_near_duplicates
from ballotstar.llm.packing import pack_documents
from ballotstar.llm.quality_classifier import fit_quality_model
from ballotstar.llm.quality_rules import evaluate_quality
from ballotstar.llm.search import quantize, search_top_k
from ballotstar.llm.substring_dedup import remove_duplicate_substrings
from ballotstar.llm.supervision import TextModel, held_out, score_documents
from ballotstar.llm.toxicity import fit_toxicity_model

TOKENIZER_FILE = "word_bpe_49k.json"
SOURCE_WEIGHTS = (5, 2, 1)


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the Parquet file or directory for table ``name`` from ``data_dir``."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def plan_default_mixture(docs: DataFrame) -> DataFrame:
    """Plan a mixture that preserves corpus size, with source weights 5, 2, 1 and up to 3 epochs."""
    return plan_mixture(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))


def pack_with_defaults(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the segments with token id checksums.

    The tokenizer is loaded from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR``
    environment variable.
    """
    resolved_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return pack_documents(docs, os.path.join(resolved_dir, TOKENIZER_FILE)).select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "doc_position",
        "ids",
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of every document segment in the packed sequences, without token ids."""
    return pack_with_defaults(read_table(spark, data_dir), tokenizer_dir).drop("ids")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics and whether it passes the rules for its language and source."""
    return evaluate_quality(read_table(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        F.array_join("outliers", ",").alias("outliers"),
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words that the default mixture samples from each document."""
    docs = read_table(spark, data_dir)
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return count_copies(docs, plan_default_mixture(docs)).select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def substring_removals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate 35-word spans; return removed word counts and a hash of the remaining text."""
    digest = F.sha2(F.array_join(words(text_or_empty()), " "), 256).alias("kept_sha256")
    deduplicated = remove_duplicate_substrings(read_table(spark, data_dir))
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


def declared_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's best-matching licence, its line range, and all detected licences."""
    best_match = F.get("matches", 0)
    return scan_licences(read_table(spark, data_dir)).select(
        "doc_id",
        "licence",
        "dice",
        best_match["first_line"].alias("first_line"),
        best_match["last_line"].alias("last_line"),
        F.array_join(F.array_distinct("matches.licence"), ",").alias("all_licences"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document without the three-line spans that occur earlier in the corpus."""
    return deduplicate_lines(read_table(spark, data_dir))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether the document is kept."""
    return group_near_duplicates(read_table(spark, data_dir))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 embeddings by inner product for each ``vec_id`` divisible by 100."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantize(F.col("embedding")).alias("vector"))
    return search_top_k(vectors, vectors.filter(F.col("vec_id") % 100 == 0))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the quality model on the training split and score every document."""
    docs = read_table(spark, data_dir)
    model = fit_quality_model(docs, _read_training_labels(spark, data_dir, "quality"))
    return _predict_labels(docs, model, threshold=0.5)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the toxicity model on the training split and score every document."""
    docs = read_table(spark, data_dir)
    model = fit_toxicity_model(docs, _read_training_labels(spark, data_dir, "toxic"))
    return _predict_labels(docs, model, threshold=0.7)


def _read_training_labels(spark: SparkSession, data_dir: str, label: str) -> DataFrame:
    labels = read_table(spark, data_dir, "labels").select(
        "doc_id", F.col(label).alias("label")
    )
    return labels.filter(~held_out(F.col("doc_id")))


def _predict_labels(docs: DataFrame, model: TextModel, threshold: float) -> DataFrame:
    return score_documents(docs, model).select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )
