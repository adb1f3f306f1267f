"""Training-data reports over a folder with ``documents``, ``embeddings``, ``labels``, ``benchmark`` and ``pages`` as Parquet."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobvault.llm import (
    languages,
    lexical_search,
    main_text,
    mixture,
    near_duplicates,
    permutation_index,
    piece_sampling,
    quality,
    repeated_spans,
    segment_search,
    toxicity,
)


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share four fifths of their four-word shingles."""
    return near_duplicates.near_duplicates(_read(spark, folder, "documents"), width=4, percent=80)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document."""
    return languages.identify_languages(_read(spark, folder, "documents"))


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the 200-byte strings that occur more than once."""
    docs = _read(spark, folder, "documents").select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    cut = repeated_spans.cut_repeats(docs, length=200)
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Ten near neighbours of every hundredth vector."""
    return permutation_index.nearest_neighbours(_read(spark, folder, "embeddings"), every=100, k=10)


def largest_inner_products(spark: SparkSession, folder: str) -> DataFrame:
    """The five largest inner products of every fiftieth vector, exactly."""
    return segment_search.largest_products(_read(spark, folder, "embeddings"), every=50, k=5)


def sampled_segmentations(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Two sampled segmentations of every document, with the number and a checksum of their pieces."""
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    drawn = piece_sampling.sample_pieces(_read(spark, folder, "documents"), path, k=2)
    return drawn.select(
        "doc_id", "sample", F.size("pieces").alias("n_pieces"), F.xxhash64("pieces").alias("pieces_hash"), "log_prob", "inclusion", "restored"
    )


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix of all sources by weights 1, 2 and 3 takes."""
    mixed = mixture.mix_sources(_read(spark, folder, "documents"), F.array("source"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document."""
    docs = _read(spark, folder, "documents")
    labels = _read(spark, folder, "labels").select("doc_id", F.col("toxic").alias("label"))
    return toxicity.score_toxicity(docs, toxicity.train(docs, labels))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document."""
    docs = _read(spark, folder, "documents")
    labels = _read(spark, folder, "labels").select("doc_id", F.col("quality").alias("label"))
    return quality.score_quality(docs, quality.train(docs, labels))


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that rank highest for the words of each benchmark item."""
    return lexical_search.ranked_search(_read(spark, folder, "documents"), _read(spark, folder, "benchmark"), k=10)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return main_text.extract_main_text(_read(spark, folder, "pages").select("page_id", "url", "html"))
