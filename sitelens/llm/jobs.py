"""Training-data jobs over the tables in a folder; each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelens.llm import (
    clustering,
    decontaminate,
    html_text,
    lines,
    near_duplicates,
    neighbours,
    packing,
    passages,
    phrases,
    quality,
    token_files,
)
from sitelens.llm.tokens import read_tokenizer
from sitelens.session import scratch_path


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def packed_sequences(spark: SparkSession, folder: str, tokenizer_path: str | None = None) -> DataFrame:
    """Place of every document piece in sequences of 2048 tokens, with a checksum of its ids."""
    pieces = packing.token_pieces(_table(spark, folder, "documents"), read_tokenizer(tokenizer_path))
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def token_file_index(spark: SparkSession, folder: str, tokenizer_path: str | None = None) -> DataFrame:
    """Write all documents as token files and read back each document's place, length and checksum."""
    path = scratch_path(spark, "token-files")
    token_files.write_token_files(_table(spark, folder, "documents"), path, read_tokenizer(tokenizer_path))
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def trusted_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents labelled as good and not toxic."""
    return _table(spark, folder, "labels").where("quality = 1 and toxic = 0").select("doc_id")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document and whether the quality rules keep it."""
    return quality.judge(_table(spark, folder, "documents"), trusted_documents(spark, folder)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "score")


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near-duplicates that each document belongs to, named by its smallest doc_id."""
    return near_duplicates.near_duplicate_classes(_table(spark, folder, "documents"))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with each line kept only where it, or one like it, first occurs."""
    return lines.drop_repeated_lines(_table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item that stands in a document, with its edit distance there."""
    return decontaminate.leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return html_text.extract_text(_table(spark, folder, "pages"))


def documents_without_repeated_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """Words each document loses to earlier ones, and a checksum of the words it keeps."""
    return phrases.drop_repeated_phrases(_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def documents_without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes each document loses to earlier ones, and a checksum of the bytes it keeps."""
    return passages.drop_repeated_passages(_table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors found for every vector whose id is divisible by 20."""
    vectors = neighbours.usable_vectors(_table(spark, folder, "embeddings"))
    return neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every vector after three moves of 16 centroids."""
    return clustering.k_means(clustering.integer_vectors(_table(spark, folder, "embeddings")))
