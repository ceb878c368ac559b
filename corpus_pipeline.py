"""From raw documents to packed training sequences.

Each stage takes (spark, docs, folder) and returns a DataFrame.  ``run`` writes
each stage's result as Parquet in the shared checkpoint folder and hands the
stored rows to the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sitelens.llm import decontaminate, jobs, lines, near_duplicates, packing, quality
from sitelens.llm.tokens import read_tokenizer
from sitelens.session import materialize


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return quality.judge(docs, jobs.trusted_documents(spark, folder)).where("kept").select(*docs.columns)


def fresh_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without lines that stand in an earlier one; those that lose all their text go."""
    left = lines.drop_repeated_lines(docs).where(
        (F.col("n_lines_removed") == 0) | F.col("text").rlike(r"\S"))
    return left.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each class of near-duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def clean_of_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontaminate.drop_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of the documents, with their places in sequences of 2048."""
    return packing.pack(packing.token_pieces(docs, read_tokenizer()))


STAGES = [
    ("quality rules", good_documents),
    ("line dedup", fresh_lines),
    ("near-duplicates", distinct_documents),
    ("benchmark decontamination", clean_of_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
