"""From raw documents to packed training sequences.

Five stages, each written as Parquet and read again by the next: keep documents in a known
language, keep those of good quality, keep one of each group of near-duplicates, remove
passages that an earlier document holds, and pack what is left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boletim.llm import language_id, near_duplicates, packing, quality, repeated_passages
from boletim.llm.queries import read
from boletim.llm.workspace import Workspace


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters, or unlike every language that the ``lang`` column names."""
    return language_id.with_language(docs, language_id.learn_profiles(docs))


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the classifier, trained on ``labels``, finds of low quality; without labels, none."""
    rows = quality.training_rows(docs, read(spark, sf_dir, "labels"), "quality")
    return quality.of_quality(docs, quality.fit(rows)) if rows else docs


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near-duplicates, once if its row is repeated."""
    first = near_duplicates.near_duplicates(docs).where("doc_id = class_id").select("doc_id")
    return docs.dropDuplicates(["doc_id"]).join(first, "doc_id", "left_semi").select(docs.columns)


def first_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that a document with a smaller id also holds; a document may end up empty.

    ``n_chars``, if there is such a column, counts what is left.
    """
    kept = repeated_passages.without_repeats(docs, whole_characters=True)
    left = docs.drop("text").join(kept.select("doc_id", F.col("kept").cast("string").alias("text")), "doc_id")
    if "n_chars" in docs.columns:
        left = left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return left.select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents in sequences of 4096 tokens."""
    return packing.pack(docs)


STAGES = [
    ("language", known_language),
    ("quality", good_quality),
    ("near_duplicates", one_of_each),
    ("repeated_passages", first_passages),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir`` and return the packed pieces."""
    work = Workspace(spark, "corpus")
    docs = read(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = work.keep(stage(spark, docs, sf_dir))
    return docs
