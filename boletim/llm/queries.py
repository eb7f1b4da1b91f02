"""One function per query over the staged tables, each taking ``(spark, source_dir)``.

``source_dir`` is a folder holding ``documents``, ``labels`` and ``embeddings`` as Parquet.
Each query applies one operator to its whole table and returns one row per document or result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boletim.llm import (
    bpe, decontamination, fingerprints, language_id, licenses, near_duplicates, packing, quality, repeated_passages,
    top_products, toxicity, whitening,
)
from boletim.llm.workspace import Workspace


def read(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{table}.parquet")


def fold(parts: int) -> Column:
    """Which of ``parts`` parts a document falls in, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def language_predictions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of every document, by profiles learned from four fifths of the documents.

    Returns ``doc_id, held_out, lang_pred, score``.
    """
    documents = read(spark, source_dir, "documents")
    profiles = language_id.learn_profiles(documents.where(fold(5) != 0))
    return language_id.identify(documents, profiles).select(
        "doc_id", (fold(5) == 0).alias("held_out"), "lang_pred", "score")


def token_round_trips(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number of tokens of every document, with digests of its ids and of the decoded text.

    Returns ``doc_id, n_tokens, ids_sha256, decoded_sha256``.
    """
    return bpe.encode_and_decode(read(spark, source_dir, "documents"))


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality of every document, learned from the labels of three quarters of them.

    Returns ``doc_id, held_out, score, predicted``; ``predicted`` is 1 from a score of 0.7.
    """
    documents, labels = read(spark, source_dir, "documents"), read(spark, source_dir, "labels")
    model = quality.fit(quality.training_rows(documents, labels.where(fold(4) != 2), "quality"))
    return quality.score(documents, model).select(
        "doc_id", (fold(4) == 2).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document, by a lexicon learned from the labels of four fifths of them.

    Returns ``doc_id, held_out, score, predicted``; ``predicted`` is 1 from a score of 0.5.
    """
    documents, labels = read(spark, source_dir, "documents"), read(spark, source_dir, "labels")
    lexicon = toxicity.learn(quality.training_rows(documents, labels.where(fold(5) != 0), "toxic", toxicity.TRAINING_DOCUMENTS))
    return toxicity.score(documents, lexicon).select(
        "doc_id", (fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens, one row per piece of a document."""
    return packing.pack(read(spark, source_dir, "documents"))


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 greatest inner products of every twentieth vector with all others, on whole numbers.

    Returns ``query_id, rank, vec_id, score``.
    """
    vectors = top_products.whole_vectors(read(spark, source_dir, "embeddings"))
    return top_products.top_products(vectors.where(F.col("vec_id") % 20 == 0), vectors, 20)


def near_duplicate_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to: ``doc_id, class_id, class_size``."""
    return near_duplicates.near_duplicates(read(spark, source_dir, "documents"))


def texts_without_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of every document without passages that an earlier one holds.

    Returns ``doc_id, n_bytes, n_removed, n_spans, kept_sha256``.
    """
    kept = repeated_passages.without_repeats(read(spark, source_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def fingerprint_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """How far a fingerprint moves when half of a text is replaced, against a different text.

    Returns ``doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited,
    near_next``: the last two are the shares of bits that agree with the fingerprint of the
    edited text and of the next document.  Repeated rows come back as often as they occur.
    """
    work = Workspace(spark, "fingerprint-changes")
    edited = fingerprints.half_replaced(read(spark, source_dir, "documents"))
    facts = ["next_id", "copies", "n_chars", "edited_sha256"]
    sides = F.explode(F.array(F.struct(F.lit(0).alias("side"), F.col("text")),
                              F.struct(F.lit(1).alias("side"), F.col("edited").alias("text")))).alias("x")
    texts = edited.withColumn("edited_sha256", F.sha2("edited", 256)).select("doc_id", *facts, sides).select("doc_id", *facts, "x.*")
    # The facts travel with the fingerprints, so that the texts are read and edited once.
    found = fingerprints.fingerprints(texts, "doc_id", *facts, "side")
    both = work.keep(found.groupBy("doc_id", *facts).agg(*[F.max(F.when(F.col("side") == side, F.col(half))).alias(f"{half}{side}")
                                                           for side in (0, 1) for half in ("high", "low")]))
    after = both.select(F.col("doc_id").alias("next_id"), F.col("high0").alias("next_high"), F.col("low0").alias("next_low"))
    each = F.explode(F.sequence(F.lit(1).cast("long"), "copies")).alias("copy")
    return both.join(after, "next_id").select(
        "doc_id", "n_chars", "edited_sha256", fingerprints.text_form("high0", "low0").alias("fingerprint"),
        fingerprints.text_form("high1", "low1").alias("edited_fingerprint"),
        (1 - fingerprints.distance("high0", "low0", "high1", "low1") / fingerprints.BITS).alias("near_edited"),
        (1 - fingerprints.distance("high0", "low0", "next_high", "next_low") / fingerprints.BITS).alias("near_next"), each).drop("copy")


def license_notices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every licence notice in the documents: ``doc_id, license, start, block, saved, changes``."""
    return licenses.find_licenses(read(spark, source_dir, "documents"))


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of every document the benchmark's items also hold, in passages of ten words.

    Returns ``doc_id, n_words, n_hit, n_items, items_sha256, contaminated``; the digest is that of
    the items' ids as strings in order, joined by commas.
    """
    found = decontamination.contaminated_words(read(spark, source_dir, "documents"), read(spark, source_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def whitened_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """All embeddings, as whole numbers, along the four leading components of the distinct ones.

    Returns ``vec_id, component, n, deviation, whitened, explained, identity_error``.
    """
    vectors = whitening.whole_vectors(read(spark, source_dir, "embeddings"))
    return whitening.whiten(vectors, whitening.fit(vectors))
