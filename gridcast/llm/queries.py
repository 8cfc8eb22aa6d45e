"""Runnable jobs over a folder of corpus tables, one per operation of this package.

Each takes ``(spark, folder)``, reads ``documents``, ``labels`` or ``embeddings``
from ``<folder>/<name>.parquet`` as a whole, and returns a digest of what the
operation made: document numbers, sizes and checksums instead of texts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm.budget_mixing import mix_sources
from gridcast.llm.fit_packing import pack_documents
from gridcast.llm.license_rules import detect_licenses
from gridcast.llm.ngram_scoring import COUNTED, DELETED, HELD_OUT, score_texts
from gridcast.llm.orchard_clustering import cluster_vectors
from gridcast.llm.order_minhash import near_duplicates
from gridcast.llm.posting_lists import nearest_vectors
from gridcast.llm.quantised_links import linked_vectors
from gridcast.llm.shuffled_shards import shard_shuffled, write_shards
from gridcast.llm.substring_dedup import remove_repeats
from gridcast.llm.toxicity import fit_toxicity, score_toxicity
from gridcast.session import run_folder


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _fold(key: str, folds: int) -> Column:
    """A stable fold of each row: the CRC-32 of its key as text, modulo ``folds``."""
    return F.pmod(F.crc32(F.col(key).cast("string").cast("binary")), F.lit(folds))


def text_log_probability(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with an interpolated n-gram model learned from six of seven folds."""
    fold = _fold("doc_id", 7)
    part = F.when(fold == 2, HELD_OUT).when(fold == 3, DELETED).otherwise(COUNTED)
    scored = score_texts(_table(spark, folder, "documents").select("doc_id", "text", part.alias("part")))
    return scored.select("doc_id", (F.col("part") == HELD_OUT).alias("held_out"), "n_tokens", "n_known",
                         "train_tokens", "base_score", "score")


def repeated_passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Remove every passage of 35 words or more that occurs more than once; report what each document keeps."""
    cleaned = remove_repeats(_table(spark, folder, "documents").select("doc_id", "text"))
    return cleaned.select("doc_id", "n_words", "n_removed",
                          F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Tokenise every document and pack the pieces into sequences of 2048 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(_table(spark, folder, "documents").select("doc_id", "text"), tokenizer)


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Say how many words of each document a mix of one and a half times the corpus takes."""
    mixed = mix_sources(_table(spark, folder, "documents").select("doc_id", "source", "text"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def shuffled_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to 16 shards in random order; report the places and checksums of the stored rows."""
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    stored = write_shards(shard_shuffled(_table(spark, folder, "documents"), 16), run_folder(spark, "shards"))
    return stored.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity with a classifier fitted on four of five folds of the labelled ones."""
    documents, held_out = _table(spark, folder, "documents"), _fold("doc_id", 5) == 0
    model = fit_toxicity(documents, _table(spark, folder, "labels").where(~held_out))
    return score_toxicity(documents.select("doc_id", "text", held_out.alias("held_out")), model).select(
        "doc_id", "held_out", "score", "predicted")


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Give every document the class of its near copies; the one with the smallest number is kept."""
    classes = near_duplicates(_table(spark, folder, "documents").select("doc_id", "text"))
    return classes.select("doc_id", "class_id", "kept")


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Count the vectors with a cosine of 0.9 or more to each vector, and name its component of such links."""
    return linked_vectors(_table(spark, folder, "embeddings"))


def nearest_vector_search(spark: SparkSession, folder: str) -> DataFrame:
    """Find the ten nearest vectors of every hundredth vector."""
    return nearest_vectors(_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Report the licenses that every document names."""
    found = detect_licenses(_table(spark, folder, "documents").select("doc_id", "text"))
    start, named = F.col("phrases.start"), F.array_distinct("phrases.label")
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min(start).alias("first_word"), F.array_max(start).alias("last_word"),
        F.array_join(F.array_sort(named), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(named, "detections.label")), ",").alias("labels"),
        F.greatest(F.coalesce(F.array_max("detections.sure"), F.lit(0.0)), F.when(F.size("phrases") > 0, 1.0)).alias("score"))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster all vectors around eight centroids; report each vector's place and its final centroid's checksum."""
    clusters = cluster_vectors(_table(spark, folder, "embeddings"))
    centroid = F.array_join(F.col("centroid").cast("array<string>"), ",")
    return clusters.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia",
                           F.sha2(centroid.cast("binary"), 256).alias("centroid_sha256"))
