"""Corpus jobs over a folder of Parquet tables: each takes (spark, source_dir).

They run the operators of this package over whole tables and report one row
per document or vector, with digests in place of long outputs.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from teamusage.llm import (
    byte_bpe,
    filter_audit,
    language_id,
    license_scan,
    line_dedup,
    lm_score,
    quality,
    simhash_dedup,
    source_mix,
    vector_dedup,
)


GOOD = 0.7  # least quality score of a document worth keeping


def read(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{table}.parquet")


def ranks_path() -> str:
    """The byte-level vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def held_out(folds: int, fold: int) -> Column:
    """Whether a document is kept from training: a checksum of its id falls in ``fold``."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def repeated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document without the lines that repeat, exactly or with small edits, in it or in others."""
    docs = read(spark, source_dir, "documents").select("doc_id", "text")
    return line_dedup.drop_repeated_lines(docs)


def mixed_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words that a mix of all sources by target weight takes from each document."""
    return source_mix.Mix(read(spark, source_dir, "documents").select("doc_id", "text", "source")).taken()


def token_digests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Byte-level BPE of every document: token count, digest of the ids and of the bytes that they decode to."""
    path = ranks_path()
    docs = byte_bpe.encode(read(spark, source_dir, "documents").select("doc_id", "text"), path).drop("text")
    return byte_bpe.decode(docs, path).select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality score of every document by a classifier that learns from three quarters of the labelled ones."""
    docs = read(spark, source_dir, "documents").select("doc_id", "text").withColumn("held_out", held_out(4, 2))
    labels = read(spark, source_dir, "labels").where(~held_out(4, 2))
    scores = quality.score_quality(docs, labels, kept=("held_out",))
    return scores.withColumn("predicted", (F.col("score") >= GOOD).cast("int"))


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of every document by a network that learns from two thirds of the labelled ones."""
    docs = read(spark, source_dir, "documents").select("doc_id", "text", "lang").withColumn("held_out", held_out(3, 1))
    known = docs.where("not held_out")
    return language_id.identify(docs.select("doc_id", "held_out", "text"), known).drop("text")


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    groups = simhash_dedup.simhash_groups(read(spark, source_dir, "documents").select("doc_id", "text"))
    return groups.select(F.col("id").alias("doc_id"),
                         F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")


def language_model_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """log10 probabilities of every document, learned from four fifths of them."""
    docs = read(spark, source_dir, "documents").select("doc_id", "text").withColumn("held_out", held_out(5, 1))
    return lm_score.lm_scores(docs)


def near_duplicate_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Links and near-duplicate group of every vector, within its label."""
    return vector_dedup.vector_groups(read(spark, source_dir, "embeddings"))


def licence_digest(docs: DataFrame) -> DataFrame:
    """Per document: where the three general phrases stand, the labels that they and all other licence wording
    give, and how much of a licence text the document holds at most."""
    base = F.filter("found", lambda f: f["kind"] == "phrase")

    def joined(finds: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(finds, lambda f: f["label"]))), ",")

    starts = F.transform(base, lambda f: f["first_word"])
    return license_scan.scan_licenses(docs).select(
        F.col("id").alias("doc_id"), "n_words", F.size(base).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        joined(base).alias("base_labels"), joined(F.col("found")).alias("labels"), "score")


def document_licences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licence wording of every document."""
    return licence_digest(read(spark, source_dir, "documents"))


def document_filter_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """How five document filters interact, per language and order."""
    return filter_audit.filter_audit(read(spark, source_dir, "documents"), read(spark, source_dir, "labels"))
