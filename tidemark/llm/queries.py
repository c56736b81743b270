"""Corpus jobs by table folder: each takes the session and a folder of tables and returns one row per record."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import (language_id, lexicon_bpe, license_scan, lsh_forest, quality_rules, repeated_passages, source_mix,
                          toxicity, warc)
from tidemark.llm.storage import bloom_filters


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def _fold(parts: int) -> Column:
    """A document's fold, by the CRC-32 of its id as text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def encode_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token count and digests of ids and decoded text for each document."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = _table(spark, sf_dir, "documents").select("doc_id", "text")
    encoded, tokenizer = lexicon_bpe.encode_texts(spark, docs, path)
    return lexicon_bpe.digest_ids(encoded, tokenizer)


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Text statistics and the verdict of the quality rules for each document."""
    return quality_rules.apply_rules(_table(spark, sf_dir, "documents"))


def toxicity_model(spark: SparkSession, sf_dir: str) -> toxicity.ToxicityModel:
    """Learnt from the labelled documents outside fold 1 of 3; a label given twice counts twice."""
    labels = _table(spark, sf_dir, "labels").where(_fold(3) != 1).select("doc_id", "toxic")
    with bloom_filters(spark):
        return toxicity.fit_toxicity(_table(spark, sf_dir, "documents").select("doc_id", "text").join(labels, "doc_id"))


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Probability of toxicity and the toxic passages of each document; fold 1 of 3 is held out from learning."""
    scored = toxicity.score_toxicity(_table(spark, sf_dir, "documents"), toxicity_model(spark, sf_dir))
    return scored.select("doc_id", (_fold(3) == 1).alias("held_out"), "score", "predicted", "passages")


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licenses that each document names or quotes."""
    return license_scan.scan_licenses(_table(spark, sf_dir, "documents"))


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes, at weights 1, 2, 3 in turn."""
    return source_mix.taken_words(*source_mix.schedule(spark, _table(spark, sf_dir, "documents")))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of each document; fold 2 of 4 is held out from learning."""
    docs = _table(spark, sf_dir, "documents")
    model = language_id.fit_languages(docs.where(_fold(4) != 2))
    found = language_id.identify_languages(docs, model)
    return found.select("doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", "score", "rejected")


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group of near duplicates of each document, and whether it is the one to keep."""
    return lsh_forest.near_duplicates(spark, _table(spark, sf_dir, "documents"))


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archives all pages and returns what reading the archives back gives for each."""
    files = warc.write_archives(spark, _table(spark, sf_dir, "pages"))
    return warc.read_archives(files).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def unrepeated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of each document stands elsewhere too in passages of 200 bytes or more, and a digest of what is left."""
    docs = _table(spark, sf_dir, "documents").select("doc_id", "text")
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, span: n + span["length"])
    return repeated_passages.remove_repeats(spark, docs).select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"))
