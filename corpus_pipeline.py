"""From raw documents to token ids: language, toxicity, near duplicates, source mix, encoding.

Every stage takes the documents that the one before it kept and, but for the last, returns documents of the same
columns. Each stage's result is written to the session's shared folder and read again by the next.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import language_id, lexicon_bpe, lsh_forest, source_mix, toxicity
from tidemark.llm.queries import toxicity_model
from tidemark.llm.storage import materialize


def _whole_rows(docs: DataFrame) -> DataFrame:
    """Documents with the whole row as their id, so that a scan returns it and no join must find it again."""
    return docs.select(F.struct("*").alias("doc_id"), "text")


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents without letters (null and empty texts too) or far from every known language."""
    found = language_id.identify_languages(_whole_rows(docs), language_id.fit_languages(docs))
    return found.where("not rejected").select("doc_id.*")


def not_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents predicted as toxic; null and empty texts stay."""
    return toxicity.score_toxicity(_whole_rows(docs), toxicity_model(spark, sf_dir)).where("predicted = 0").select("doc_id.*")


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates, once; texts without words are in no group and stay."""
    refused = lsh_forest.near_duplicates(spark, docs).where("not kept").select(F.col("doc_id").alias("_refused"))
    kept = docs.join(refused, F.col("doc_id").eqNullSafe(F.col("_refused")), "left_anti")
    return kept.dropDuplicates(["doc_id"])


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Orders, repeats and leaves out documents so that sources reach their target shares; those
    without words go."""
    return source_mix.mix_texts(spark, docs)


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids in place of the text."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    ids, _ = lexicon_bpe.encode_texts(spark, docs, path)
    return ids.withColumn("n_tokens", F.floor(F.octet_length("ids") / 4))


STAGES = [
    ("language", known_language),
    ("toxicity", not_toxic),
    ("near duplicates", one_of_each),
    ("source mix", mixed),
    ("encoding", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a folder of tables."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = materialize(spark, stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return STAGES[-1][1](spark, docs, sf_dir)
