"""What each stage of the corpus pipeline keeps and drops, over small tables made up for the test."""

import os
import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, _size int"
WORDS = {"en": "the of and house water bridge morning thing where which found little under",
         "de": "der und nicht brücke wasser morgen straße schön über welche kleine zwischen"}


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    rng = random.Random(4)
    rows, labels = [], []
    for i in range(400):
        lang = "en" if i % 2 else "de"
        words = rng.choices(WORDS[lang].split(), k=40)
        toxic = i % 5 == 0
        if toxic:
            words[10:14] = ["vilewort", "foulwort"] * 2
        rows.append((i, " ".join(words), lang, "web" if i % 3 else "books", None, "own", 1))
        labels.append((i, int(toxic)))
    rows += [(1000, None, "en", None, None, None, None), (1001, "", None, "web", 0, "", 0), (1002, "123 456", "en", "web", 7, "", 0)]
    rows += [(1003, rows[1][1], "en", "web", None, "own", 1), (1004, rows[3][1] + " and", "en", "web", None, "own", 1)]
    rows += [(None, " ".join(rng.choices(WORDS["en"].split(), k=40)), "en", "web", None, "own", 1)]
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


@pytest.fixture
def docs(spark, corpus):
    return spark.read.parquet(f"{corpus}/documents.parquet")


def ids(df):
    return {r.doc_id for r in df.select("doc_id").collect()}


def test_language_drops_what_has_no_letters(spark, corpus, docs):
    kept = corpus_pipeline.known_language(spark, docs, corpus)
    assert kept.schema == docs.schema
    assert ids(docs) - ids(kept) == {1000, 1001, 1002}


def test_toxic_documents_go(spark, corpus, docs):
    kept = corpus_pipeline.not_toxic(spark, docs, corpus)
    assert kept.schema == docs.schema
    assert ids(docs) - ids(kept) == set(range(0, 400, 5))


def test_one_of_each_group_stays(spark, corpus, docs):
    kept = corpus_pipeline.one_of_each(spark, docs, corpus)
    assert kept.columns == docs.columns
    assert ids(docs) - ids(kept) == {1003, 1004}


def test_texts_are_cut_at_the_planned_word(spark, corpus, docs):
    from pyspark.sql import functions as F

    from tidemark.llm import source_mix
    broken = docs.withColumn("text", F.concat(F.lit("\n\t "), F.translate("text", " ", "\n")))
    planned = source_mix.taken_words(*source_mix.schedule(spark, broken)).where("taken > 0")
    mixed = corpus_pipeline.mixed(spark, broken, corpus)
    assert mixed.columns == docs.columns and {r.score for r in mixed.collect()} <= {"own", ""}
    got = {r.doc_id: r.n for r in mixed.groupBy("doc_id").agg(F.sum(source_mix.word_count(F.col("text"))).alias("n")).collect()}
    assert got == {r.doc_id: r.taken for r in planned.collect()}


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a tokenizer file")
def test_encoding_keeps_all_rows(spark, corpus, docs):
    assert ids(corpus_pipeline.encoded(spark, docs, corpus)) == ids(docs)


@pytest.mark.parametrize("stage", [name for name, _ in corpus_pipeline.STAGES[:-1]])
def test_no_documents(spark, corpus, docs, stage):
    assert dict(corpus_pipeline.STAGES)[stage](spark, docs.where("doc_id < 0"), corpus).collect() == []
