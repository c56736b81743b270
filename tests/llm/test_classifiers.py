"""Toxicity and language models on held-out texts, and on odd rows; all texts are made up here."""

import random

import pyarrow as pa
from pyspark.sql import functions as F

from tidemark.llm.language_id import fit_languages, identify_languages
from tidemark.llm.toxicity import _count, fit_toxicity, rising_curve, score_toxicity, segments

SYLLABLES = {"xx": ["ka", "ro", "mi", "tu"], "yy": ["sche", "ung", "ber", "ach"], "zz": ["éau", "oi", "que", "là"]}
ODD = [(-1, None), (-2, ""), (-3, " \n1234 !!"), (-4, "漢字かな混じり文 " * 20), (-5, "karomitu " * 30_000), (-5, "karomitu")]


def make(rng, lang, n, extra=()):
    words = ["".join(rng.choices(SYLLABLES[lang], k=rng.randrange(1, 4))) for _ in range(n)]
    for w in extra:
        words.insert(rng.randrange(len(words)), w)
    return " ".join(words)


def test_languages(spark):
    rng = random.Random(1)
    rows = [(i, make(rng, lang, rng.randrange(3, 200)), lang) for i in range(400) for lang in [rng.choice("xyz") * 2]]
    docs = spark.createDataFrame(rows + [(i, t, None) for i, t in ODD], "doc_id long, text string, lang string")
    model = fit_languages(docs.where("doc_id % 4 != 2"))
    found = identify_languages(docs.withColumnRenamed("lang", "score"), model).collect()
    assert len(found) == len(rows) + len(ODD)
    truth = {i: lang for i, _, lang in rows}
    assert all(r.lang_pred == truth[r.doc_id] and not r.rejected for r in found if r.doc_id >= 0 and r.doc_id % 4 == 2)
    odd = {r.doc_id: r for r in found if r.doc_id < 0}
    assert all(odd[i].lang_pred == "und" and odd[i].rejected and odd[i].score == 0 for i in (-1, -2, -3))
    assert odd[-4].rejected and odd[-4].lang_pred != "und"
    assert all(0 <= r.score <= 1 for r in found)


def test_language_of_a_few_much_copied_texts(spark):
    rng = random.Random(2)
    copied = [make(rng, "yy", 60) for _ in range(2)]
    rows = [(i, make(rng, "xx", 60), "xx") for i in range(100)] + [(i, copied[i % 2], "yy") for i in range(100, 3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = fit_languages(docs, per_language=20)
    found = identify_languages(docs, model).groupBy("lang_pred").count().collect()
    assert {r.lang_pred: r["count"] for r in found} == {"xx": 100, "yy": 2900}


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame(ODD, "doc_id long, text string")
    none = docs.where("false")
    model = fit_languages(none.withColumn("lang", F.lit("a")))
    assert {r.lang_pred for r in identify_languages(docs, model).collect()} == {"und"}
    model = fit_toxicity(none.withColumn("toxic", F.lit(1)))
    assert {(r.score, r.predicted) for r in score_toxicity(docs, model).collect()} == {(0.0, 0)}
    assert score_toxicity(none, model).count() == identify_languages(none, fit_languages(
        none.withColumn("lang", F.lit("a")))).count() == 0


def test_toxicity(spark):
    rng = random.Random(2)
    rows = []
    for i in range(900):
        toxic = int(i % 5 == 0)
        insults = rng.choices(["badword", "vileone", "nastyx"], k=rng.randrange(3, 6)) if toxic else []
        rows.append((i, make(rng, "xx", rng.randrange(40, 300), insults), toxic))
    docs = spark.createDataFrame(rows + [(i, t, None) for i, t in ODD], "doc_id long, text string, toxic int")
    model = fit_toxicity(docs.where("doc_id % 3 != 1"))
    found = {r.doc_id: r for r in score_toxicity(docs, model).collect()}
    held_out = [(found[i].predicted, toxic) for i, _, toxic in rows if i % 3 == 1]
    assert sum(a == b for a, b in held_out) >= 0.98 * len(held_out)
    assert all(found[i].predicted == 0 and found[i].passages == [] for i, _ in ODD)
    toxic_text = rows[10][1].split()
    spans = found[10].passages
    assert spans and any("badword" in toxic_text[s.first:s.last + 1] or "vileone" in toxic_text[s.first:s.last + 1]
                         or "nastyx" in toxic_text[s.first:s.last + 1] for s in spans)


def test_segments_are_the_best_passages():
    rng = random.Random(4)
    for _ in range(300):
        scores = [rng.choice([-1.0, -1.0, -1.0, 2.0, 3.0]) for _ in range(rng.randrange(1, 25))]
        found = segments([(i, s) for i, s in enumerate(scores) if s > 0], cost=1.0)
        want = []

        def best(low, high):  # the definition: take the best passage, then look on either side of it
            spans = [(sum(scores[a:b]), a - b, a, b) for a in range(low, high) for b in range(a + 1, high + 1)]
            if spans and max(spans)[0] > 0:
                total, _, a, b = max(spans)
                want.append((a, b - 1, total))
                best(low, a)
                best(b, high)

        best(0, len(scores))
        assert sorted(s for _, _, s in found) == sorted(s for _, _, s in want)


def test_curve_never_falls():
    curve = rising_curve([(0, 5, 10), (1, 1, 10), (2, 9, 10), (3, 8, 10)])
    assert [y for _, y in curve] == sorted(y for _, y in curve) and len(curve) == 2


def test_word_counts_are_handed_on_in_small_parts():
    texts = [" ".join(f"{i * 50 + j:07d}" for j in range(50)) for i in range(3000)]
    batch = pa.RecordBatch.from_pydict({"text": texts, "toxic": [i % 2 for i in range(3000)]})
    parts = list(_count(iter([batch])))
    assert max(map(len, parts)) < 60_000
    words = pa.Table.from_batches(parts).group_by("word").aggregate([("toxic", "sum"), ("clean", "sum")]).to_pylist()
    whole = [w for w in words if not w["word"].endswith(b"*")]
    assert len(whole) == 150_000 and all(w["toxic_sum"] + w["clean_sum"] == 1 for w in whole)
