"""The source mix on rows made up here: targets, shares, repeats and whole texts."""

from collections import Counter, defaultdict

import pytest

from tidemark.llm.source_mix import mix_texts, schedule, taken_words, targets


def test_targets_share_by_weight_and_stop_at_the_limit():
    assert targets([100, 100, 100], (1, 2, 3), 3) == pytest.approx([50, 100, 150])
    # The third source may give 30 words at most; its excess goes to the others one to two.
    assert targets([200, 370, 10], (1, 2, 3), 3) == pytest.approx([550 / 3, 1100 / 3, 30])
    assert targets([0, 0], (1, 2), 3) == [0, 0]
    assert targets([], (1,), 3) == []


def documents(spark):
    rows = [(i, "w" + " w" * (i * 7 % 90), ["b", "a", None, "b", "c"][i % 5], i) for i in range(600)]
    rows += [(7, "two  words\n", "a", 1), (7, "two  words\n", "a", 1), (901, None, "a", 2), (902, " \n", None, 3),
             (None, "x y z", "c", 4), (903, "lone " * 40, "tiny", 5)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size int").repartition(5)


def test_every_source_comes_near_its_target(spark):
    docs = documents(spark)
    planned, pieces = schedule(spark, docs)
    rows = taken_words(planned, pieces).collect()
    assert len(rows) == docs.count()
    taken, sizes, wanted = Counter(), Counter(), {}
    for r in rows:
        assert 0 <= r.taken <= 3 * r["size"]
        taken[r.source_size] += r.taken
        sizes[r.source_size] += r["size"]
        wanted[r.source_size] = r.target
    for key, target in wanted.items():
        assert sizes[key] == key
        assert abs(taken[key] - target) <= 30, (key, target, taken[key])
    again = taken_words(*schedule(spark, docs.repartition(2))).collect()
    assert sorted(map(str, again)) == sorted(map(str, rows))


def test_any_stretch_of_the_mix_has_the_target_shares(spark):
    planned, pieces = schedule(spark, documents(spark))
    source = {(r.doc_id, r.copy): (r.source_size, r.target) for r in planned.collect()}
    slots = defaultdict(Counter)
    rows = pieces.collect()
    half = max(r.slot for r in rows) // 2
    for r in rows:
        slots[source[r.doc_id, r.copy]][r.slot <= half] += r["last"] - r["first"]
    for (_, target), parts in slots.items():
        assert abs(parts[True] - target / 2) <= 30


def test_mixed_texts_keep_columns_and_cut_between_words(spark):
    docs = documents(spark)
    mixed = mix_texts(spark, docs)
    assert mixed.columns == docs.columns
    texts = {r.text for r in docs.collect()}
    cut = [r.text for r in mixed.collect() if r.text not in texts]
    assert len(cut) <= 2 * 5
    assert all(t.strip() for t in cut)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert taken_words(*schedule(spark, docs)).count() == 0
    assert mix_texts(spark, docs).count() == 0
