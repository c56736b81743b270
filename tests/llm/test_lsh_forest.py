"""Near duplicates against comparing every pair, on texts made up here."""

import random

import pytest

from tidemark.llm import lsh_forest
from tidemark.llm.lsh_forest import near_duplicates


def plain(rows):
    sets = {}
    for i, text in rows:
        words = (text or "").encode().lower().split()
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    root = {i: i for i in sets}
    def find(x):
        while root[x] != x:
            x = root[x]
        return x
    ids = sorted(sets)
    for k, a in enumerate(ids):
        for b in ids[k + 1:]:
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 75 * len(sets[a] | sets[b]):
                x, y = find(a), find(b)
                root[max(x, y)] = min(x, y)
    return {i: (len(sets[i]), find(i)) for i in ids}


def texts(seed):
    rng = random.Random(seed)
    pool = [f"w{i}" for i in range(400)]
    passage = " ".join(rng.choices(pool, k=60))
    out = [None, "", " \n", "one", "ONE", "one two", "É x", "é x", "word " * 20_000, "a b c d e f", "a b c d e f"]
    for n in range(60):
        words = rng.choices(pool, k=rng.randrange(5, 250))
        out.append(" ".join(words) + (" " + passage if n % 3 else ""))
        for _ in range(rng.choice([0, 0, 1, 2, 12])):
            copy = list(words)
            for _ in range(rng.randrange(0, 1 + len(copy) // 25)):
                copy[rng.randrange(len(copy))] = rng.choice(pool)
            out.append("\n".join(copy) + (" " + passage if n % 3 else ""))
    rng.shuffle(out)
    return list(enumerate(out, 100))


@pytest.mark.parametrize("block", [2_000_000, 900])
def test_components_equal_comparing_all_pairs(spark, block):
    rows = texts(block)
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, set_key string")
    found = near_duplicates(spark, docs, block_shingles=block).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == plain(rows)
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_pages_of_one_template_stay_in_small_blocks(spark, monkeypatch):
    rng = random.Random(5)
    template = [f"t{i}" for i in range(160)]
    rows = []
    for n in range(0, 400, 2):
        own = [f"p{n}-{i}" for i in range(rng.randrange(34, 50))]
        rows.append((n, " ".join(template + own)))
        if n % 10 == 0:
            rows.append((n + 1, " ".join(template + own[:-3] + ["end"])))
    compared = []
    whole = lsh_forest._exact_links

    def watched(members, guests=None):
        if guests is not None:
            compared.append(guests.count())
        return whole(members, guests)

    monkeypatch.setattr(lsh_forest, "_exact_links", watched)
    found = near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), block_shingles=5_000).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == plain(rows)
    assert compared and max(compared) <= 32


def test_crowded_regions_need_no_neighbours(spark, monkeypatch):
    """Similar sets are found where all that is known is that more sets stand around them than are looked at."""
    words = [f"w{i}" for i in range(120)]
    rows = [(n, " ".join(words[:5 * n] + ["new"] + words[5 * n + 1:])) for n in range(20)]
    rows += [(n, f"{n} " * n) for n in range(30, 34)]
    near = lsh_forest.neighbours
    monkeypatch.setattr(lsh_forest, "neighbours", lambda classes: near(classes).where("a = b"))
    found = near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == plain(rows)


@pytest.mark.parametrize("counters, block", [(1, 20_000), (2**18, 3), (1, 3)])
def test_limits_change_no_result(spark, monkeypatch, counters, block):
    """Counters that tell nothing apart, and shingles dealt out in many parts, give the same pairs."""
    rng = random.Random(8)
    words = [f"w{i}" for i in range(60)]
    rows = [(n, " ".join(words[:k] + [f"x{n}"] + words[k:])) for n in range(24) for k in [rng.randrange(60)]]
    docs = spark.createDataFrame([(i, i, t) for i, t in rows], "doc_id long, root long, text string")
    want = {frozenset((r.a, r.b)) for r in lsh_forest.rare_pairs(spark, docs).collect()}
    monkeypatch.setattr(lsh_forest, "COUNTERS", counters)
    monkeypatch.setattr(lsh_forest, "FREQUENT", block)
    monkeypatch.setattr(lsh_forest, "SHINGLE_BLOCK", block)
    found = {r.doc_id: r.root for r in lsh_forest.join_parts(spark, docs).collect()}
    assert {i: found.get(i, i) for i, _ in rows} == {i: part for i, (_, part) in plain(rows).items()}
    assert want


@pytest.mark.parametrize("block", [20_000, 3])
def test_joined_copies_meet_only_others(spark, monkeypatch, block):
    """Where a frequent shingle belongs mostly to one part, all its pairs with other parts are still found."""
    words = [f"w{i}" for i in range(60)]
    rows = [(n, 0 if n % 6 else n, " ".join(words[:2 * n] + [f"x{n}"] + words[2 * n:])) for n in range(24)]
    docs = spark.createDataFrame(rows, "doc_id long, root long, text string")
    want = {frozenset((r.a, r.b)) for r in lsh_forest.rare_pairs(spark, docs).collect()}
    monkeypatch.setattr(lsh_forest, "FREQUENT", 1)
    monkeypatch.setattr(lsh_forest, "SHINGLE_BLOCK", block)
    assert {frozenset((r.a, r.b)) for r in lsh_forest.rare_pairs(spark, docs).collect()} == want
    assert want


def test_repeated_rows_and_empty_table(spark):
    schema = "doc_id long, text string"
    rows = [(1, "a b c"), (1, "a b c"), (2, "a b c"), (None, "a b c"), (None, None)]
    found = near_duplicates(spark, spark.createDataFrame(rows, schema)).collect()
    assert sorted(str(r.component_id) for r in found) == ["1", "1", "1", "1", "None"]
    assert near_duplicates(spark, spark.createDataFrame([], schema)).count() == 0
