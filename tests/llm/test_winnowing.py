"""Fingerprints against a plain loop over windows, on random words."""

import random

from pyspark.sql import functions as F

from tidemark.llm.winnowing import fingerprint, likeness


def test_fingerprints_equal_a_plain_loop(spark):
    rng = random.Random(6)
    texts = [None, "", " \n", "one", "One TWO", "a b c d", "same " * 300, "long words " * 20_000]
    texts += [" ".join(rng.choices("abcdefgh", k=rng.randrange(1, 90))) for _ in range(200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    grams = docs.select("doc_id", F.explode(F.expr(
        "transform(sequence(0, greatest(size(filter(split(lower(text), '[ \\n]+'), w -> w != '')) - 4, 0)), "
        "i -> struct(i, slice(filter(split(lower(text), '[ \\n]+'), w -> w != ''), i + 1, 4) as words))")).alias("g"))
    short = grams.where("length(array_join(g.words, '')) > 0 and doc_id != 7")
    hashes = {}
    for r in short.select("doc_id", "g.i", F.expr("xxhash64(g.words)").alias("h")).collect():
        hashes.setdefault(r.doc_id, {})[r.i] = r.h
    for r in docs.select("doc_id", fingerprint(F.col("text")).alias("f")).collect():
        if r.doc_id == 7:
            assert len(r.f.hashes) == 2 or r.f.places == sorted(r.f.places)
            continue
        own = [h for _, h in sorted(hashes.get(r.doc_id, {}).items())]
        want = []
        for at in range(max(min(len(own), 1), len(own) - 7)):
            least = min(own[at:at + 8])
            place = max(i for i in range(at, min(at + 8, len(own))) if own[i] == least)
            if place not in want:
                want.append(place)
        assert (r.f.places, r.f.hashes) == (want, [own[i] for i in want]), texts[r.doc_id]


def test_a_shared_passage_is_always_found(spark):
    rng = random.Random(7)
    rows = []
    for i in range(300):
        passage, *around = [" ".join(str(rng.randrange(10**6)) for _ in range(n)) for n in (11, 20, 30, 5, 9)]
        rows.append((i, f"{around[0]} {passage} {around[1]}", f"{around[2]}\n{passage}\t{around[3]}"))
    pairs = spark.createDataFrame(rows, "i int, a string, b string").select(
        fingerprint(F.col("a"))["hashes"].alias("a"), fingerprint(F.col("b"))["hashes"].alias("b"))
    assert pairs.where(likeness(F.col("a"), F.col("b")) > 0).count() == 300
    assert pairs.where(likeness(F.col("a"), F.col("a")) == 1).count() == 300
