"""Repeated passages against a count of all strings."""

import random
from collections import Counter

import numpy as np
import pytest

from tidemark.llm import repeated_passages
from tidemark.llm.repeated_passages import LENGTH, common_prefix_groups, remove_repeats

SCHEMA = "doc_id long, text string, kept string, part string"


def expected(texts):
    texts = [(t or "").encode() for t in texts]
    count = Counter(t[i:i + LENGTH] for t in texts for i in range(len(t) - LENGTH + 1))
    out = []
    for t in texts:
        gone = bytearray(len(t))
        for i in range(len(t) - LENGTH + 1):
            if count[t[i:i + LENGTH]] > 1:
                gone[i:i + LENGTH] = b"\1" * LENGTH
        spans = sum(1 for i, g in enumerate(gone) if g and (i == 0 or not gone[i - 1]))
        out.append((len(t), sum(gone), spans, bytes(b for b, g in zip(t, gone) if not g)))
    return out


def made_up_texts():
    rng = random.Random(5)
    def text(n, letters="abcdefgh ö\n"):
        return "".join(rng.choice(letters) for _ in range(n))
    passage, long_one = text(260), text(5000)
    rows = [None, "", "short", text(199), "a" * 150, "a" * 199, "b" * 200, "b" * 201, "c" * 900, "xy" * 400, long_one,
            long_one, long_one[:2500] + "!" + long_one[2500:], text(300) * 3, passage[:200], passage[:199]]
    rows += [text(rng.randrange(400)) + passage[rng.randrange(40):250 - rng.randrange(60)] + text(rng.randrange(400))
             for _ in range(60)]
    rows += [text(250, "ab") for _ in range(5)] + ["ü" * 120, "ü" * 120, text(30000)]
    return rows


@pytest.mark.parametrize("crowded", [5000, 3])
def test_every_repeated_string_goes(spark, crowded):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i % 70, t, "own", "own") for i, t in enumerate(texts)], SCHEMA).repartition(3)
    got = remove_repeats(spark, docs, crowded).collect()
    assert set(got[0].asDict()) == {"doc_id", "part", "n_bytes", "kept", "removed"}
    want = Counter((i % 70, *row) for i, row in enumerate(expected(texts)))
    assert Counter((r.doc_id, r.n_bytes, sum(s.length for s in r.removed), len(r.removed), bytes(r.kept)) for r in got) == want


def test_few_strings_of_a_common_passage_are_compared_one_by_one(spark, monkeypatch):
    rng = random.Random(8)
    def text(n):
        return "".join(rng.choice("abcdefgh") for _ in range(n))
    passage = text(260)
    texts = [text(300) + passage + text(300) for _ in range(60)]
    rows, write = {}, repeated_passages.materialize
    def counted(session, df, name):
        out = write(session, df, name)
        rows[name] = out.count()
        return out
    monkeypatch.setattr(repeated_passages, "materialize", counted)
    got = remove_repeats(spark, spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 3).collect()
    want = Counter((i, *row) for i, row in enumerate(expected(texts)))
    assert Counter((r.doc_id, r.n_bytes, sum(s.length for s in r.removed), len(r.removed), bytes(r.kept)) for r in got) == want
    assert 0 < rows["passage-strings"] < 40 * len(texts)


def test_no_documents(spark):
    assert remove_repeats(spark, spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_groups_have_equal_beginnings():
    rng = np.random.default_rng(3)
    data = np.append(np.resize(rng.integers(0, 3, 700), 2000), 255).astype(np.uint8)
    data[rng.integers(0, 2000, 9)] = 7
    groups = common_prefix_groups(data, 20)
    text, by_start = data.tobytes(), {}
    for i in range(len(text) - 20):
        assert by_start.setdefault(text[i:i + 20], groups[i]) == groups[i]
    assert len(set(by_start.values())) == len(by_start)
