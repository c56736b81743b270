"""License scans against a plain search of every stretch, on rows made up here."""

import random
import re

from tidemark.llm import license_scan
from tidemark.llm.license_scan import NOTICES, PHRASES, scan_licenses, split_words


def plain_words(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def plain(text, threshold=0.8):
    words = plain_words(text)
    places, labels = [], set()
    for phrase, label in PHRASES.items():
        parts = phrase.split()
        for i in range(len(words)):
            if words[i:i + len(parts)] == parts:
                places.append(i)
                labels.add(label)
    both = set(labels)
    for label, notice in NOTICES.items():
        own = plain_words(notice)
        need, span = threshold * len(set(own)), 2 * len(own)
        if any(len(set(own) & set(words[i:i + span])) >= need - 1e-9 for i in range(max(1, len(words)))):
            both.add(label)
    return (len(words), len(places), min(places, default=None), max(places, default=None), ",".join(sorted(labels)),
            ",".join(sorted(both)))


def plain_quotes(text, threshold=0.8):
    words, out = plain_words(text), []
    for label, notice in NOTICES.items():
        own = plain_words(notice)
        span, found = 2 * len(own), []
        for i in range(1 - span, len(words)):
            places = [k for k in range(max(i, 0), min(i + span, len(words))) if words[k] in own]
            share = len({words[k] for k in places}) / len(set(own))
            if share >= threshold - 1e-9:
                if found and places[0] <= found[-1][2]:
                    found[-1] = (label, found[-1][1], max(found[-1][2], places[-1]), max(found[-1][3], share))
                else:
                    found.append((label, places[0], places[-1], share))
        out += found
    return out


def test_every_quote_is_returned_with_its_place(spark):
    rng = random.Random(4)
    texts = [None, ""]
    for notice in NOTICES.values():
        part = " ".join(w for i, w in enumerate(notice.split()) if i % 8 != 3)
        texts.append(notice + " filler" * 60 + " " + part + " filler" * 60 + " " + notice + " " + notice)
    pool = sorted({w for n in NOTICES.values() for w in plain_words(n)})
    texts += [" ".join(rng.choices(pool[:40], k=200)) for _ in range(10)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: [tuple(q) for q in r.quotes] for r in scan_licenses(docs).collect()}
    assert got == {i: plain_quotes(t) for i, t in enumerate(texts)}
    assert all(len(got[i]) >= 2 for i in range(2, 2 + len(NOTICES)))


def test_labels_equal_a_plain_search(spark):
    rng = random.Random(3)
    pool = sorted({w for n in NOTICES.values() for w in plain_words(n)}) + ["other", "É", "cc", "by"]
    texts = [None, "", "Licensed under CC BY-NC 4.0.", "MIT  License\nmit_license cc by cc by", "apache licenses",
             "Ünder the GNU General\nPublic---License", "mit mit license", "x" * 30_000, "apache license " * 4_000]
    for notice in NOTICES.values():
        words = notice.split()
        texts.append("before " * 30 + notice + " after" * 30)
        texts.append(" ".join(w for i, w in enumerate(words) if i % 6 != 2))
        texts.append(" filler ".join(words[:len(words) // 2]) + " filler" * 50 + " ".join(words[len(words) // 2:]))
    texts += [" ".join(rng.choices(pool, k=rng.randrange(90))) for _ in range(150)]
    docs = spark.createDataFrame([(i, t, 9) for i, t in enumerate(texts)], "doc_id long, text string, n_words int")
    got = {r[0]: tuple(r)[1:7] for r in scan_licenses(docs).collect()}
    assert got == {i: plain(t) for i, t in enumerate(texts)}


def test_notices_from_a_table(spark):
    """Of several hundred made-up notices, each document is tested against those alone that share a rare word with it."""
    rng = random.Random(6)
    own = [" ".join([f"rare{n}x{i}" for i in range(12)] + rng.choices(["the", "software", "is", "provided"], k=12))
           for n in range(400)]
    rows = [(f"license-{n // 2}", text) for n, text in enumerate(own)] + [(None, "a b"), ("blank", " ."), ("none", None)]
    notices = spark.createDataFrame(rows + rows[:5], "label string, text string")
    docs = spark.createDataFrame([(n, f"before {own[n]} after") for n in range(0, 400, 9)] + [(-1, "the software is")],
                                 "doc_id long, text string")
    found = {r.doc_id: r.labels for r in scan_licenses(docs, notices).collect()}
    assert found == {n: f"license-{n // 2}" for n in range(0, 400, 9)} | {-1: ""}
    often = dict.fromkeys([b"the", b"software", b"is", b"provided"], 9)
    made = [license_scan.Notice(label, text, often, 0.8) for label, text in rows[:400]]
    index = license_scan._by_rare_word(made)
    assert max(len({i for w in set(split_words(t.encode())) & index.keys() for i in index[w]}) for t in own) == 1


def test_words_are_split_like_the_pattern():
    text = "".join(map(chr, range(256))) + "Aß-b_c 9 x"
    assert [w.decode() for w in split_words(text.encode())] == plain_words(text)


def test_empty_table(spark):
    assert scan_licenses(spark.createDataFrame([], "doc_id long, text string")).count() == 0
