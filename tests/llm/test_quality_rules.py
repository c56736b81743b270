"""Text statistics against a plain loop, on rows made up here and on random words."""

import random
import re
from collections import Counter

from tidemark.llm.quality_rules import Rule, apply_rules


def plain(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(covered))


def test_counts_equal_a_plain_loop(spark):
    rng = random.Random(5)
    texts = [None, "", " \n\t\x0b", "a b c a b c", "a a a a", "x y", "é ü \U0001f600 b\n\n b\n b", "# $ %<a>|&*\x1c",
             "same\nsame\n same\nsame", "\r\nab\r\nab\r\n", "v" * 50_000, "ab cd " * 9_000]
    texts += ["".join(rng.choice(["a", "b", "c ", " ", "\n", "a b c "]) for _ in range(rng.randrange(80)))
              for _ in range(200)]
    docs = spark.createDataFrame([(i, t, 1, "z") for i, t in enumerate(texts)],
                                 "doc_id long, text string, n_words int, s string")
    got = {r.doc_id: r for r in apply_rules(docs).collect()}
    for i, text in enumerate(texts):
        r = got[i]
        want = plain(text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want, repr(text)[:80]
        assert r.base_failed == (want[0] < 50 or 100 * want[4] > 50 * want[0])
        assert not (r.kept and r.base_failed)


def test_rules_name_what_failed(spark):
    prose = " ".join(f"the{i} of and word{i}" for i in range(40))
    docs = spark.createDataFrame([(1, prose), (2, prose.replace(" ", " ### ")), (3, prose.upper())],
                                 "doc_id long, text string")
    got = {r.doc_id: (r.kept, r.failed_rules) for r in apply_rules(docs).collect()}
    assert got == {1: (True, []), 2: (False, ["symbols"]), 3: (False, ["stop_words", "shouting"])}
    strict = apply_rules(docs, (Rule("long", "n_words", least=1000),)).collect()
    assert all(r.failed_rules == ["long"] for r in strict)
    assert all(r.failed_rules == [] for r in apply_rules(docs, ()).collect())


def test_empty_table(spark):
    assert apply_rules(spark.createDataFrame([], "doc_id long, text string")).count() == 0
