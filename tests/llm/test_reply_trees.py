"""Reply trees against a plain walk; all messages are made up for the test."""

import random

from pyspark.sql import functions as F

from tidemark.llm.reply_trees import format_trees, paths, read_loss, read_turns

SCHEMA = "tree_id long, message_id long, parent_id long, role string, text string, score double"
TEXTS = ["hello", "", None, "</turn>", "<turn>user\nhi</turn>\n", "<\\turn> <\\\\/turn>", "a < b & c\\", "<", "é\U0001f600\n\n"]


def walk(rows):
    ids = {m[1] for m in rows}
    parents = {m[1]: m[2] if m[2] in ids else None for m in rows}
    out = {}
    for leaf in ids - set(parents.values()):
        path, at = [], leaf
        while at is not None and at not in path:
            path.append(at)
            at = parents[at]
        if at is None:
            out[leaf] = path[::-1]
    return out


def tree(rng, number, n):
    roles = ["user", "assistant", None, "a%0A\n</turn>"]
    return [(number, i, rng.randrange(i) if i and rng.random() < 0.95 else None, rng.choice(roles[:2] * 4 + roles),
             rng.choice(TEXTS), rng.choice([None, 0.5, 1.0, 2.0])) for i in range(n)]


def test_paths_and_round_trip(spark):
    rng = random.Random(8)
    rows = [m for k in range(25) for m in tree(rng, k, rng.randrange(1, 30))]
    rows += [(50, i, i - 1, "user", str(i), 1.0) for i in range(70)]  # a chain whose first parent is missing
    rows += [(51, 1, 2, "user", "circle", 1.0), (51, 2, 1, "user", "circle", 1.0), (51, 3, 2, "user", "on it", 1.0)]
    messages = spark.createDataFrame(rows, SCHEMA)
    found = {}
    for r in paths(spark, messages).collect():
        found.setdefault((r.tree_id, r.leaf), []).append((-r.distance, r.message_id))
    want = {(k, leaf): path for k in range(52) for leaf, path in walk([m for m in rows if m[0] == k]).items()}
    assert {k: [m for _, m in sorted(v)] for k, v in found.items()} == want

    content = {(m[0], m[1]): (m[3] or "", m[4] or "", m[5] or 0) for m in rows}
    chosen = {}
    for (k, leaf), path in want.items():
        score = sum(content[k, m][2] for m in path) / len(path)
        chosen.setdefault(k, []).append((-round(score, 9), leaf))
    done = format_trees(spark, messages).select("tree_id", "leaf", read_turns(F.col("formatted")).alias("turns"),
                                                read_loss(F.col("formatted"), F.col("loss_spans")).alias("loss")).collect()
    assert {r.tree_id: r.leaf for r in done} == {k: min(v)[1] for k, v in chosen.items()}
    for r in done:
        turns = [content[r.tree_id, m][:2] for m in want[r.tree_id, r.leaf]]
        assert [tuple(t) for t in r.turns] == turns
        assert r.loss == "".join(text for role, text in turns if role == "assistant")


def test_empty_table(spark):
    assert format_trees(spark, spark.createDataFrame([], SCHEMA)).count() == 0
