"""Toxic passages by maximum-scoring segments.

Words, and the beginnings of words, get log-odds of standing in toxic rather than clean documents, shrunk by a
Dirichlet prior in proportion to their frequency in all labelled documents. Known toxic words count by their log-odds,
every other word costs a little, and one pass over a text finds all its maximal-scoring passages. How high chance alone
lets a passage of a clean text of that length score follows an extreme-value law; what exceeds it is turned into a
probability with the labelled documents.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from statistics import NormalDist

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.storage import materialize
from tidemark.llm.words import split_words

#: Weight of the prior, in documents.
PRIOR = 10.0
#: Cost of a word that is not known as toxic.
COST = 0.1
#: Least log-odds of a word that counts as toxic, and their least distance from zero in standard deviations.
LEAST_ODDS = 2.0
LEAST_Z = 3.0
#: Words that may pass by chance. The more words are tested, the further from zero their log-odds must be, so that a
#: model holds the toxic words of the languages and not more words the larger the corpus is.
CHANCE_WORDS = 100
#: Lengths of word beginnings that are learnt besides whole words, in bytes.
STEMS = (5, 4)
#: Words that a task holds at once, about; Spark adds up what it hands on.
FLUSH = 50_000


@dataclass
class ToxicityModel:
    """Log-odds of toxic words and stems, the scale of chance scores, and excess against probability."""

    weights: dict[bytes, float]
    scale: float
    curve: list[tuple[float, float]]

    def weight(self, word: bytes) -> float:
        return max((self.weights.get(f, 0.0) for f in features(word)), default=0.0)

    def probability(self, excess: float) -> float:
        """Straight lines between the curve's points."""
        points = self.curve
        if not points or excess <= points[0][0]:
            return points[0][1] if points else 0.0
        for (x0, y0), (x1, y1) in zip(points, points[1:]):
            if excess <= x1:
                return y0 + (y1 - y0) * (excess - x0) / (x1 - x0)
        return points[-1][1]


def features(word: bytes) -> list[bytes]:
    """The word itself and its beginnings."""
    return [word, *[word[:n] + b"*" for n in STEMS if len(word) > n]]


def segments(hits: list[tuple[int, float]], cost: float = COST) -> list[tuple[int, int, float]]:
    """All maximal-scoring passages (first word, last word, score), in linear time.

    ``hits`` are the places and positive scores of known words in order; words between them cost ``cost`` each.
    """
    found: list[list] = []  # first, last, sum before, sum up to the end, link to the last lower start
    total, last = 0.0, -1
    for place, score in hits:
        total -= cost * (place - last - 1)
        last = place
        part = [place, place, total, total + score, len(found) - 1]
        total += score
        while True:
            k = part[4]
            while k >= 0 and found[k][2] >= part[2]:
                k = found[k][4]
            if k < 0 or found[k][3] >= part[3]:
                part[4] = k
                found.append(part)
                break
            start = found[k]
            del found[k:]
            part = [start[0], part[1], start[2], part[3], start[4]]
    return [(a, b, after - before) for a, b, before, after, _ in found]


def _one_by_one(texts: pa.Array) -> Iterator[bytes | None]:
    """Texts as bytes, each copied when it is its turn."""
    return (text.as_py() for text in texts.cast(pa.binary()))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter[tuple[bytes, int]] = Counter()

    def flush() -> pa.RecordBatch:
        out = pa.RecordBatch.from_pydict({
            "word": pa.array([w for w, _ in counts], pa.binary()),
            "toxic": pa.array([n * t for (_, t), n in counts.items()], pa.int64()),
            "clean": pa.array([n * (1 - t) for (_, t), n in counts.items()], pa.int64())})
        counts.clear()
        return out

    for batch in batches:
        for text, toxic in zip(_one_by_one(batch.column(0)), batch.column(1).to_pylist()):
            counts.update((f, toxic) for f in {f for w in set(split_words(text or b"")) for f in features(w)})
            if len(counts) > FLUSH:
                yield flush()
    yield flush()


def passages(text: bytes | None, model: ToxicityModel, memory: dict[bytes, float]) -> tuple[int, list]:
    """Number of words and the passages that score higher than chance gives once in such a text."""
    words = split_words(text or b"")
    for word in set(words).difference(memory):
        memory[word] = model.weight(word)
    hits = [(i, s) for i, s in enumerate(map(memory.__getitem__, words)) if s]
    return len(words), segments(hits)


def _excess(n_words: int, found: list, scale: float) -> float:
    """Best passages' score over what chance gives: each further passage counts if it adds to the sum."""
    total, best = 0.0, -20.0
    for r, (_, _, score) in enumerate(sorted(found, key=lambda s: -s[2]), 1):
        total += scale * score - math.log(max(n_words, 2)) + math.log(r)
        best = max(best, total)
    return best


def _scan(batches: Iterator[pa.RecordBatch], model: ToxicityModel, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    memory: dict[bytes, float] = {}
    for batch in batches:
        rows = []
        for text in _one_by_one(batch.column("text")):
            if len(memory) > 2 * FLUSH:
                memory = {}
            n, found = passages(text, model, memory)
            excess = _excess(n, found, model.scale)
            level = math.log(max(n, 2)) / model.scale
            rows.append((excess, model.probability(excess),
                         [{"first": a, "last": b, "score": s} for a, b, s in found if s > level]))
        columns = [pa.array(c, schema.field(i).type) for i, c in enumerate(zip(*rows))] if rows else [
            pa.array([], f.type) for f in schema]
        yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["_id", *schema.names])


def _scanned(docs: DataFrame, key: str, model: ToxicityModel) -> DataFrame:
    span = pa.struct([("first", pa.int64()), ("last", pa.int64()), ("score", pa.float64())])
    schema = pa.schema([("excess", pa.float64()), ("score", pa.float64()), ("passages", pa.list_(span))])
    kind = docs.schema[key].dataType.simpleString()
    return docs.select(F.col(key).alias("_id"), "text").mapInArrow(
        lambda b: _scan(b, model, schema),
        f"_id {kind}, excess double, score double, passages array<struct<first: bigint, last: bigint, score: double>>")


def fit_toxicity(labelled: DataFrame) -> ToxicityModel:
    """Learn from ``text`` and ``toxic`` (0 or 1; rows with a null label are left out).

    Counts cover all labelled rows and are summed by Spark. Only the significant toxic words and a curve of a few
    dozen points come back. Without any toxic row, every text scores 0.
    """
    rows = materialize(labelled.sparkSession, labelled.select("text", F.col("toxic").cast("int").alias("toxic"))
                       .where("toxic in (0, 1)"), "toxicity-labelled")
    sizes = {r.toxic: r.n for r in rows.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    if not toxic:
        return ToxicityModel({}, 1.0, [])
    share = (F.col("toxic") + F.col("clean")) / (toxic + clean)
    counts = (rows.mapInArrow(_count, "word binary, toxic bigint, clean bigint")
              .groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
              .where("toxic > 1"))
    counts = materialize(labelled.sparkSession, counts, "toxicity-words")
    least = max(LEAST_Z, -NormalDist().inv_cdf(min(0.5, CHANCE_WORDS / max(counts.count(), 1))))
    counts = (counts
              .withColumn("a", F.col("toxic") + PRIOR * share + 0.5).withColumn("b", F.col("clean") + PRIOR * share + 0.5)
              .withColumn("odds", F.log(F.col("a") / (toxic + 2 * PRIOR - F.col("a") + 1))
                          - F.log(F.col("b") / (clean + 2 * PRIOR - F.col("b") + 1)))
              .withColumn("z", F.col("odds") / F.sqrt(1 / F.col("a") + 1 / F.col("b")))
              .where((F.col("z") >= least) & (F.col("odds") >= LEAST_ODDS)))
    known = [(bytes(r.word), r.odds, r.clean) for r in counts.select("word", "odds", "clean").collect()]
    model = ToxicityModel({w: odds for w, odds, _ in known}, 1.0, [])
    model.scale = chance_scale([((n + 0.5) / (clean + 1) / 100, odds) for _, odds, n in known])
    bins = (_scanned(rows, "toxic", model).groupBy(F.round("excess").alias("x"))
            .agg(F.sum("_id").alias("toxic"), F.count("*").alias("n")).collect())
    model.curve = rising_curve([(r.x, r.toxic, r.n) for r in bins])
    return model


def chance_scale(rates: list[tuple[float, float]], cost: float = COST) -> float:
    """Decay of chance scores: the positive root of sum(rate * exp(x * score)) = 1, at most 1.

    ``rates`` are the frequencies among a clean text's words and the scores of known words.
    """
    rest = max(0.0, 1 - sum(p for p, _ in rates))
    low, high = 0.0, 1.0
    for _ in range(40):
        x = (low + high) / 2
        if rest * math.exp(-x * cost) + sum(p * math.exp(x * s) for p, s in rates) < 1:
            low = x
        else:
            high = x
    return max(high, 0.05)


def rising_curve(bins: list[tuple[float, int, int]]) -> list[tuple[float, float]]:
    """Share of toxic documents by excess, made non-decreasing by pooling neighbours."""
    pools: list[list[float]] = []  # sum of x * n, toxic, n
    for x, toxic, n in sorted(bins):
        pools.append([x * n, toxic, n])
        while len(pools) > 1 and pools[-2][1] / pools[-2][2] >= pools[-1][1] / pools[-1][2]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last)]
    return [(x / n, (toxic + 0.01) / (n + 0.02)) for x, toxic, n in pools]


def score_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = 0.7) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``): ``score``, ``predicted`` and the significant ``passages``.

    Null and empty texts have no passages and get the score of texts without any toxic word.
    """
    return _scanned(docs, "doc_id", model).select(
        F.col("_id").alias("doc_id"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"), "passages")
