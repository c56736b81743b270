"""Language identification by the nearest centroid.

A text is a vector of its letter trigrams, weighted by how few documents have them. Each language is a handful of
centroids found by clustering such vectors, so that different kinds of text in one language don't blur into one. A
text takes the language of the centroid it is closest to by cosine, and is rejected if it is farther from it than
nearly all texts of its length that the model has seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Length of a vector; trigrams are hashed into it.
DIMENSIONS = 4096
#: Texts per language that centroids are fitted on, about; frequencies of trigrams cover all texts.
SAMPLE_PER_LANGUAGE = 1000
CENTROIDS_PER_LANGUAGE = 3
UNKNOWN = "und"

_LETTERS = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))
_has_letter = regex.compile(r"\p{L}").search


@dataclass
class LanguageModel:
    languages: list[str]
    idf: np.ndarray
    #: One row per centroid, and the number of its language.
    centroids: np.ndarray
    owner: np.ndarray
    #: Least similarity by the binary logarithm of a text's number of trigrams.
    floor: np.ndarray


def trigram_counts(text: str) -> np.ndarray:
    """How often each hashed trigram of letters and word ends occurs."""
    code = np.frombuffer(b" " + text.lower().encode().translate(_LETTERS) + b" ", np.uint8).astype(np.uint32)
    code = code[:-2] << 16 | code[1:-1] << 8 | code[2:]
    code = code[(code & 0xFFFF) != 0x2020]
    return np.bincount((code * np.uint32(0x9E3779B1)) >> np.uint32(20), minlength=DIMENSIONS)


def _vectors(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    v = np.sqrt(counts, dtype=np.float32) * idf
    return v / np.maximum(np.linalg.norm(v, axis=1, keepdims=True), 1e-9)


def _frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen = np.zeros(DIMENSIONS, np.int64)
    for batch in batches:
        for text in batch.column(0).to_pylist():
            seen += trigram_counts(text) > 0
    yield pa.RecordBatch.from_pydict({"gram": pa.array(range(DIMENSIONS), pa.int32()), "n": pa.array(seen)})


def _sampled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = [np.minimum(trigram_counts(t), 65535).astype("<u2").tobytes() for t in batch.column(1).to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.binary())], ["lang", "counts"])


def _centroids(table: pa.Table, idf: np.ndarray, k: int) -> pa.Table:
    """Centroids of one language's sample, and each sampled text's similarity to the nearest and number of trigrams."""
    counts = np.array([np.frombuffer(c, "<u2") for c in sorted(table.column("counts").to_pylist())])
    vectors = _vectors(counts, idf)
    centres = cluster(vectors, k).astype("<f4")
    return pa.table({"lang": table.column("lang")[:1], "centroids": pa.array([centres.tobytes()], pa.binary()),
                     "nearest": pa.array([(vectors @ centres.T).max(axis=1)], pa.list_(pa.float32())),
                     "grams": pa.array([counts.sum(axis=1, dtype=np.int64)], pa.list_(pa.int64()))})


def cluster(vectors: np.ndarray, k: int, rounds: int = 10) -> np.ndarray:
    """Centroids of unit vectors by k-means under cosine; starts from vectors far from each other."""
    chosen = [vectors.mean(axis=0)]
    while len(chosen) < min(k, len(vectors)):
        chosen.append(vectors[np.argmin((vectors @ np.array(chosen).T).max(axis=1))])
    centroids = np.array(chosen)
    for _ in range(rounds):
        nearest = (vectors @ centroids.T).argmax(axis=1)
        sums = np.array([vectors[nearest == i].sum(axis=0) for i in np.unique(nearest)])
        centroids = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-9)
    return centroids


def _floor(similarity: np.ndarray, grams: np.ndarray) -> np.ndarray:
    """Half the similarity that 99 of 100 texts of about that length exceed; never falling with length."""
    level = np.log2(np.maximum(grams, 1)).astype(int)
    least = np.zeros(40, np.float32)
    for n in np.unique(level):
        if (level == n).sum() >= 20:
            least[n] = 0.5 * np.quantile(similarity[level == n], 0.01)
    return np.maximum.accumulate(least)


def fit_languages(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE,
                  centroids: int = CENTROIDS_PER_LANGUAGE, seed: int = 11) -> LanguageModel:
    """Learn from ``text`` and ``lang``; rows where either is null, or the text has no letter, are left out.

    Trigram frequencies cover all rows. Centroids are fitted on about ``per_language`` distinct texts of each language,
    picked by a hash of the text, and all of them where a language has fewer. Each language is clustered in a task of
    its own, which returns the centroids and two numbers per sampled text.
    """
    rows = labelled.select("lang", "text").where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    key = F.xxhash64(F.lit(seed), "text")
    texts = rows.groupBy("lang", key.alias("key")).agg(F.count("*").alias("copies"))
    counted = texts.groupBy("lang").agg(F.count("*").alias("n"), F.sum("copies").alias("copies")).collect()
    sizes = {r.lang: r.n for r in counted}
    total = sum(r.copies for r in counted)
    grams = rows.select("text").mapInArrow(_frequencies, "gram int, n bigint").groupBy("gram").agg(F.sum("n").alias("n"))
    idf = np.zeros(DIMENSIONS, np.float32)
    for r in grams.collect():
        idf[r.gram] = np.log((1 + total) / (1 + r.n)) + 0.1
    languages = sorted(sizes)
    part = F.pmod(key, F.lit(1_000_000)) / 1_000_000
    picked = F.lit(False)
    for lang, n in sizes.items():
        picked |= (F.col("lang") == lang) & (part < per_language / n)
    sample = rows.where(picked).distinct().mapInArrow(_sampled, "lang string, counts binary")
    found = sample.groupBy("lang").applyInArrow(
        lambda table: _centroids(table, idf, centroids),
        "lang string, centroids binary, nearest array<float>, grams array<bigint>").sort("lang").collect()
    centres, owner, nearest, lengths = [np.zeros((0, DIMENSIONS), np.float32)], [], [np.zeros(0)], [np.zeros(0, int)]
    for r in found:
        centres.append(np.frombuffer(r.centroids, "<f4").reshape(-1, DIMENSIONS))
        owner += [languages.index(r.lang)] * len(centres[-1])
        nearest.append(np.array(r.nearest))
        lengths.append(np.array(r.grams))
    return LanguageModel(languages, idf, np.concatenate(centres), np.array(owner, int),
                         _floor(np.concatenate(nearest), np.concatenate(lengths)))


def _identify(batches: Iterator[pa.RecordBatch], model: LanguageModel) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column("text")
        langs, scores, rejected = [], [], []
        for at in range(0, len(texts), 256):
            part = texts[at:at + 256].to_pylist()
            counts = np.array([trigram_counts(t or "") for t in part])
            near = _vectors(counts, model.idf) @ model.centroids.T if len(model.owner) else np.zeros((len(part), 1))
            best = near.argmax(axis=1)
            score = np.clip(near.max(axis=1), 0, 1)
            far = score < model.floor[np.log2(np.maximum(counts.sum(axis=1), 1)).astype(int)]
            for text, i, s, f in zip(part, best, score, far):
                known = bool(text and len(model.owner) and _has_letter(text))
                langs.append(model.languages[model.owner[i]] if known else UNKNOWN)
                scores.append(float(s) if known else 0.0)
                rejected.append(bool(f) or not known)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(langs, pa.string()), pa.array(scores, pa.float64()),
             pa.array(rejected, pa.bool_())], ["doc_id", "lang_pred", "score", "rejected"])


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``): nearest language, cosine as ``score``, and ``rejected``.

    Texts that are null or have no letter are ``und`` with score 0, and rejected.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        lambda b: _identify(b, model), f"doc_id {kind}, lang_pred string, score double, rejected boolean")
