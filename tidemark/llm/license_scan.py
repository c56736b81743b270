"""License scans: an exact set-similarity search of license notices in documents.

A notice is a set of words, and so is each stretch of a document's text of twice the notice's length. A stretch meets
a notice if it holds at least ``threshold`` of the notice's words. Words are ordered by how many documents of the
whole corpus have them: a stretch that meets a notice must hold one of its few rarest words (prefix filter), be long
enough (length filter), and still be able to reach the count after each word checked (positional filter). An index
from those rare words to the notices joins each document with the few notices it can meet, however many there are,
and none that qualifies is missed.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.words import split_words

#: Phrases that name a license wherever they stand.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}

#: Notices of common licenses, as their texts or their usual headers put them.
NOTICES = {
    "apache-2.0": "Licensed under the Apache License, Version 2.0",
    "gpl-3.0": "This work is licensed under the GNU General Public License, version 3",
    "cc-by-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License",
    "cc-by-nc-4.0": "Licensed under CC BY-NC 4.0",
    "mit-text": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
                "associated documentation files",
    "bsd-text": "Redistribution and use in source and binary forms, with or without modification, are permitted "
                "provided that the following conditions are met",
    "mpl-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "isc-text": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
                "is hereby granted",
}

#: Where a document quotes a notice, and how much of it.
QUOTE = pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("last_word", pa.int64()), ("share", pa.float64())])


def _texts(batch: pa.RecordBatch) -> list[bytes]:
    return [t or b"" for t in batch.column("text").cast(pa.binary()).to_pylist()]


def _count(batches: Iterator[pa.RecordBatch], wanted: frozenset[bytes]) -> Iterator[pa.RecordBatch]:
    counts: Counter[bytes] = Counter()
    for batch in batches:
        for text in _texts(batch):
            counts.update(wanted.intersection(split_words(text)))
    yield pa.RecordBatch.from_pydict({"word": pa.array([w.decode() for w in counts], pa.string()),
                                      "n": pa.array(counts.values(), pa.int64())})


class Notice:
    """One notice, its words ordered from the rarest to the most frequent."""

    def __init__(self, label: str, text: str, frequency: dict[bytes, int], threshold: float):
        words = split_words(text.encode())
        self.label, self.span = label, 2 * len(words)
        self.words = sorted(set(words), key=lambda w: (frequency.get(w, 0), w))
        self.needed = max(1, math.ceil(threshold * len(self.words) - 1e-9))
        self.prefix = self.words[:len(self.words) - self.needed + 1]

    def quotes(self, words: list[bytes], have: set[bytes]) -> list[tuple[int, int, float]]:
        """Every part of ``words`` that meets the notice: first and last word, and the largest share in any stretch.

        Stretches that overlap form one part, which begins and ends with a word of the notice.
        """
        if len(have) < self.needed:
            return []
        missing = 0
        for word in self.words:
            missing += word not in have
            if len(self.words) - missing < self.needed:
                return []
        # Slide over the places of the notice's words only.
        own = set(self.words)
        places = [(i, w) for i, w in enumerate(words) if w in own]
        inside: Counter[bytes] = Counter()
        first = 0
        found: list[tuple[int, int, float]] = []
        for i, word in places:
            inside[word] += 1
            while places[first][0] <= i - self.span:
                gone = places[first][1]
                inside[gone] -= 1
                if not inside[gone]:
                    del inside[gone]
                first += 1
            if len(inside) >= self.needed:
                start, share = places[first][0], len(inside) / len(self.words)
                if found and start <= found[-1][1]:
                    start, _, before = found.pop()
                    share = max(share, before)
                found.append((start, i, share))
        return found


def _by_rare_word(notices: list[Notice]) -> dict[bytes, list[int]]:
    """For each of the rare words of all notices, the numbers of the notices that have it among theirs."""
    index: dict[bytes, list[int]] = defaultdict(list)
    for i, notice in enumerate(notices):
        for word in notice.prefix:
            index[word].append(i)
    return dict(index)


def _phrase_starts(words: list[bytes], phrase: list[bytes]) -> list[int]:
    starts, at = [], -1
    while True:
        try:
            at = words.index(phrase[0], at + 1)
        except ValueError:
            return starts
        if words[at:at + len(phrase)] == phrase:
            starts.append(at)


def _scan(batches: Iterator[pa.RecordBatch], notices: list[Notice], phrases: dict[str, str]) -> Iterator[pa.RecordBatch]:
    named = [(p.encode().split(), label) for p, label in phrases.items()]
    index = _by_rare_word(notices)
    for batch in batches:
        rows = []
        for text in _texts(batch):
            words = split_words(text)
            have = set(words)
            starts, base = [], set()
            for phrase, label in named:
                if have.issuperset(phrase) and (found := _phrase_starts(words, phrase)):
                    starts += found
                    base.add(label)
            near = sorted({i for word in have & index.keys() for i in index[word]})
            quotes = [{"label": notices[i].label, "first_word": first, "last_word": last, "share": share}
                      for i in near for first, last, share in notices[i].quotes(words, have)]
            rows.append({"n_words": len(words), "n_base": len(starts), "first_word": min(starts, default=None),
                         "last_word": max(starts, default=None), "base_labels": ",".join(sorted(base)),
                         "labels": ",".join(sorted(base.union(q["label"] for q in quotes))),
                         "score": 1.0 if base else max((q["share"] for q in quotes), default=0.0), "quotes": quotes})
        found = pa.array(rows, pa.struct([*[(n, pa.int64()) for n in ("n_words", "n_base", "first_word", "last_word")],
                                          ("base_labels", pa.string()), ("labels", pa.string()), ("score", pa.float64()),
                                          ("quotes", pa.list_(QUOTE))]))
        ids = batch.column("doc_id")
        yield pa.RecordBatch.from_arrays([ids, *found.flatten()], ["doc_id", *[f.name for f in found.type]])


def scan_licenses(docs: DataFrame, notices: DataFrame | dict[str, str] | None = None,
                  phrases: dict[str, str] | None = None, threshold: float = 0.8) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``) with the licenses its text names or quotes.

    ``n_base`` counts the places of ``phrases``, ``first_word`` and ``last_word`` are the smallest and largest of them
    (null without any). ``labels`` adds the notices met, ``score`` is 1 for a phrase, else the largest share of a
    notice found. ``quotes`` lists every part of the text that meets a notice: ``label``, ``first_word``, ``last_word``
    and ``share``. A null text counts as empty and has no words or labels.

    ``notices`` is a table of license texts (``label``, ``text``; several texts may have one label) or a dict from
    label to text, by default ``NOTICES``. All of them go to every task, so it is for lists of licenses, some
    thousand texts, not for a second corpus. Notices without a label or without words are never met.
    """
    if isinstance(notices, DataFrame):
        texts = [(r.label, r.text) for r in notices.select("label", "text").dropna().distinct().sort("label", "text").collect()]
    else:
        texts = list((NOTICES if notices is None else notices).items())
    texts = [(label, text) for label, text in texts if split_words(text.encode())]
    phrases = PHRASES if phrases is None else phrases
    wanted = frozenset(w for _, text in texts for w in split_words(text.encode()))
    counts = docs.select("text").mapInArrow(lambda b: _count(b, wanted), "word string, n bigint")
    frequency = {r.word.encode(): r.n for r in counts.groupBy("word").agg(F.sum("n").alias("n")).collect()}
    compiled = [Notice(label, text, frequency, threshold) for label, text in texts]
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        lambda b: _scan(b, compiled, phrases),
        f"doc_id {kind}, n_words bigint, n_base bigint, first_word bigint, last_word bigint, base_labels string, "
        "labels string, score double, "
        "quotes array<struct<label: string, first_word: bigint, last_word: bigint, share: double>>")
