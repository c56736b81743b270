"""Document fingerprints by winnowing.

Every run of ``gram`` words is hashed, and of each ``window`` neighbouring hashes the smallest is kept, the rightmost
among equals. Two texts that share ``gram + window - 1`` words in a row share a fingerprint hash for certain, and the
kept places tell where. Everything is one expression over a text's words.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

GRAM_WORDS = 4
WINDOW = 8


def _with(value: Column, body) -> Column:
    """``body`` of a value that is computed once however often the body names it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def fingerprint(text: Column, gram: int = GRAM_WORDS, window: int = WINDOW) -> Column:
    """Struct of ``hashes`` and ``places`` (of their first words, from 0) in text order.

    Words are split at ASCII white space and compared in lower case. A text of fewer than ``gram`` words has one hash
    of all its words; null and blank texts have none.
    """
    def grams(words: Column) -> Column:
        starts = F.slice(words, 1, F.greatest(F.size(words) - (gram - 1), F.least(F.size(words), F.lit(1))))
        return F.transform(starts, lambda w, i: F.xxhash64(w, *[F.get(words, i + k) for k in range(1, gram)]))

    def chosen(hashes: Column) -> Column:
        # A hash's low bits make room for its place, counted backwards so that the rightmost of equals is smallest.
        room = F.pow(F.lit(2), F.length(F.bin(F.size(hashes)))).cast("long")

        def places(room: Column) -> Column:
            marked = F.transform(hashes, lambda h, i: h - F.pmod(h, room) + (room - 1 - i))
            starts = lambda m: F.slice(m, 1, F.greatest(F.size(m) - (window - 1), F.least(F.size(m), F.lit(1))))
            least = _with(marked, lambda m: F.transform(starts(m), lambda _, i: F.array_min(F.slice(m, i + 1, window))))
            return F.array_distinct(F.transform(least, lambda m: (room - 1 - F.pmod(m, room)).cast("int")))

        return _with(_with(room, places), lambda p: F.struct(
            F.transform(p, lambda i: F.get(hashes, i)).alias("hashes"), p.alias("places")))

    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\x20\x09-\x0D]+"), lambda w: w != "")
    return _with(_with(words, grams), chosen)


def as_text(found: Column) -> Column:
    """A fingerprint as ``hash@place`` items with blanks between."""
    return F.array_join(F.transform(found["hashes"], lambda h, i: F.concat(
        F.hex(h), F.lit("@"), F.get(found["places"], i).cast("string"))), " ")


def likeness(a: Column, b: Column) -> Column:
    """Shared hashes over all hashes of two arrays, 0 to 1; two empty ones are alike."""
    every = F.size(F.array_union(a, b))
    return F.when(every == 0, F.lit(1.0)).otherwise(F.size(F.array_intersect(a, b)) / F.greatest(every, F.lit(1)))
