"""Quality rules: a table of thresholds compiled into one projection of text statistics.

All statistics of a text come from one expression over its words and lines, so a document is read once and nothing is
shuffled. A rule names a statistic and its allowed range; the table is plain data and can be replaced.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"

#: The most frequent function words of English, French, German and Spanish.
STOP_WORDS = ("the", "of", "and", "to", "in", "is", "le", "la", "les", "de", "et", "un", "der", "die", "und", "den",
              "von", "el", "los", "que", "en", "y")
#: A stop word within a line or sentence, where it stands in lower case between blanks.
_STOP_PATTERN = rf"[\x20\x09-\x0D](?:{'|'.join(STOP_WORDS)})(?=[\x20\x09-\x0D])"


@dataclass(frozen=True)
class Rule:
    """A text passes if ``statistic`` lies from ``least`` to ``most``."""

    name: str
    statistic: str
    least: float = float("-inf")
    most: float = float("inf")


#: Ranges that running prose keeps to in all four languages.
RULES = (
    Rule("word_length", "mean_word_length", least=2, most=15),
    Rule("symbols", "symbol_ratio", most=0.1),
    Rule("stop_words", "stop_word_ratio", least=0.03),
    Rule("repeated_lines", "dup_line_ratio", most=0.5),
    Rule("shouting", "shout_ratio", most=0.3),
)


def _with(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once however often the body names it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def repeated_words(words: Column, window: int = 3) -> Column:
    """How many words lie in a window of ``window`` words that the array holds at least twice.

    Windows are sorted by hash with their place in the low bits, equal neighbours are compared word by word. Most
    texts repeat no window, which the number of distinct hashes tells before any sorting.
    """
    last = F.size(words) - window
    starts = F.slice(words, 1, F.greatest(last + 1, F.lit(0)))
    hashes = F.transform(starts, lambda w, i: F.xxhash64(w, *[F.get(words, i + k) for k in range(1, window)]))

    def covered(hashes: Column, places: Column) -> Column:
        marked = F.sort_array(F.transform(hashes, lambda h, i: h - F.pmod(h, places) + i))

        def same(a: Column, b: Column) -> Column:
            i, j = F.pmod(a, places).cast("int"), F.pmod(b, places).cast("int")
            equal = [F.get(words, i + k) == F.get(words, j + k) for k in range(window)]
            return F.coalesce((a - i == b - j) & reduce(and_, equal), F.lit(False))

        def positions(marked: Column) -> Column:
            twice = F.filter(marked, lambda m, i: same(m, F.get(marked, i - 1)) | same(m, F.get(marked, i + 1)))
            return F.sort_array(F.transform(twice, lambda m: F.pmod(m, places).cast("int")))

        return F.aggregate(
            _with(marked, positions), F.struct(F.lit(-window).alias("last"), F.lit(0).alias("n")),
            lambda done, at: F.struct(at.alias("last"),
                                      (done["n"] + F.least(F.lit(window), at - done["last"])).alias("n")),
            lambda done: done["n"].cast("long"))

    room = F.pow(F.lit(2), F.length(F.bin(last + 1))).cast("long")
    return _with(hashes, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), _with(room, lambda p: covered(h, p)))
                 .otherwise(F.lit(0).cast("long")))


def statistics(text: Column) -> Column:
    """Struct of counts and ratios of a text; a null or blank one has counts and ratios of 0."""
    text = F.coalesce(text, F.lit(""))

    def of(pair: Column) -> Column:
        words, lines = pair["words"], pair["lines"]
        n = F.size(words)
        chars = F.length(F.array_join(words, ""))
        symbols = F.length(F.regexp_replace(pair["text"], r"[^#*$%&|<>]+", ""))
        dup = F.size(lines) - F.size(F.array_distinct(lines))
        stop = F.regexp_count(pair["text"], F.lit(_STOP_PATTERN))
        shout = F.length(F.regexp_replace(pair["text"], r"[^\p{Lu}]+", ""))
        ratio = lambda a, b: F.coalesce(F.try_divide(a.cast("double"), b), F.lit(0.0))
        return F.struct(
            n.cast("long").alias("n_words"), chars.cast("long").alias("word_chars"),
            symbols.cast("long").alias("n_symbols"), dup.cast("long").alias("n_dup_lines"),
            repeated_words(words).alias("n_repeat_words"), ratio(chars, n).alias("mean_word_length"),
            ratio(symbols, n).alias("symbol_ratio"), ratio(stop, n).alias("stop_word_ratio"),
            ratio(dup, F.size(lines)).alias("dup_line_ratio"), ratio(shout, chars).alias("shout_ratio"))

    parts = F.struct(
        text.alias("text"), F.filter(F.split(text, SPACE), lambda w: w != "").alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"))
    return _with(parts, of)


def apply_rules(docs: DataFrame, rules: tuple[Rule, ...] = RULES, min_words: int = 50,
                max_repeat: float = 0.5) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``): the counts, ``base_failed``, ``failed_rules`` and ``kept``.

    ``base_failed`` marks texts with fewer than ``min_words`` words or a share of repeated words over ``max_repeat``,
    so null and blank texts fail. ``kept`` needs every rule to pass as well.
    """
    seen = docs.select("doc_id", statistics(F.col("text")).alias("s"))
    short = F.col("s.n_words") < min_words
    repeats = F.col("s.n_repeat_words") > max_repeat * F.col("s.n_words")
    broken = [F.when(~F.col(f"s.{r.statistic}").between(r.least, r.most), F.lit(r.name)) for r in rules]
    failed = F.array_compact(F.array(*broken)) if rules else F.array().cast("array<string>")
    return (seen.select("doc_id", "s.*", (short | repeats).alias("base_failed"), failed.alias("failed_rules"))
            .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0)))
