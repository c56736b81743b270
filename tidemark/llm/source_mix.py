"""Mixing sources to target weights by a low-discrepancy schedule.

Each source's documents are shuffled into one stream of words, cut into blocks of equal length. Slots of the mix take
their source from golden-ratio points laid over the cumulative targets, so every stretch of the mix is close to the
target shares. A source's n-th slot gets its n-th block; a source that is asked for more than it has starts again.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.storage import materialize

GOLDEN = (math.sqrt(5) - 1) / 2
#: Parts that a running sum is split into, so that a source with most of the rows spans many tasks.
CELLS = 1024
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words, split at ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def targets(sizes: list[int], weights: tuple[float, ...], limit: float) -> list[float]:
    """Words wanted of each source: shares of the total by repeating weights, at most ``limit`` times its size.

    What a source can't take is shared anew among the others by weight.
    """
    wanted = [0.0] * len(sizes)
    open_, rest = set(range(len(sizes))), float(sum(sizes))
    while open_:
        whole = sum(weights[i % len(weights)] for i in open_)
        share = {i: rest * weights[i % len(weights)] / whole for i in open_}
        full = {i for i in open_ if share[i] > limit * sizes[i]}
        for i in full or open_:
            wanted[i] = float(limit * sizes[i]) if full else share[i]
        if not full:
            break
        rest -= sum(wanted[i] for i in full)
        open_ -= full
    return wanted


def _running_sum(df: DataFrame, group: str, cell: Column, order: list[str], value: str, out: str) -> DataFrame:
    """Add ``out``, the sum of ``value`` over the rows before this one in its group, ordered by cell, then ``order``."""
    df = df.withColumn("_cell", cell)
    cells = df.groupBy(F.col(group).alias("_group"), F.col("_cell").alias("_at")).agg(F.sum(value).alias("_sum"))
    before = Window.partitionBy("_group").orderBy("_at").rowsBetween(Window.unboundedPreceding, -1)
    cells = cells.select("_group", "_at", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_base"))
    within = Window.partitionBy(group, "_cell").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (df.withColumn("_part", F.coalesce(F.sum(value).over(within), F.lit(0)))
            .join(cells, (F.col(group) == F.col("_group")) & (F.col("_cell") == F.col("_at")))
            .withColumn(out, F.col("_base") + F.col("_part"))
            .drop("_cell", "_group", "_at", "_base", "_part"))


def schedule(spark: SparkSession, docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), limit: float = 3,
             seed: int = 17) -> tuple[DataFrame, DataFrame]:
    """Plan a mix as long as all documents together.

    ``docs`` needs ``doc_id``, ``text`` and ``source``; null is a source of its own, ordered last. Returns one row per
    document (``doc_id``, ``copy`` numbers rows that share an id, ``size`` in words, ``source_size``, ``target``) and
    the pieces the mix takes: ``slot`` is the place in the mix, ``epoch`` counts the passes through the source, and
    words ``first`` up to ``last`` (excluded) of the document are taken. Documents without words are never taken.
    The per-source totals pass through the driver: a few numbers for each source.
    """
    same_id = Window.partitionBy("doc_id").orderBy("source", "size")
    sized = materialize(spark, docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
                        .withColumn("copy", F.row_number().over(same_id)), "mix-sizes")
    totals = sorted(((r.source, r.n) for r in sized.groupBy("source").agg(F.sum("size").alias("n")).collect()),
                    key=lambda s: (s[0] is None, s[0] or ""))
    wanted = targets([n for _, n in totals], weights, limit)
    whole = sum(n for _, n in totals)
    block = max(1, math.isqrt(whole) // 16)
    edges, rows = 0.0, []
    for i, ((name, n), t) in enumerate(zip(totals, wanted)):
        rows.append((i, name, n, t, edges / max(whole, 1), (edges + t) / max(whole, 1)))
        edges += t
    sources = spark.createDataFrame(
        rows, "source_no int, name string, source_size long, target double, low double, high double")
    planned = (sized.join(sources, F.col("source").eqNullSafe(F.col("name")))
               .select("doc_id", "copy", "size", "source_no", "source_size", "target"))

    # Slots: a point's source is the interval it falls into; the grid makes that an equality join.
    grid = 256
    intervals = sources.where("high > low").select(
        "source_no", "low", "high",
        F.explode(F.sequence(F.floor(F.col("low") * grid), F.floor(F.col("high") * grid))).alias("tile"))
    slots = -(-whole // block)
    point = F.expr(f"(id + 0.5D) * {GOLDEN!r}D")
    points = spark.range(slots).select(F.col("id").alias("slot"), (point - F.floor(point)).alias("point"))
    points = points.withColumn("tile", F.floor(F.col("point") * grid))
    placed = (points.join(intervals, "tile").where("point >= low and point < high")
              .select("slot", "source_no", F.lit(1).alias("one")))
    ranked = _running_sum(placed, "source_no", F.floor(F.col("slot") * CELLS / max(slots, 1)), ["slot"], "one", "block")

    # Streams: every document's place among its source's shuffled words, in each pass that may be needed.
    shuffled = planned.where("size > 0").withColumn("mark", F.xxhash64(F.lit(seed), "doc_id", "copy"))
    streams = _running_sum(shuffled, "source_no", F.pmod("mark", F.lit(CELLS)), ["mark", "doc_id", "copy"], "size",
                           "offset")
    passes = F.least(F.lit(math.ceil(limit)), F.floor((F.col("target") + 3 * block) / F.col("source_size")) + 1)
    start = F.col("epoch") * F.col("source_size") + F.col("offset")
    laid = (streams.withColumn("epoch", F.explode(F.sequence(F.lit(0).cast("long"), passes.cast("long") - 1)))
            .withColumn("start", start)
            .withColumn("block", F.explode(F.sequence(F.floor(F.col("start") / block),
                                                      F.floor((F.col("start") + F.col("size") - 1) / block)))))
    pieces = laid.join(ranked, ["source_no", "block"]).select(
        "slot", "doc_id", "copy", "epoch", F.greatest(F.lit(0), F.col("block") * block - F.col("start")).alias("first"),
        F.least("size", (F.col("block") + 1) * block - F.col("start")).alias("last"))
    return planned, pieces


def taken_words(planned: DataFrame, pieces: DataFrame) -> DataFrame:
    """The plan's documents with ``taken``: how many of their words the mix takes, repeats counted."""
    taken = pieces.groupBy(F.col("doc_id").alias("_id"), F.col("copy").alias("_copy")).agg(
        F.sum(F.col("last") - F.col("first")).alias("taken"))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("copy") == F.col("_copy"))
    return planned.join(taken, same, "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))


def mix_texts(spark: SparkSession, docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3),
              limit: float = 3) -> DataFrame:
    """The mix itself, with the columns of ``docs`` (``doc_id``, ``text``, ``source`` and any others).

    One row for each document and pass, in the order of the mix. Where the mix ends within a document, its text is
    cut there between words; all others are whole.
    """
    planned, pieces = schedule(spark, docs, weights, limit)
    spans = pieces.groupBy(F.col("doc_id").alias("_id"), F.col("copy").alias("_copy"), "epoch").agg(
        F.min("slot").alias("_slot"), F.min("first").alias("_first"), F.max("last").alias("_last"))
    same_id = Window.partitionBy("doc_id").orderBy("source", "_size")
    numbered = docs.select(F.struct("*").alias("row"), "doc_id", "source", "text", word_count(F.col("text")).alias("_size"))
    numbered = numbered.withColumn("_no", F.row_number().over(same_id))
    taken = numbered.join(spans, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_no") == F.col("_copy")))
    words = F.split(F.ltrim("text", F.lit(" \t\n\v\f\r")), r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])")
    cut = F.array_join(F.slice(words, (F.col("_first") + 1).cast("int"), (F.col("_last") - F.col("_first")).cast("int")), "")
    text = F.when((F.col("_first") == 0) & (F.col("_last") == F.col("_size")), F.col("text")).otherwise(cut)
    mixed = taken.select("_slot", F.col("row").withField("text", text).alias("row"))
    return mixed.repartitionByRange("_slot").sortWithinPartitions("_slot").select("row.*")
