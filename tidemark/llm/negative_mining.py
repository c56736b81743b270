"""Hard negatives for training embedding models: close to the anchor, yet less close than a known positive.

Vectors are cut into tiles by their first two components, and each tile is packed into an R-tree by the following ones
(sort-tile-recursive packing). A box of the tree says for every component from where to where its vectors reach, which
bounds their inner products with an anchor. A queue takes the most promising box first; boxes outside the window of
scores, or strictly below the worst result kept so far, are never opened. Scores are exact integers.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.storage import materialize, resolve

LEAF, FAN = 128, 8
TILE_ROWS = 1 << 16
LEAST_TILES = 16
QUERIES_AT_ONCE = 2048
_NONE = -(1 << 62)


def _matrix(vectors: pa.Array, width: int | None = None) -> np.ndarray:
    """Vectors as rows of whole numbers; shorter ones end in zeros, and components from ``width`` on are left out."""
    lengths = vectors.value_lengths().to_numpy()
    width = int(lengths.max()) if width is None else width
    out = np.zeros((len(vectors), width), dtype=np.int64)
    row = np.repeat(np.arange(len(lengths)), lengths)
    column = np.arange(len(row)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    inside = column < width
    out[row[inside], column[inside]] = vectors.flatten().to_numpy()[inside]
    return out


def packing_order(points: np.ndarray, first: int = 2) -> np.ndarray:
    """Order in which every ``LEAF`` rows make a compact box: sorted by one component after another, in ever finer slabs."""
    width = points.shape[1]
    slabs, done = [np.arange(len(points))], []
    for turn in range(width):
        finer = []
        for slab in slabs:
            pages = math.ceil(len(slab) / LEAF)
            if pages <= 1:
                done.append(slab)
                continue
            parts = math.ceil(pages ** (1 / (width - turn)))
            slab = slab[np.argsort(points[slab, (first + turn) % width], kind="stable")]
            step = math.ceil(pages / parts) * LEAF
            finer += [slab[i:i + step] for i in range(0, len(slab), step)]
        slabs = finer
    return np.concatenate(done + slabs)


class PackedTree:
    """An R-tree over the rows of a matrix."""

    def __init__(self, points: np.ndarray, ids: np.ndarray, labels: np.ndarray):
        order = packing_order(points)
        self.points, self.ids, self.labels = points[order], ids[order], labels[order]
        low = high = self.points
        self.levels, step = [], LEAF
        while not self.levels or len(low) > 1:
            starts = np.arange(0, len(low), step)
            low, high = np.minimum.reduceat(low, starts), np.maximum.reduceat(high, starts)
            self.levels.append((low, high))
            step = FAN

    def search(self, queries: np.ndarray, labels: np.ndarray, own: np.ndarray, low: np.ndarray, high: np.ndarray,
               k: int, same_label: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ``k`` best rows of each query as (query, id, score).

        A row counts if its score lies between ``low`` and ``high``, its id isn't ``own``, and its label is the query's
        (or isn't, without ``same_label``). Higher scores come first, then smaller ids.
        """
        largest = max(1, int(np.abs(queries).max(initial=0))) * max(1, int(np.abs(self.points).max(initial=0)))
        exact = np.float64 if largest * queries.shape[1] < 1 << 53 else np.int64
        queries, points = queries.astype(exact), self.points.astype(exact)
        up, down = np.maximum(queries, 0), np.minimum(queries, 0)
        worst = np.full(len(queries), _NONE)  # no result below this can be among the best
        best = [np.empty(0, dtype=np.int64)] * 3
        waiting, held = [], 0

        def settle() -> None:
            nonlocal best, waiting, held
            query, found, score = (np.concatenate(c) for c in zip(best, *waiting))
            order = np.lexsort((found, -score, query))
            query = query[order]
            rank = np.arange(len(query)) - np.searchsorted(query, query)
            found, score = found[order], score[order]
            worst[query[rank == k - 1]] = score[rank == k - 1]
            best = [c[rank < k] for c in (query, found, score)]
            waiting, held = [], 0

        queue = [(0, 0, len(self.levels) - 1, 0, np.arange(len(queries)), np.full(len(queries), np.inf))]
        pushed = 0
        while queue:
            _, _, level, box, who, bound = heapq.heappop(queue)
            who = who[bound >= worst[who]]
            if not len(who):
                continue
            if level == 0:
                rows = slice(box * LEAF, (box + 1) * LEAF)
                score = queries[who] @ points[rows].T
                fits = (score >= np.maximum(low, worst)[who, None]) & (score <= high[who, None])
                fits &= (self.labels[rows] == labels[who, None]) == same_label
                fits &= self.ids[rows] != own[who, None]
                if score.shape[1] >= k:
                    kth = np.partition(np.where(fits, score, _NONE), -k, axis=1)[:, -k]
                    worst[who] = np.maximum(worst[who], kth.astype(np.int64))
                    fits &= score >= kth[:, None]
                query, row = np.nonzero(fits)
                waiting.append((who[query], self.ids[rows][row], score[query, row].astype(np.int64)))
                held += len(query)
                if held > len(queries) * k:
                    settle()
                continue
            inner = slice(box * FAN, (box + 1) * FAN)
            box_low, box_high = (side[inner].astype(exact).T for side in self.levels[level - 1])
            most, least = up[who] @ box_high + down[who] @ box_low, up[who] @ box_low + down[who] @ box_high
            open_ = (most >= np.maximum(low, worst)[who, None]) & (least <= high[who, None])
            for i in np.flatnonzero(open_.any(axis=0)):
                some = open_[:, i]
                pushed += 1
                heapq.heappush(queue, (-most[some, i].max(), pushed, level - 1, box * FAN + int(i), who[some], most[some, i]))
        settle()
        return tuple(best)


def tile(vectors: DataFrame) -> DataFrame:
    """Add ``tile``: slabs by the first component, each cut by the second one, with about equally many rows.

    Equal components are parted by a hash of the id, so that copies of one vector don't crowd a tile.
    """
    n = vectors.count()
    side = math.ceil(math.sqrt(max(LEAST_TILES, n / TILE_ROWS)))
    shares = F.array([F.lit(i / side) for i in range(1, side)])
    parted = F.pmod(F.xxhash64("vec_id"), F.lit(1 << 20)) / (1 << 20)

    def place(i: int) -> Column:
        return F.coalesce(F.get("vector", F.lit(i)), F.lit(0)) + parted

    def slab(i: int, cuts: Column) -> Column:
        return F.size(F.filter(cuts, lambda c: c <= place(i)))
    first = vectors.agg(F.percentile_approx(place(0), shares).alias("first_cuts")).first()[0] or []
    cut = vectors.withColumn("slab", slab(0, F.array([F.lit(c) for c in first])))
    cuts = cut.groupBy("slab").agg(F.percentile_approx(place(1), shares).alias("cuts"))
    return cut.join(cuts, "slab").withColumn("tile", F.col("slab") * side + slab(1, F.col("cuts"))).drop("slab", "cuts")


def _best(spark: SparkSession, tiles: DataFrame, queries: DataFrame, k: int, same_label: bool) -> DataFrame:
    """The ``k`` best vectors of each query: its ``anchor_id``, ``positive_id`` and ``positive_score``, ``vec_id``, ``score``.

    Every tile reads the queries, a small share of the vectors, from the shared folder in blocks.
    """
    files = materialize(spark, queries, "mining-queries").inputFiles()

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches).combine_chunks()
        points = _matrix(table.column("vector").combine_chunks())
        tree = PackedTree(points, table.column("vec_id").to_numpy(), table.column("label").to_numpy())
        for file in files:
            system, path = resolve(file)
            with system.open_input_file(path) as source:
                for asked in pq.ParquetFile(source).iter_batches(batch_size=QUERIES_AT_ONCE):
                    query, found, score = tree.search(
                        _matrix(asked.column("vector"), points.shape[1]), asked.column("label").to_numpy(),
                        asked.column("anchor_id").to_numpy(), asked.column("low").to_numpy(),
                        asked.column("high").to_numpy(), k, same_label)
                    rows = asked.select(["anchor_id", "positive_id", "positive_score"]).take(pa.array(query))
                    yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(found), pa.array(score)],
                                                     [*rows.schema.names, "vec_id", "score"])
    found = tiles.groupBy("tile").applyInArrow(
        search, "anchor_id long, positive_id long, positive_score long, vec_id long, score long")
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_negatives(spark: SparkSession, vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 10,
                   least_percent: int = 30, most_percent: int = 90) -> DataFrame:
    """For each anchor and each of its best positives, the best negatives within a window of scores.

    ``vectors`` has ``vec_id``, ``label`` and ``vector`` (whole numbers); other columns are ignored. Positives are the
    vectors of the anchor's label with the highest inner products, negatives those of other labels whose score is
    ``least_percent`` to ``most_percent`` of the positive's. Rows without an id, a label or a full vector take no part. Of
    rows with one id, that with the smallest label and vector counts. Shorter vectors count as ending in zeros. Scores
    must fit 64 bits.

    Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.
    """
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull()
                           & F.forall("vector", lambda x: x.isNotNull()))
    one = usable.groupBy("vec_id").agg(F.min(F.struct(F.col("label").cast("long").alias("label"), F.col(
        "vector").cast("array<long>").alias("vector"))).alias("row")).select("vec_id", "row.*")
    one = materialize(spark, one, "mining-vectors")
    tiles = materialize(spark, tile(one), "mining-tiles")
    number = F.lit(None).cast("long")
    anchors = one.where(is_anchor).select(F.col("vec_id").alias("anchor_id"), "label", "vector")
    anything = anchors.select("*", number.alias("positive_id"), number.alias("positive_score"),
                              F.lit(_NONE).alias("low"), F.lit(-_NONE).alias("high"))
    close = _best(spark, tiles, anything, positives, same_label=True).select(
        "anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    exact = F.col("positive_score").cast("decimal(20,0)")
    windows = close.join(anchors, "anchor_id").select(
        "*", F.ceil(exact * least_percent / 100).cast("long").alias("low"),
        F.floor(exact * most_percent / 100).cast("long").alias("high"))
    hard = _best(spark, tiles, windows, negatives, same_label=False)
    return hard.select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
                       F.col("score").alias("negative_score"))
