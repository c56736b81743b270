"""Near-duplicate documents by an LSH forest.

A document is its set of distinct five-word shingles. Documents with equal sets form one class, whose smallest id
stands for it from then on. Its MinHash signature is sorted in many orders, each starting at another part of the
signature. Similar sets share long beginnings in some orders, so the neighbours in an order are the candidates: the
depth to which two neighbours agree adapts to how crowded their region is. Candidates that the whole signatures
support are gathered into groups, and within a group the full sets decide which documents are linked. A large group is
dealt with in blocks of bounded size, and links between its blocks are found by a join on rare shingles. So are links
between documents of crowded regions, where a similar set can stand further off than the neighbours looked at.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.llm.storage import bloom_filters, materialize

SHINGLE_WORDS = 5
SIMILARITY = 0.75
#: Orders of the forest and the values that neighbours must share at least. Two sets as similar as the threshold share
#: that many values in no order with a probability below one in a billion. Sets that share them but stand further apart
#: than ``NEIGHBOURS`` are both in a crowded region, and the exact join of those misses none.
ORDERS = 42
LEAST_DEPTH = 3
#: Values that an order sorts by.
DEPTH = 8
#: Neighbours looked at on each side.
NEIGHBOURS = 4
#: Orders whose direct neighbours are compared first.
EARLY_ORDERS = 12
#: Agreement of signatures that is 4.5 standard deviations below the threshold.
SUPPORT = 0.57
#: Shingles in a block of a group.
BLOCK_SHINGLES = 500_000
#: Documents of each block, and blocks of each group, that are compared with all blocks of the group at first.
SCOUTS = 2
SCOUT_BLOCKS = 16
#: Counters that shingles share by their hash. They only put rare shingles before frequent ones; any order is right.
COUNTERS = 2**18
#: Documents with the same shingle that one task compares with as many others.
SHINGLE_BLOCK = 20_000
#: Documents with the same shingle from which on those already joined are not compared with each other.
FREQUENT = 500

#: Words that a task remembers before it starts afresh.
REMEMBERED_WORDS = 200_000

_FACTORS = np.random.default_rng(1).integers(0, 2**32, (2, ORDERS * LEAST_DEPTH), np.uint32) | np.uint32(1)
_PLACES = np.random.default_rng(2).integers(0, 2**63, SHINGLE_WORDS, np.uint64) * np.uint64(2) + np.uint64(1)


def shingles(text: bytes | None, memory: dict[bytes, int]) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles; a shorter text is one shingle, a blank or null one has none."""
    words = (text or b"").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    if len(memory) > REMEMBERED_WORDS:
        memory.clear()
    for word in set(words).difference(memory):
        memory[word] = xxhash.xxh3_64_intdigest(word)
    h = np.fromiter(map(memory.__getitem__, words), np.uint64, len(words))
    width = min(len(words), SHINGLE_WORDS)
    mixed = np.full(len(words) - width + 1, width, np.uint64)
    for k in range(width):
        mixed += h[k:len(words) - width + 1 + k] * _PLACES[k]
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0xD6E8FEB86659FD93)
    return np.unique(mixed ^ mixed >> np.uint64(32))


def signature(found: np.ndarray) -> bytes:
    """MinHash values of a set, 16 bits each."""
    low = found.astype(np.uint32)
    least = np.full(_FACTORS.shape[1], 2**32 - 1, np.uint32)
    for at in range(0, len(low), 4096):
        part = low[None, at:at + 4096] * _FACTORS[0][:, None] + _FACTORS[1][:, None]
        np.minimum(least, part.min(axis=1), out=least)
    return least.astype("<u2").tobytes()


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    memory: dict[bytes, int] = {}
    for batch in batches:
        sizes, keys, signatures = [], [], []
        for text in batch.column(1).cast(pa.binary()).to_pylist():
            found = shingles(text, memory)
            sizes.append(len(found))
            keys.append(xxhash.xxh3_128_digest(found.tobytes()) if len(found) else None)
            signatures.append(signature(found) if len(found) else None)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()),
             pa.array(signatures, pa.binary())], ["doc_id", "n_shingles", "set_key", "signature"])


def _supported(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    width = _FACTORS.shape[1]
    for batch in batches:
        a, b = (np.frombuffer(b"".join(batch.column(i).to_pylist()), "<u2").reshape(-1, width) for i in (2, 3))
        keep = pa.array((a == b).mean(axis=1) >= SUPPORT)
        yield pa.RecordBatch.from_arrays([batch.column(0).filter(keep), batch.column(1).filter(keep)], ["a", "b"])


def neighbours(classes: DataFrame, count: int = NEIGHBOURS) -> DataFrame:
    """Pairs (``a`` < ``b``) that are neighbours in some order; ``close`` if next to each other in an early one.

    A set that has more sets on one side of it in a region than are looked at is also paired with itself.
    ``classes`` has ``doc_id``, ``n_shingles`` and ``signature``, one row for each distinct set.
    """
    ring = F.concat("signature", "signature")
    orders = classes.select("doc_id", "n_shingles", ring.alias("ring"),
                            F.explode(F.sequence(F.lit(0), F.lit(ORDERS - 1))).alias("order"))
    path = F.substring(F.col("ring"), F.col("order") * (2 * LEAST_DEPTH) + 1, F.lit(2 * DEPTH))
    orders = orders.select("order", "doc_id", "n_shingles", path.alias("path"))
    region = Window.partitionBy("order", F.substring("path", 1, 2 * LEAST_DEPTH)).orderBy("path", "n_shingles", "doc_id")
    after = [F.lead(F.struct("doc_id", "n_shingles"), k).over(region) for k in range(1, count + 1)]
    beyond = F.lead("doc_id", count + 1).over(region).isNotNull() | F.lag("doc_id", count + 1).over(region).isNotNull()
    itself = F.when(beyond, F.struct("doc_id", "n_shingles"))
    near = (orders.select("order", "doc_id", "n_shingles", F.array(*after, itself).alias("after"))
            .where(F.get("after", F.lit(0)).isNotNull() | F.get("after", F.lit(count)).isNotNull())
            .select("order", "doc_id", "n_shingles", F.posexplode("after").alias("k", "other")).where("other is not null"))
    ratio = F.least("n_shingles", "other.n_shingles") >= SIMILARITY * F.greatest("n_shingles", "other.n_shingles")
    return near.where(ratio).groupBy(F.least("doc_id", "other.doc_id").alias("a"),
                                     F.greatest("doc_id", "other.doc_id").alias("b")).agg(
        F.max((F.col("k") == 0) & (F.col("order") < EARLY_ORDERS)).alias("close"))


def supported(pairs: DataFrame, classes: DataFrame) -> DataFrame:
    """The pairs whose whole signatures agree enough."""
    left = classes.select(F.col("doc_id").alias("a"), F.col("signature").alias("sa"))
    right = classes.select(F.col("doc_id").alias("b"), F.col("signature").alias("sb"))
    kind = classes.schema["doc_id"].dataType.simpleString()
    return (pairs.join(left, "a").join(right, "b").select("a", "b", "sa", "sb")
            .mapInArrow(_supported, f"a {kind}, b {kind}"))


def groups_of(spark: SparkSession, classes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Groups (``doc_id``, ``root``) that hold every supported pair of neighbours, and the sets in crowded regions.

    Close neighbours join most copies already; of the other pairs only those between two groups are looked at.
    """
    pairs = materialize(spark, neighbours(classes), "near-pairs")
    crowded = pairs.where("a = b").select(F.col("a").alias("doc_id"))
    links = materialize(spark, supported(pairs.where("close"), classes), "near-close")
    known = components(spark, links, "near-close")
    for side in "ab":
        own = known.select(F.col("doc_id").alias(side), F.col("root").alias(f"root_{side}"))
        pairs = pairs.join(own, side, "left").withColumn(f"root_{side}", F.coalesce(f"root_{side}", side))
    apart = pairs.where("not close and root_a != root_b").select("a", "b")
    return components(spark, links.union(supported(apart, classes)), "near-groups"), crowded


def components(spark: SparkSession, links: DataFrame, name: str) -> DataFrame:
    """Connected components of ``links`` (``a``, ``b``): ``doc_id`` and ``root``, the smallest id of each.

    In every round each node joins whichever node within two links a fresh random order puts first, and links are
    rewritten to the joined nodes. Stars and cliques take one round; for chains the number of rounds grows with the
    logarithm of their length.
    """
    links = materialize(spark, links.where("a != b").distinct(), f"{name}-links")
    labels = links.select(F.col("a").alias("doc_id"), F.col("a").alias("label"))
    turn = 0
    while not links.isEmpty():
        turn += 1
        both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        rank = lambda c: F.struct(F.xxhash64(F.lit(turn), c).alias("rank"), F.col(c).alias("id"))
        best = both.groupBy("a").agg(F.min(F.least(rank("a"), rank("b"))).alias("best"))
        best = materialize(spark, best, f"{name}-best").withColumnRenamed("a", "b")
        joined = both.join(best, "b").groupBy("a").agg(F.min("best")["id"].alias("to"))
        joined = materialize(spark, joined, f"{name}-joined")
        other = joined.select(F.col("a").alias("b"), F.col("to").alias("to_b"))
        links = materialize(spark, links.join(joined, "a").join(other, "b").where("to != to_b")
                            .select(F.least("to", "to_b").alias("a"), F.greatest("to", "to_b").alias("b")).distinct(),
                            f"{name}-links")
        if turn == 1:
            labels = joined.select(F.col("a").alias("doc_id"), F.col("to").alias("label"))
        else:
            labels = labels.join(joined.withColumnRenamed("a", "label"), "label", "left").select(
                "doc_id", F.coalesce("to", "label").alias("label"))
    labels = materialize(spark, labels, f"{name}-labels")
    roots = labels.groupBy("label").agg(F.min("doc_id").alias("root"))
    return labels.join(roots, "label").select("doc_id", "root")


def similar(common, size, other):
    """Whether sets of these sizes with so many common shingles reach the threshold."""
    return 100 * common >= 100 * SIMILARITY * (size + other - common)


def link_sets(sets: list[np.ndarray], queries: list[int] | None = None) -> list[int]:
    """For each set the number of one it is connected with, by exact similarity; connected sets get the same number.

    Only links of ``queries`` are looked for; by default all. Sets that already are connected with the most typical
    one need no look of their own: any link to another part is found from the other side.
    """
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    values, shingle = np.unique(np.concatenate(sets), return_inverse=True)
    by_shingle = owner[np.argsort(shingle, kind="stable")]
    often = np.bincount(shingle, minlength=len(values))
    start = np.cumsum(often) - often
    ends = np.cumsum(sizes)
    parent = list(range(len(sets)))

    def find(x: int) -> int:
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def shared(some: np.ndarray) -> np.ndarray:
        n = often[some]
        places = np.repeat(start[some] - (np.cumsum(n) - n), n) + np.arange(n.sum())
        return np.bincount(by_shingle[places], minlength=len(sets))

    hub = -1
    if queries is None:
        hub = int(np.argmax(np.bincount(owner, often[shingle], len(sets)) / np.maximum(sizes, 1)))
        queries = [hub, *range(len(sets))]
    for turn, q in enumerate(queries):
        if turn and hub >= 0 and find(q) == find(hub):
            continue
        own = shingle[ends[q] - sizes[q]:ends[q]]
        own = own[np.argsort(often[own], kind="stable")]
        # What two sets share among the rarest shingles bounds what they share at all.
        rare = int(sizes[q] * (1 - SIMILARITY)) + 1
        most = np.minimum(shared(own[:rare]) + sizes[q] - rare, sizes)
        if np.count_nonzero(similar(most, sizes[q], sizes)) < 2:
            continue
        for x in np.flatnonzero(similar(shared(own), sizes[q], sizes)):
            parent[find(int(x))] = find(q)
    return [find(x) for x in range(len(sets))]


def _link_block(table: pa.Table) -> pa.Table:
    """Links within one block of a group; guests are compared with all, members only if the block is whole."""
    ids = table.column("doc_id").to_pylist()
    memory: dict[bytes, int] = {}
    sets = [shingles(t, memory) for t in table.column("text").cast(pa.binary()).to_pylist()]
    asks = table.column("asks").to_pylist()
    roots = link_sets(sets, None if all(asks) else [i for i, ask in enumerate(asks) if ask])
    kind = table.schema.field("doc_id").type
    return pa.table({"a": pa.array(ids, kind), "b": pa.array([ids[r] for r in roots], kind)})


def _exact_links(members: DataFrame, guests: DataFrame | None = None) -> DataFrame:
    """Links among the members of each block and, if there are any, of guests with the members of all blocks."""
    rows = members.select("cluster", "block", "doc_id", "text", F.lit(guests is None).alias("asks"))
    if guests is not None:
        every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
        rows = rows.union(guests.select("cluster", every.alias("block"), "doc_id", "text", F.lit(True)))
    kind = members.schema["doc_id"].dataType.simpleString()
    return rows.groupBy("cluster", "block").applyInArrow(_link_block, f"a {kind}, b {kind}")


def _scouts(members: DataFrame) -> DataFrame:
    """A few documents of each group of several blocks; compared with all blocks, they join what is alike."""
    place = Window.partitionBy("cluster", "block").orderBy(F.xxhash64("doc_id"))
    few = members.where((F.col("blocks") > 1) & (F.col("block") < SCOUT_BLOCKS))
    return few.withColumn("n", F.row_number().over(place)).where(F.col("n") <= SCOUTS).drop("n")


def _count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    memory: dict[bytes, int] = {}
    counts = np.zeros(COUNTERS, np.int64)
    for batch in batches:
        for text in batch.column("text").cast(pa.binary()).to_pylist():
            np.add.at(counts, shingles(text, memory) % np.uint64(COUNTERS), 1)
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], ["counter", "n"])


def _rarest(batches: Iterator[pa.RecordBatch], counts: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The rarest shingles of each set, so many that a similar set has one of them."""
    memory: dict[bytes, int] = {}
    for batch in batches:
        sizes, found = [], [np.zeros(0, np.uint64)]
        for text in batch.column("text").cast(pa.binary()).to_pylist():
            own = shingles(text, memory)
            first = np.lexsort((own, counts[own % np.uint64(COUNTERS)]))[:int(len(own) * (1 - SIMILARITY)) + 1]
            sizes.append(len(own))
            found.append(own[first])
        ends = np.cumsum([len(f) for f in found]).astype(np.int32)
        rare = pa.array(np.concatenate(found).view(np.int64))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("root"), pa.array(sizes, pa.int64()),
             pa.ListArray.from_arrays(pa.array(ends), rare)], ["doc_id", "root", "size", "rare"])


def rare_pairs(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """All pairs of ``docs`` (``doc_id``, ``root``, ``text``) with different roots that can reach the threshold.

    With shingles in one order for all sets, rarest first, the first common shingle of two similar sets stands early
    in both: what follows it must still hold all that they share. A shingle that stands early in many sets is dealt out
    in parts, each part of the longer sets meeting each part of the shorter ones in a task of its own. Most of its sets
    often have one root, as copies do; these get parts of their own, which only meet the parts of other sets.
    """
    counts = np.zeros(COUNTERS, np.int64)
    found = docs.select("text").mapInArrow(_count_shingles, "counter bigint, n bigint")
    found = found.groupBy("counter").agg(F.sum("n").alias("n")).toArrow()
    counts[found.column("counter").to_numpy()] = found.column("n").to_numpy()
    kind = docs.schema["doc_id"].dataType.simpleString()
    rare = materialize(spark, docs.select("doc_id", "root", "text").mapInArrow(
        lambda b: _rarest(b, counts),
        f"doc_id {kind}, root {kind}, size bigint, rare array<bigint>"), "near-rare")
    rows = rare.select("doc_id", "root", "size", F.posexplode("rare").alias("place", "shingle")).select(
        "doc_id", "root", "size", (F.col("size") - F.col("place")).alias("left"), "shingle")
    hot = rows.groupBy("shingle", "root").agg(F.count("*").alias("n")).groupBy("shingle").agg(
        F.sum("n").alias("n"), F.max(F.struct("n", "root")).alias("most")).where(F.col("n") > FREQUENT)
    parts = lambda n: F.ceil(n / SHINGLE_BLOCK).cast("int")
    hot = materialize(spark, hot.select("shingle", F.col("most.root").alias("main"), parts(F.col("most.n")).alias("main_parts"),
                                        parts(F.col("n") - F.col("most.n")).alias("parts")), "near-hot")
    rows = rows.join(hot, "shingle", "left").withColumn("parts", F.coalesce("parts", F.lit(1))).where("parts > 0")
    # Parts of the main root are numbered after the others.
    main, place = F.col("root").eqNullSafe(F.col("main")), F.xxhash64("doc_id")
    own = F.when(main, F.col("parts") + F.pmod(place, "main_parts")).otherwise(F.pmod(place, "parts")).cast("int")
    met = F.col("parts") + F.when(main, 0).otherwise(F.coalesce("main_parts", F.lit(0)))
    every = F.explode(F.sequence(F.lit(0), met - 1))
    enough = lambda left, sizes: (1 + SIMILARITY) * left >= SIMILARITY * sizes
    a = rows.select("shingle", own.alias("part_a"), every.alias("part_b"), F.col("doc_id").alias("a"),
                    F.col("root").alias("root_a"), F.col("size").alias("size_a"), F.col("left").alias("left_a"))
    b = rows.where(enough(F.col("left"), 2 * F.col("size"))).select(
        "shingle", every.alias("part_a"), own.alias("part_b"), F.col("doc_id").alias("b"),
        F.col("root").alias("root_b"), F.col("size").alias("size_b"), F.col("left").alias("left_b"))
    longer = F.expr("root_a != root_b and (size_a > size_b or size_a = size_b and a > b)")
    both = enough(F.least("left_a", "left_b"), F.col("size_a") + F.col("size_b"))
    return a.join(b, ["shingle", "part_a", "part_b"]).where(longer & both).select("a", "b", "root_a", "root_b").distinct()


def _similar_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    memory: dict[bytes, int] = {}
    for batch in batches:
        keep = []
        for texts in zip(*(batch.column(c).cast(pa.binary()).to_pylist() for c in ("text_a", "text_b"))):
            a, b = (shingles(t, memory) for t in texts)
            keep.append(bool(similar(len(np.intersect1d(a, b, assume_unique=True)), len(a), len(b))))
        yield pa.RecordBatch.from_arrays([batch.column(c).filter(pa.array(keep, pa.bool_())) for c in ("root_a", "root_b")],
                                         ["a", "b"])


def join_parts(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Parts (``doc_id``) that similar sets of ``docs`` (``doc_id``, ``root``, ``text``) join, and their new ``root``.

    Of the pairs between the same two parts one is compared first, which joins most; then those still apart.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()

    def linked(pairs: DataFrame, name: str) -> DataFrame:
        for side in "ab":
            pairs = pairs.join(docs.select(F.col("doc_id").alias(side), F.col("text").alias(f"text_{side}")), side)
        return materialize(spark, pairs.select("root_a", "root_b", "text_a", "text_b").mapInArrow(
            _similar_texts, f"a {kind}, b {kind}"), name)

    pairs = materialize(spark, rare_pairs(spark, docs), "near-rare-pairs")
    one = pairs.groupBy(F.least("root_a", "root_b").alias("x"), F.greatest("root_a", "root_b").alias("y")).agg(
        F.min(F.struct("a", "b", "root_a", "root_b")).alias("pair")).select("pair.*")
    links = linked(one, "near-joined")
    known = components(spark, links, "near-joined")
    apart = pairs
    for side in "ab":
        new = known.select(F.col("doc_id").alias(f"root_{side}"), F.col("root").alias(f"new_{side}"))
        apart = apart.join(new, f"root_{side}", "left").withColumn(f"new_{side}", F.coalesce(f"new_{side}", f"root_{side}"))
    apart = apart.where("new_a != new_b").join(one.select("a", "b"), ["a", "b"], "left_anti")
    return components(spark, links.union(linked(apart, "near-apart")), "near-joined-all")


def _with_texts(spark: SparkSession, docs: DataFrame, members: DataFrame) -> DataFrame:
    """Join the texts of the members, a small part of all documents."""
    with bloom_filters(spark):
        return materialize(spark, docs.join(members.where("blocks > 0"), "doc_id").dropDuplicates(["doc_id"]), "near-texts")


def near_duplicates(spark: SparkSession, docs: DataFrame, block_shingles: int = BLOCK_SHINGLES) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``): ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the smallest id reachable over links of similarity 0.75 or more, and the document with that id
    is kept. Words are split at ASCII white space and A-Z lower-cased. Null and blank texts are linked with nothing.
    """
    docs = docs.select("doc_id", "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    sketches = materialize(spark, docs.mapInArrow(
        _sketch, f"doc_id {kind}, n_shingles bigint, set_key binary, signature binary"), "near-sketches")
    first = sketches.where("set_key is not null").groupBy("set_key").agg(F.min("doc_id").alias("doc_id"))
    classes = materialize(spark, sketches.join(first, ["set_key", "doc_id"], "left_semi")
                          .dropDuplicates(["set_key"]), "near-classes")
    groups, crowded = groups_of(spark, classes)
    groups = groups.withColumnRenamed("root", "cluster")
    groups = materialize(spark, groups.join(classes.select("doc_id", "n_shingles"), "doc_id"), "near-groups")
    blocks = groups.groupBy("cluster").agg(F.ceil(F.sum("n_shingles") / block_shingles).cast("int").alias("blocks"))
    members = groups.join(blocks, "cluster").withColumn("block", F.pmod(F.xxhash64("doc_id"), "blocks").cast("int"))
    # Sets of crowded regions that are in no group have no block.
    members = members.join(crowded.withColumn("crowded", F.lit(True)), "doc_id", "full").withColumn(
        "blocks", F.coalesce("blocks", F.lit(1)))
    members = _with_texts(spark, docs, materialize(spark, members, "near-members"))
    grouped = members.where("block is not null")
    links = _exact_links(grouped).union(_exact_links(grouped.where("blocks > 1"), _scouts(grouped)))
    parts = components(spark, links, "near-parts")
    wide = members.where("blocks > 1 or crowded").select("doc_id", "text").join(parts, "doc_id", "left")
    wide = materialize(spark, wide.withColumn("root", F.coalesce("root", "doc_id")), "near-wide")
    if not wide.isEmpty():
        joined = join_parts(spark, wide).toDF("part", "joined")
        parts = parts.union(wide.join(parts, "doc_id", "left_anti").select("doc_id", "root"))
        parts = parts.join(joined, F.col("root") == F.col("part"), "left").select(
            "doc_id", F.coalesce("joined", "root").alias("root"))
    known = classes.select("set_key", "doc_id").join(parts, "doc_id", "left").select(
        "set_key", F.coalesce("root", "doc_id").alias("root"))
    return (sketches.select("doc_id", "n_shingles", "set_key").join(known, "set_key", "left")
            .select("doc_id", "n_shingles", F.coalesce("root", "doc_id").alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))
