"""Prefix trie of conversations: how many begin with the same turns, and what sharing those turns saves.

Every turn gets an id from its role and text, and a conversation becomes the path of its turn ids. Different paths are
cut into ranges by their order. A task puts the ids of its range into padded matrices and sorts the rows; a running
"or" over the columns that changed from one row to the next marks where nodes start, and each depth is summed up over
these marks. Nodes on the first or last path of a range may go on in the range beside it; these few are joined at last.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.storage import materialize

#: Characters of a turn id: an MD5 digest and the number of words, both in hexadecimal.
_DIGEST, _ID = 32, 40
_BAND = 16
_TASK_TURNS = 1 << 18
#: Conversation ids of one range are joined into one text, so that no row holds all members of a large node.
_ID_RANGE = 100_000
_NO_ENDS = hashlib.sha256(b"").hexdigest()
_NODE = ("depth long, parent_key string, conv_id long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
         "saved_tokens long, ends_sha256 string, words long, key string")


def turn_id() -> Column:
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    words = F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))
    return F.concat(F.md5(F.concat(F.length(role), F.lit(":"), role, text)), F.lpad(F.hex(words), _ID - _DIGEST, "0"))


def _digest_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per path from its id ranges in order; the digest is fed range by range."""
    def rows() -> Iterator[dict]:
        for batch in batches:
            yield from batch.to_pylist()
    done = []
    for path, parts in groupby(rows(), key=lambda r: r["path"]):
        digest, count, first = hashlib.sha256(), 0, None
        for part in parts:
            digest.update((b"," if count else b"") + part["ids"].encode())
            first = part["conv_id"] if first is None else first
            count += part["n"]
        done.append({"path": path, "conv_id": first, "n": count, "ends": digest.hexdigest()})
        if len(done) == 1000:
            yield pa.RecordBatch.from_pylist(done)
            done = []
    if done:
        yield pa.RecordBatch.from_pylist(done)


def sort_paths(ids: np.ndarray, begins: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of different paths, and how many turns each shares with the one before it in this order.

    Path i is ``ids[begins[i]:begins[i] + lengths[i]]``. Columns are sorted a band at a time, and only paths that are
    still equal to another go on to the next band, so the matrices stay small however long a conversation is.
    """
    n = len(lengths)
    order, shared = np.arange(n), np.zeros(n, dtype=np.int64)
    places, paths, group, depth = np.arange(n), np.arange(n), np.zeros(n, dtype=np.int64), 0
    while len(paths) > 1:
        column = depth + np.arange(_BAND)
        inside = column < lengths[paths, None]
        matrix = np.full(inside.shape, -1, dtype=np.int64)
        matrix[inside] = ids[(begins[paths, None] + column)[inside]]
        by = np.lexsort((*matrix.T[::-1], group))
        paths, matrix = paths[by], matrix[by]
        changed = np.ones((len(paths), _BAND + 1), dtype=bool)
        changed[1:, 0] = group[1:] != group[:-1]
        changed[1:, 1:] = matrix[1:] != matrix[:-1]
        np.logical_or.accumulate(changed, axis=1, out=changed)
        order[places] = paths
        new = changed[:, -1] & ~changed[:, 0]
        shared[places[new]] = depth + (~changed[new, 1:]).sum(axis=1)
        group = np.cumsum(changed[:, -1])
        open_ = np.bincount(group)[group] > 1
        places, paths, group, depth = places[open_], paths[open_], group[open_], depth + _BAND
    return order, shared


def _prefix_keys(path: bytes) -> list[str]:
    """Digest of each beginning of a path, from the empty one on."""
    digest, keys = hashlib.md5(), [hashlib.md5().hexdigest()]
    for i in range(0, len(path), _ID):
        digest.update(path[i:i + _ID])
        keys.append(digest.hexdigest())
    return keys


def _range_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes of one range of paths. Those on its first and last path have a ``key`` and lack their own share."""
    table = pa.Table.from_batches(list(batches), pa.schema(
        {"path": pa.string(), "conv_id": pa.int64(), "n": pa.int64(), "ends": pa.string()}))
    if not len(table):
        return
    texts = [t.encode() for t in table.column("path").to_pylist()]
    lengths = np.array([len(t) // _ID for t in texts])
    begins = np.cumsum(lengths) - lengths
    known, ids = np.unique(np.frombuffer(b"".join(texts), dtype=f"S{_ID}"), return_inverse=True)
    id_words = np.array([int(t[_DIGEST:], 16) for t in known.tolist()], dtype=np.int64)
    order, shared = sort_paths(ids, begins, lengths)
    lengths, begins = lengths[order], begins[order]
    first, count = (table.column(c).to_numpy()[order] for c in ("conv_id", "n"))

    alive, node_of, size = np.arange(len(order)), np.zeros(len(order), dtype=np.int64), 1
    # Columns of each level: depth, parent, smallest member, members, words, place of the path that ends here, at the edge.
    levels = [[np.array([v]) for v in (0, -1, first.min(), count.sum(), 0, 0 if lengths[0] == 0 else -1, True)]]
    for depth in range(1, int(lengths.max()) + 1):
        alive = alive[lengths[alive] >= depth]
        starts = np.flatnonzero(shared[alive] < depth)
        top = alive[starts]
        edge = np.zeros(len(starts), dtype=bool)
        edge[0] |= alive[0] == 0
        edge[-1] |= alive[-1] == len(order) - 1
        levels.append([np.full(len(starts), depth), node_of[top], np.minimum.reduceat(first[alive], starts),
                       np.add.reduceat(count[alive], starts), id_words[ids[begins[top] + depth - 1]],
                       np.where(lengths[top] == depth, top, -1), edge])
        node_of[alive] = size + np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(alive))))
        size += len(starts)
    level_ends = np.cumsum([len(level[0]) for level in levels])
    depth, parent, member, members, words, ends, edge = (np.concatenate(c) for c in zip(*levels))

    children = np.bincount(parent[~edge], minlength=size)
    leaves = np.where(edge, 0, children == 0)
    saved = np.where(edge, 0, (members - 1) * words)
    for low, high in zip(level_ends[-2::-1], level_ends[:0:-1]):
        inner = low + np.flatnonzero(~edge[low:high])
        np.add.at(leaves, parent[inner], leaves[inner])
        np.add.at(saved, parent[inner], saved[inner])

    key = np.full(size, None, dtype=object)
    for place in (0, len(order) - 1):
        keys, at = _prefix_keys(texts[order[place]]), node_of[place]
        while at >= 0:
            key[at] = keys[depth[at]]
            at = parent[at]
    below_edge = edge[parent] & (parent >= 0)
    digests = table.column("ends").take(pa.array(order)).take(pa.array(ends, mask=ends < 0))
    columns = [depth, pa.array(np.where(parent >= 0, key[parent], None), pa.string()), member,
               pa.array(member[parent], mask=below_edge | (parent < 0)), members, children, leaves, saved,
               digests.combine_chunks(), words, pa.array(key, pa.string())]
    yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns],
                                     [c.split()[0] for c in _NODE.split(", ")])


def _join_edges(table: pa.Table) -> pa.Table:
    """Completes the nodes at the edges of ranges, from the deepest up."""
    nodes = {n["key"]: n for n in table.sort_by([("depth", "descending")]).to_pylist()}
    for node in nodes.values():
        node["n_leaves"] += node["n_children"] == 0
        node["saved_tokens"] += (node["n_convs"] - 1) * node["words"]
        above = nodes.get(node["parent_key"])
        if above:
            node["parent_conv_id"] = above["conv_id"]
            above["n_children"] += 1
            above["n_leaves"] += node["n_leaves"]
            above["saved_tokens"] += node["saved_tokens"]
    return pa.Table.from_pylist(list(nodes.values()), table.schema)


def prefix_trie(spark: SparkSession, turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per different beginning of conversations, the empty one included.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; a conversation runs by ``turn``, null first, equal ones in a
    fixed order. Null roles and texts are empty. ``conversations`` may list further ``conv_id`` that have no turn. Rows
    without a ``conv_id`` are left out, other columns are ignored, and no conversations give no rows. Turn ids of one
    conversation, 40 bytes each, must fit one row.

    Returns ``conv_id`` (smallest member), ``depth``, ``parent_conv_id`` (the parent's, null at the root), ``n_convs``,
    ``n_children``, ``n_leaves`` of the subtree, ``saved_tokens`` (words that need no second reading in the subtree when
    equal beginnings are read once) and ``ends_sha256`` (digest of the ids that end here, ascending, joined by commas).
    """
    rows = turns.select("conv_id", F.struct("turn", turn_id().alias("id")).alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    ids = F.transform(F.sort_array(F.collect_list("turn")), lambda t: t["id"])
    paths = rows.where("conv_id is not null").groupBy("conv_id").agg(F.array_join(ids, "").alias("path"))
    members = F.sort_array(F.collect_list("conv_id"))
    parts = paths.groupBy("path", F.floor(F.col("conv_id") / _ID_RANGE).alias("range")).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n"), F.array_join(members.cast("array<string>"), ",").alias("ids"))
    lines = parts.repartition("path").sortWithinPartitions("path", "range").mapInArrow(
        _digest_members, "path string, conv_id long, n long, ends string")
    lines = materialize(spark, lines, "trie-paths")
    size = lines.agg(F.sum(F.length("path") / _ID + 1)).first()[0] or 0
    nodes = materialize(spark, lines.repartitionByRange(int(size // _TASK_TURNS) + 1, "path").mapInArrow(
        _range_nodes, _NODE), "trie-nodes")

    total = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    same = [F.max(c).alias(c) for c in ("depth", "parent_key", "parent_conv_id", "ends_sha256", "words")]
    edges = nodes.where("key is not null").groupBy("key").agg(F.min("conv_id").alias("conv_id"), *total, *same)
    fields = [c.split()[0] for c in _NODE.split(", ")]
    edges = materialize(spark, edges.select(*fields).groupBy(F.isnull("key")).applyInArrow(_join_edges, _NODE), "trie-edges")
    # At most two paths per range: small enough for every task.
    above = F.broadcast(edges.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("above")))
    inner = nodes.where("key is null").join(above, "parent_key", "left").withColumn(
        "parent_conv_id", F.coalesce("parent_conv_id", "above"))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
               F.coalesce("ends_sha256", F.lit(_NO_ENDS)).alias("ends_sha256")]
    return inner.select(*columns).union(edges.select(*columns))
