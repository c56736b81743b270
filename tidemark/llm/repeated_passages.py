"""Removal of long passages that stand more than once in a corpus, byte for byte.

A string of ``LENGTH`` bytes that starts in two places is removed in both. The work goes from cheap to exact:

1. Each such string is named by its anchor, the smallest hash of its 32-byte pieces. Strings next to each other mostly
   share an anchor, so a text becomes a list of short runs. Equal strings have equal anchors, so runs whose anchor
   stands nowhere else are done.
2. Runs with equal bytes are repeated as a whole and need no more than a count.
3. The rest, mostly edges of passages, is read again and put together by anchor. The Burrows-Wheeler transform of
   these pieces is extended backwards, breadth first: common prefixes of 0, 1, 2 ... bytes end at ever more places, and
   what is not cut before ``LENGTH`` is repeated.
4. Anchors with very many different runs are compared by digests of a few neighbouring strings together. Only where these
   share their middle and differ at the ends, at the edges of passages, does each string get a digest of its own.

Texts are written once and never shuffled; rows between the steps carry places and hashes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.storage import materialize, resolve

LENGTH = 200
_PIECE = 32
#: Places in a block of text whose suffixes are sorted at once; a place takes 20 bits of the sorted numbers.
_BLOCK_BITS = 20
#: Bytes that one task extends at a time, about.
_TASK_BYTES = 1 << 20
#: More different runs than this at one anchor are compared by digests.
CROWDED = 2_500
#: Neighbouring strings that such a comparison takes together at first.
_STRIDE = 8
#: Ends every piece of text in a block; no UTF-8 text has this byte.
_END = 0xFF
_TEXT_BLOCK = 1 << 20
_TEXTS_AT_ONCE = 256
_BYTE_VALUES = np.frombuffer(b"".join(xxhash.xxh3_64_digest(bytes([b])) for b in range(256)), dtype=np.uint64)


def _anchor_hashes(data: np.ndarray) -> np.ndarray:
    """Hash of the 32 bytes from each place on."""
    found, width, factor = _BYTE_VALUES[data], 1, 0x9E3779B97F4A7C15
    while width < _PIECE:
        found = found[:-width] * np.uint64(factor) + found[width:]
        width, factor = width * 2, factor * factor % (1 << 64)
    found ^= found >> np.uint64(32)
    found *= np.uint64(0xD6E8FEB86659FD93)
    return found ^ (found >> np.uint64(29))


def _smallest_ahead(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of the ``width`` values from each place on."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


def _batch_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a column of texts, and where each text starts (one more for the end); null is empty."""
    column = pc.fill_null(texts, "").cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", dtype=np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def anchor_runs(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Runs of neighbouring strings with one anchor: arrays (text number, start in it, strings, anchor, content hash)."""
    for low in range(0, len(data), _TEXT_BLOCK):
        block = data[low:low + _TEXT_BLOCK + LENGTH - 1]
        if len(block) < LENGTH:
            break
        hashes = _anchor_hashes(block)
        smallest = _smallest_ahead(hashes, LENGTH - _PIECE + 1)
        cut = np.ones(len(smallest) + 1, dtype=bool)
        # Another anchor: the minimum changes, or its first place falls behind.
        cut[1:-1] = (smallest[1:] != smallest[:-1]) | (hashes[:len(smallest) - 1] == smallest[:-1])
        edges = np.concatenate([offsets, offsets[1:] - LENGTH + 1]) - low
        cut[edges[(edges > 0) & (edges < len(smallest))]] = True
        places = np.flatnonzero(cut)
        starts, counts = places[:-1], np.diff(places)
        text = np.searchsorted(offsets, starts + low, side="right") - 1
        whole = starts + low + LENGTH <= offsets[text + 1]
        starts, counts, text = starts[whole], counts[whole], text[whole]
        view = memoryview(np.ascontiguousarray(block))
        content = np.fromiter((xxhash.xxh3_64_intdigest(view[a:b]) for a, b in zip(
            starts.tolist(), (starts + counts + LENGTH - 1).tolist())), dtype=np.uint64, count=len(starts))
        yield text, starts + low - offsets[text], counts, smallest[starts].view(np.int64), content.view(np.int64)


def _find_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = batch.column(0).to_numpy()
        for text, *values in anchor_runs(*_batch_bytes(batch.column(1))):
            yield pa.RecordBatch.from_arrays([pa.array(v) for v in (rows[text], *values)],
                                             ["row", "start", "strings", "anchor", "content"])


def suffix_order(data: np.ndarray, depth: int) -> np.ndarray:
    """Places of ``data`` in the order of the ``depth`` bytes from there on, read in a circle; equal ones in any order."""
    n, mask = len(data), (1 << _BLOCK_BITS) - 1
    padded = np.resize(data, n + 5).astype(np.uint64)
    key = np.zeros(n, np.uint64)
    for i in range(5):
        key = (key << np.uint64(8)) | padded[i:n + i]
    key = np.sort((key << np.uint64(_BLOCK_BITS)) | np.arange(n, dtype=np.uint64))
    order = (key & np.uint64(mask)).astype(np.int64)
    head = np.ones(n, dtype=bool)
    head[1:] = (key[1:] ^ key[:-1]) > mask
    slots, width = np.arange(n), 5
    rank = np.zeros(n, dtype=np.int64)
    places = order
    while True:
        first = np.maximum.accumulate(np.where(head, slots, 0))
        rank[places] = first
        open_ = ~(head & np.append(head[1:], True))
        places, slots, first = places[open_], slots[open_], first[open_]
        if width >= depth or not len(places):
            return order
        key = np.sort((first << 2 * _BLOCK_BITS) | (rank[(places + width) % n] << _BLOCK_BITS) | places)
        places = key & mask
        order[slots] = places
        head = np.ones(len(key), dtype=bool)
        head[1:] = (key[1:] ^ key[:-1]) > mask
        width *= 2


def common_prefix_groups(data: np.ndarray, length: int) -> np.ndarray:
    """Number of the group of each place of ``data``: places in one group have ``length`` equal bytes from there on.

    ``data`` ends in ``_END``. Groups of strings that run over an ``_END`` say nothing.
    """
    order = suffix_order(data, length)
    n = len(order)
    at = np.empty(n, dtype=np.int64)
    at[order] = np.arange(n)
    after = at[(order + 1) % n]  # where the rest of the suffix stands, without its first byte
    letters = data[order]
    cut = np.ones(n, dtype=bool)
    cut[1:] = letters[1:] != letters[:-1]
    beside = np.zeros(n, dtype=bool)  # the rests of this suffix and the one before it are neighbours too
    beside[1:] = after[1:] == after[:-1] + 1
    apart = np.flatnonzero(~cut & ~beside)
    newest = np.flatnonzero(cut)
    for _ in range(length - 1):
        # Extend backwards: two suffixes differ after one byte more than their rests do.
        longer = at[order[newest] - 1]
        found = [longer[beside[longer] & ~cut[longer]]]
        if len(apart):
            group = np.cumsum(cut, dtype=np.int32)
            differ = group[after[apart]] != group[after[apart - 1]]
            found.append(apart[differ])
            apart = apart[~differ]
        newest = np.concatenate(found)
        if not len(newest):
            break
        cut[newest] = True
    groups = np.empty(n, dtype=np.int64)
    groups[order] = np.cumsum(cut) - 1
    return groups


def repeated_strings(pieces: list[bytes], strings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(piece, start) of the strings that stand more than once; piece i has ``strings[i]`` of them."""
    end = bytes([_END])
    data = np.frombuffer(end.join(pieces) + end, dtype=np.uint8)
    groups = common_prefix_groups(data, LENGTH)
    begins = np.concatenate([[0], np.cumsum(strings + LENGTH)[:-1]])
    piece = np.repeat(np.arange(len(pieces)), strings)
    start = np.arange(len(piece)) - np.repeat(np.cumsum(strings) - strings, strings)
    mine = groups[begins[piece] + start]
    again = np.bincount(mine, minlength=len(data))[mine] > 1
    return piece[again], start[again]


def _compare_pieces(table: pa.Table) -> pa.Table:
    """Repeated strings among the pieces of some anchors, as runs (row, start, strings)."""
    table = table.sort_by("anchor")
    row, begin, strings, anchor = (table.column(c).to_numpy() for c in ("row", "start", "strings", "anchor"))
    pieces = table.column("piece").to_pylist()
    ends = np.append(np.flatnonzero(np.diff(anchor)) + 1, len(anchor)).tolist()
    size = np.concatenate([[0], np.cumsum(strings + LENGTH)])
    found, low = [], 0
    for i, high in enumerate(ends):
        if i + 1 == len(ends) or size[ends[i + 1]] - size[low] > 1 << _BLOCK_BITS:
            piece, start = repeated_strings(pieces[low:high], strings[low:high])
            first = np.flatnonzero((np.diff(piece, prepend=-1) != 0) | (np.diff(start, prepend=-1) != 1))
            length = np.diff(np.append(first, len(piece)))
            piece, start = piece[first], start[first]
            found.append((row[low:high][piece], begin[low:high][piece] + start, length))
            low = high
    return pa.table(dict(zip(["row", "start", "strings"], map(np.concatenate, zip(*found)))))


class _Texts:
    """Texts written once, each with a row number that tells the file it is in."""

    def __init__(self, spark: SparkSession, docs: DataFrame):
        others = [F.col(f"`{c}`") for c in docs.columns if c != "text"]
        self.other_type = T.StructType([f for f in docs.schema.fields if f.name != "text"])
        self.rows = materialize(spark, docs.select(
            F.monotonically_increasing_id().alias("row"), "text", F.struct(*others).alias("other")), "passage-texts")
        places = self.rows.groupBy("_metadata.file_path").agg(F.min("row").alias("first")).orderBy("first").collect()
        self.files: dict[int, list[str]] = {}
        for file, first in places:
            self.files.setdefault(first >> 33, []).append(file)

    def along(self, places: DataFrame, work: Callable[[pa.RecordBatch, pa.Table], pa.Table], schema) -> DataFrame:
        """``work`` on each batch of texts and the places (sorted by row and start) that lie in it."""
        files = self.files

        def by_part(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            table = pa.Table.from_batches(batches).sort_by([("row", "ascending"), ("start", "ascending")])
            rows = table.column("row").to_numpy()
            for file in files[key[0].as_py()]:
                system, path = resolve(file)
                with system.open_input_file(path) as source:
                    for batch in pq.ParquetFile(source).iter_batches(batch_size=_TEXTS_AT_ONCE):
                        numbers = batch.column("row").to_numpy()
                        low, high = np.searchsorted(rows, [numbers[0], numbers[-1] + 1])
                        yield from work(batch, table.slice(low, high - low)).to_batches()
        return places.withColumn("part", F.shiftright("row", 33)).groupBy("part").applyInArrow(by_part, schema)


def _pieces(batch: pa.RecordBatch, places: pa.Table) -> tuple[memoryview, np.ndarray, np.ndarray]:
    """The batch's bytes, and from where to where the runs at ``places`` reach."""
    data, offsets = _batch_bytes(batch.column("text"))
    text = np.searchsorted(batch.column("row").to_numpy(), places.column("row").to_numpy())
    begins = offsets[text] + places.column("start").to_numpy()
    return memoryview(np.ascontiguousarray(data)), begins, begins + places.column("strings").to_numpy() + LENGTH - 1


def _cut_pieces(batch: pa.RecordBatch, places: pa.Table) -> pa.Table:
    data, begins, ends = _pieces(batch, places)
    pieces = pa.array([bytes(data[a:b]) for a, b in zip(begins.tolist(), ends.tolist())], pa.binary())
    return places.select(["row", "start", "strings", "anchor"]).append_column("piece", pieces)


def _digest_strides(batch: pa.RecordBatch, places: pa.Table) -> pa.Table:
    """Cuts runs into strides of strings, with digests of all their bytes and of the bytes that every string shares.

    Strides are counted from the anchor, which equal strings have at the same distance. So a string can only stand in
    another run too if the shared bytes of its stride do.
    """
    data, begins, ends = _pieces(batch, places)
    found = []
    for row, start, begin, end in zip(places.column("row").to_pylist(), places.column("start").to_pylist(),
                                      begins.tolist(), (ends - LENGTH + 1).tolist()):
        first = np.frombuffer(data[begin:begin + LENGTH], dtype=np.uint8)
        anchor = begin + int(_anchor_hashes(first).argmin())
        at = begin
        while at < end:
            latest = anchor - (anchor - at) // _STRIDE * _STRIDE
            after = min(latest + 1, end)
            found.append((row, start + at - begin, after - at,
                          xxhash.xxh3_128_digest(data[latest:latest - _STRIDE + 1 + LENGTH]),
                          xxhash.xxh3_128_digest(data[at:after - 1 + LENGTH])))
            at = after
    schema = pa.schema([("row", pa.int64()), ("start", pa.int64()), ("strings", pa.int64()), ("shared", pa.binary()),
                        ("whole", pa.binary())])
    return pa.table(list(zip(*found)) or [[]] * 5, schema=schema)


def _digest_strings(batch: pa.RecordBatch, places: pa.Table) -> pa.Table:
    data, begins, ends = _pieces(batch, places)
    strings = places.column("strings").to_numpy()
    digests = [xxhash.xxh3_128_digest(data[i:i + LENGTH])
               for a, b in zip(begins.tolist(), (ends - LENGTH + 1).tolist()) for i in range(a, b)]
    start = np.repeat(places.column("start").to_numpy() - np.cumsum(strings) + strings, strings) + np.arange(strings.sum())
    return pa.table({"row": np.repeat(places.column("row").to_numpy(), strings), "start": start,
                     "digest": pa.array(digests, pa.binary())})


def _remove(batch: pa.RecordBatch, places: pa.Table) -> pa.Table:
    """Takes the strings at ``places`` out of the texts."""
    data, offsets = _batch_bytes(batch.column("text"))
    known = places.filter(pc.is_valid(places.column("start")))
    text = np.searchsorted(batch.column("row").to_numpy(), known.column("row").to_numpy())
    begins = offsets[text] + known.column("start").to_numpy()
    depth = np.bincount(begins, minlength=len(data) + 1)
    depth -= np.bincount(begins + known.column("strings").to_numpy() + LENGTH - 1, minlength=len(data) + 1)
    gone = np.cumsum(depth[:-1]) > 0
    inner = np.zeros(len(data) + 1, dtype=bool)
    inner[offsets] = True  # spans end with their text
    first = np.flatnonzero(gone & (inner[:-1] | ~np.concatenate([[False], gone[:-1]])))
    last = np.flatnonzero(gone & (inner[1:] | ~np.append(gone[1:], False)))
    owner = np.searchsorted(offsets, first, side="right") - 1
    spans = pa.StructArray.from_arrays([pa.array(first - offsets[owner]), pa.array(last - first + 1)], ["start", "length"])
    kept = np.concatenate([[0], np.cumsum(~gone)])[offsets]
    text_left = pa.Array.from_buffers(pa.large_binary(), len(batch), [None, pa.py_buffer(kept.astype(np.int64)),
                                                                      pa.py_buffer(data[~gone].tobytes())])
    per_text = np.searchsorted(owner, np.arange(len(batch) + 1)).astype(np.int32)
    return pa.table({"other": batch.column("other"), "n_bytes": np.diff(offsets), "kept": text_left.cast(pa.binary()),
                     "removed": pa.ListArray.from_arrays(pa.array(per_text), spans)})


def remove_repeats(spark: SparkSession, docs: DataFrame, crowded: int = CROWDED) -> DataFrame:
    """Takes every byte out of ``text`` that lies in a string of 200 bytes which starts anywhere else too.

    Returns the other columns of ``docs`` and ``n_bytes`` (of the whole text), ``kept`` (the bytes left; a cut may fall
    inside a character) and ``removed`` (spans by ``start`` and ``length``); own columns of these names are replaced.
    Copies are judged on the input, so all copies go, the first included. Rows are documents, so repeated rows are
    copies of each other. A null text is empty; texts of fewer than 200 bytes stay as they are.
    """
    texts = _Texts(spark, docs.drop("n_bytes", "kept", "removed"))
    runs = texts.rows.select("row", "text").mapInArrow(
        _find_runs, "row long, start long, strings long, anchor long, content long")
    runs = materialize(spark, runs, "passage-runs")
    again = runs.groupBy("anchor").count().where("count > 1")
    runs = materialize(spark, runs.join(again, "anchor", "left_semi"), "passage-shared-runs")
    place = F.struct("row", "start", "strings")
    kinds = runs.groupBy("anchor", "content").agg(F.count("*").alias("copies"), F.min(place).alias("place"))
    kinds = materialize(spark, kinds.select("anchor", "content", "copies", "place.*"), "passage-kinds")
    copied = runs.join(kinds.where("copies > 1"), ["anchor", "content"], "left_semi").select("row", "start", "strings")

    mixed = kinds.groupBy("anchor").agg(F.count("*").alias("kinds")).where("kinds > 1")
    mixed = materialize(spark, kinds.join(mixed, "anchor").drop("content", "copies"), "passage-edges")
    size = mixed.agg(F.sum(F.col("strings") + LENGTH)).first()[0] or 0
    tasks = size // _TASK_BYTES + 1
    pieces = texts.along(mixed.where(F.col("kinds") <= crowded), _cut_pieces,
                         "row long, start long, strings long, anchor long, piece binary")
    compared = (pieces.withColumn("task", F.pmod(F.xxhash64("anchor"), F.lit(tasks))).repartition(tasks, "task")
                .groupBy("task").applyInArrow(_compare_pieces, "row long, start long, strings long"))
    strides = materialize(spark, texts.along(
        mixed.where(F.col("kinds") > crowded), _digest_strides,
        "row long, start long, strings long, shared binary, whole binary"), "passage-strides")
    wholes = strides.groupBy("whole").count().where("count > 1")
    equal = strides.join(wholes, "whole", "left_semi").select("row", "start", "strings")
    unlike = strides.groupBy("shared", "whole").agg(F.min(place).alias("place"))
    edges = unlike.join(unlike.groupBy("shared").count().where("count > 1"), "shared", "left_semi").select("place.*")
    strings = materialize(spark, texts.along(edges, _digest_strings, "row long, start long, digest binary"),
                          "passage-strings")
    digests = strings.groupBy("digest").count().where("count > 1")
    single = strings.join(digests, "digest", "left_semi").select("row", "start", F.lit(1).cast("long"))
    # Every file is read to its end, those without repeats too.
    every = spark.createDataFrame([(part << 33, None, None) for part in texts.files], "row long, start long, strings long")
    found = copied.union(compared).union(equal).union(single).union(every)
    schema = T.StructType([T.StructField("other", texts.other_type), T.StructField("n_bytes", T.LongType()),
                           T.StructField("kept", T.BinaryType()),
                           T.StructField("removed", T.ArrayType(T.StructType([
                               T.StructField("start", T.LongType()), T.StructField("length", T.LongType())])))])
    return texts.along(found, _remove, schema).select("other.*", "n_bytes", "kept", "removed")
