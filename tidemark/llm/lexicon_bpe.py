"""BPE encoding and decoding with a shared-suffix lexicon.

A tokenizer file in the ``tokenizers`` JSON format (byte-level BPE with word ends) fixes the vocabulary and merges.
Frequent words of the corpus are compiled, with their ids, into a minimal acyclic transducer: words share prefixes
and suffixes, and the numbers on a word's edges add up to its row in a table of ids. Executors map that one file into
memory. Words outside it are merged exactly, so the lexicon changes the speed and never the ids.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import unicodedata
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import batched, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.storage import write_bytes
from tidemark.session import job_dir

#: Words kept in the lexicon; the rest is merged when met.
LEXICON_WORDS = 100_000
#: Bytes of texts' pieces that a worker remembers before it starts afresh, and what a piece takes besides its bytes.
REMEMBERED_BYTES = 50_000_000
_PIECE_BYTES = 200
#: Bytes of text whose new pieces are looked up at once, about.
_TEXTS_AT_ONCE = 1 << 18
#: Counted pieces that are split into words at once.
_PIECES_AT_ONCE = 20_000
#: Bytes of a word that is merged together with others.
_SHORT_WORD = 64
_ID_BITS = 32
_NO_RANK = 1 << 62


def byte_letters() -> dict[int, str]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    printable = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


class WordBpe:
    """Splits text into words and merges single words, by a tokenizer's JSON text."""

    def __init__(self, spec: str):
        data = json.loads(spec)
        model = data["model"]
        numbers: dict[str, int] = model["vocab"]
        suffix: str = model["end_of_word_suffix"] or ""
        merges = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        self.special = {t["content"]: t["id"] for t in data["added_tokens"]}
        names = {**numbers, **self.special}
        tokens = [""] * (max(names.values()) + 1)
        for name, number in names.items():
            tokens[number] = name
        #: Tokens by id, in UTF-8.
        self.vocab = pa.array([t.encode() for t in tokens], pa.large_binary())
        split = next(p for p in data["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.find_words = regex.compile(split["pattern"]["Regex"].replace(r"\s", r"\p{White_Space}") + r"|\n").findall
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")").split
        letters = byte_letters()
        self.inner_ids, self.last_ids = (np.array([numbers[letters[b] + end] for b in range(256)])
                                         for end in ("", suffix))
        joined = np.array([(numbers[a] << _ID_BITS | numbers[b], rank, numbers[a + b])
                           for rank, (a, b) in enumerate(merges)], np.int64).reshape(-1, 3)
        self.pairs, self.pair_ranks, self.pair_ids = joined[np.argsort(joined[:, 0])].T.copy()

    def words(self, pieces: Iterable[bytes]) -> list[str]:
        """Normalised words of pieces of text without ASCII blanks, in order, with a line end after each piece.

        Special tokens stand as their own strings.
        """
        text = b"\n".join([*pieces, b""]).decode()
        if "<|" not in text:
            return self._plain_words(text)
        out: list[str] = []
        for part in self.split_special(text):
            out.extend([part] if part in self.special else self._plain_words(part))
        return out

    def _plain_words(self, text: str) -> list[str]:
        if not text.isascii():
            # Letters are lower-cased one by one, so a final sigma stays an ordinary one.
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        return self.find_words(text.lower())

    def merge(self, word: str) -> list[int]:
        """Ids of one word: the pair of lowest rank is joined first, the leftmost among equals."""
        if word in self.special:
            return [self.special[word]]
        letters = np.frombuffer(word.encode(), np.uint8)
        ids = self.inner_ids[letters]
        ids[-1] = self.last_ids[letters[-1]]
        ranks = self._ranks_at(ids, np.zeros(len(ids), int), np.arange(len(ids)))
        parts = ids.tolist()
        after = [*range(1, len(parts)), -1]
        before = [*range(-1, len(parts) - 1)]
        heap = [(int(ranks[i]), i, parts[i], parts[i + 1]) for i in np.flatnonzero(ranks < _NO_RANK).tolist()]
        heapq.heapify(heap)
        while heap:
            _, i, left, right = heapq.heappop(heap)
            j = after[i]
            if parts[i] != left or j < 0 or parts[j] != right:
                continue
            parts[i], parts[j] = int(self.pair_ids[self._pair(left, right)]), -1
            after[i] = after[j]
            if after[i] >= 0:
                before[after[i]] = i
            for a, b in ((before[i], i), (i, after[i])):
                if a >= 0 and b >= 0 and (at := self._pair(parts[a], parts[b])) >= 0:
                    heapq.heappush(heap, (int(self.pair_ranks[at]), a, parts[a], parts[b]))
        return [p for p in parts if p >= 0]

    def _pair(self, left: int, right: int) -> int:
        """Row of a pair of ids among those that can be joined, or -1."""
        wanted = left << _ID_BITS | right
        at = int(np.searchsorted(self.pairs, wanted))
        return at if at < len(self.pairs) and self.pairs[at] == wanted else -1

    def merge_all(self, words: list[str]) -> list[bytes]:
        """Packed ids of many words: each round joins one pair in every word. Long words are merged on their own."""
        encoded = [b"" if w in self.special else w.encode() for w in words]
        short = [i for i, data in enumerate(encoded) if 0 < len(data) <= _SHORT_WORD]
        out = [b""] * len(words)
        for i in set(range(len(words))).difference(short):
            out[i] = np.array(self.merge(words[i]), "<u4").tobytes()
        if not short:
            return out
        ends = np.cumsum([len(encoded[i]) for i in short])
        letters = np.frombuffer(b"".join(encoded[i] for i in short), np.uint8)
        ids = self.inner_ids[letters]
        ids[ends - 1] = self.last_ids[letters[ends - 1]]
        word = np.repeat(np.arange(len(short)), np.diff(ends, prepend=0))
        ranks = self._ranks_at(ids, word, np.arange(len(ids)))
        while True:
            first = np.flatnonzero(np.diff(word, prepend=-1))
            lowest = np.minimum.reduceat(ranks, first)
            # The leftmost pair of the lowest rank of its word.
            places = np.flatnonzero((ranks == lowest[word]) & (ranks < _NO_RANK))
            if not len(places):
                break
            places = places[np.diff(word[places], prepend=-1) > 0]
            ids[places] = self.pair_ids[np.searchsorted(self.pairs, ids[places] << _ID_BITS | ids[places + 1])]
            kept = np.ones(len(ids), bool)
            kept[places + 1] = False
            ids, word, ranks = ids[kept], word[kept], ranks[kept]
            places -= np.arange(len(places))
            changed = np.concatenate([places, places[places > 0] - 1])
            ranks[changed] = self._ranks_at(ids, word, changed)
        packed, ends = ids.astype("<u4").tobytes(), 4 * np.cumsum(np.bincount(word))
        for i, start, end in zip(short, [0, *ends[:-1].tolist()], ends.tolist()):
            out[i] = packed[start:end]
        return out

    def _ranks_at(self, ids: np.ndarray, word: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Rank of the pair that starts at each place."""
        after = np.minimum(places + 1, len(ids) - 1)
        wanted = ids[places] << _ID_BITS | ids[after]
        at = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        joins = (self.pairs[at] == wanted) & (word[places] == word[after]) & (after > places)
        return np.where(joins, self.pair_ranks[at], _NO_RANK)


def compile_lexicon(entries: Iterable[tuple[bytes, bytes]]) -> bytes:
    """Build the transducer of (word, packed ids) entries with distinct words, as one block of bytes."""
    entries = sorted(entries)
    registry: dict[tuple, int] = {}
    frozen: list[tuple[bool, list[tuple[int, int]]]] = []
    counts: list[int] = []
    path: list[tuple[bool, list]] = [(False, [])]  # states of the last word, not yet shared

    def freeze(depth: int) -> None:
        while len(path) > depth + 1:
            final, edges = path.pop()
            key = (final, tuple(edges))
            if key not in registry:
                registry[key] = len(frozen)
                frozen.append((final, edges))
                counts.append(final + sum(counts[target] for _, target in edges))
            label = path[-1][1][-1][0]
            path[-1][1][-1] = (label, registry[key])

    last = b""
    for word, _ in entries:
        shared = next((i for i, (a, b) in enumerate(zip(last, word)) if a != b), min(len(last), len(word)))
        freeze(shared)
        for label in word[shared:]:
            path[-1][1].append((label, -1))
            path.append((False, []))
        path[-1] = (True, path[-1][1])
        last = word
    freeze(0)
    root = len(frozen)
    frozen.append(path[0])
    keys, targets, outputs = [], [], []
    for state, (final, edges) in enumerate(frozen):
        skipped = int(final)
        for label, target in edges:
            keys.append(state << 8 | label)
            targets.append(target)
            outputs.append(skipped)
            skipped += counts[target]
    ids = [packed for _, packed in entries]
    ends = np.cumsum([0, *map(len, ids)])
    arrays = [np.array([root, len(keys), len(frozen), len(ids)]), np.array(keys), np.array(targets),
              np.array(outputs), np.array([final for final, _ in frozen]), ends]
    return b"".join(a.astype("<i8").tobytes() for a in arrays) + b"".join(ids)


class Lexicon:
    """Reads a compiled transducer; looks up many words at once."""

    def __init__(self, data: np.ndarray):
        self.root, edges, states, words = (int(x) for x in data[:32].view("<i8"))
        at = 32

        def take(n: int) -> np.ndarray:
            nonlocal at
            at += 8 * n
            return data[at - 8 * n:at].view("<i8")

        self.keys, self.targets, self.outputs = take(edges), take(edges), take(edges)
        self.final, self.ends = take(states), take(words + 1)
        self.ids = data[at:]

    def find(self, words: list[bytes]) -> list[bytes | None]:
        """Packed ids of each word, or None for those it lacks."""
        if not words or not len(self.keys):
            return [None] * len(words)
        lengths = np.array([len(w) for w in words])
        starts = np.cumsum(lengths) - lengths
        letters = np.frombuffer(b"".join(words), np.uint8)
        state = np.full(len(words), self.root)
        row = np.zeros(len(words), np.int64)
        live = np.flatnonzero(lengths)
        known = np.zeros(len(words), bool)
        depth = 0
        while len(live):
            wanted = state[live] << 8 | letters[starts[live] + depth]
            edge = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
            met = self.keys[edge] == wanted
            live, edge = live[met], edge[met]
            state[live] = self.targets[edge]
            row[live] += self.outputs[edge]
            depth += 1
            ended = lengths[live] == depth
            known[live[ended]] = self.final[state[live[ended]]] > 0
            live = live[~ended]
        row[~known] = 0
        return [self.ids[a:b].tobytes() if k else None for a, b, k in zip(
            self.ends[row].tolist(), self.ends[row + 1].tolist(), known.tolist())]


@lru_cache(maxsize=1)
def _bpe(name: str) -> WordBpe:
    with open(SparkFiles.get(name), encoding="utf-8") as f:
        return WordBpe(f.read())


@lru_cache(maxsize=1)
def _lexicon(name: str) -> Lexicon:
    return Lexicon(np.memmap(SparkFiles.get(name), np.uint8, "r"))


def _share(spark: SparkSession, folder: str, name: str, data: bytes) -> str:
    """Hand a file to every executor, those that join later too; the name it has there."""
    write_bytes(f"{folder}/{name}", data)
    spark.sparkContext.addFile(f"{folder}/{name}")
    return name


def _text_groups(texts: pa.Array) -> Iterator[list[list[bytes]]]:
    """Pieces between blanks of each text, for some texts at a time; null is empty.

    No word reaches over an ASCII blank and none depends on what stands beyond it, so equal pieces have equal words.
    """
    group, size = [], 0
    for text in texts.cast(pa.large_binary()):
        data = text.as_py() or b""
        group.append(data.split())
        size += len(data)
        if size > _TEXTS_AT_ONCE:
            yield group
            group, size = [], 0
    yield group


def _count_words(batches: Iterator[pa.RecordBatch], tokenizer: str) -> Iterator[pa.RecordBatch]:
    words = _bpe(tokenizer).words
    pieces: Counter[bytes] = Counter()

    def flush() -> Iterator[pa.RecordBatch]:
        for part in batched(pieces.items(), _PIECES_AT_ONCE):
            counts: Counter[str] = Counter()
            times = (n for _, n in part)
            n = next(times)
            for word in words(piece for piece, _ in part):
                if word == "\n":
                    n = next(times, 0)
                else:
                    counts[word] += n
            yield pa.RecordBatch.from_pydict({"word": pa.array(counts.keys(), pa.string()),
                                              "n": pa.array(counts.values(), pa.int64())})
        pieces.clear()

    for batch in batches:
        for group in _text_groups(batch.column(0)):
            for text in group:
                pieces.update(text)
            if len(pieces) * _PIECE_BYTES > REMEMBERED_BYTES:
                yield from flush()
    yield from flush()


def _merge_words(batches: Iterator[pa.RecordBatch], tokenizer: str) -> Iterator[pa.RecordBatch]:
    merge = _bpe(tokenizer).merge_all
    for batch in batches:
        ids = merge(batch.column(0).to_pylist())
        yield pa.RecordBatch.from_pydict({"word": batch.column(0), "ids": pa.array(ids, pa.binary())})


def _encode_pieces(pieces: list[bytes], bpe: WordBpe, known: Lexicon) -> dict[bytes, bytes]:
    """Packed ids of each piece; words that the lexicon lacks are merged."""
    words = bpe.words(pieces)
    distinct = list(set(words) - {"\n"})
    ids = dict(zip(distinct, known.find([w.encode() for w in distinct])))
    rare = [word for word, found in ids.items() if found is None]
    ids.update(zip(rare, bpe.merge_all(rare)))
    packed = list(map(ids.get, words))  # None at the end of a piece
    ends = [i for i, own in enumerate(packed) if own is None]
    return {piece: packed[a] if b == a + 1 else b"".join(packed[a:b])
            for piece, a, b in zip(pieces, [0, *(i + 1 for i in ends)], ends)}


def _encode(batches: Iterator[pa.RecordBatch], tokenizer: str, lexicon: str) -> Iterator[pa.RecordBatch]:
    bpe, known = _bpe(tokenizer), _lexicon(lexicon)
    ids: dict[bytes, bytes] = {}
    size = 0
    for batch in batches:
        at = batch.schema.get_field_index("text")
        names = [*batch.schema.names[:at], *batch.schema.names[at + 1:], "ids"]
        done = 0
        for group in _text_groups(batch.column(at)):
            if size > REMEMBERED_BYTES:
                ids, size = {}, 0
            new = _encode_pieces(list(set(chain.from_iterable(group)).difference(ids)), bpe, known)
            size += sum(map(len, new)) + sum(map(len, new.values())) + _PIECE_BYTES * len(new)
            ids.update(new)
            packed = pa.array([b"".join(map(ids.__getitem__, text)) for text in group], pa.binary())
            # Handed on group by group: the ids of a whole batch take as much memory as its texts.
            part = batch.slice(done, len(group)).columns
            yield pa.RecordBatch.from_arrays([*part[:at], *part[at + 1:], packed], names)
            done += len(group)


def encode_texts(spark: SparkSession, docs: DataFrame, tokenizer_path: str,
                 lexicon_words: int = LEXICON_WORDS) -> tuple[DataFrame, str]:
    """Replace ``text`` by ``ids`` (little-endian unsigned 32-bit numbers); also returns the name for ``decode_ids``.

    Null and empty texts give no ids. Every other column is kept as it is, rows are neither dropped nor merged.
    ``docs`` may have any columns but ``ids`` besides ``text``.
    """
    folder = job_dir(spark, "bpe")
    run = folder.rsplit("-", 1)[-1]
    with open(tokenizer_path, "rb") as f:
        tokenizer = _share(spark, folder, f"tokenizer-{run}.json", f.read())
    texts = docs.select("text").where("text is not null")
    counts = texts.mapInArrow(lambda b: _count_words(b, tokenizer), "word string, n bigint")
    frequent = (counts.groupBy("word").agg(F.sum("n").alias("n")).where("n > 1")
                .orderBy(F.desc("n"), "word").limit(lexicon_words))
    merged = frequent.select("word").mapInArrow(lambda b: _merge_words(b, tokenizer), "word string, ids binary")
    entries = [(r.word.encode(), bytes(r.ids)) for r in merged.collect()]
    lexicon = _share(spark, folder, f"lexicon-{run}.bin", compile_lexicon(entries))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name != "text")
    return docs.mapInArrow(lambda b: _encode(b, tokenizer, lexicon), f"{schema}, ids binary"), tokenizer


def _decoded(ids: pa.Array, tokens: pa.Array) -> Iterator[bytes]:
    """Each row's tokens with a blank between, in UTF-8."""
    for packed in ids:
        numbers = np.frombuffer(packed.as_py() or b"", "<u4")
        row = pa.ListArray.from_arrays(pa.array([0, len(numbers)], pa.int32()), tokens.take(pa.array(numbers)))
        yield pc.binary_join(row, pa.scalar(b" ", pa.large_binary()))[0].as_py()


def _digest(batches: Iterator[pa.RecordBatch], tokenizer: str) -> Iterator[pa.RecordBatch]:
    tokens = _bpe(tokenizer).vocab
    for batch in batches:
        packed = batch.column("ids")
        at = batch.schema.get_field_index("ids")
        columns = [c for i, c in enumerate(batch.columns) if i != at]
        names = [n for i, n in enumerate(batch.schema.names) if i != at]
        yield pa.RecordBatch.from_arrays(
            [*columns, pa.array([len(p.as_py()) // 4 for p in packed], pa.int64()),
             pa.array([hashlib.sha256(p.as_py()).hexdigest() for p in packed], pa.string()),
             pa.array([hashlib.sha256(t).hexdigest() for t in _decoded(packed, tokens)], pa.string())],
            [*names, "n_tokens", "ids_sha256", "decoded_sha256"])


def _decode(batches: Iterator[pa.RecordBatch], tokenizer: str) -> Iterator[pa.RecordBatch]:
    tokens = _bpe(tokenizer).vocab
    for batch in batches:
        at = batch.schema.get_field_index("ids")
        texts = pa.array(_decoded(batch.column(at), tokens), pa.binary()).cast(pa.string())
        yield pa.RecordBatch.from_arrays(
            [*[c for i, c in enumerate(batch.columns) if i != at], texts],
            [*[n for i, n in enumerate(batch.schema.names) if i != at], "decoded"])


def _without_ids(encoded: DataFrame) -> str:
    return "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in encoded.schema if f.name != "ids")


def decode_ids(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """Replace ``ids`` by ``decoded``: the tokens' strings with a blank between, as the tokenizer file states."""
    return encoded.mapInArrow(lambda b: _decode(b, tokenizer), _without_ids(encoded) + "decoded string")


def digest_ids(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """Replace ``ids`` by their number and the SHA-256 digests of the ids and of the decoded text."""
    return encoded.mapInArrow(lambda b: _digest(b, tokenizer),
                              _without_ids(encoded) + "n_tokens bigint, ids_sha256 string, decoded_sha256 string")
