"""BPE encoding against the tokenizers library, on rows made up here."""

import gc
import os
import random
import weakref
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tidemark.llm import lexicon_bpe
from tidemark.llm.lexicon_bpe import Lexicon, WordBpe, compile_lexicon, decode_ids, encode_texts

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
TEXTS = [
    None, "", "   \n\t", "the cat sat on the mat. The CAT's hat's, they'll we'd", "naïve Café ΑΣ ΣΑΣ İstanbul",
    "<|startoftext|>hello<|endoftext|> <|other|>", "1234 ½ x² y z\x85w\x1c\x1fv", "é ẛ̣ 한국어 日本語 \U0001f600‍",
    "aaaa" * 5000, "word " * 3000, "\x00 null byte", "!!??## ###%%%$$$", "the cat sat on the mat. The CAT's hat's, they'll we'd",
]


def test_ids_and_decoding_equal_the_library(spark):
    library = Tokenizer.from_file(PATH)
    rows = [(i, t, "kept") for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, `odd name` string").repartition(3)
    encoded, tokenizer = encode_texts(spark, docs, PATH, lexicon_words=5)
    got = {r.doc_id: (np.frombuffer(r.ids, "<u4").tolist(), r["odd name"]) for r in encoded.collect()}
    decoded = {r.doc_id: r.decoded for r in decode_ids(encoded, tokenizer).collect()}
    for i, text in enumerate(TEXTS):
        want = library.encode(text or "", add_special_tokens=False).ids
        assert got[i] == (want, "kept"), repr(text)[:60]
        assert decoded[i] == library.decode(want, skip_special_tokens=False)


def test_empty_table(spark):
    encoded, _ = encode_texts(spark, spark.createDataFrame([], "doc_id long, text string"), PATH)
    assert encoded.count() == 0


@pytest.mark.parametrize("words", [[], ["a"], ["tap", "taps", "top", "tops", "stops", "é", "tapé"]])
def test_lexicon_finds_exactly_its_words(words):
    entries = [(w.encode(), bytes([i] * (4 * (i % 3)))) for i, w in enumerate(words)]
    lexicon = Lexicon(np.frombuffer(compile_lexicon(entries), np.uint8))
    assert lexicon.find([w for w, _ in entries]) == [v for _, v in entries]
    assert lexicon.find([b"", b"ta", b"tapss", b"zzz"]) == [None] * 4


def test_suffixes_are_shared():
    few = compile_lexicon([(a + b"ations", b"") for a in (b"st", b"r")])
    many = compile_lexicon([(a + b"ations", b"") for a in (b"st", b"r", b"n", b"d")])
    assert len(many) - len(few) == 2 * (3 * 8 + 8)  # one edge and one word each, no new states


@pytest.fixture(scope="module")
def bpe():
    with open(PATH, encoding="utf-8") as f:
        return WordBpe(f.read())


def test_words_merged_together_equal_single_ones(bpe):
    rng = random.Random(4)
    words = ["".join(rng.choice("aaeinrstthé한!") for _ in range(rng.randrange(1, 30))) for _ in range(3000)]
    words += ["<|endoftext|>", "a", "the", "x" * 500, "ab" * 32, "\x00"]
    assert bpe.merge_all(words) == [np.array(bpe.merge(w), "<u4").tobytes() for w in words]
    assert bpe.merge_all([]) == []


def test_repeated_pieces_are_split_into_words_once(bpe, monkeypatch):
    seen, split = [], bpe.words
    monkeypatch.setattr(bpe, "words", lambda pieces: split(seen.extend(pieces) or pieces))
    monkeypatch.setattr(lexicon_bpe, "_bpe", lambda name: bpe)
    monkeypatch.setattr(lexicon_bpe, "_lexicon", lambda name: Lexicon(np.frombuffer(compile_lexicon([]), np.uint8)))
    batch = pa.record_batch({"text": ["The cat's hat, the cat's mat"] * 50})
    ids = next(lexicon_bpe._encode(iter([batch, batch]), "", "")).column("ids").to_pylist()
    assert sorted(seen) == [b"The", b"cat's", b"hat,", b"mat", b"the"]
    want = Tokenizer.from_file(PATH).encode("The cat's hat, the cat's mat", add_special_tokens=False).ids
    assert ids == [np.array(want, "<u4").tobytes()] * 50


def test_a_large_batch_is_handed_on_in_parts(bpe, monkeypatch):
    monkeypatch.setattr(lexicon_bpe, "_bpe", lambda name: bpe)
    monkeypatch.setattr(lexicon_bpe, "_lexicon", lambda name: Lexicon(np.frombuffer(compile_lexicon([]), np.uint8)))
    texts = [f"w{i} " * 5000 if i % 3 else None for i in range(200)]
    parts = list(lexicon_bpe._encode(iter([pa.record_batch({"doc_id": range(200), "text": texts, "n": range(200)})]), "", ""))
    assert max(part.column("ids").nbytes for part in parts) < 4_000_000 < sum(part.column("ids").nbytes for part in parts)
    library = Tokenizer.from_file(PATH)
    rows = [row for part in parts for row in part.to_pylist()]
    assert [(r["doc_id"], r["n"]) for r in rows] == [(i, i) for i in range(200)]
    for row, text in zip(rows[:10], texts):
        assert row["ids"] == np.array(library.encode(text or "", add_special_tokens=False).ids, "<u4").tobytes()


def test_many_words_are_counted_in_parts(bpe, monkeypatch):
    monkeypatch.setattr(lexicon_bpe, "_bpe", lambda name: bpe)
    words = ["".join(chr(97 + i // 26**k % 26) for k in range(4)) for i in range(50_000)]
    parts = list(lexicon_bpe._count_words(iter([pa.record_batch({"text": [" ".join(words), None, "aaaa's AAAA"]})]), ""))
    assert max(part.num_rows for part in parts) <= 20_002
    found = Counter()
    for part in parts:
        for row in part.to_pylist():
            found[row["word"]] += row["n"]
    assert found == Counter(words) + Counter({"aaaa": 2, "'s": 1})


def test_a_worker_keeps_one_tokenizer(monkeypatch):
    monkeypatch.setattr(lexicon_bpe.SparkFiles, "get", lambda name: PATH)
    first = weakref.ref(lexicon_bpe._bpe("first.json"))
    assert lexicon_bpe._bpe("second.json").vocab
    gc.collect()
    assert first() is None
    lexicon_bpe._bpe.cache_clear()
