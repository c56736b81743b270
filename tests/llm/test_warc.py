"""Archives written and read back, on pages made up here."""

from collections import defaultdict

import zstandard

from tidemark.llm.storage import resolve
from tidemark.llm.warc import payload_digest, read_archives, read_records, write_archives

PAGES = [(5, "http://a/x y\r\nWARC-Type: fake", "<p>same</p>"), (2, "http://b", "<p>same</p>"), (9, None, "<p>same</p>"),
         (7, "", ""), (8, "http://c", None), (3, "http://é", "é\r\n\r\nWARC/1.1\r\n\r\n" * 50_000), (4, "u", "\x00 a"),
         (None, "n", "<p>same</p>"), (2, "http://b", "<p>same</p>"), (2, "http://b", "")]


def expected(least):
    payloads = [(i, (t or "").encode()) for i, _, t in PAGES]
    first = defaultdict(list)
    for i, p in payloads:
        if i is not None and len(p) >= least:
            first[p].append(i)
    out = []
    for i, p in payloads:
        to = min(first[p], default=i) if i is not None else None
        seen = to != i and i is not None
        out.append((i, len(p), payload_digest(p), "revisit" if seen else "response", to if seen else None))
    return sorted(out, key=str)


def test_round_trip(spark):
    pages = spark.createDataFrame([(*p, 1) for p in PAGES], "page_id long, url string, html string, digest int")
    for least in (0, 5):
        files = write_archives(spark, pages.repartition(3), least_revisit=least)
        found = read_archives(files).drop("url").collect()
        assert sorted(map(tuple, found), key=str) == expected(least)


def test_records_are_frames_of_their_own_and_share_a_dictionary(spark):
    pages = spark.createDataFrame([(i, f"http://x/{i}", f"<html><head><title>Shop</title></head><p>{i * i}</p>")
                                   for i in range(2000)], "page_id long, url string, html string")
    row = write_archives(spark, pages.coalesce(1)).collect()[0]
    system, path = resolve(row.file)
    data = system.open_input_stream(path).read()
    assert row.records == 2000 == len(list(read_records(row.file)))
    alone = sum(len(zstandard.compress(str(r).encode())) for r in read_records(row.file))
    assert len(data) < alone / 1.5
    start = 8 + int.from_bytes(data[4:8], "little")
    reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(data[8:start]))
    assert reader.decompressobj().decompress(data[start:]).startswith(b"WARC/1.1\r\n")


def test_empty_table(spark):
    files = write_archives(spark, spark.createDataFrame([], "page_id long, url string, html string"))
    assert files.count() == 0 and read_archives(files).count() == 0
