"""Streaming jobs over folders of many files: few micro-batches, and seq order whatever the order of the files."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, spark_rows
from tidemark.plans import cogroup, retail, trading, windows
from tidemark.sources.tables import read_table, stored_bytes
from tidemark.streaming import queries

TABLES = ["trades", "page_clicks", "purchases"]


@pytest.fixture(scope="module")
def many_files(spark, sf_small, tmp_path_factory):
    """Tables as six files each, the latest records in the files that a stream takes first."""
    root = str(tmp_path_factory.mktemp("many-files"))
    for name in TABLES:
        table = read_table(spark, sf_small, name)
        table.repartitionByRange(6, F.desc("seq")).write.parquet(f"{root}/{name}.parquet")
        for i, file in enumerate(sorted(glob.glob(f"{root}/{name}.parquet/part-*"))):
            os.utime(file, (1_700_000_000 + i, 1_700_000_000 + i))
    return root


JOBS = {
    "top_symbols_streaming": (trading.top_symbols_by_industry, ["industry", "rank", "symbol", "volume"]),
    "session_counts_streaming": (windows.session_trade_counts, [
        "customer_id", "symbol", "industry", "session_start", "session_end", "trade_count"]),
    "click_trade_cogroup_streaming": (cogroup.click_trade_cogroup, ["symbol", "bucket_start", "clicks", "trades"]),
    "correlated_purchases_streaming": (retail.correlated_purchases, ["beer_seq", "book_seq", "total_amount"]),
}


@pytest.mark.parametrize("name", JOBS)
def test_parts_arrive_in_seq_order(spark, many_files, monkeypatch, name):
    largest = max(stored_bytes(spark, f"{many_files}/{table}.parquet") for table in TABLES)
    monkeypatch.setattr(queries, "BATCH_BYTES", largest // 3 + 1)
    batch, columns = JOBS[name]
    assert_same_rows(spark_rows(getattr(queries, name)(spark, many_files), columns),
                     spark_rows(batch(spark, many_files), columns), range(len(columns)))


def test_small_files_share_a_batch(spark, many_files, tmp_path, monkeypatch):
    monkeypatch.setattr(queries, "job_dir", lambda _, name: str(tmp_path / name))
    queries.industry_totals_streaming(spark, many_files)
    assert len(glob.glob(str(tmp_path / "industry-totals/state/totals/v=*"))) == 1
