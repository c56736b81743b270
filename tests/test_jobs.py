"""Jobs with side outputs: stateful map, trade fan-out, debug lines, alert table."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, spark_rows
from tidemark.operators.retail import masked, tagged_outputs
from tidemark.plans import retail, stateful, topics, trading, windows


def test_stateful_map_rewards_equal_running_rewards(spark, sf_small):
    out = stateful.keyed_stateful_map(spark, sf_small)
    rewards = out.where("kind = 'reward'").select("seq", F.col("running").cast("long").alias("total_points"))
    want = retail.running_rewards(spark, sf_small).select("seq", "total_points")
    assert_same_rows(spark_rows(rewards, ["seq", "total_points"]), spark_rows(want, ["seq", "total_points"]), [0])


def test_stateful_map_new_highs_match_loop(spark, sf_small):
    rows = sorted((r.seq, r.symbol, r.share_price) for r in
                  trading.trades(spark, sf_small).where("symbol is not null").collect())
    high = {}
    want = set()
    for seq, sym, price in rows:
        if sym not in high or price > high[sym]:
            high[sym] = price
            want.add(seq)
    got = {r.seq for r in stateful.keyed_stateful_map(spark, sf_small).where("kind = 'new_high'").collect()}
    assert got == want
    ends = {r.key: r.value for r in stateful.keyed_stateful_map(spark, sf_small).where("kind = 'symbol_high'").collect()}
    assert ends == high


def test_trade_fanout_outputs(spark, sf_small, tmp_path):
    out = trading.run_trade_fanout(spark, sf_small, str(tmp_path / "fan"))
    cols = ["industry", "total_shares", "trade_count"]
    assert_same_rows(spark_rows(out["industry_totals"], cols),
                     spark_rows(trading.industry_share_totals(spark, sf_small), cols), [0])
    assert out["source"].count() == trading.trades(spark, sf_small).count()


def test_labelled_lines(spark):
    df = spark.createDataFrame([("k1", "v1"), (None, "v2")], "k string, v string")
    got = [r.line for r in topics.labelled_lines(df, "dbg", "k", "v").orderBy("v").collect()]
    assert got == ["[dbg]: key: k1, value: v1", "[dbg]: key: null, value: v2"]


def test_alerts_raised_once_across_reruns(spark, sf_small, tmp_path):
    table = str(tmp_path / "alerts")
    source = retail.purchases(spark, sf_small)
    first = retail.run_security_alerts(spark, source, table).count()
    second = retail.run_security_alerts(spark, source, table).count()
    assert first == retail.security_alerts(spark, sf_small).count() and first > 0
    assert second == 0
    assert spark.read.parquet(table).count() == first


def test_retail_outputs_come_from_one_pass(spark, sf_small, tmp_path):
    plan = tagged_outputs(masked(retail.purchases(spark, sf_small)))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Scan parquet") == plan.count("FileScan parquet") == 1
    out = retail.run_retail_fanout(spark, sf_small, str(tmp_path / "out"))
    source = masked(retail.purchases(spark, sf_small))
    for name, query in {"patterns": retail.purchase_patterns, "rewards": retail.purchase_rewards,
                        "large_purchases": retail.large_purchases, "security_alerts": retail.security_alerts,
                        "departments": retail.department_routing, "archive": lambda *_: source}.items():
        want = query(spark, sf_small)
        assert out[name].columns == want.columns
        assert_same_rows(spark_rows(out[name], want.columns), spark_rows(want, want.columns), [0])
    assert (tmp_path / "out" / "output=departments" / "route=cafe").is_dir()


def test_jobs_write_their_side_outputs(spark, sf_small, tmp_path):
    decoded = topics.run_decode(spark, sf_small, "stock-transactions", str(tmp_path / "trades"))
    rejected = spark.read.parquet(str(tmp_path / "trades" / "quarantine"))
    records = topics.records(spark, sf_small).where("topic = 'stock-transactions'")
    assert {"seq", "topic", "partition_id", "rec_offset", "rec_value"} <= set(rejected.columns)
    assert rejected.count() > 0 and decoded.join(rejected, "seq").isEmpty()
    assert decoded.select("seq").union(rejected.select("seq")).exceptAll(records.select("seq")).isEmpty()

    flags = windows.run_late_trade_flags(spark, sf_small, str(tmp_path / "late"))
    late = spark.read.parquet(str(tmp_path / "late" / "late"))
    assert late.count() == flags.where("is_late").count() > 0

    trading.run_top_symbols(spark, sf_small, str(tmp_path / "top"))
    cols = ["industry", "report"]
    assert_same_rows(spark_rows(spark.read.parquet(str(tmp_path / "top" / "report")), cols),
                     spark_rows(trading.top_symbols_report(spark, sf_small), cols), [0])

    sessions = windows.run_session_trade_counts_with_grace(spark, sf_small, str(tmp_path / "grace"))
    dropped = spark.read.parquet(str(tmp_path / "grace" / "dropped"))
    counted = sessions.agg(F.sum("trade_count")).first()[0] + dropped.agg(F.sum("dropped_count")).first()[0]
    assert counted == trading.trades(spark, sf_small).count()

    for run in (1, 2):
        topics.run_record_audit(spark, sf_small, str(tmp_path / "audit"))
        assert spark.read.parquet(str(tmp_path / "audit")).select("run").distinct().count() == run
