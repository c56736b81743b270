"""Physical-plan checks: column expressions stay in the JVM, scans are pruned and filtered,
and no job forms all pairs of two inputs."""

from __future__ import annotations

import pytest

from tidemark.plans import (cogroup, imports, news, performance, retail, sales, stateful, topics, trading,
                            windows)

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")
PAIR_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")

# Jobs whose logic is sequential per key or a summary per task, and so runs as Python over Arrow batches.
SEQUENTIAL = {"stock_performance_carry_rounding", "session_trade_counts_with_grace", "keyed_stateful_map",
              "approx_top_symbols_by_industry"}

JOBS = {
    "top_symbols_by_industry": trading.top_symbols_by_industry, "top_symbols_report": trading.top_symbols_report,
    "volume_by_symbol": trading.volume_by_symbol, "industry_share_totals": trading.industry_share_totals,
    "industry_share_changelog": trading.industry_share_changelog, "regroup_symbol_volumes": trading.regroup_symbol_volumes,
    "topic_top_symbols": trading.topic_top_symbols, "imported_top_symbols": trading.imported_top_symbols,
    "approx_top_symbols_by_industry": trading.approx_top_symbols_by_industry,
    "imported_shares_by_symbol": imports.imported_shares_by_symbol,
    "db_trade_incremental_import": imports.db_trade_incremental_import,
    "purchase_patterns": retail.purchase_patterns, "running_rewards": retail.running_rewards,
    "correlated_purchases": retail.correlated_purchases, "department_routing": retail.department_routing,
    "purchase_epoch_seconds": retail.purchase_epoch_seconds, "beer_sales_routing": sales.beer_sales_routing,
    "stock_performance": performance.stock_performance,
    "stock_performance_carry_rounding": performance.stock_performance_carry_rounding,
    "trend_alerts": performance.trend_alerts, "alerts_with_industry_news": performance.alerts_with_industry_news,
    "session_news_enrichment": news.session_news_enrichment, "click_trade_cogroup": cogroup.click_trade_cogroup,
    "topic_click_trade_cogroup": cogroup.topic_click_trade_cogroup,
    "late_trade_flags": windows.late_trade_flags, "hopping_trade_counts": windows.hopping_trade_counts,
    "session_trade_counts": windows.session_trade_counts, "customer_session_spend": windows.customer_session_spend,
    "session_trade_counts_with_grace": windows.session_trade_counts_with_grace,
    "decode_purchase_records": topics.decode_purchase_records, "record_audit": topics.record_audit,
    "keyed_stateful_map": stateful.keyed_stateful_map,
}


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(JOBS))
def test_no_pairs_and_python_only_where_sequential(spark, sf_small, name):
    plan = plan_text(JOBS[name](spark, sf_small))
    assert not any(node in plan for node in PAIR_NODES), plan
    if name not in SEQUENTIAL:
        assert not any(node in plan for node in PYTHON_NODES), plan


def test_scan_reads_only_needed_columns(spark, sf_small):
    plan = plan_text(trading.industry_share_totals(spark, sf_small))
    assert "ReadSchema: struct<seq:bigint,industry:string,shares:int>" in plan


def test_topic_filter_reaches_the_scan(spark, sf_small):
    plan = plan_text(trading.regroup_symbol_volumes(spark, sf_small))
    assert "PushedFilters: [IsNotNull(topic), EqualTo(topic,share-volume)" in plan


def test_record_dedup_is_a_hash_aggregate(spark, sf_small):
    plan = plan_text(trading.industry_share_totals(spark, sf_small))
    assert "SortAggregate" not in plan
