"""The approximate ranking stays within its stated error bound of the exact one."""

from __future__ import annotations

from pyspark.sql import functions as F

from tidemark.operators import trades as ops
from tidemark.operators.approx import approx_top_by_industry
from tidemark.plans.trading import trades


def _check(exact_vol, first_industry, got, n, eps):
    totals = {}
    for sym, ind in first_industry.items():
        if ind is not None:
            totals[ind] = totals.get(ind, 0) + exact_vol[sym]
    by_ind = {}
    for sym, ind in first_industry.items():
        if ind is not None:
            by_ind.setdefault(ind, []).append(exact_vol[sym])
    for ind, vols in by_ind.items():
        t = totals[ind]
        nth = sorted(vols, reverse=True)[min(n, len(vols)) - 1]
        reported = [(r["symbol"], r["volume"]) for r in got if r["industry"] == ind]
        assert len(reported) <= n
        for sym, v in reported:
            assert abs(v - exact_vol[sym]) <= eps * t
            assert exact_vol[sym] >= nth - 2 * eps * t
        must = {s for s, i in first_industry.items() if i == ind and exact_vol[s] > nth + 2 * eps * t}
        assert must <= {s for s, _ in reported}


def test_bounds_hold_on_table(spark, sf_small):
    base = trades(spark, sf_small)
    vol = ops.volume_by_symbol(base).collect()
    exact = {r.symbol: r.volume for r in vol}
    first = {r.symbol: r.industry for r in vol}
    for eps in (0.001, 0.05):
        got = [r.asDict() for r in approx_top_by_industry(base.repartition(7), 3, eps).collect()]
        _check(exact, first, got, 3, eps)


def test_exact_when_few_symbols(spark, sf_small):
    base = trades(spark, sf_small)
    exact = {(r.industry, r.rank): (r.symbol, r.volume) for r in ops.top_symbols_by_industry(base, 3).collect()}
    approx = {(r.industry, r.rank): (r.symbol, r.volume) for r in approx_top_by_industry(base, 3, 0.001).collect()}
    assert approx == exact
