"""Laws between the report tables, checked on sf0.01 by brute force in Python."""

from __future__ import annotations

from collections import defaultdict

import pytest

from loanscope import queries


@pytest.fixture(scope="module")
def bucketed(spark, sf001):
    return queries.bucketed_default_rates(spark, sf001).collect()


def _sum(values):
    vals = [v for v in values if v is not None]
    return sum(vals) if vals else None


def test_compact_sums_equal_bucketed_sums(spark, sf001, bucketed):
    keys = ("credit_score", "ccltv", "dti", "sato", "loan_purpose", "channel")
    expected = defaultdict(lambda: [[], []])
    for r in bucketed:
        k = tuple(r[c] for c in keys)
        expected[k][0].append(r["defaulted_balance"])
        expected[k][1].append(r["denom"])
    compact = queries.compact_bucketed_default_rates(spark, sf001).collect()
    assert len(compact) == len(expected)
    for r in compact:
        d, n = expected[tuple(r[c] for c in keys)]
        assert r["defaulted_balance"] == _sum(d) and r["denom"] == _sum(n)


@pytest.mark.parametrize("query,label,key", [
    ("default_rate_by_fico", "credit_score", "fico_bucket"),
    ("default_rate_by_current_ltv", "ccltv", "current_ltv_bucket"),
])
def test_rate_by_band_with_small_threshold(spark, sf001, bucketed, query, label, key):
    min_balance = 1e6
    sums = defaultdict(lambda: [[], []])
    for r in bucketed:
        sums[r[label]][0].append(r["defaulted_balance"])
        sums[r[label]][1].append(r["denom"])
    expected = {}
    for band, (d, n) in sums.items():
        balance = _sum(n)
        if balance is not None and balance > min_balance:
            dd = _sum(d)
            rate = None if dd is None else float(dd) / float(balance)
            expected[band] = (rate, balance)
    got = getattr(queries, query)(spark, sf001, min_balance=min_balance).collect()
    assert expected and len(got) == len(expected)
    for r in got:
        rate, balance = expected[r[key]]
        assert r["balance"] == balance
        assert r["default_rate"] == pytest.approx(rate) if rate is not None else r["default_rate"] is None
        if rate is not None:
            assert r["annualized_default_rate"] == pytest.approx(1 - (1 - rate) ** 12)


def test_top_sellers_rank_with_ties(spark, sf001):
    sellers = queries.defaults_by_seller(spark, sf001).collect()
    got = queries.top_sellers_by_default_rate(spark, sf001, min_balance=1e6).collect()
    big = [s for s in sellers if float(s["original_balance"]) > 1e6]
    assert got and len(got) == len(big)
    rates = sorted((float(s["defaulted_balance"]) / float(s["original_balance"]) for s in big), reverse=True)
    for r in got:
        assert r["rank"] == 1 + sum(1 for x in rates if x > r["default_rate"] + 1e-15)
