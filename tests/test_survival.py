"""Checks of the hazard model against closed forms and brute force."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from loanscope.operators import survival as S

FEATURES = ("agency_id int, loan_sequence_number string, date date, loan_age int, "
            "credit_score double, ccltv double, dti double, purpose_refi double, "
            "channel_tpo double, sato double, defaulted int")


def _one_term(spark, xs, events, ages=None):
    ages = ages or [1] * len(xs)
    rows = [(i, a, float(x), e) for i, (x, e, a) in enumerate(zip(xs, events, ages))]
    return spark.createDataFrame(rows, "id int, loan_age int, x double, defaulted int")


def test_efron_and_breslow_closed_form(spark):
    df = _one_term(spark, [1, 1, 0, 0, 0], [1, 0, 1, 0, 0])
    efron = S.cox_fit(df, terms=["x"], ties="efron")
    assert efron.coef[0] == pytest.approx(math.log(2.5) / 2, abs=1e-6)
    assert efron.se[0] == pytest.approx(1.414704, abs=1e-5)
    assert efron.loglik_0 == pytest.approx(-2.995732, abs=1e-6)
    assert efron.loglik == pytest.approx(-2.943746, abs=1e-6)
    breslow = S.cox_fit(df, terms=["x"], ties="breslow")
    assert breslow.coef[0] == pytest.approx(math.log(1.5), abs=1e-6)


def test_no_defaults_is_an_error(spark):
    with pytest.raises(S.CoxFitError):
        S.cox_fit(_one_term(spark, [1, 0, 1], [0, 0, 0]), terms=["x"])


def _efron_loglik(beta, X, age, event):
    ll = 0.0
    for t in np.unique(age[event == 1]):
        risk = age == t
        dead = risk & (event == 1)
        eta = X @ beta
        r0, d0 = np.exp(eta[risk]).sum(), np.exp(eta[dead]).sum()
        d = dead.sum()
        ll += eta[dead].sum() - sum(math.log(r0 - j / d * d0) for j in range(d))
    return ll


def test_fit_matches_independent_likelihood(spark):
    rng = np.random.default_rng(7)
    n = 600
    X = rng.normal(size=(n, 2))
    age = rng.integers(1, 6, size=n)
    p = 1 / (1 + np.exp(-(-1.5 + 0.8 * X[:, 0] - 0.5 * X[:, 1])))
    event = (rng.random(n) < p).astype(int)
    rows = [(int(a), float(x0), float(x1), int(e)) for a, (x0, x1), e in zip(age, X, event)]
    df = spark.createDataFrame(rows, "loan_age int, a double, b double, defaulted int")
    model = S.cox_fit(df, terms=["a", "b"])
    best = _efron_loglik(model.coef, X, age, event)
    assert model.loglik == pytest.approx(best, rel=1e-9)
    for delta in (np.array([1e-3, 0]), np.array([0, 1e-3]), np.array([-1e-3, 1e-3])):
        assert _efron_loglik(model.coef + delta, X, age, event) < best
    h = 1e-4
    hess = np.zeros((2, 2))
    for i in range(2):
        for j in range(2):
            ei, ej = np.eye(2)[i] * h, np.eye(2)[j] * h
            hess[i, j] = (_efron_loglik(model.coef + ei + ej, X, age, event)
                          - _efron_loglik(model.coef + ei - ej, X, age, event)
                          - _efron_loglik(model.coef - ei + ej, X, age, event)
                          + _efron_loglik(model.coef - ei - ej, X, age, event)) / (4 * h * h)
    assert np.sqrt(np.diag(np.linalg.inv(-hess))) == pytest.approx(model.se, rel=1e-3)


def _brute_concordance(score, age, event):
    conc = tied = pairs = 0
    for i in range(len(score)):
        if event[i] != 1:
            continue
        for j in range(len(score)):
            if event[j] == 0 and age[j] == age[i]:
                pairs += 1
                conc += score[i] > score[j]
                tied += score[i] == score[j]
    return pairs, conc, tied


def test_concordance_matches_all_pairs(spark):
    rng = np.random.default_rng(3)
    n = 400
    x = rng.integers(0, 25, size=n).astype(float)  # repeated scores make ties
    age = rng.integers(1, 4, size=n)
    age[:200] = 2  # one crowded age
    event = (rng.random(n) < 0.2).astype(int)
    df = spark.createDataFrame([(int(a), float(v), int(e)) for a, v, e in zip(age, x, event)],
                               "loan_age int, x double, defaulted int")
    model = S.CoxModel(["x"], np.array([0.7]), np.array([0.0]), np.eye(1), n, int(event.sum()),
                       0.0, 0.0, 0.0, 0.0, 0, "efron")
    got = S.concordance(model, df, bands=8).first()
    pairs, conc, tied = _brute_concordance(0.7 * x, age, event)
    assert (got["pairs"], got["concordant"], got["tied"]) == (pairs, conc, tied)
    assert got["concordance"] == pytest.approx((conc + tied / 2) / pairs)


def test_concordance_closed_form(spark):
    df = _one_term(spark, [1, 1, 0, 0, 0], [1, 0, 1, 0, 0])
    model = S.cox_fit(df, terms=["x"])
    assert S.concordance(model, df).first()["concordance"] == pytest.approx(3.5 / 6)


def test_exact_quantiles_match_numpy(spark):
    rng = np.random.default_rng(3)
    values = {"v": rng.integers(0, 40, 900) / 4, "w": rng.normal(size=900), "few": np.array([7.0, 1.0]),
              "two": np.repeat([0.0, 1.0], 450)}
    rows = [tuple(float(x[i]) if i < len(x) else None for x in values.values()) + (None,) for i in range(900)]
    df = spark.createDataFrame(rows, "v double, w double, few double, two double, none double").repartition(7)
    probs = [0, 0.02, 0.5, 0.98, 1]
    got = S.exact_quantiles(df, ["w", "v", "two", "few", "none"], probs)
    for name, column in values.items():
        assert np.allclose(got[name], np.quantile(column, probs)), name
    assert got["none"] == [None] * 5
    assert S.exact_quantiles(df.limit(0), ["v"], [0.5]) == {"v": [None]}


@pytest.mark.parametrize("ties", ["efron", "breslow"])
def test_tied_defaults_are_summed_in_blocks(monkeypatch, ties):
    monkeypatch.setattr(S, "TIES_AT_ONCE", 10)
    for at_risk, defaulted, d in ((50.0, 20.0, 37), (2.5, 2.5, 1), (9.0, 8.9, 10)):
        f = np.arange(d) / d if ties == "efron" else np.zeros(d)
        p = at_risk - f * defaulted
        expected = [np.log(p), 1 / p, f / p, p ** -2, f / p ** 2, f ** 2 / p ** 2]
        assert np.allclose(S._tie_sums(at_risk, defaulted, d, ties), [e.sum() for e in expected], rtol=1e-12)
    with pytest.raises(S.CoxFitError):
        S._tie_sums(0.0, 0.0, 1, ties)


def test_fit_without_a_maximum_is_an_error(spark):
    # Every default has x = 1, so a larger coefficient always fits better.
    xs = [1.0] * 20 + [0.0] * 20
    df = spark.createDataFrame([(i % 4, int(i < 8), x) for i, x in enumerate(xs)],
                               "loan_age int, defaulted int, x double")
    with pytest.raises(S.CoxFitError):
        S.cox_fit(df, terms=["x"])


def test_sample_is_repeatable_and_bounded(spark):
    rows = [(i % 3, f"L{i}", None, 1, 1.0, 1.0, 1.0, 0.0, 0.0, 1.0, 0) for i in range(4000)]
    df = spark.createDataFrame(rows, FEATURES).withColumn("date", F.current_date())
    a = {r["loan_sequence_number"] for r in S.sample_loan_months(df).collect()}
    b = {r["loan_sequence_number"] for r in S.sample_loan_months(df.repartition(7)).collect()}
    assert a == b
    assert abs(len(a) - 800) <= 4 * math.sqrt(4000 * 0.2 * 0.8) + 1
    assert S.sample_loan_months(df, 1.0).count() == 4000
    assert S.sample_loan_months(df, 0.0).count() == 0


def test_relative_risk_has_unit_geometric_mean(spark):
    rng = np.random.default_rng(5)
    rows = [(0, f"L{i}", None, int(rng.integers(1, 4)), float(rng.normal(700, 50)),
             float(rng.normal(80, 10)), float(rng.normal(35, 5)), float(rng.integers(0, 2)),
             float(rng.integers(0, 2)), float(rng.normal(6, 0.5)), int(rng.random() < 0.3))
            for i in range(500)]
    df = spark.createDataFrame(rows, FEATURES)
    model = S.cox_fit(df)
    risk = S.relative_risk(model, df).agg(F.avg(F.log("risk"))).first()[0]
    assert risk == pytest.approx(0.0, abs=1e-9)
    curves = S.hazard_curves(model, S.covariate_ranges(df))
    assert curves.count() == 2000
    first = curves.where((F.col("variable") == "Credit score") & (F.col("point") == 0)).first()
    assert first["y"] == pytest.approx(math.exp(model.coef[0] * (first["x"] - model.mean[0])))


def test_approximate_ranges_stay_within_rank_error(spark):
    rng = np.random.default_rng(2)
    values = {v: rng.normal(size=5000) for v in S.CONTINUOUS_TERMS}
    rows = list(zip(*[values[v].tolist() for v in S.CONTINUOUS_TERMS]))
    df = spark.createDataFrame(rows, ", ".join(f"{v} double" for v in S.CONTINUOUS_TERMS))
    n = 5000
    for r in S.covariate_ranges_approx(df).collect():
        ordered = np.sort(values[r["variable"]])
        for p, got in ((0.02, r["q02"]), (0.98, r["q98"])):
            rank = int(np.searchsorted(ordered, got))
            assert ordered[rank] == got
            assert abs(rank - (n - 1) * p) <= 0.001 * n + 1
