"""Proportional hazards model of default, fitted with Spark jobs.

Each loan-month is an interval (age - 1, age] that ends in default or not;
with integer ages the risk set at age t is exactly the rows with
``loan_age == t``. The Cox partial likelihood (Cox 1972) with Efron (1977)
or Breslow handling of tied defaults therefore needs, per age, only sums of
w, w x and w x x' over all rows and over defaults, where w = exp(b'x).

Every Newton step is one aggregation job grouped by age; only those per-age
sums (a few dozen numbers per age) reach the driver, where the tie
corrections and the small k x k Newton solve are done with NumPy. The
input rows stay on the executors and are checkpointed once to the shared
folder so each step rescans a narrow, lineage-free table.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanscope.session import materialize, shared_dir

TERMS = ["credit_score", "ccltv", "dti", "purpose_refi", "channel_tpo", "sato"]
CONTINUOUS_TERMS = ["ccltv", "credit_score", "dti", "sato"]

# Chart names of the continuous covariates, for the hazard curves.
DISPLAY_NAMES = {
    "ccltv": "Current loan-to-value ratio",
    "credit_score": "Credit score",
    "dti": "Debt-to-income ratio",
    "sato": "Spread at origination",
}

Z_95 = 1.959964  # two-sided 95% standard normal quantile

REFI_PURPOSES = ("C", "N", "R")     # cash-out and no-cash-out refinances
PURCHASE_PURPOSES = ("P",)
THIRD_PARTY_CHANNELS = ("T", "C", "B")  # third-party origination
RETAIL_CHANNELS = ("R",)


class CoxFitError(RuntimeError):
    """The partial likelihood has no unique finite maximum for these rows."""


def hazard_features(loan_months: DataFrame) -> DataFrame:
    """Complete at-risk loan-months with purpose and channel as indicators.

    Rows missing age, score, current LTV, DTI, spread or channel, or whose
    purpose is not a purchase or refinance code, are dropped.
    """
    purpose, channel = F.col("loan_purpose"), F.col("channel")
    complete = loan_months.where(
        F.col("loan_age").isNotNull() & F.col("credit_score").isNotNull()
        & F.col("ccltv").isNotNull() & F.col("dti").isNotNull() & F.col("sato").isNotNull()
        & purpose.isin(*PURCHASE_PURPOSES, *REFI_PURPOSES)
        & channel.isin(*RETAIL_CHANNELS, *THIRD_PARTY_CHANNELS))
    return complete.select(
        "agency_id", "loan_sequence_number", "date", "loan_age",
        F.col("credit_score").cast("double").alias("credit_score"),
        F.col("ccltv").cast("double").alias("ccltv"),
        F.col("dti").cast("double").alias("dti"),
        F.when(purpose.isin(*REFI_PURPOSES), 1.0).otherwise(0.0).alias("purpose_refi"),
        F.when(channel.isin(*THIRD_PARTY_CHANNELS), 1.0).otherwise(0.0).alias("channel_tpo"),
        F.col("sato").cast("double").alias("sato"),
        F.col("defaulted").cast("int").alias("defaulted"))


def sample_loan_months(features: DataFrame, fraction: float = 0.2, seed: int = 0) -> DataFrame:
    """Repeatable Bernoulli sample of loan-months (not of loans).

    A row is kept when a hash of (seed, agency, loan number, month), read as
    a uniform number in [0, 1), is below ``fraction``. The choice depends on
    nothing else, so it is the same on every run and partitioning.
    """
    h = F.xxhash64(F.lit(seed), F.col("agency_id"), F.col("loan_sequence_number"), F.col("date"))
    u = F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)
    return features.where(u < F.lit(float(fraction)))


@dataclass
class CoxModel:
    """A fitted proportional hazards model (coefficients on the input scale)."""

    terms: list[str]
    coef: np.ndarray
    mean: np.ndarray
    cov: np.ndarray
    n: int
    events: int
    loglik_0: float
    loglik: float
    score_test: float
    wald_test: float
    iterations: int
    ties: str
    info: np.ndarray = field(repr=False, default=None)

    @property
    def se(self) -> np.ndarray:
        return np.sqrt(np.diag(self.cov))

    def coefficients(self, spark: SparkSession) -> DataFrame:
        rows = [(t, float(c), float(m), float(s))
                for t, c, m, s in zip(self.terms, self.coef, self.mean, self.se)]
        return spark.createDataFrame(rows, "term string, coef double, mean double, se double")

    def summary(self, spark: SparkSession) -> DataFrame:
        rows = []
        lr = 2.0 * (self.loglik - self.loglik_0)
        for t, c, s in zip(self.terms, self.coef, self.se):
            z = c / s
            p = math.erfc(abs(z) / math.sqrt(2.0))
            rows.append((t, float(c), math.exp(c), float(s), float(z), float(p),
                         math.exp(c - Z_95 * s), math.exp(c + Z_95 * s), int(self.n),
                         int(self.events), float(self.loglik_0), float(self.loglik), float(lr),
                         float(self.wald_test), float(self.score_test)))
        return spark.createDataFrame(rows, SUMMARY_SCHEMA)

    def covariance(self, spark: SparkSession) -> DataFrame:
        rows = [(t, [float(v) for v in row]) for t, row in zip(self.terms, self.cov)]
        return spark.createDataFrame(rows, "term string, covariance array<double>")


SUMMARY_SCHEMA = ("term string, coef double, exp_coef double, se double, z double, p double, "
                  "lower_95 double, upper_95 double, n bigint, events bigint, loglik_0 double, "
                  "loglik double, lr_test double, wald_test double, score_test double")


def _pair_index(k: int) -> list[tuple[int, int]]:
    return [(i, j) for i in range(k) for j in range(i, k)]


def _sum_names(k: int) -> list[str]:
    names = ["r0", "d0", "d"]
    names += [f"r1_{i}" for i in range(k)] + [f"d1_{i}" for i in range(k)]
    names += [f"s_{i}" for i in range(k)]
    names += [f"r2_{i}_{j}" for i, j in _pair_index(k)]
    names += [f"d2_{i}_{j}" for i, j in _pair_index(k)]
    return names


def _partial_sums(beta: np.ndarray, k: int, age: str):
    """Per-partition function: per-age sums of one Arrow batch stream.

    Runs inside each task with NumPy: one vectorized pass computes
    w = exp(b'z) and the products for every row, and ``bincount`` sums them
    per age. Only (age, sums) rows leave the task.
    """
    import pandas as pd

    names = _sum_names(k)
    pairs = _pair_index(k)
    b = np.asarray(beta, dtype=float)

    def run(batches):
        totals: dict[int, np.ndarray] = {}
        for pdf in batches:
            if pdf.empty:
                continue
            ages = pdf[age].to_numpy()
            e = pdf["_e"].to_numpy(dtype=float)
            z = pdf[[f"_z{i}" for i in range(k)]].to_numpy(dtype=float)
            w = np.exp(z @ b)
            ew = e * w
            cols = [w, ew, e]
            cols += [w * z[:, i] for i in range(k)] + [ew * z[:, i] for i in range(k)]
            cols += [e * z[:, i] for i in range(k)]
            cols += [w * z[:, i] * z[:, j] for i, j in pairs]
            cols += [ew * z[:, i] * z[:, j] for i, j in pairs]
            uniq, inv = np.unique(ages, return_inverse=True)
            sums = np.stack([np.bincount(inv, weights=c, minlength=len(uniq)) for c in cols], axis=1)
            for a, row in zip(uniq.tolist(), sums):
                totals[a] = totals[a] + row if a in totals else row
        if totals:
            keys = sorted(totals)
            out = pd.DataFrame(np.stack([totals[a] for a in keys]), columns=names)
            out.insert(0, "age", np.asarray(keys, dtype="int64"))
            yield out

    return run


def _age_sums(data: DataFrame, beta: np.ndarray, k: int, age: str) -> list:
    """One job: per-age sums of w, w z, w z z' over all rows and over events.

    Each task reduces its rows to one row per age with NumPy; Spark then
    adds those partial rows per age (a few rows per task), so the driver
    receives one row per age with at least one default.
    """
    names = _sum_names(k)
    schema = "age bigint, " + ", ".join(f"{n} double" for n in names)
    partial = data.mapInPandas(_partial_sums(beta, k, age), schema)
    return (partial.groupBy("age").agg(*[F.sum(n).alias(n) for n in names])
            .where(F.col("d") > 0).collect())


class TieSums(NamedTuple):
    """Sums over an age's defaults, with p the weight at risk at each and f the share taken off before it."""

    log: float  # log p
    inverse: float  # 1 / p
    f_inverse: float  # f / p
    square: float  # 1 / p^2
    f_square: float  # f / p^2
    ff_square: float  # f^2 / p^2


TIES_AT_ONCE = 1 << 16


def _tie_sums(at_risk: float, defaulted: float, d: int, ties: str) -> TieSums:
    """The sums for ``d`` tied defaults, in blocks, so that their number takes no memory.

    Efron's method takes the defaults' own weight off step by step, Breslow's never.
    """
    if at_risk <= 0 or ties == "efron" and at_risk - (d - 1) / d * defaulted <= 0:
        raise CoxFitError("risk set weight vanished; the likelihood is degenerate")
    if ties == "breslow":
        return TieSums(d * math.log(at_risk), d / at_risk, 0.0, d / at_risk ** 2, 0.0, 0.0)
    total = np.zeros(len(TieSums._fields))
    for first in range(0, d, TIES_AT_ONCE):
        f = np.arange(first, min(first + TIES_AT_ONCE, d)) / d
        p = at_risk - f * defaulted
        inverse = 1 / p
        square = inverse ** 2
        total += [np.log(p).sum(), inverse.sum(), f @ inverse, square.sum(), f @ square, (f * f) @ square]
    return TieSums(*total.tolist())


def _evaluate(rows: list, beta: np.ndarray, k: int, ties: str):
    """Log partial likelihood, gradient and information from per-age sums."""
    ll = 0.0
    grad = np.zeros(k)
    info = np.zeros((k, k))
    pairs = _pair_index(k)
    for r in rows:
        d = int(round(r["d"]))
        r0, d0 = r["r0"], r["d0"]
        r1 = np.array([r[f"r1_{i}"] for i in range(k)])
        d1 = np.array([r[f"d1_{i}"] for i in range(k)])
        s = np.array([r[f"s_{i}"] for i in range(k)])
        r2 = np.zeros((k, k))
        d2 = np.zeros((k, k))
        for i, j in pairs:
            r2[i, j] = r2[j, i] = r[f"r2_{i}_{j}"]
            d2[i, j] = d2[j, i] = r[f"d2_{i}_{j}"]
        t = _tie_sums(r0, d0, d, ties)
        ll += float(s @ beta) - t.log
        grad += s - r1 * t.inverse + d1 * t.f_inverse
        both = np.outer(r1, d1)
        info += (r2 * t.inverse - d2 * t.f_inverse - np.outer(r1, r1) * t.square
                 + (both + both.T) * t.f_square - np.outer(d1, d1) * t.ff_square)
    return ll, grad, info


def cox_fit(features: DataFrame, terms: list[str] | None = None, age: str = "loan_age",
            event: str = "defaulted", ties: str = "efron", max_iter: int = 30,
            tol: float = 1e-9, max_step: float = 1e-3) -> CoxModel:
    """Maximize the Cox partial likelihood by Newton-Raphson with step halving.

    Covariates are centred and scaled internally for conditioning; the
    returned coefficients, means and covariance are on the input scale. The fit
    has converged when the likelihood changes by no more than the share ``tol``
    and no coefficient by more than ``max_step`` standard deviations. No
    events, a singular information matrix or no convergence raise
    ``CoxFitError``.
    """
    if ties not in ("efron", "breslow"):
        raise ValueError("ties must be 'efron' or 'breslow'")
    terms = list(terms or TERMS)
    k = len(terms)
    shared_dir(features.sparkSession)
    raw = features.select(F.col(age).alias(age), F.col(event).cast("double").alias("_e"),
                          *[F.col(t).cast("double").alias(f"_x{i}") for i, t in enumerate(terms)]
                          ).checkpoint(eager=True)
    stats = raw.agg(
        F.count(F.lit(1)).alias("n"), F.sum("_e").alias("events"),
        *[F.avg(f"_x{i}").alias(f"m_{i}") for i in range(k)],
        *[F.stddev_pop(f"_x{i}").alias(f"sd_{i}") for i in range(k)]).first()
    n, events = int(stats["n"]), int(stats["events"] or 0)
    if events == 0:
        raise CoxFitError("no defaults among the input rows")
    mean = np.array([stats[f"m_{i}"] for i in range(k)], dtype=float)
    scale = np.array([stats[f"sd_{i}"] or 0.0 for i in range(k)], dtype=float)
    if np.any(scale == 0):
        bad = [t for t, s in zip(terms, scale) if s == 0]
        raise CoxFitError(f"constant covariates give a singular information matrix: {bad}")
    data = raw.select(age, "_e", *[((F.col(f"_x{i}") - float(mean[i])) / float(scale[i]))
                                   .alias(f"_z{i}") for i in range(k)])

    beta = np.zeros(k)
    ll0, grad0, info0 = _evaluate(_age_sums(data, beta, k, age), beta, k, ties)
    try:
        score_test = float(grad0 @ np.linalg.solve(info0, grad0))
    except np.linalg.LinAlgError as exc:
        raise CoxFitError("singular information matrix at zero") from exc
    ll, grad, info = ll0, grad0, info0
    converged = False
    it = 0
    for it in range(1, max_iter + 1):
        try:
            step = np.linalg.solve(info, grad)
        except np.linalg.LinAlgError as exc:
            raise CoxFitError("singular information matrix") from exc
        new_beta = beta + step
        new_ll, new_grad, new_info = _evaluate(_age_sums(data, new_beta, k, age), new_beta, k, ties)
        halvings = 0
        while (not np.isfinite(new_ll) or new_ll < ll - 1e-12 * abs(ll)) and halvings < 30:
            step = step / 2.0
            new_beta = beta + step
            new_ll, new_grad, new_info = _evaluate(_age_sums(data, new_beta, k, age), new_beta,
                                                   k, ties)
            halvings += 1
        # Without a finite maximum the likelihood levels off while the steps go on.
        done = (abs(new_ll - ll) <= tol * max(abs(ll), 1e-300)
                and float(np.abs(step).max()) <= max_step)
        beta, ll, grad, info = new_beta, new_ll, new_grad, new_info
        if done:
            converged = True
            break
    if not converged:
        raise CoxFitError(f"no convergence after {max_iter} Newton steps (no finite maximum?)")
    try:
        cov_z = np.linalg.inv(info)
    except np.linalg.LinAlgError as exc:
        raise CoxFitError("singular information matrix at the fit") from exc
    if not np.all(np.isfinite(cov_z)) or np.any(np.diag(cov_z) <= 0):
        raise CoxFitError("information matrix is not positive definite at the fit")
    coef = beta / scale
    cov = cov_z / np.outer(scale, scale)
    wald = float(beta @ info @ beta)
    return CoxModel(terms, coef, mean, cov, n, events, ll0, ll, score_test, wald, it, ties,
                    info=info)


def risk_of(model: CoxModel) -> Column:
    """exp(sum of coef x (x - mean)) of a row's terms."""
    return F.exp(sum((F.lit(float(c)) * (F.col(t) - F.lit(float(m)))
                      for t, c, m in zip(model.terms, model.coef, model.mean)), F.lit(0.0)))


def relative_risk(model: CoxModel, features: DataFrame) -> DataFrame:
    """Every row's risk under the model (geometric mean 1)."""
    return features.select("agency_id", "loan_sequence_number", "date", risk_of(model).alias("risk"))


def concordance(model: CoxModel, features: DataFrame, bands: int = 256,
                age: str = "loan_age", event: str = "defaulted") -> DataFrame:
    """Share of same-age default / non-default pairs ordered by the fitted risk.

    Exact, without forming pairs: rows are first collapsed to counts per
    (age, score); scores are cut into ``bands`` quantile bands so that one
    age holding many rows still spreads over many tasks; per (age, band)
    a running window counts the non-defaults with lower scores, and
    per-age band totals add the non-defaults of lower bands.
    """
    score = sum((F.lit(float(c)) * F.col(t) for t, c in zip(model.terms, model.coef)), F.lit(0.0))
    counts = (features.select(F.col(age).alias("age"), score.alias("score"),
                              F.col(event).alias("e"))
              .groupBy("age", "score")
              .agg(F.sum("e").alias("d"), F.sum(1 - F.col("e")).alias("nd")))
    probs = [i / bands for i in range(1, bands)]
    cuts = sorted(set(x for x in counts.approxQuantile("score", probs, 1.0 / (4 * bands))
                      if x is not None))
    if cuts:
        splits = [-float("inf"), *cuts, float("inf")]
        banded = Bucketizer(splits=splits, inputCol="score", outputCol="band").transform(counts)
    else:
        banded = counts.withColumn("band", F.lit(0.0))
    w = (Window.partitionBy("age", "band").orderBy("score")
         .rowsBetween(Window.unboundedPreceding, -1))
    within = banded.withColumn("nd_lower", F.coalesce(F.sum("nd").over(w), F.lit(0)))
    band_totals = banded.groupBy("age", "band").agg(F.sum("nd").alias("band_nd"))
    wb = (Window.partitionBy("age").orderBy("band")
          .rowsBetween(Window.unboundedPreceding, -1))
    below = band_totals.withColumn("nd_lower_bands", F.coalesce(F.sum("band_nd").over(wb), F.lit(0)))
    per_row = (within.where(F.col("d") > 0)
               .join(below.select("age", "band", "nd_lower_bands"), ["age", "band"]))
    totals = counts.groupBy("age").agg(F.sum("d").alias("d"), F.sum("nd").alias("nd"))
    pairs = totals.agg(F.sum(F.col("d") * F.col("nd")).cast("long").alias("pairs"))
    conc = per_row.agg(
        F.sum(F.col("d") * (F.col("nd_lower") + F.col("nd_lower_bands"))).cast("long").alias("concordant"),
        F.sum(F.col("d") * F.col("nd")).cast("long").alias("tied"))
    p = pairs.first()["pairs"] or 0
    c = conc.first()
    concordant, tied = int(c["concordant"] or 0), int(c["tied"] or 0)
    value = (concordant + tied / 2.0) / p if p else None
    spark = features.sparkSession
    return spark.createDataFrame([(int(p), concordant, tied, value)],
                                 "pairs bigint, concordant bigint, tied bigint, concordance double")


def values_at_ranks(df: DataFrame, columns: list[str], ranks: Callable[[int], set[int]]
                    ) -> dict[str, tuple[int, dict[int, float]]]:
    """Per column, how many values it has and which lie at the ``ranks`` (from 0) of that number.

    NULLs are left out, and so is a column without other values. All columns are searched at
    once. Rows are counted per column and distinct value, the counts are range-partitioned
    in this order, and running totals within each partition continue from the totals of the
    partitions before it. Only the values at the wanted ranks reach the driver.
    """
    each = F.explode(F.array(*(F.struct(F.lit(c).alias("variable"), F.col(c).cast("double").alias("v"))
                               for c in columns)))
    values = df.select(each.alias("x")).select("x.*").where(F.col("v").isNotNull())
    counted = materialize(values.groupBy("variable", "v").agg(F.count(F.lit(1)).alias("n"))
                          .repartitionByRange("variable", "v").withColumn("part", F.spark_partition_id()))
    parts = counted.groupBy("variable", "part").agg(F.sum("n").alias("size"))
    before = Window.partitionBy("variable").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = materialize(parts.select("variable", "part", "size",
                                      F.coalesce(F.sum("size").over(before), F.lit(0)).alias("start")))
    sizes = {r["variable"]: r["n"] for r in starts.groupBy("variable").agg(F.sum("size").alias("n")).collect()}
    if not sizes:
        return {}
    wanted = F.create_map(*(x for c, n in sizes.items() for x in (
        F.lit(c), F.lit(sorted(ranks(n))).cast("array<bigint>"))))
    upto = F.col("start") + F.sum("n").over(Window.partitionBy("variable", "part").orderBy("v"))
    ranked = counted.join(F.broadcast(starts), ["variable", "part"]).select("variable", "v", "n", upto.alias("upto"))
    held = F.filter(wanted[F.col("variable")], lambda r: (r < F.col("upto")) & (r >= F.col("upto") - F.col("n")))
    found: dict[str, tuple[int, dict[int, float]]] = {c: (n, {}) for c, n in sizes.items()}
    for r in ranked.select("variable", "v", F.explode(held).alias("rank")).collect():
        found[r["variable"]][1][r["rank"]] = r["v"]
    return found


def exact_quantiles(df: DataFrame, columns: list[str], probs) -> dict[str, list[float | None]]:
    """Exact linearly interpolated quantiles (type 7) of each column's non-null values."""
    def around(n: int, p: float) -> tuple[int, int]:
        return int((n - 1) * p), min(int((n - 1) * p) + 1, n - 1)

    found = values_at_ranks(df, columns, lambda n: {r for p in probs for r in around(n, p)})

    def value(c: str, p: float) -> float | None:
        if c not in found:
            return None
        n, values = found[c]
        low, high = (values[r] for r in around(n, p))
        return low + ((n - 1) * p - int((n - 1) * p)) * (high - low)

    return {c: [value(c, p) for p in probs] for c in columns}


def covariate_ranges(features: DataFrame, variables=CONTINUOUS_TERMS,
                     probs=(0.02, 0.98)) -> DataFrame:
    """Exact 2nd and 98th percentiles of the continuous covariates."""
    found = exact_quantiles(features, list(variables), probs)
    return features.sparkSession.createDataFrame([(v, *found[v]) for v in variables],
                                                 "variable string, q02 double, q98 double")


def covariate_ranges_approx(features: DataFrame, variables=CONTINUOUS_TERMS,
                            probs=(0.02, 0.98), accuracy: int = 10_000) -> DataFrame:
    """Approximate percentiles in one pass (rank error about n / accuracy)."""
    aggs = [F.percentile_approx(v, list(probs), accuracy).alias(v) for v in variables]
    row = features.agg(*aggs).first()
    rows = [(v, float(row[v][0]), float(row[v][1])) for v in variables]
    return features.sparkSession.createDataFrame(rows, "variable string, q02 double, q98 double")


def hazard_curves(model: CoxModel, ranges: DataFrame, points: int = 500) -> DataFrame:
    """Hazard multiplier exp(coef (x - mean)) over each covariate's range."""
    coef = {t: float(c) for t, c in zip(model.terms, model.coef)}
    mean = {t: float(m) for t, m in zip(model.terms, model.mean)}
    names = [v for v in DISPLAY_NAMES if v in coef]

    def lookup(table):
        return F.create_map(*[x for v in names for x in (F.lit(v), F.lit(table[v]))])

    grid = ranges.where(F.col("variable").isin(*names)).select(
        "variable", "q02", "q98", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"))
    x = F.col("q02") + F.col("point") * (F.col("q98") - F.col("q02")) / float(points - 1)
    display = F.create_map(*[x_ for v in names for x_ in (F.lit(v), F.lit(DISPLAY_NAMES[v]))])
    return grid.select(
        display[F.col("variable")].alias("variable"), F.col("point").cast("int").alias("point"),
        x.alias("x"),
        F.exp(lookup(coef)[F.col("variable")] * (x - lookup(mean)[F.col("variable")])).alias("y"))
