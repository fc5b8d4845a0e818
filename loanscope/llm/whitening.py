"""Principal components of a table of vectors, found with FEAST, and whitened vectors.

Executors add up the covariance of all distinct vectors; what reaches the driver
is one matrix, as large as the vectors are long. Its leading eigenvectors come from
contour integration: linear systems with the covariance shifted to points on a circle
around an interval project a block of vectors onto the eigenvectors inside, and a
Rayleigh-Ritz step separates these. How many there must be follows from the
inertia of the covariance shifted to the ends of the interval, so none is missed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanscope.llm.staging import staged

# Points of the integral over half the circle; the other half mirrors them.
POINTS = 8
ROUNDS = 60
EPS = np.finfo(float).eps


class Whitening(NamedTuple):
    """What whitening needs to know: how many vectors, their sums, and the components."""

    n: int
    sums: np.ndarray  # per dimension
    components: np.ndarray  # one unit vector a column
    variances: np.ndarray  # of each component, falling
    total_variance: float  # of all dimensions


def eigenvalues_above(matrix: np.ndarray, bound: float) -> int:
    """How many eigenvalues of a symmetric matrix exceed ``bound``: its inertia there.

    Elimination with the largest pivot left on the diagonal keeps the numbers of
    positive and negative pivots equal to those of the eigenvalues.
    """
    a, above = matrix - bound * np.eye(len(matrix)), 0
    least = EPS * max(np.abs(a).max(initial=0), np.finfo(float).tiny)
    while len(a):
        at = np.abs(a.diagonal()).argmax()
        pivot = a[at, at]
        if abs(pivot) <= least:
            if np.abs(a).max() <= least:  # the rest equals the bound
                return above
            i, j = np.unravel_index(np.abs(a).argmax(), a.shape)
            block, rest = a[np.ix_([i, j], [i, j])], np.delete(np.arange(len(a)), [i, j])
            side = a[np.ix_(rest, [i, j])]  # a pair of pivots of either sign
            a, above = a[np.ix_(rest, rest)] - side @ np.linalg.solve(block, side.T), above + 1
            continue
        rest = np.delete(np.arange(len(a)), at)
        side = a[rest, at]
        a, above = a[np.ix_(rest, rest)] - np.outer(side, side / pivot), above + (pivot > 0)
    return above


def _eigenvalue(matrix: np.ndarray, rank: int, top: float) -> float:
    """The ``rank``-th largest eigenvalue between 0 and ``top``, to a thousandth of a millionth of ``top``."""
    low, high = 0.0, top
    while high - low > 1e-9 * top:
        middle = (low + high) / 2
        low, high = (middle, high) if eigenvalues_above(matrix, middle) >= rank else (low, middle)
    return low


def eigenpairs(matrix: np.ndarray, low: float, high: float) -> tuple[np.ndarray, np.ndarray]:
    """All eigenvalues of a symmetric matrix between ``low`` and ``high``, falling, with unit eigenvectors."""
    size = len(matrix)
    wanted = eigenvalues_above(matrix, low) - eigenvalues_above(matrix, high)
    if not wanted:
        return np.zeros(0), np.zeros((size, 0))
    places, weights = np.polynomial.legendre.leggauss(POINTS)
    centre, radius = (low + high) / 2, (high - low) / 2
    steps = radius * np.exp(1j * np.pi * (places + 1) / 2)
    block = np.random.default_rng(0).standard_normal((size, min(size, 2 * wanted + 2)))
    for _ in range(ROUNDS):
        projected = sum(w / 2 * (step * np.linalg.solve(
            (centre + step) * np.eye(size) - matrix, block)).real for w, step in zip(weights, steps))
        basis = np.linalg.qr(projected)[0]
        values, turned = np.linalg.eigh(basis.T @ matrix @ basis)
        values, block = values[::-1], (basis @ turned)[:, ::-1]
        inside = (values > low) & (values <= high)
        error = np.abs(matrix @ block - block * values)[:, inside].max(initial=0)
        if inside.sum() == wanted and error <= 8 * size * EPS * np.abs(matrix).max():
            return values[inside], block[:, inside]
    raise ArithmeticError(f"{wanted} eigenvalues lie between {low} and {high}, {inside.sum()} were found")


def leading_eigenpairs(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues of a covariance, or all that aren't zero, with unit eigenvectors."""
    top = float(np.abs(matrix).sum(axis=1).max(initial=0)) * (1 + 1e-9)
    zero = 1e-12 * top
    k = min(k, eigenvalues_above(matrix, zero)) if top else 0
    if not k:
        return np.zeros(0), np.zeros((len(matrix), 0))
    last, upper = k, _eigenvalue(matrix, k, top)
    while last < len(matrix):  # the interval must end in a gap, so equal eigenvalues stay together
        lower = _eigenvalue(matrix, last + 1, top)
        if upper - lower > 1e-6 * top:
            break
        last, upper = last + 1, lower
    else:
        lower = 0.0
    values, vectors = eigenpairs(matrix, (upper + lower) / 2, top)
    return values[:k], vectors[:, :k]


def _stack(column: pd.Series, width: int) -> np.ndarray:
    """Vectors as rows of one matrix; what shorter ones lack is zero."""
    return np.stack([np.pad(v, (0, width - len(v))) if len(v) < width else v for v in column])


def _total(vectors: DataFrame, of: Callable[[np.ndarray], np.ndarray], width: int, kind: str) -> np.ndarray:
    """The sum of ``of`` (an array for a block of vectors) over all blocks, flat.

    Every task adds up its own blocks first; only cells of the result are shuffled.
    """
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = None
        for batch in batches:
            if len(batch):
                own = of(_stack(batch["vector"], width)).ravel()
                total = own if total is None else total + own
        if total is not None:
            yield pd.DataFrame({"cell": np.arange(len(total)), "value": total})

    cells = vectors.select("vector").mapInPandas(rows, f"cell bigint, value {kind}")
    summed = cells.groupBy("cell").agg(F.sum("value").alias("value")).toPandas()
    return summed.sort_values("cell")["value"].to_numpy()


def fit(vectors: DataFrame, k: int) -> tuple[Whitening, DataFrame]:
    """Learn to whiten along the ``k`` directions of largest variance.

    ``vectors`` needs ``vector``, an array of whole numbers without nulls; each
    different vector counts once, however many rows hold it. Missing entries at the end
    of shorter vectors count as zero. Directions without variance give no component, and
    an empty table none at all. Returns the model and the table of different vectors.
    """
    distinct = staged(vectors.select("vector").where(F.col("vector").isNotNull()).distinct(), "vectors")
    width = distinct.agg(F.max(F.size("vector"))).first()[0]
    if not width:
        return Whitening(0, np.zeros(0, np.int64), np.zeros((0, 0)), np.zeros(0), 0.0), distinct
    *sums, n = _total(distinct, lambda x: np.append(x.sum(axis=0), len(x)), width, "bigint").tolist()
    sums = np.array(sums, np.int64)
    # Differences from the rounded mean are small whole numbers, so their products add up exactly.
    centre = np.rint(sums / n).astype(np.int64)

    def products(x: np.ndarray) -> np.ndarray:
        away = (x - centre).astype(float)
        return away.T @ away

    rest = (sums - n * centre) / n
    covariance = _total(distinct, products, width, "double").reshape(width, width) / n - np.outer(rest, rest)
    values, components = leading_eigenpairs(covariance, k)
    return Whitening(n, sums, components, values, float(np.trace(covariance))), distinct


def transform(vectors: DataFrame, model: Whitening) -> DataFrame:
    """Add ``whitened``: each vector's place along the components, in standard deviations.

    All columns of ``vectors`` are kept but an earlier ``whitened``. An empty table
    gives an empty result.
    """
    width, mean = len(model.sums), model.sums / max(model.n, 1)
    scaled = model.components / np.sqrt(model.variances)

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield batch.assign(whitened=list((_stack(batch["vector"], width) - mean) @ scaled))

    vectors = vectors.drop("whitened")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in vectors.schema)
    return vectors.mapInPandas(rows, f"{schema}, whitened array<double>")


def identity_error(distinct: DataFrame, model: Whitening) -> float:
    """How far the covariance of the whitened ``distinct`` vectors is from the identity, at most."""
    k = len(model.variances)
    if not k:
        return 0.0
    whitened = transform(distinct, model).select(F.col("whitened").alias("vector"))
    mean = _total(whitened, lambda x: x.sum(axis=0), k, "double") / model.n
    covariance = _total(whitened, lambda x: (x - mean).T @ (x - mean), k, "double") / model.n
    return float(np.abs(covariance.reshape(k, k) - np.eye(k)).max())
