"""Least-squares models from one distributed pass over the rows.

Squared-loss models only need the Gram matrix ``X'X``, the moment ``X'y``,
``y'y`` and ``n``; a single aggregation computes all of them (d(d+1)/2 + d
+ 2 sums), and everything after that is d x d algebra on the driver.
Ridge, lasso paths and gradient rules all reuse the same matrix, so no
job rereads the data per penalty or per epoch.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F


@dataclass
class Moments:
    """Sufficient statistics of a least-squares problem (intercept column first when present)."""

    names: list[str]
    xtx: np.ndarray
    xty: np.ndarray
    yty: float
    n: int
    x_mean: np.ndarray
    y_mean: float


def complete_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.filter(cond)


def _columns(features: Sequence[str | Column], names: Sequence[str] | None, intercept: bool) -> tuple[list[Column], list[str]]:
    cols = [(F.col(f) if isinstance(f, str) else f).cast("double") for f in features]
    names = list(names) if names is not None else [f if isinstance(f, str) else f"x{i}" for i, f in enumerate(features)]
    return ([F.lit(1.0)] + cols, ["intercept"] + names) if intercept else (cols, names)


def _sums(cols: Sequence[Column], y: Column) -> list[Column]:
    exprs = [F.count(F.lit(1)).alias("n"), F.sum(y * y).alias("yy"), F.sum(y).alias("sy")]
    for i, c in enumerate(cols):
        exprs += [F.sum(c * y).alias(f"xy{i}"), F.sum(c).alias(f"sx{i}")]
        exprs += [F.sum(c * cols[j]).alias(f"g{i}_{j}") for j in range(i, len(cols))]
    return exprs


def _from_sums(row: Row, names: list[str]) -> Moments:
    d, n = len(names), int(row["n"])
    xtx = np.zeros((d, d))
    for i in range(d):
        for j in range(i, d):
            xtx[i, j] = xtx[j, i] = row[f"g{i}_{j}"] or 0.0
    xty, sx = (np.array([row[f"{kind}{i}"] or 0.0 for i in range(d)]) for kind in ("xy", "sx"))
    return Moments(names, xtx, xty, float(row["yy"] or 0.0), n, sx / max(n, 1), float(row["sy"] or 0.0) / max(n, 1))


def moments(df: DataFrame, features: Sequence[str | Column], label: str | Column, names: Sequence[str] | None = None, intercept: bool = True) -> Moments:
    """Gram matrix and moments of ``features`` (plus a constant) against ``label`` in one aggregation."""
    cols, names = _columns(features, names, intercept)
    return _from_sums(df.agg(*_sums(cols, F.col(label) if isinstance(label, str) else label)).first(), names)


def moments_by(df: DataFrame, part: Column, features: Sequence[str], label: str) -> dict[int, Moments]:
    """Moments of each of a few numbered parts of the rows, such as folds or batches, in one aggregation."""
    cols, names = _columns(features, None, True)
    rows = df.groupBy(part.alias("part")).agg(*_sums(cols, F.col(label))).collect()
    return {row["part"]: _from_sums(row, names) for row in sorted(rows, key=lambda r: r["part"])}


def total_moments(parts: Iterable[Moments]) -> Moments:
    """Moments of several parts taken together."""
    parts = list(parts)
    n = sum(m.n for m in parts)
    mean = lambda of: sum(m.n * of(m) for m in parts) / max(n, 1)
    return Moments(parts[0].names, sum(m.xtx for m in parts), sum(m.xty for m in parts), sum(m.yty for m in parts), n, mean(lambda m: m.x_mean), mean(lambda m: m.y_mean))


def ols(m: Moments) -> np.ndarray:
    """Coefficients of the unique least-squares solution (raises if X'X is singular)."""
    # Columns of one length each: amounts in millions beside room counts would cost digits.
    size = np.sqrt(np.diag(m.xtx))
    return np.linalg.solve(m.xtx / np.outer(size, size), m.xty / size) / size


def predict(coef: Sequence[float], features: Sequence[str | Column], intercept: bool = True) -> Column:
    """Linear prediction as a column expression."""
    cols = [F.col(f) if isinstance(f, str) else f for f in features]
    out = F.lit(float(coef[0])) if intercept else F.lit(0.0)
    for c, w in zip(cols, coef[1:] if intercept else coef):
        out = out + c * F.lit(float(w))
    return out


def ols_inference(df: DataFrame, features: Sequence[str], label: str) -> list[tuple[str, float, float, float, float]]:
    """Term, coefficient, standard error, t value and two-sided p-value of each term, the intercept first."""
    rows = VectorAssembler(inputCols=list(features), outputCol="features").transform(df)
    model = LinearRegression(labelCol=label, solver="normal").fit(rows)
    found = model.summary
    terms = list(zip([*features, "intercept"], [*model.coefficients, model.intercept], found.coefficientStandardErrors, found.tValues, found.pValues))
    return [(name, *map(float, values)) for name, *values in terms[-1:] + terms[:-1]]


def standardized_problem(m: Moments) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Centred-and-scaled Gram ``Z'Z``, ``Z'yc`` (population deviations), means and deviations.

    ``m`` must carry an intercept column first.
    """
    n = m.n
    mu = m.x_mean[1:]
    g = m.xtx[1:, 1:] / n - np.outer(mu, mu)
    sd = np.sqrt(np.clip(np.diag(g), 0, None))
    cov_xy = m.xty[1:] / n - mu * m.y_mean
    zz = n * g / np.outer(sd, sd)
    zy = n * cov_xy / sd
    return zz, zy, mu, sd


def ridge_standardized(m: Moments, alpha: float) -> tuple[float, np.ndarray]:
    """Ridge on population-standardised features, unpenalised intercept (the label mean)."""
    zz, zy, _, _ = standardized_problem(m)
    w = np.linalg.solve(zz + alpha * np.eye(len(zy)), zy)
    return m.y_mean, w


def coordinate_descent(gram: np.ndarray, moment: np.ndarray, start: np.ndarray, l1: float, l2: float = 0.0, tol: float = 1e-13, max_iter: int = 200_000) -> np.ndarray:
    """Minimiser of w'Gw / 2 - c'w + l1 |w|_1 + l2 |w|^2 / 2, one coefficient at a time.

    Raises if the coefficients still move after ``max_iter`` sweeps.
    """
    rows, c, w = gram.tolist(), moment.tolist(), start.tolist()
    for _ in range(max_iter):
        biggest = 0.0
        for j, row in enumerate(rows):
            rho = c[j] - sum(g * x for g, x in zip(row, w)) + row[j] * w[j]
            new = math.copysign(max(abs(rho) - l1, 0.0), rho) / (row[j] + l2)
            biggest = max(biggest, abs(new - w[j]))
            w[j] = new
        if biggest <= tol * max(1.0, *map(abs, w)):
            return np.array(w)
    raise ArithmeticError(f"coefficients still move by {biggest} after {max_iter} sweeps")


def lasso_path(m: Moments, n_alphas: int = 100, ratio: float = 1e-3) -> list[tuple[float, np.ndarray]]:
    """Lasso coefficients (objective ||yc - Zw||^2 / 2n + alpha |w|_1) over a log-spaced path, each started from the last."""
    zz, zy, _, _ = standardized_problem(m)
    highest = float(np.max(np.abs(zy / m.n)))
    w, out = np.zeros(len(zy)), []
    for alpha in np.logspace(math.log10(highest), math.log10(highest * ratio), n_alphas):
        w = coordinate_descent(zz / m.n, zy / m.n, w, float(alpha))
        out.append((float(alpha), w))
    return out


def elastic_net(m: Moments, alpha: float, l1_share: float) -> tuple[float, np.ndarray]:
    """Intercept and coefficients on standardised features under a mixed absolute and squared penalty.

    Minimises ||y - b - Zw||^2 / 2n + alpha (l1_share |w|_1 + (1 - l1_share) |w|^2 / 2);
    the intercept isn't penalised, so it is the label's mean.
    """
    zz, zy, _, _ = standardized_problem(m)
    return m.y_mean, coordinate_descent(zz / m.n, zy / m.n, np.zeros(len(zy)), alpha * l1_share, alpha * (1 - l1_share))


def gradient_descent(m: Moments, rule: str = "batch", rate: float = 0.05, epochs: int = 50, beta: float = 0.3, decay: float = 0.99, eps: float = 1e-8):
    """Full-batch updates of J = ||Xw - y||^2 / 2n from zero weights; yields (epoch, cost, w).

    Rules: ``batch`` (w -= rate g), ``momentum`` (v = beta v - rate g;
    w += v), ``nesterov`` (g taken at w + beta v), ``rmsprop``
    (s = decay s + (1 - decay) g^2; w -= rate g / (eps + sqrt(s))).
    """
    n = m.n
    w = np.zeros(len(m.xty))
    v = np.zeros_like(w)
    s = np.zeros_like(w)

    def grad(at):
        return (m.xtx @ at - m.xty) / n

    def cost(at):
        return float((at @ m.xtx @ at - 2 * at @ m.xty + m.yty) / (2 * n))

    for epoch in range(1, epochs + 1):
        if rule == "batch":
            w = w - rate * grad(w)
        elif rule == "momentum":
            v = beta * v - rate * grad(w)
            w = w + v
        elif rule == "nesterov":
            v = beta * v - rate * grad(w + beta * v)
            w = w + v
        elif rule == "rmsprop":
            g = grad(w)
            s = decay * s + (1 - decay) * g * g
            w = w - rate * g / (eps + np.sqrt(s))
        else:
            raise ValueError(f"unknown rule {rule!r}")
        yield epoch, cost(w), w.copy()


def minibatch_descent(batches: Sequence[Moments], rate: float, epochs: int) -> Iterator[tuple[int, float, np.ndarray]]:
    """Stochastic gradient steps from zero weights, one for each batch in order; yields (epoch, cost over all rows, weights).

    A batch's mean gradient is a function of its moments, so the rows are read once
    for any number of epochs.
    """
    whole, w = total_moments(batches), np.zeros(len(batches[0].xty))
    for epoch in range(1, epochs + 1):
        for m in batches:
            w = w - rate * (m.xtx @ w - m.xty) / m.n
        yield epoch, float((w @ whole.xtx @ w - 2 * w @ whole.xty + whole.yty) / (2 * whole.n)), w


def principal_axes(cov: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (descending) and unit eigenvectors as columns, each signed so its largest loading is positive."""
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1]
    vals, vecs = vals[order], vecs[:, order]
    for j in range(vecs.shape[1]):
        k = np.argmax(np.abs(vecs[:, j]))
        if vecs[k, j] < 0:
            vecs[:, j] = -vecs[:, j]
    return vals, vecs
