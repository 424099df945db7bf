"""Linear fare models solved from distributed moments.

One aggregation pass computes n, sums, the cross-product matrix Z'Z and Z'y
of the (standardised) training rows; the executors do all the row work and
the Spark driver solves 16 x 16 systems. Ordinary least squares takes the
minimum-norm solution, ridge the closed form, lasso cyclic coordinate descent
on the Gram matrix. The ridge penalty search uses the exact leave-one-out
shortcut (residual / (1 - leverage)) computed for all candidates in one more
pass; the lasso search gets every fold's moments from one ``groupBy(fold)``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareflow.config import FEATURE_COLUMNS, TARGET_COLUMN, penalty_grid


@dataclass
class Moments:
    """Sufficient statistics of a linear least-squares problem."""

    n: float
    sum_z: np.ndarray  # (p,)
    sum_y: float
    zz: np.ndarray  # (p, p)
    zy: np.ndarray  # (p,)
    yy: float

    def __add__(self, other: "Moments") -> "Moments":
        return Moments(
            self.n + other.n,
            self.sum_z + other.sum_z,
            self.sum_y + other.sum_y,
            self.zz + other.zz,
            self.zy + other.zy,
            self.yy + other.yy,
        )

    def __sub__(self, other: "Moments") -> "Moments":
        return Moments(
            self.n - other.n,
            self.sum_z - other.sum_z,
            self.sum_y - other.sum_y,
            self.zz - other.zz,
            self.zy - other.zy,
            self.yy - other.yy,
        )

    def centered(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
        """(centered Gram, centered Z'y, feature means, target mean)."""
        mu = self.sum_z / self.n
        ybar = self.sum_y / self.n
        gram = self.zz - self.n * np.outer(mu, mu)
        cvec = self.zy - self.n * mu * ybar
        return gram, cvec, mu, ybar


def _partial_moments(cols: Sequence[str], target: str, group: str | None):
    """mapInPandas function: per Arrow batch, the moments as (group, index, value) rows.

    Each batch contributes n, sum z, sum y, Z'Z (upper triangle), Z'y and y'y,
    computed with NumPy; Spark then sums the partials per index.
    """
    p = len(cols)
    iu = np.triu_indices(p)

    def fn(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            groups = pdf.groupby(group, sort=False) if group else [(0, pdf)]
            for g, part in groups:
                z = part[list(cols)].to_numpy(dtype=float)
                y = part[target].to_numpy(dtype=float)
                vals = np.concatenate(
                    [
                        [float(len(part)), y.sum(), y @ y],
                        z.sum(axis=0),
                        z.T @ y,
                        (z.T @ z)[iu],
                    ]
                )
                yield pd.DataFrame({"g": int(g), "i": np.arange(len(vals)), "v": vals})

    return fn


def _moments_from_vector(vals: np.ndarray, p: int) -> Moments:
    iu = np.triu_indices(p)
    zz = np.zeros((p, p))
    zz[iu] = vals[3 + 2 * p :]
    zz = zz + np.triu(zz, 1).T
    return Moments(
        n=vals[0], sum_z=vals[3 : 3 + p], sum_y=vals[1], zz=zz, zy=vals[3 + p : 3 + 2 * p], yy=vals[2]
    )


def _collect_moments(df: DataFrame, cols: Sequence[str], target: str, group: str | None) -> dict:
    p = len(cols)
    size = 3 + 2 * p + p * (p + 1) // 2
    src = df.select(*( [group] if group else [] ), *cols, target)
    rows = (
        src.mapInPandas(_partial_moments(cols, target, group), "g long, i long, v double")
        .groupBy("g", "i")
        .agg(F.sum("v").alias("v"))
        .collect()
    )
    vecs: dict = {}
    for r in rows:
        vecs.setdefault(r["g"], np.zeros(size))[r["i"]] = r["v"]
    return {g: _moments_from_vector(v, p) for g, v in vecs.items()}


def compute_moments(
    df: DataFrame, cols: Sequence[str] = FEATURE_COLUMNS, target: str = TARGET_COLUMN
) -> Moments:
    """Moments of ``df``: partial sums per Arrow batch on the executors, then a sum."""
    got = _collect_moments(df, cols, target, None)
    p = len(cols)
    return got.get(0, _moments_from_vector(np.zeros(3 + 2 * p + p * (p + 1) // 2), p))


def grouped_moments(
    df: DataFrame, group: str, cols: Sequence[str] = FEATURE_COLUMNS, target: str = TARGET_COLUMN
) -> dict:
    """Moments per (integer) value of ``group`` in one pass."""
    return _collect_moments(df, cols, target, group)


@dataclass
class LinearFit:
    """Coefficients of a fitted linear model on its input columns."""

    columns: tuple[str, ...]
    weights: np.ndarray
    intercept: float
    alpha: float | None = None

    @property
    def zero_count(self) -> int:
        return int(np.sum(self.weights == 0.0))

    def terms(self) -> list[tuple[int, str, float]]:
        out = [(i + 1, c, float(w)) for i, (c, w) in enumerate(zip(self.columns, self.weights))]
        out.append((len(out) + 1, "intercept", float(self.intercept)))
        return out


def fit_ols(m: Moments, columns: Sequence[str] = FEATURE_COLUMNS) -> LinearFit:
    """Least squares with an unpenalised intercept; minimum-norm when collinear."""
    gram, cvec, mu, ybar = m.centered()
    w = np.linalg.pinv(gram, rcond=1e-12, hermitian=True) @ cvec
    return LinearFit(tuple(columns), w, float(ybar - mu @ w), alpha=0.0)


def fit_ridge(m: Moments, alpha: float, columns: Sequence[str] = FEATURE_COLUMNS) -> LinearFit:
    """Minimise sum (y - b - z.w)^2 + alpha |w|^2, intercept unpenalised."""
    gram, cvec, mu, ybar = m.centered()
    p = gram.shape[0]
    if alpha == 0:
        return fit_ols(m, columns)
    w = np.linalg.solve(gram + alpha * np.eye(p), cvec)
    return LinearFit(tuple(columns), w, float(ybar - mu @ w), alpha=float(alpha))


def fit_lasso(
    m: Moments,
    alpha: float,
    columns: Sequence[str] = FEATURE_COLUMNS,
    tol: float = 1e-13,
    max_iter: int = 200_000,
    start: np.ndarray | None = None,
) -> LinearFit:
    """Minimise (1 / 2n) sum (y - b - z.w)^2 + alpha |w|_1 by coordinate descent.

    Works on the centered Gram matrix, so each sweep costs O(p^2) regardless
    of the row count. Soft-thresholding gives exact zeros.
    """
    gram, cvec, mu, ybar = m.centered()
    n = m.n
    a = gram / n
    b = cvec / n
    p = a.shape[0]
    w = np.zeros(p) if start is None else np.array(start, dtype=float)
    for _ in range(max_iter):
        max_delta = 0.0
        for j in range(p):
            if a[j, j] <= 0:
                if w[j] != 0:
                    max_delta = max(max_delta, abs(w[j]))
                w[j] = 0.0
                continue
            rho = b[j] - a[j] @ w + a[j, j] * w[j]
            new = np.sign(rho) * max(abs(rho) - alpha, 0.0) / a[j, j]
            max_delta = max(max_delta, abs(new - w[j]))
            w[j] = new
        if max_delta <= tol * max(1.0, float(np.max(np.abs(w)))):
            break
    else:
        raise RuntimeError(f"lasso with penalty {alpha} still moves by {max_delta} after {max_iter} sweeps")
    return LinearFit(tuple(columns), w, float(ybar - mu @ w), alpha=float(alpha))


def squared_error_from_moments(fit: LinearFit, m: Moments) -> float:
    """sum (y - b - z.w)^2 over the rows summarised by ``m``, without touching rows."""
    w, b = fit.weights, fit.intercept
    return float(
        m.yy
        - 2 * b * m.sum_y
        - 2 * w @ m.zy
        + m.n * b * b
        + 2 * b * (w @ m.sum_z)
        + w @ m.zz @ w
    )


# ---------------------------------------------------------------- penalty searches


def ridge_loo_search(
    train: DataFrame,
    alphas: Sequence[float] | None = None,
    columns: Sequence[str] = FEATURE_COLUMNS,
    target: str = TARGET_COLUMN,
    moments: Moments | None = None,
) -> pd.DataFrame:
    """Leave-one-out MSE of ridge for every candidate penalty (exact, two passes).

    With G = V diag(lam) V' the centered Gram matrix and p = V'(z - mean),
    a row's leverage is 1/n + sum_k p_k^2 / (lam_k + alpha) and its
    leave-one-out error is e / (1 - leverage), e being the full-fit residual.
    The second pass evaluates this on the executors with NumPy over Arrow
    batches for all penalties at once and returns one partial sum per
    penalty and batch.
    """
    alphas = list(alphas) if alphas is not None else penalty_grid()
    m = moments if moments is not None else compute_moments(train, columns, target)
    gram, _, mu, _ = m.centered()
    lam, vecs = np.linalg.eigh(gram)
    fits = [fit_ridge(m, a, columns) for a in alphas]
    wmat = np.stack([f.weights for f in fits])  # (K, p)
    bvec = np.array([f.intercept for f in fits])  # (K,)
    inv = 1.0 / (lam[None, :] + np.asarray(alphas)[:, None])  # (K, p)
    n = m.n
    cols = list(columns)

    def partial_sums(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            z = pdf[cols].to_numpy(dtype=float)
            y = pdf[target].to_numpy(dtype=float)
            proj = (z - mu) @ vecs  # (rows, p)
            lev = 1.0 / n + (proj * proj) @ inv.T  # (rows, K)
            resid = y[:, None] - bvec[None, :] - z @ wmat.T  # (rows, K)
            loo = resid / (1.0 - lev)
            yield pd.DataFrame({"k": np.arange(len(alphas)), "sse": (loo * loo).sum(axis=0)})

    sums = (
        train.select(*cols, target)
        .mapInPandas(partial_sums, "k long, sse double")
        .groupBy("k")
        .agg(F.sum("sse").alias("sse"))
        .collect()
    )
    by_k = {r["k"]: r["sse"] for r in sums}
    table = pd.DataFrame(
        {"k": range(len(alphas)), "alpha": alphas, "loo_mse": [by_k[k] / n for k in range(len(alphas))]}
    )
    best = min(range(len(alphas)), key=lambda k: (table.loo_mse[k], alphas[k]))
    table["chosen"] = [k == best for k in range(len(alphas))]
    return table


def lasso_cv_search(
    train: DataFrame,
    fold_col: str = "fold",
    alphas: Sequence[float] | None = None,
    columns: Sequence[str] = FEATURE_COLUMNS,
    target: str = TARGET_COLUMN,
) -> pd.DataFrame:
    """K-fold cross-validated MSE of lasso for every candidate penalty.

    Fold moments come from one ``groupBy(fold)``; a fold's training moments
    are the total minus its own, and its validation error is evaluated from
    its moments, so the candidates x folds fits never rescan the rows.
    """
    alphas = list(alphas) if alphas is not None else penalty_grid()
    per_fold = grouped_moments(train, fold_col, columns, target)
    total = None
    for mm in per_fold.values():
        total = mm if total is None else Moments(
            total.n + mm.n, total.sum_z + mm.sum_z, total.sum_y + mm.sum_y,
            total.zz + mm.zz, total.zy + mm.zy, total.yy + mm.yy,
        )
    folds = sorted(per_fold)
    errs = {k: [] for k in range(len(alphas))}
    # Walk each fold's penalty path from the largest penalty down, warm-starting
    # coordinate descent from the previous solution.
    path = sorted(range(len(alphas)), key=lambda k: -alphas[k])
    for f in folds:
        val = per_fold[f]
        part = total - val
        w = None
        for k in path:
            fit = fit_lasso(part, alphas[k], columns, start=w)
            w = fit.weights
            errs[k].append(squared_error_from_moments(fit, val) / val.n)
    cv = [float(np.mean(errs[k])) for k in range(len(alphas))]
    table = pd.DataFrame({"k": range(len(alphas)), "alpha": alphas, "cv_mse": cv})
    best = min(range(len(alphas)), key=lambda k: (cv[k], -alphas[k]))
    table["chosen"] = [k == best for k in range(len(alphas))]
    return table
