"""Time-series diagnostics per shop: ADF stationarity test and variance inflation factors.

Both run per shop on the daily feature rows (one row per day, a few thousand
per shop at most). VIF needs only the 10 x 10 Gram matrix of the features,
which one distributed aggregate produces; the small inversions run per shop
in ``applyInPandas`` on that one row. The ADF regression is fitted per shop
and series in ``applyInPandas`` on the shop's day rows.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.shipping import ensure_library_on_workers

ADF_SERIES = [("Raw Revenue", "revenue"), ("First-Order Diff", "revenue_diff1"), ("Seasonal Diff (7)", "revenue_diff7")]
ADF_MIN_ROWS = 20

# MacKinnon (1994) approximate p-value surface, regression with a constant, one variable:
# bounds of the test statistic, the switch point, and the small-p and large-p polynomial coefficients.
TAU_MAX_C = 2.74
TAU_MIN_C = -18.83
TAU_STAR_C = -1.61
TAU_SMALL_P_C = (2.1659, 1.4412, 0.038269)
TAU_LARGE_P_C = (1.7339, 0.93202, -0.12745, -0.010368)

# MacKinnon (2010) critical values, constant case, one variable: c0 + c1/T + c2/T^2 + c3/T^3.
CRIT_1PCT_C = (-3.43035, -6.5393, -16.786, -79.433)
CRIT_5PCT_C = (-2.86154, -2.8903, -4.234, -40.040)

VIF_FEATURES = [
    "lag_1", "lag_7", "lag_14", "sin_dow", "cos_dow", "sin_month", "cos_month", "is_weekend",
    "rolling_mean_7", "rolling_std_7",
]


def _round(x: float | None, digits: int) -> float | None:
    if x is None or not np.isfinite(x):
        return None
    return float(np.round(x, digits))


def mackinnon_p(stat: float) -> float:
    if stat > TAU_MAX_C:
        return 1.0
    if stat < TAU_MIN_C:
        return 0.0
    coef = TAU_SMALL_P_C if stat <= TAU_STAR_C else TAU_LARGE_P_C
    z = sum(c * stat**i for i, c in enumerate(coef))
    return 0.5 * (1.0 + math.erf(z / math.sqrt(2.0)))


def mackinnon_crit(coef: tuple[float, ...], nobs: int) -> float:
    return sum(c / nobs**i for i, c in enumerate(coef))


def _ols(y: np.ndarray, x: np.ndarray):
    """Least squares: (coefficients, residual sum of squares, X'X inverse) or None if singular."""
    if np.linalg.matrix_rank(x) < x.shape[1]:
        return None
    xtx_inv = np.linalg.inv(x.T @ x)
    beta = xtx_inv @ (x.T @ y)
    resid = y - x @ beta
    return beta, float(resid @ resid), xtx_inv


def _aic(ssr: float, n: int, k: int) -> float:
    llf = -n / 2.0 * (math.log(2 * math.pi) + math.log(ssr / n) + 1.0)
    return -2.0 * llf + 2.0 * k


def _design(x: np.ndarray, lags: int):
    """Target Δx_t and regressors [x_{t-1}, Δx_{t-1..t-lags}] over the usable rows."""
    dx = np.diff(x)
    nobs = len(dx) - lags
    level = x[-nobs - 1:-1]
    cols = [level] + [dx[lags - j: lags - j + nobs] for j in range(1, lags + 1)]
    return dx[-nobs:], np.column_stack(cols), nobs


def adf(x: np.ndarray) -> dict:
    """ADF test with a constant; lag count by AIC on a common sample, then refitted."""
    n = len(x)
    maxlag = int(math.ceil(12.0 * (n / 100.0) ** 0.25))
    maxlag = min(n // 2 - 2, maxlag)
    if maxlag < 0:
        return {}
    y, regs, nobs = _design(x, maxlag)
    full = np.column_stack([np.ones(nobs), regs])
    best = None
    for lag in range(0, maxlag + 1):
        fit = _ols(y, full[:, : 2 + lag])
        if fit is None:
            continue
        aic = _aic(fit[1], nobs, 2 + lag)
        if best is None or aic < best[0]:
            best = (aic, lag)
    if best is None:
        return {}
    lag = best[1]
    y, regs, nobs = _design(x, lag)
    design = np.column_stack([regs, np.ones(nobs)])
    fit = _ols(y, design)
    if fit is None or nobs <= design.shape[1]:
        return {}
    beta, ssr, xtx_inv = fit
    sigma2 = ssr / (nobs - design.shape[1])
    stat = beta[0] / math.sqrt(sigma2 * xtx_inv[0, 0])
    p = mackinnon_p(stat)
    return {
        "used_lag": lag, "nobs": nobs, "adf_stat": _round(stat, 4), "p_value": _round(p, 6),
        "critical_1pct": _round(mackinnon_crit(CRIT_1PCT_C, nobs), 4),
        "critical_5pct": _round(mackinnon_crit(CRIT_5PCT_C, nobs), 4),
        "stationary": bool(np.round(p, 6) < 0.05),
    }


ADF_SCHEMA = (
    "shop_id long, series string, used_lag int, nobs int, adf_stat double, p_value double, "
    "critical_1pct double, critical_5pct double, stationary boolean"
)


def _adf_shop(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("day")
    shop = int(pdf["shop_id"].iloc[0])
    rows = []
    for name, col in ADF_SERIES:
        values = pdf[col].to_numpy(dtype=float)
        result = adf(values) if len(values) >= ADF_MIN_ROWS else {}
        rows.append({"shop_id": shop, "series": name, **{k: result.get(k) for k in
                     ["used_lag", "nobs", "adf_stat", "p_value", "critical_1pct", "critical_5pct", "stationary"]}})
    out = pd.DataFrame(rows)
    for c in ["used_lag", "nobs"]:
        out[c] = out[c].astype("Int32")
    out["stationary"] = out["stationary"].astype("boolean")
    return out


def adf_test(features: DataFrame) -> DataFrame:
    """ADF statistic, p-value and critical values per shop for three revenue series."""
    ensure_library_on_workers(features.sparkSession)
    rows = features.select("shop_id", "day", *[c for _, c in ADF_SERIES])
    return rows.groupBy("shop_id").applyInPandas(_adf_shop, ADF_SCHEMA)


def gram_matrix(features: DataFrame, names: list[str] = VIF_FEATURES) -> DataFrame:
    """Per shop, the sums of products of every feature pair: one partial-aggregated pass."""
    sums = [
        F.sum(F.col(a).cast("double") * F.col(b).cast("double")).alias(f"g_{i}_{j}")
        for i, a in enumerate(names) for j, b in enumerate(names) if j >= i
    ]
    return features.groupBy("shop_id").agg(*sums)


VIF_SCHEMA = "shop_id long, feature string, vif double, status string, vif_rank int"


def vif_from_gram(g: np.ndarray) -> list[float | None]:
    """VIF_j = G_jj x (G^-1)_jj: the uncentred R^2 of feature j on the others, no constant."""
    k = g.shape[0]
    size = np.sqrt(np.diag(g))
    if not (size > 0).all():
        return [None] * k
    scaled = g / np.outer(size, size)  # features of any unit weigh the same in the rank test
    if np.linalg.matrix_rank(scaled, tol=1e-12) < k:
        return [None] * k
    return [_round(float(v), 2) for v in np.diag(np.linalg.inv(scaled))]


def _vif_shop(pdf: pd.DataFrame) -> pd.DataFrame:
    names = VIF_FEATURES
    out = []
    for _, row in pdf.iterrows():
        k = len(names)
        g = np.zeros((k, k))
        for i in range(k):
            for j in range(i, k):
                g[i, j] = g[j, i] = row[f"g_{i}_{j}"]
        vifs = vif_from_gram(g)
        order = sorted(range(k), key=lambda j: (vifs[j] is None, -(vifs[j] or 0.0), names[j]))
        rank = {j: r + 1 for r, j in enumerate(order)}
        for j, name in enumerate(names):
            v = vifs[j]
            status = None if v is None else ("OK" if v < 5 else "Moderate" if v < 10 else "HIGH")
            out.append({"shop_id": int(row["shop_id"]), "feature": name, "vif": v, "status": status,
                        "vif_rank": rank[j]})
    return pd.DataFrame(out, columns=["shop_id", "feature", "vif", "status", "vif_rank"])


def vif(features: DataFrame) -> DataFrame:
    """VIF of ten model features per shop with OK / Moderate / HIGH bands."""
    ensure_library_on_workers(features.sparkSession)
    return gram_matrix(features).groupBy("shop_id").applyInPandas(_vif_shop, VIF_SCHEMA)
