"""Forecasting per shop: additive Holt-Winters, model errors and the winning model.

Each shop's daily series (one value per day) is fitted in ``applyInPandas``. For given
smoothing parameters the best start values follow from a linear problem, so only the
three parameters are searched, many at once as numpy vectors. The search begins with
the baseline parameters (0.2, 0.1, 0.1) among others, so the fit is never worse.
"""

from __future__ import annotations

import itertools

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.functions.shipping import ensure_library_on_workers

HORIZON = 14
MAX_PERIOD = 7
BASELINE = (0.2, 0.1, 0.1)
WIDE_GRID = (0.0, 0.1, 0.3, 0.6, 1.0)
FIRST_STEP, LAST_STEP = 0.1, 0.02
#: Numbers that a fit holds at once.
FIT_NUMBERS = 4_000_000

HW_SCHEMA = (
    "shop_id long, day date, kind string, actual double, value double, hw_ok boolean, alpha double, "
    "beta double, gamma double, level0 double, trend0 double, season0 array<double>"
)


def start_values(y: np.ndarray, m: int) -> tuple[float, float, np.ndarray]:
    level0 = float(np.mean(y[:m]))
    trend0 = float((np.mean(y[m:2 * m]) - level0) / m)
    return level0, trend0, y[:m] - level0


def hw_steps(y: np.ndarray, m: int, a, b, g, level0: float, trend0: float, season0: np.ndarray):
    """Run the recursions for vectors of (a, b, g); yields the fitted values of each day, then the end state.

    Sales and start values may be one for all vectors or one for each.
    """
    a, b, g = (np.atleast_1d(np.asarray(v, dtype=float)) for v in (a, b, g))
    level, trend = np.zeros(len(a)) + level0, np.zeros(len(a)) + trend0
    season = np.zeros((m, len(a))) + season0.reshape(m, -1)  # row t mod m holds the season of day t
    into_trend, into_season = a * b, g * (1 - a)  # the same recursions, written as corrections by the error
    for t, obs in enumerate(y):
        before, seasonal = level + trend, season[t % m]
        fitted = before + seasonal
        yield fitted
        error = obs - fitted
        level = before + a * error
        trend = trend + into_trend * error
        season[t % m] = seasonal + into_season * error
    yield level, trend, np.roll(season, -(len(y) % m), axis=0)


def hw_run(y: np.ndarray, m: int, a: float, b: float, g: float, level0: float, trend0: float, season0: np.ndarray):
    """Fitted values of one parameter set, and the level, trend and next seasons after the last day."""
    *fitted, (level, trend, season) = hw_steps(y, m, a, b, g, level0, trend0, season0)
    return np.array([f[0] for f in fitted]), float(level[0]), float(trend[0]), season[:, 0]


def _best_starts(y: np.ndarray, m: int, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every (alpha, beta, gamma): the start values with the least squared error, and that error.

    Fitted values are linear in the start values. So one run with zero starts and
    one with each start value at 1 and no sales give the least-squares problem.
    """
    wide, n = m + 3, len(y)
    starts = np.empty((len(points), m + 2))
    errors = np.full(len(points), np.inf)
    together = max(1, FIT_NUMBERS // (n * wide))
    for at in range(0, len(points), together):
        part = points[at : at + together]
        a, b, g = (np.repeat(part[:, k], wide) for k in range(3))
        unit = np.tile(np.eye(wide)[1:], len(part))  # row k: start value k is 1 in column k + 1 of each point
        sales = np.tile(np.eye(wide)[0], len(part))
        with np.errstate(over="ignore", invalid="ignore"):
            *fitted, _ = hw_steps(y[:, None] * sales, m, a, b, g, unit[0], unit[1], unit[2:])
        runs = np.array(fitted).reshape(n, len(part), wide).transpose(1, 0, 2)
        sound = np.flatnonzero(np.isfinite(runs).all(axis=(1, 2)))
        rest, effect = y - runs[sound, :, 0], runs[sound, :, 1:]
        turned = effect.transpose(0, 2, 1)
        best = np.linalg.pinv(turned @ effect, hermitian=True) @ (turned @ rest[:, :, None])
        starts[at + sound], errors[at + sound] = best[:, :, 0], ((rest - (effect @ best)[:, :, 0]) ** 2).sum(axis=1)
    return starts, errors


def fit_holt_winters(y: np.ndarray, m: int):
    """Fit (alpha, beta, gamma) and the start values together by the sum of squared one-step errors.

    From the best point of a wide grid, which holds the baseline parameters, the
    search moves to the best neighbour and halves its step where there is none.
    """
    points = np.array([BASELINE, *itertools.product(WIDE_GRID, repeat=3)])
    around, step = np.array([p for p in itertools.product((-1, 0, 1), repeat=3) if any(p)]), FIRST_STEP
    best, best_start, least = None, None, np.finfo(float).max
    while step >= LAST_STEP:
        starts, errors = _best_starts(y, m, points)
        k = int(np.argmin(errors))
        if errors[k] < least * (1 - 1e-9):
            best, best_start, least = points[k], starts[k], errors[k]
        else:
            step /= 2
        points = np.unique(np.clip(best + step * around, 0.0, 1.0), axis=0)
    return tuple(map(float, best)), float(best_start[0]), float(best_start[1]), best_start[2:]


def _spread(df: DataFrame, *keys: str) -> DataFrame:
    """Rows by key over all shuffle partitions: fits cost far more than their few bytes let Spark expect."""
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


PARAMETERS = ["hw_ok", "alpha", "beta", "gamma", "level0", "trend0", "season0"]


def fit_and_forecast(y: np.ndarray, m: int, horizon: int):
    """Best parameters, start values (level, trend, seasons), fitted values and forecast of one series."""
    (a, b, g), level0, trend0, season0 = fit_holt_winters(y, m)
    fitted, level, trend, season = hw_run(y, m, a, b, g, level0, trend0, season0)
    ahead = np.arange(1, horizon + 1)
    return (a, b, g), level0, trend0, season0, fitted, level + ahead * trend + season[(ahead - 1) % m]


def fit_series(days: np.ndarray, y: np.ndarray, horizon: int, max_period: int) -> pd.DataFrame:
    """Fitted values of a daily series and its forecast; without a fit, days with null values."""
    m = min(max_period, len(y) // 2)
    if m < 2:
        out = pd.DataFrame({"day": days, "kind": "fitted", "actual": y, "value": np.nan})
        return out.assign(**{**dict.fromkeys(PARAMETERS), "hw_ok": False})
    (a, b, g), level0, trend0, season0, fitted, forecast = fit_and_forecast(y, m, horizon)
    ahead = np.arange(1, horizon + 1)
    out = pd.DataFrame({
        "day": np.concatenate([days, [days[-1] + pd.Timedelta(days=int(h)) for h in ahead]]),
        "kind": ["fitted"] * len(y) + ["forecast"] * horizon,
        "actual": np.concatenate([y, np.full(horizon, np.nan)]), "value": np.concatenate([fitted, forecast]),
    })
    return out.assign(hw_ok=True, alpha=a, beta=b, gamma=g, level0=level0, trend0=trend0, season0=[season0.tolist()] * len(out))


def _series_of(pdf: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    pdf = pdf.sort_values("day")
    return pd.to_datetime(pdf["day"]).dt.date.to_numpy(), pdf["revenue"].to_numpy(dtype=float)


def holt_winters(daily: DataFrame) -> DataFrame:
    """Fitted values and a 14-day forecast per shop; hw_ok false when the series is too short."""
    ensure_library_on_workers(daily.sparkSession)

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        out = fit_series(*_series_of(pdf), HORIZON, MAX_PERIOD)
        return out.assign(shop_id=int(pdf["shop_id"].iloc[0]))[["shop_id", "day", "kind", "actual", "value", *PARAMETERS]]

    return _spread(daily.select("shop_id", "day", "revenue"), "shop_id").groupBy("shop_id").applyInPandas(fit, HW_SCHEMA)


REQUEST_DEFAULTS = {"forecast_days": 14, "ema_span": 7, "seasonal_period": 7}
MIN_DAYS = 3
ANSWER_COLUMNS = ["day", "kind", "actual", "sma", "ema", "hw", *PARAMETERS]


def check_requests(requests: DataFrame, daily: DataFrame) -> DataFrame:
    """Forecast requests with their defaults filled in, and ``reason`` where one can't be answered."""
    days = daily.groupBy("shop_id").agg(F.count(F.lit(1)).alias("_days"))
    filled = requests.join(days, "shop_id", "left").withColumns({c: F.coalesce(c, F.lit(v)) for c, v in REQUEST_DEFAULTS.items()})
    reason = F.when(F.least(*REQUEST_DEFAULTS) < 1, "days, span and period must be at least 1").when(
        F.coalesce("_days", F.lit(0)) < MIN_DAYS, f"at least {MIN_DAYS} days of sales are needed"
    )
    return filled.withColumn("reason", reason).drop("_days")


def answer_requests(requests: DataFrame, daily: DataFrame, sma_window: int = 7) -> DataFrame:
    """History, moving averages, Holt-Winters fit and forecast for every request that can be answered.

    ``requests`` are rows of ``check_requests``. Each set of parameters is computed
    once per shop, however many requests share it.
    """
    ensure_library_on_workers(daily.sparkSession)
    keys = ["shop_id", *REQUEST_DEFAULTS]

    def answer(pdf: pd.DataFrame) -> pd.DataFrame:
        shop_id, horizon, span, period = (int(pdf[c].iloc[0]) for c in keys)
        days, y = _series_of(pdf)
        out = fit_series(days, y, horizon, period).rename(columns={"value": "hw"})
        history, revenue = out["kind"] == "fitted", pd.Series(y)
        out["kind"] = np.where(history, "history", "forecast")
        out["sma"] = revenue.rolling(sma_window, min_periods=1).mean().reindex(out.index)
        out["ema"] = revenue.ewm(span=span, adjust=False).mean().reindex(out.index)
        return out.assign(shop_id=shop_id, forecast_days=horizon, ema_span=span, seasonal_period=period)[[*keys, *ANSWER_COLUMNS]]

    asked = requests.filter("reason IS NULL")
    series = asked.select(*keys).distinct().join(daily.select("shop_id", "day", "revenue"), "shop_id")
    answers = _spread(series, *keys).groupBy(*keys).applyInPandas(answer, (
        "shop_id long, forecast_days int, ema_span int, seasonal_period int, day date, kind string, actual double, sma double, ema double, "
        "hw double, hw_ok boolean, alpha double, beta double, gamma double, level0 double, trend0 double, season0 array<double>"
    ))
    return asked.select("request_id", *keys).join(answers, keys).select("request_id", "day", "shop_id", *ANSWER_COLUMNS[1:])


def request_errors(answers: DataFrame) -> DataFrame:
    """Mean absolute error of each model per request."""
    history = answers.filter("kind = 'history'")
    return history.groupBy("request_id").agg(*[F.avg(F.abs(F.col("actual") - F.col(c))).alias(f"mae_{c}") for c in ("sma", "ema", "hw")])


def model_mae(daily: DataFrame, sma: DataFrame, ema: DataFrame, hw: DataFrame, min_days: int = 3):
    """(accepted, rejected): MAE of SMA, EMA(7) and Holt-Winters per shop with at least min_days days."""
    days = daily.groupBy("shop_id").agg(F.count(F.lit(1)).cast("int").alias("days"))
    errors = (
        sma.select("shop_id", "day", F.abs(F.col("revenue") - F.col("sma")).alias("e_sma"))
        .join(ema.select("shop_id", "day", F.abs(F.col("revenue") - F.col("ema_7")).alias("e_ema")), ["shop_id", "day"])
        .groupBy("shop_id").agg(F.avg("e_sma").alias("mae_sma"), F.avg("e_ema").alias("mae_ema"))
    )
    hw_err = hw.filter(F.col("kind") == "fitted").groupBy("shop_id").agg(
        F.avg(F.when(F.col("hw_ok"), F.abs(F.col("actual") - F.col("value")))).alias("mae_hw")
    )
    joined = days.join(errors, "shop_id").join(hw_err, "shop_id", "left")
    accepted = joined.filter(F.col("days") >= min_days).select("shop_id", "days", "mae_sma", "mae_ema", "mae_hw")
    rejected = joined.filter(F.col("days") < min_days).select(
        "shop_id", "days", F.lit(f"At least {min_days} days of data are needed").alias("reason")
    )
    return accepted, rejected


MODEL_ORDER = [("SMA", "mae_sma"), ("EMA", "mae_ema"), ("Holt-Winters", "mae_hw")]


def model_winner(mae: DataFrame) -> DataFrame:
    """The model with the smallest non-null MAE per shop; ties go to SMA, then EMA."""
    candidates = F.array(*[
        F.struct(F.col(col).alias("mae"), F.lit(i).alias("order"), F.lit(name).alias("model"))
        for i, (name, col) in enumerate(MODEL_ORDER)
    ])
    known = F.filter(candidates, lambda c: c["mae"].isNotNull())
    best = F.array_min(known)
    return mae.select("shop_id", best["model"].alias("winner"), best["mae"].alias("best_mae"))


BACKTEST_SCHEMA = (
    "shop_id long, day date, cutoff date, actual double, sma double, ema double, hw double, hw_ok boolean, alpha double, "
    "beta double, gamma double, level0 double, trend0 double, season0 array<double>"
)


#: The search's points lie on a lattice with this many steps from 0 to 1, the last search step being one of them.
LATTICE = 40
#: Fits that are searched together.
FITS_TOGETHER = 2_000


def _lattice_codes(points: np.ndarray) -> np.ndarray:
    return points @ np.array([(LATTICE + 1) ** 2, LATTICE + 1, 1])


def _lattice_points(codes: np.ndarray) -> np.ndarray:
    return np.stack(np.unravel_index(codes, (LATTICE + 1,) * 3), axis=-1)


def _least_errors(sales: np.ndarray, m: int, series: np.ndarray, known: np.ndarray, fit: np.ndarray, codes: np.ndarray):
    """Each fit's best among its points: code, squared error and the normal equations of its start values.

    Point ``codes[i]`` is tried for fit ``fit[i]``, which knows the first ``known`` days of its
    series. One run over a whole series serves all its fits, since sums up to a day are sums of a prefix.
    """
    n, wide = len(sales), m + 2
    best, least = np.zeros(len(series), np.int64), np.full(len(series), np.inf)
    grams, moments = np.zeros((len(series), wide, wide)), np.zeros((len(series), wide))
    order = np.argsort(codes, kind="stable")
    fit, codes = fit[order], codes[order]
    runs, run = np.unique(codes * sales.shape[1] + series[fit], return_inverse=True)  # one per point and series
    of_point, of_series = np.divmod(runs, sales.shape[1])
    points, first = np.unique(of_point, return_index=True)
    first = np.append(first, len(runs))
    numbers = np.append(0, np.cumsum(wide * (wide + 1) + np.diff(first) * (wide + 1))) * n
    i = 0
    while i < len(points):
        j = max(i + 1, int(np.searchsorted(numbers, numbers[i] + 2 * FIT_NUMBERS, side="right")) - 1)
        mine, count = slice(first[i], first[j]), j - i
        a, b, g = (_lattice_points(np.append(np.repeat(points[i:j], wide), of_point[mine])) / LATTICE).T
        unit = np.concatenate([np.tile(np.eye(wide), count), np.zeros((wide, first[j] - first[i]))], axis=1)
        own = sales[:, of_series[mine]]
        with np.errstate(all="ignore"):
            *fitted, _ = hw_steps(np.concatenate([np.zeros((n, count * wide)), own], axis=1), m, a, b, g, unit[0], unit[1], unit[2:])
            fitted = np.array(fitted)
            effect, rest = fitted[:, : count * wide].reshape(n, count, wide), own - fitted[:, count * wide :]
            gram = np.cumsum(effect[:, :, :, None] * effect[:, :, None, :], axis=0)
            moment = np.cumsum(effect[:, np.searchsorted(points[i:j], of_point[mine])] * rest[:, :, None], axis=0)
            square = np.cumsum(rest**2, axis=0)
            at = np.flatnonzero((run >= first[i]) & (run < first[j]))
            day, column = known[fit[at]] - 1, run[at] - first[i]
            gram, moment, square = gram[day, np.searchsorted(points[i:j], codes[at])], moment[day, column], square[day, column]
            scale = np.sqrt(np.maximum(np.einsum("kii->ki", gram), 1e-300))
            even, aim = gram / (scale[:, :, None] * scale[:, None, :]), moment / scale
            sound = np.isfinite(even).all(axis=(1, 2)) & np.isfinite(aim).all(axis=1) & np.isfinite(square)
            even[~sound], aim[~sound] = 0, 0
            found = np.linalg.solve(even + 1e-12 * np.eye(wide) + np.eye(wide) * ~sound[:, None, None], aim[:, :, None])[:, :, 0]
            # Below this share of the square, the difference is but rounding.
            error = np.where(sound, np.maximum(square - (aim * found).sum(axis=1), 1e-12 * square), np.inf)
        ranked = np.lexsort((codes[at], error, fit[at]))
        ranked = ranked[np.unique(fit[at][ranked], return_index=True)[1]]
        ranked = ranked[error[ranked] < least[fit[at][ranked]]]
        better = fit[at][ranked]
        best[better], least[better], grams[better], moments[better] = codes[at][ranked], error[ranked], gram[ranked], moment[ranked]
        i = j
    return best, least, grams, moments


def fit_prefixes(sales: np.ndarray, m: int, series: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The search of ``fit_holt_winters`` for many beginnings of series at once: their parameters and start values.

    Fit i knows the first ``known[i]`` days of column ``series[i]`` of ``sales``.
    """
    fits = len(series)
    grid = np.unique(_lattice_codes(np.rint(np.array([BASELINE, *itertools.product(WIDE_GRID, repeat=3)]) * LATTICE).astype(np.int64)))
    around = np.array([p for p in itertools.product((-1, 0, 1), repeat=3) if any(p)])
    fit, codes = np.repeat(np.arange(fits), len(grid)), np.tile(grid, fits)
    best, least, step = np.zeros(fits, np.int64), np.full(fits, np.finfo(float).max), np.full(fits, round(FIRST_STEP * LATTICE))
    grams, moments = np.zeros((fits, m + 2, m + 2)), np.zeros((fits, m + 2))
    tried = np.zeros(0, np.int64)
    while step.any():
        found, errors, *equations = _least_errors(sales, m, series, known, fit, codes)
        better = errors < least * (1 - 1e-9)
        best[better], least[better], grams[better], moments[better] = found[better], errors[better], equations[0][better], equations[1][better]
        step[~better] //= 2
        tried = np.concatenate([tried, fit * (LATTICE + 1) ** 3 + codes])
        open_fits = np.flatnonzero(step)
        near = np.clip(_lattice_points(best[open_fits])[:, None] + step[open_fits, None, None] * around, 0, LATTICE)
        new = np.setdiff1d(open_fits[:, None] * (LATTICE + 1) ** 3 + _lattice_codes(near), tried)
        fit, codes = np.divmod(new, (LATTICE + 1) ** 3)
    starts = (np.linalg.pinv(grams, hermitian=True) @ moments[:, :, None])[:, :, 0]
    return _lattice_points(best) / LATTICE, starts


def _forecast_prefixes(sales: np.ndarray, series: np.ndarray, known: np.ndarray, horizon: int):
    """(forecasts, parameters and start values) of each fit; None where the days are too few."""
    ahead, found = np.full((len(series), horizon), np.nan), [None] * len(series)
    whole = known >= 2 * MAX_PERIOD
    for i in np.flatnonzero(~whole & (known >= 4)):
        (a, b, g), level0, trend0, season0, _, ahead[i] = fit_and_forecast(sales[: known[i], series[i]], int(known[i]) // 2, horizon)
        found[i] = (a, b, g, level0, trend0, season0)
    if whole.any():
        at = np.flatnonzero(whole)
        points, starts = fit_prefixes(sales, MAX_PERIOD, series[at], known[at])
        days = sales[:, series[at]]
        steps = hw_steps(days, MAX_PERIOD, *points.T, starts[:, 0], starts[:, 1], starts[:, 2:].T)
        for t, fitted in zip(range(len(days)), steps):
            later = t >= known[at]
            days[t, later] = fitted[later]  # an expected day changes no state, so the run goes on as the forecast
        ahead[at] = days[known[at][:, None] + np.arange(horizon), np.arange(len(at))[:, None]]
        for i, point, start in zip(at, points, starts):
            found[i] = (*point, start[0], start[1], start[2:])
    return ahead, found


def backtest(daily: DataFrame, horizon: int = HORIZON, sma_window: int = 7, ema_span: int = 14) -> DataFrame:
    """Every past block of ``horizon`` days as each model would have forecast it from the days before.

    Blocks are counted back from a shop's last day. All blocks of a shop are fitted together.
    """
    ensure_library_on_workers(daily.sparkSession)
    shops = daily.groupBy("shop_id").agg(
        F.min("day").alias("first_day"), F.transform(F.sort_array(F.collect_list(F.struct("day", "revenue"))), lambda d: d["revenue"]).alias("revenue")
    ).filter(F.size("revenue") - horizon >= MIN_DAYS)

    def forecast_shops(batches):
        for batch in batches:
            ids, first_days = batch.column(0).to_numpy(), batch.column(1).cast(pa.int32()).to_numpy()
            revenue = [r.values.to_numpy() for r in batch.column(2)]
            cutoffs = [np.arange(len(r) - horizon, MIN_DAYS - 1, -horizon) for r in revenue]
            done, i = np.append(0, np.cumsum([len(c) for c in cutoffs])), 0
            while i < len(ids):
                j = max(i + 1, int(np.searchsorted(done, done[i] + FITS_TOGETHER, side="right")) - 1)
                yield forecast_group(ids[i:j], first_days[i:j], revenue[i:j], cutoffs[i:j])
                i = j

    def forecast_group(ids, first_days, revenue, cutoffs):
        sales = np.zeros((max(map(len, revenue)), len(ids)))
        smoothed = np.zeros_like(sales)
        for k, r in enumerate(revenue):
            sales[: len(r), k], smoothed[: len(r), k] = r, pd.Series(r).ewm(span=ema_span, adjust=False).mean()
        series, known = np.repeat(np.arange(len(ids)), [len(c) for c in cutoffs]), np.concatenate(cutoffs)
        hw, found = _forecast_prefixes(sales, series, known, horizon)
        last = sales[known - 1, series]
        left = (1 - 2 / (ema_span + 1)) ** np.arange(1, horizon + 1)
        ema = last[:, None] + left * (smoothed[known - 1, series] - last)[:, None]
        sma = [sales[max(0, n - sma_window) : n, k].mean() for k, n in zip(series, known)]
        cutoff = first_days[series] + known - 1
        day = np.arange(horizon)
        fit_of_row = pa.array(np.repeat(np.arange(len(series)), horizon))
        ok = np.array([f is not None for f in found])
        per_fit = [pa.array([f and f[k] for f in found], pa.float64()) for k in range(5)]
        per_fit.append(pa.array([f and f[5] for f in found], pa.list_(pa.float64())))
        return pa.RecordBatch.from_arrays([
            pa.array(np.repeat(ids[series], horizon)), pa.array((cutoff[:, None] + 1 + day).ravel().astype(np.int32)).cast(pa.date32()),
            pa.array(np.repeat(cutoff, horizon).astype(np.int32)).cast(pa.date32()), pa.array(sales[known[:, None] + day, series[:, None]].ravel()),
            pa.array(np.repeat(sma, horizon)), pa.array(ema.ravel()), pa.array(hw.ravel(), mask=np.repeat(~ok, horizon)), pa.array(np.repeat(ok, horizon)),
            *[values.take(fit_of_row) for values in per_fit],
        ], ["shop_id", "day", "cutoff", "actual", "sma", "ema", "hw", *PARAMETERS])

    return _spread(shops, "shop_id").mapInArrow(forecast_shops, BACKTEST_SCHEMA)


def backtest_errors(blocks: DataFrame) -> DataFrame:
    """Mean absolute error of each model per shop over all its forecast days."""
    return blocks.groupBy("shop_id").agg(*[F.avg(F.abs(F.col("actual") - F.col(c))).alias(f"mae_{c}") for c in ("sma", "ema", "hw")])
