"""Forecasts of weekly net sales per category, with a backtest on the latest weeks.

A category's sales follow a level with a damped trend, both smoothed exponentially. How fast they
adapt is chosen per category: the setting whose earlier forecasts came closest. The backtest hides the
latest weeks from the choice and from the model, so it shows what the same method would have said then.
"""

from __future__ import annotations

import datetime as dt
import itertools

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfstats.functions.measures import nan_to_null, sum_or_zero
from shelfstats.operators.aggregates import keys_present
from shelfstats.schema import CATEGORY, NET, WEEK_END

#: Settings tried: weight of the newest week in the level, and of the newest change in the trend (0: no trend).
_SETTINGS = np.array([*itertools.product((0.1, 0.2, 0.3, 0.45, 0.6, 0.8), (0.0, 0.05, 0.2))]).T
_DAMPING = 0.9
_START = 8  # weeks whose mean starts the level


def forecast_series(series: np.ndarray, horizon: int) -> np.ndarray:
    """The next ``horizon`` values of ``series``; zeros when it is empty."""
    n = len(series)
    if not n:
        return np.zeros(horizon)
    alpha, beta = _SETTINGS
    level, trend = np.full(len(alpha), series[:_START].mean()), np.zeros(len(alpha))
    levels, trends = np.empty((2, n, len(alpha)))
    for t, value in enumerate(series):
        before, level = level, alpha * value + (1 - alpha) * (level + _DAMPING * trend)
        trend = beta * (level - before) + (1 - beta) * _DAMPING * trend
        levels[t], trends[t] = level, trend
    reach = np.cumsum(_DAMPING ** np.arange(1, horizon + 1))
    errors = np.zeros(len(alpha))
    for steps, far in enumerate(reach, 1):
        known = slice(min(_START, n), max(n - steps, 0))
        errors += np.abs(levels[known] + far * trends[known] - series[known.start + steps :][: max(known.stop - known.start, 0), None]).sum(axis=0)
    best = int(np.argmin(errors))
    return levels[-1, best] + reach * trends[-1, best]


def category_sales_forecast(clean: DataFrame, weeks: int = 8) -> DataFrame:
    """Forecasts per category for the latest ``weeks`` weeks present, with what was sold, and for as many weeks to come.

    A week in which a category has no rows counts as sales of 0. Only the calendar, one row per date at most, reaches the
    driver; each category's weekly sums are forecast in one task.
    """
    dated = clean.where(F.col(WEEK_END).isNotNull())
    calendar = sorted(r[0] for r in dated.select(WEEK_END).distinct().collect())
    place = {week: k for k, week in enumerate(calendar)}
    split = max(0, len(calendar) - weeks)
    coming = [calendar[-1] + dt.timedelta(days=7 * k) for k in range(1, weeks + 1)] if calendar else []
    sums = keys_present(dated, CATEGORY).groupBy(*CATEGORY, WEEK_END).agg(sum_or_zero(nan_to_null(NET)).alias(NET))
    schema = sums.select(*CATEGORY, WEEK_END).schema.add("forecast", "double").add("actual", "double")

    def forecast(keys, rows):
        import pandas as pd

        series = np.zeros(len(calendar))
        series[[place[week] for week in rows[WEEK_END]]] = rows[NET]
        past = np.where(np.isfinite(series), series, 0.0)
        values = [*forecast_series(past[:split], len(calendar) - split), *forecast_series(past, weeks)]
        actual = [*series[split:], *[None] * weeks]
        return pd.DataFrame(dict(zip(CATEGORY, keys)) | {WEEK_END: calendar[split:] + coming, "forecast": values, "actual": pd.array(actual, "Float64")})

    return sums.groupBy(*CATEGORY).applyInPandas(forecast, schema)
