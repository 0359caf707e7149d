"""Top-down forecasting of daily orders per city.

Most cities have too few orders to estimate weekly seasonality, so the overall total is forecast from weekday levels
and a trend, then allocated by city share. The full history is used, with recent days weighted more heavily. Medians
make the total robust to promotions and outages, and these outlier days are downweighted when computing shares.
"""

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_add, datediff, lit, posexplode, when

from doorstep.functions.clock import DayRange, to_day
from doorstep.functions.text import normalize_code

HALF_LIFE_DAYS = 28
# A day is an outlier if its total differs from the fitted total by more than this factor in either direction.
_OUTLIER_FACTOR = 1.5
_OUTLIER_WEIGHT = 0.05


def count_daily_city_orders(orders: DataFrame) -> DataFrame:
    """Return ``num_orders`` per normalized ``city_code`` and ``day``, dropping rows where either is null."""
    city_days = orders.select(
        normalize_code("city_code").alias("city_code"),
        to_day("creation_time").alias("day"),
    )
    return (
        city_days.groupBy("city_code", "day")
        .agg(count("*").alias("num_orders"))
        .dropna()
    )


def _weighted_median(
    values: np.ndarray, weights: np.ndarray, default: float = 0.0
) -> float:
    return (
        np.quantile(values, 0.5, weights=weights, method="inverted_cdf")
        if weights.sum() > 0
        else default
    )


def _fit_seasonal_trend(totals: np.ndarray) -> Callable[[np.ndarray], np.ndarray]:
    """Fit a log-linear trend with weekday levels and return a function from day index to expected total.

    The growth rate is the weighted median slope between days with orders that are 1, 2, 4, 8, ... weeks apart.
    """
    days = np.arange(len(totals))
    log_totals = np.log1p(totals)
    weights = 0.5 ** (days[::-1] / HALF_LIFE_DAYS)
    end_idx, lag = np.meshgrid(
        np.flatnonzero(totals), 7 << np.arange(len(totals).bit_length())
    )
    is_valid_pair = (end_idx >= lag) & (totals[np.maximum(end_idx - lag, 0)] > 0)
    end_idx = end_idx[is_valid_pair]
    lag = lag[is_valid_pair]
    growth_rate = _weighted_median(
        (log_totals[end_idx] - log_totals[end_idx - lag]) / lag, weights[end_idx] * lag
    )
    detrended = log_totals - growth_rate * days
    overall_level = _weighted_median(detrended, weights)
    weekday_levels = np.array(
        [
            _weighted_median(detrended[i::7], weights[i::7], overall_level)
            for i in range(7)
        ]
    )
    return lambda day: np.maximum(
        0.0, np.expm1(weekday_levels[day % 7] + growth_rate * day)
    )


def forecast_orders(daily_counts: DataFrame, horizon: DayRange) -> DataFrame:
    """Return ``forecast_orders`` per city and ``forecast_date`` in ``horizon`` from :func:`count_daily_city_orders`.

    Only days before the horizon are used, and only one total per day is collected to the driver.
    """
    history = daily_counts.filter(col("day") < lit(horizon.start))
    totals_by_day = dict(history.groupBy("day").sum("num_orders").collect())
    first_day = min(totals_by_day, default=horizon.start)
    last_day = max(totals_by_day, default=horizon.start)
    day_indices = np.array([(day - first_day).days for day in totals_by_day], int)
    totals = np.zeros((horizon.start - first_day).days)
    totals[day_indices] = list(totals_by_day.values())
    predict_totals = _fit_seasonal_trend(totals)
    outlier_mask = np.abs(
        np.log1p(totals[day_indices]) - np.log1p(predict_totals(day_indices))
    ) > np.log(_OUTLIER_FACTOR)
    outlier_days = [
        day
        for day, is_outlier in zip(totals_by_day, outlier_mask, strict=True)
        if is_outlier
    ]

    recency_weight = F.pow(lit(0.5), datediff(lit(last_day), "day") / HALF_LIFE_DAYS)
    outlier_weight = when(col("day").isin(outlier_days), _OUTLIER_WEIGHT).otherwise(1)
    weighted_sum = F.sum(col("num_orders") * recency_weight * outlier_weight)
    city_shares = history.groupBy("city_code").agg(
        (weighted_sum / (history.agg(weighted_sum).first()[0] or 1)).alias("share")
    )
    forecast_totals = lit(
        predict_totals(len(totals) + np.arange(len(horizon.days()))).tolist()
    )
    return city_shares.select(
        "*", posexplode(forecast_totals).alias("days_ahead", "total")
    ).select(
        "city_code",
        date_add(lit(horizon.start), "days_ahead").alias("forecast_date"),
        F.round(col("share") * col("total"), 6).alias("forecast_orders"),
    )
