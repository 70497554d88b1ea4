"""Forecast hourly play counts for the next week."""

from datetime import date
from itertools import product

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.functions.calendar import (
    floor_divide,
    date_to_epoch_ms,
    to_epoch_seconds,
    from_epoch_seconds,
)
from playmart.reports.timeline import HOURS_PER_WEEK
from playmart.scratch import materialize

_BACKTEST_WEEKS = 4
# Candidate hyperparameters: the weekly decay factors for the level and for the seasonal profile,
# and the shrinkage of that profile towards a daily profile shared by all days of the week.
_PARAM_GRID = list(product((0.0, 0.5, 0.8), (0.6, 0.85, 1.0), (0.0, 0.5, 1.0)))


def forecast_hourly_plays(plays: DataFrame, start_date: date) -> DataFrame:
    """Return forecast and actual play counts for the 168 hours from midnight on ``start_date``.

    The forecast is a weekly level times a seasonal profile, both exponentially smoothed over all history before
    ``start_date`` using the parameters with the lowest backtest error on recent weeks. Weeks with no plays are
    treated as missing data. Spark aggregates the plays to hourly counts, and only those are collected for fitting.
    """
    start_epoch_seconds = date_to_epoch_ms(start_date) // 1000
    hour = floor_divide(
        to_epoch_seconds(F.col("sp_start_time")) - start_epoch_seconds, 3600
    )
    counts = materialize(
        plays.filter(hour < HOURS_PER_WEEK)
        .groupBy(hour.alias("hour"))
        .agg(F.count("*").alias("actual_plays"))
    )
    past_counts = counts.filter(F.col("hour") < 0).toArrow()
    week, hour_of_week = np.divmod(past_counts["hour"].to_numpy(), HOURS_PER_WEEK)
    weeks, row_indices = np.unique(week, return_inverse=True)
    history = np.zeros((len(weeks), HOURS_PER_WEEK))
    history[row_indices, hour_of_week] = past_counts["actual_plays"].to_numpy()
    forecast = forecast_next_week(history)

    hourly_forecast = plays.sparkSession.range(1).select(
        F.posexplode(F.lit(forecast)).alias("hour", "forecast")
    )
    return hourly_forecast.join(counts, "hour", "left").select(
        from_epoch_seconds(
            F.col("hour").cast("bigint") * 3600 + start_epoch_seconds
        ).alias("hour_start"),
        F.coalesce("actual_plays", F.lit(0)).alias("actual_plays"),
        "forecast",
    )


def forecast_next_week(history: np.ndarray) -> np.ndarray:
    """Forecast the next week from ``history``, which has one row of hourly counts per week, oldest first."""
    if not history.any():
        return np.zeros(HOURS_PER_WEEK)
    history = history[np.argmax(history.any(axis=1)) :]

    def backtest_error(params: tuple[float, float, float]) -> float:
        holdout_weeks = range(max(1, len(history) - _BACKTEST_WEEKS), len(history))
        return sum(
            np.abs(
                _forecast_with_smoothing(history[:week], *params) - history[week]
            ).sum()
            for week in holdout_weeks
        )

    return _forecast_with_smoothing(history, *min(_PARAM_GRID, key=backtest_error))


def _forecast_with_smoothing(
    history: np.ndarray, level_decay: float, seasonal_decay: float, shrinkage: float
) -> np.ndarray:
    ages = np.arange(len(history))[::-1]
    level = np.average(history.sum(axis=1), weights=level_decay**ages)
    seasonal_profile = (seasonal_decay**ages @ history).reshape(7, 24)
    seasonal_profile /= seasonal_profile.sum()
    pooled_profile = np.outer(
        seasonal_profile.sum(axis=1), seasonal_profile.sum(axis=0)
    )
    return (
        level
        * ((1 - shrinkage) * seasonal_profile + shrinkage * pooled_profile).ravel()
    )
