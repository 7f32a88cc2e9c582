"""Top-down forecast of daily views: site-wide trend and weekly seasonality, scaled by each destination's share."""

from collections.abc import Mapping, Sequence
from datetime import date, timedelta

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, date_add, lit, posexplode

from gangway.functions.clock import utc_day
from gangway.operators import menu
from gangway.sources.folders import materialize

HORIZON_DAYS = 14

_HALF_LIFE_DAYS = 90
_FIT_ITERATIONS = 20
_MAX_LOG_RATE = 50
# Penalties for the intercept, the seven day-of-week effects and the weekly trend, in units of observed views.
_L2_PENALTIES = np.array([0, *[10] * 7, 5000])


def _forecast_site_totals(
    daily_totals: Mapping[date, int], forecast_days: Sequence[date]
) -> list[float]:
    """Forecast site-wide views for `forecast_days` using Poisson regression on day of week and trend.

    Days missing from `daily_totals` after the first observation count as zero views.
    """
    if not daily_totals:
        return [0.0] * len(forecast_days)
    first_observed_day = min(daily_totals)
    training_days = [
        first_observed_day + timedelta(days=n)
        for n in range((forecast_days[0] - first_observed_day).days)
    ]
    views = np.array([daily_totals.get(day, 0) for day in training_days], dtype=float)

    def build_design_matrix(dates: Sequence[date]) -> np.ndarray:
        weekday_one_hot = np.eye(7)[[day.weekday() for day in dates]]
        return np.column_stack(
            [
                np.ones(len(dates)),
                weekday_one_hot,
                [(day - forecast_days[0]).days / 7 for day in dates],
            ]
        )

    x_train = build_design_matrix(training_days)
    recency_weights = 0.5 ** (np.arange(len(training_days))[::-1] / _HALF_LIFE_DAYS)
    fitted = (views + views.mean()) / 2
    for _ in range(_FIT_ITERATIONS):
        weighted_xt = x_train.T * (recency_weights * fitted)
        coefficients = np.linalg.solve(
            weighted_xt @ x_train + np.diag(_L2_PENALTIES),
            weighted_xt @ (np.log(fitted) + views / fitted - 1),
        )
        fitted = np.exp(np.clip(x_train @ coefficients, -_MAX_LOG_RATE, _MAX_LOG_RATE))
    return np.exp(
        np.minimum(build_design_matrix(forecast_days) @ coefficients, _MAX_LOG_RATE)
    ).tolist()


def forecast_demand(
    views: DataFrame,
    menu_entries: DataFrame,
    start_date: date,
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Return `forecast` and `actual` views per menu destination and day from `start_date`, fitted on earlier views.

    Individual destinations are too noisy to estimate their own seasonality, so all use the site-wide
    pattern. Only one total per calendar day is collected to the driver for fitting.
    """
    daily_views = views.groupBy("destination", utc_day("ts").alias("day")).agg(
        count_distinct("request_id").alias("actual")
    )
    daily_views = materialize(daily_views, "daily-views")
    training_df = daily_views.where(col("day") < start_date)
    daily_totals = dict(training_df.groupBy("day").agg(F.sum("actual")).collect())

    forecast_days = [start_date + timedelta(days=n) for n in range(horizon_days)]
    shares = training_df.groupBy("destination").agg(
        (F.sum("actual") / max(sum(daily_totals.values()), 1)).alias("share")
    )
    return (
        menu.get_destinations(menu_entries)
        .join(shares, "destination", "left")
        .select(
            "destination",
            "share",
            posexplode(lit(_forecast_site_totals(daily_totals, forecast_days))).alias(
                "n", "site_views"
            ),
        )
        .withColumn("day", date_add(lit(start_date), "n"))
        .join(daily_views, ["destination", "day"], "left")
        .fillna(0, ["actual", "share"])
        .selectExpr("destination", "day", "actual", "share * site_views AS forecast")
    )
