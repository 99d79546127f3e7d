"""Forecast two weeks of daily sessions per market as a recent level times weekly seasonality.

Seasonality for small markets is shrunk toward the site-wide estimate. The level's decay half-life
is selected by backtesting on the last two weeks of history. All historical days contribute, with
exponentially decaying weights.
"""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    datediff,
    explode,
    lit,
    sequence,
    weekday,
    when,
)

from clickloom.functions.events import has_session
from clickloom.functions.numbers import safe_divide
from clickloom.functions.text import upper_trimmed
from clickloom.operators.joins import lookup_join
from clickloom.settings import SESSION_KEY
from clickloom.sources.folders import materialize
from clickloom.sources.inputs import read_events

DEFAULT_FORECAST_ORIGIN = dt.date(2026, 1, 19)
HORIZON_DAYS = 14

# Candidate half-lives, in days, for the exponentially weighted level.
HALF_LIVES = (4, 7, 14, 28)
SEASONALITY_HALF_LIFE = 28

# Weight of the site-wide prior in a market's seasonality, in equivalent sessions per weekday.
SITE_SEASONALITY_WEIGHT = 200


def count_daily_sessions(events: DataFrame) -> DataFrame:
    """Count distinct sessions by normalized market ID and date, omitting dates with no sessions."""
    return (
        events.filter(has_session())
        .groupBy(upper_trimmed("market_id").alias("market_id"), "date")
        .agg(count_distinct(*SESSION_KEY).alias("actual_sessions"))
        .filter(col("market_id") != "")
    )


def forecast_by_half_life(
    daily_sessions: DataFrame, origin: dt.date, half_lives: Sequence[int]
) -> DataFrame:
    """Forecast the horizon starting at `origin` for each half-life, using only earlier dates."""
    age_days = datediff(lit(origin), "date")
    sessions = col("actual_sessions")
    end_date = lit(origin + dt.timedelta(days=HORIZON_DAYS - 1))
    market_days = (
        daily_sessions.filter(age_days > 0)
        .groupBy("market_id")
        .agg(explode(sequence(F.min("date"), end_date)).alias("date"))
        .join(daily_sessions, ["market_id", "date"], "left")
        .fillna({"actual_sessions": 0})
        .withColumns({"weekday": weekday("date"), "seen": when(age_days > 0, sessions)})
    )
    recency_weight = when(age_days > 0, F.pow(0.5, age_days / SEASONALITY_HALF_LIFE))
    weighted_sessions = F.sum(recency_weight * col("seen"))
    total_weight = F.sum(recency_weight)
    weighted_mean = safe_divide(weighted_sessions, total_weight)
    site_seasonality = market_days.groupBy("weekday").agg(
        weighted_mean.alias("site_mean")
    )
    site_factor = coalesce(
        safe_divide("site_mean", market_days.select(weighted_mean).scalar()), lit(1)
    )

    market_window = Window.partitionBy("market_id")
    weekday_window = Window.partitionBy("market_id", "weekday")
    observed = coalesce(weighted_sessions.over(weekday_window), lit(0))
    weekday_share = coalesce(
        safe_divide(
            total_weight.over(weekday_window), total_weight.over(market_window)
        ),
        lit(0),
    )
    expected = weekday_share * weighted_sessions.over(market_window)
    seasonal_factor = (observed + SITE_SEASONALITY_WEIGHT * col("site_factor")) / (
        expected + SITE_SEASONALITY_WEIGHT
    )

    level_window = Window.partitionBy("market_id", "half_life")
    level_weight = when(age_days > 0, F.pow(0.5, age_days / col("half_life")))
    level = safe_divide(
        F.sum(level_weight * col("seen")).over(level_window),
        F.sum(level_weight * col("factor")).over(level_window),
    )
    return (
        lookup_join(
            market_days,
            site_seasonality.select("weekday", site_factor.alias("site_factor")),
            ["weekday"],
        )
        .withColumn("factor", seasonal_factor)
        .withColumn("half_life", explode(lit(list(half_lives))))
        .withColumn("forecast_sessions", coalesce(level * col("factor"), lit(0.0)))
        .filter(age_days <= 0)
        .select(
            "half_life", "market_id", "date", "actual_sessions", "forecast_sessions"
        )
    )


def forecast_sessions(
    events: DataFrame, origin: dt.date = DEFAULT_FORECAST_ORIGIN
) -> DataFrame:
    """Return 14 days of forecast and actual sessions from `origin` for markets seen before it."""
    daily_sessions = materialize(count_daily_sessions(events))
    total_abs_error = F.sum(F.abs(col("forecast_sessions") - col("actual_sessions")))
    best = (
        forecast_by_half_life(
            daily_sessions, origin - dt.timedelta(days=HORIZON_DAYS), HALF_LIVES
        )
        .groupBy("half_life")
        .agg(F.round(total_abs_error, 6).alias("error"))
        .orderBy("error", "half_life")
        .first()
    )
    half_life = best.half_life if best else HALF_LIVES[0]
    return forecast_by_half_life(daily_sessions, origin, [half_life]).drop("half_life")


def forecast_daily_sessions(
    spark: SparkSession, data_dir: str, split_date: dt.date = DEFAULT_FORECAST_ORIGIN
) -> DataFrame:
    """Forecast each market's sessions for the 14 days from the split date."""
    return forecast_sessions(read_events(spark, data_dir), split_date)
