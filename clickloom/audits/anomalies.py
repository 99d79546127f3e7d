"""Detection of anomalies that skew reports: bot traffic and checkout error spikes."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, unix_date

from clickloom.functions.events import has_session, has_user, has_event_name
from clickloom.functions.numbers import safe_divide
from clickloom.functions.times import MINUTE
from clickloom.operators.counting import aggregate_flags
from clickloom.operators.timeline import with_trailing_count
from clickloom.settings import SESSION_KEY, TIMESTAMP_COL, USER_COL
from clickloom.sources.folders import materialize
from clickloom.sources.inputs import read_events

# A user who reaches either threshold is flagged as a likely bot.
BOT_HITS_PER_MINUTE = 15
BOT_HITS_PER_DAY = 100

# A spike needs at least this many error sessions and this multiple of the baseline error rate.
SPIKE_SESSIONS = 3
SPIKE_FACTOR = 2
BASELINE_DAYS = 28


def compute_hit_rates(events: DataFrame) -> DataFrame:
    """Count each user's distinct hits in total, in their peak 60 seconds and on their peak day."""
    hits = (
        events.filter(has_user())
        .select(USER_COL, "date", TIMESTAMP_COL, "event_name")
        .distinct()
    )
    user_stats = materialize(
        with_trailing_count(hits, [USER_COL], MINUTE, "minute_hits")
        .groupBy(USER_COL, "date")
        .agg(count("*").alias("day_hits"), F.max("minute_hits").alias("minute_hits"))
        .groupBy(USER_COL)
        .agg(
            F.sum("day_hits").alias("hits"),
            F.max("minute_hits").alias("peak_minute_hits"),
            F.max("day_hits").alias("peak_day_hits"),
            count("*").alias("active_days"),
        )
    )
    has_burst = col("peak_minute_hits") >= BOT_HITS_PER_MINUTE
    return user_stats.select(
        "*",
        safe_divide("hits", user_stats.select(F.sum("hits")).scalar()).alias(
            "hit_share"
        ),
        (has_burst | (col("peak_day_hits") >= BOT_HITS_PER_DAY)).alias("robot_like"),
    )


def compute_error_rates(events: DataFrame) -> DataFrame:
    """Compute each market's daily checkout session error rate and its trailing baseline."""
    flags = {
        "began": has_event_name("begin_checkout"),
        "erred": col("is_checkout_error"),
    }
    checkout_events = events.filter((flags["began"] | flags["erred"]) & has_session())
    daily_counts = (
        aggregate_flags(checkout_events, ["date", "market_id", *SESSION_KEY], flags)
        .filter("began")
        .groupBy("date", "market_id")
        .agg(
            count("*").alias("checkout_sessions"),
            count_if("erred").alias("error_sessions"),
        )
    )
    market_window = Window.partitionBy("market_id").orderBy(unix_date("date"))
    baseline_window = market_window.rangeBetween(-BASELINE_DAYS, -1)
    sessions = col("checkout_sessions")
    errors = col("error_sessions")
    baseline_sessions = F.sum(sessions).over(baseline_window)
    baseline_errors = F.sum(errors).over(baseline_window)

    # Cross-multiply to compare the rates exactly, using decimals to avoid overflow.
    decimal_type = "decimal(18,0)"
    is_elevated = errors.cast(decimal_type) * baseline_sessions >= (
        sessions.cast(decimal_type) * (SPIKE_FACTOR * baseline_errors)
    )
    return daily_counts.select(
        "*",
        safe_divide(errors, sessions).alias("error_rate"),
        safe_divide(baseline_errors, baseline_sessions).alias("baseline_rate"),
        coalesce((errors >= SPIKE_SESSIONS) & is_elevated, lit(False)).alias(
            "is_spike"
        ),
    )


def robot_like_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag users as likely bots based on their peak hits per minute or per day."""
    return compute_hit_rates(read_events(spark, data_dir))


def checkout_error_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days when a market's checkout error rate is at least twice its four-week baseline."""
    return compute_error_rates(read_events(spark, data_dir))
