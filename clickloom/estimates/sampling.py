"""User-level sampling that keeps funnels and sessions intact."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, count_if, lit, pmod, xxhash64

from clickloom.functions.events import has_user, has_event_name
from clickloom.operators.flatten import flatten_events
from clickloom.settings import USER_COL
from clickloom.sources.folders import resolve_output_folder
from clickloom.sources.inputs import read_input
from clickloom.sources.tables import VersionedTable

HASH_BUCKETS = 2**32


def sample_events_by_user(events: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Return all events for a fraction of users. Hashing the seed and user ID avoids a shuffle."""
    bucket = pmod(xxhash64(lit(seed).cast("bigint"), USER_COL), lit(HASH_BUCKETS))
    return events.filter(has_user() & (bucket < fraction * HASH_BUCKETS))


def sample_users(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    fraction: float = 0.1,
    seed: int = 42,
) -> DataFrame:
    """Write all events for a deterministic sample of users and return per-user counts."""
    table = VersionedTable(resolve_output_folder(spark, output_dir) / "sampled_events")
    sample = sample_events_by_user(
        read_input(spark, data_dir, "web_events"), fraction, seed
    )
    return (
        flatten_events(table.replace(sample, f"seed-{seed}"))
        .groupBy(USER_COL)
        .agg(
            count("*").alias("events"),
            count_distinct("ga_session_id").alias("sessions"),
            count_if(has_event_name("purchase")).alias("purchase_events"),
        )
    )
