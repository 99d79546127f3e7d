"""User profiles, updated incrementally without rescanning historical events."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, col, count_if, max_by, struct, when

from clickloom.functions.events import has_user, has_event_name, valid_transaction
from clickloom.operators.flatten import flatten_events
from clickloom.operators.joins import semi_join
from clickloom.settings import TIMESTAMP_COL, USER_COL
from clickloom.sources.folders import Folder, resolve_output_folder, scratch_folder
from clickloom.sources.inputs import read_input
from clickloom.sources.tables import KeyedTable, PartitionedTable

SEEN_IDS_SCHEMA = f"{USER_COL} string, id string, kind string"
OBSERVATION_TYPE = f"struct<{TIMESTAMP_COL}:bigint, market_id:string>"
PROFILES_SCHEMA = f"""
    {USER_COL} string, first_date date, last_date date, first_seen {OBSERVATION_TYPE}, last_seen {OBSERVATION_TYPE},
    sessions bigint, orders bigint
"""


def _first_last_aggregates() -> list[Column]:
    """Return the first-seen and last-seen aggregates used to merge partial profiles."""
    # Invert the timestamp so max_by picks the earliest, breaking ties by the greatest market ID.
    first_seen_order = struct(
        bitwise_not(f"first_seen.{TIMESTAMP_COL}"), "first_seen.market_id"
    )
    return [
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        max_by("first_seen", first_seen_order).alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    ]


def upsert_profiles(output: Folder, events: DataFrame) -> DataFrame:
    """Merge flattened events into the profiles stored in `output` and return all profiles.

    Counts are not additive, since a session or order can appear in several batches, so they are
    computed from a narrow table of distinct IDs. All other fields are min or max aggregates, so a
    batch can safely be replayed, reordered or interrupted. Only users in the current batch are
    upserted.
    """
    profiles_table = KeyedTable(output / "user_profiles", PROFILES_SCHEMA, [USER_COL])
    ids_table = PartitionedTable(output / "user_profile_ids", SEEN_IDS_SCHEMA, "kind")

    observation = when(col("market_id").isNotNull(), struct(TIMESTAMP_COL, "market_id"))
    user_events = events.filter(has_user()).select(
        USER_COL,
        col("ga_session_id").cast("string").alias("sessions"),
        when(has_event_name("purchase"), valid_transaction()).alias("orders"),
        col("date").alias("first_date"),
        col("date").alias("last_date"),
        observation.alias("first_seen"),
        observation.alias("last_seen"),
    )
    id_types = ["sessions", "orders"]
    with scratch_folder(output.spark) as scratch:
        batch = scratch.keep(
            user_events.groupBy(USER_COL, *id_types).agg(*_first_last_aggregates())
        )
        users = batch.select(USER_COL)
        existing_ids = scratch.keep(semi_join(ids_table.read(), users, [USER_COL]))
        batch_ids = (
            batch.unpivot(USER_COL, id_types, "kind", "id")
            .dropna()
            .select(*existing_ids.columns)
        )
        new_ids = scratch.keep(batch_ids.subtract(existing_ids))
        ids_table.append(new_ids)

        partials = batch.drop(*id_types).unionByName(
            profiles_table.read(users).drop(*id_types)
        )
        partials = partials.unionByName(
            existing_ids.union(new_ids).drop("id"), allowMissingColumns=True
        )
        counts = [
            count_if(col("kind") == id_type).alias(id_type) for id_type in id_types
        ]
        profiles_table.upsert(
            partials.groupBy(USER_COL).agg(*_first_last_aggregates(), *counts)
        )

    return profiles_table.read().select(
        USER_COL,
        "first_date",
        "last_date",
        col("first_seen.market_id").alias("first_market"),
        col("last_seen.market_id").alias("last_market"),
        *id_types,
    )


def upsert_user_profiles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the stored user profiles from the export and then from the late events."""
    output = resolve_output_folder(spark, output_dir)
    upsert_profiles(output, flatten_events(read_input(spark, data_dir, "web_events")))
    return upsert_profiles(
        output, flatten_events(read_input(spark, data_dir, "late_events"))
    )
