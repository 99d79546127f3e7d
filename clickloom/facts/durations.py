"""Item dwell times, derived from the export for sites where no other system measures them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr, lit, when

from clickloom.functions.events import has_session, is_page_view, has_event_name
from clickloom.functions.times import SECOND
from clickloom.operators.flatten import explode_items
from clickloom.operators.timeline import join_as_of_forward
from clickloom.settings import TIMESTAMP_COL
from clickloom.sources.folders import resolve_output_folder
from clickloom.sources.inputs import read_events
from clickloom.sources.tables import VersionedTable


def compute_item_view_durations(events: DataFrame) -> DataFrame:
    """Sum the time until the next page or item view per session, item and date, in whole seconds.

    A session's last view ends at its last event. Items viewed together each get the full duration.
    """
    session_events = events.filter(has_session())
    item_cols = ["item_name", "item_category"]
    views = explode_items(
        session_events.filter(has_event_name("view_item")), *item_cols
    )
    views = views.select("session_id", *item_cols, "date", TIMESTAMP_COL).distinct()

    # Candidate end times are every page or item view, plus the session's last event (null group).
    view_timestamp = when(
        is_page_view() | has_event_name("view_item"), col(TIMESTAMP_COL)
    )
    exploded_events = session_events.withColumn(
        "moment", explode(array(view_timestamp, lit(None)))
    )
    end_times = (
        exploded_events.groupBy("session_id", "moment")
        .agg(F.max(TIMESTAMP_COL).alias(TIMESTAMP_COL))
        .drop("moment")
    )
    seconds = expr(
        f"coalesce(sum(stop.{TIMESTAMP_COL} - {TIMESTAMP_COL}), 0) DIV {SECOND}"
    )
    return (
        join_as_of_forward(views, end_times, ["session_id"], "stop")
        .groupBy("session_id", *item_cols, "date")
        .agg(seconds.alias("duration_seconds"))
    )


def derive_item_durations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write dwell time per session and item using the `item_durations` schema."""
    table = VersionedTable(resolve_output_folder(spark, output_dir) / "item_durations")
    return table.replace(compute_item_view_durations(read_events(spark, data_dir)))
