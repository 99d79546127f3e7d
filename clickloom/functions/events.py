"""Predicates and key expressions for flattened events."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    lower,
    sha2,
    struct,
    to_json,
    unhex,
    when,
)

from clickloom.functions.text import lower_trimmed
from clickloom.settings import CART_SOURCES, NOT_SET, PAGE_VIEW_EVENTS, USER_COL
from clickloom.sources.schemas import EVENT_FIELDS


def has_event_name(*names: str) -> Column:
    """Check whether the event has one of the given names."""
    return col("event_name").isin(*names)


def is_page_view() -> Column:
    """Check whether the event is a page view or an app screen view."""
    return has_event_name(*PAGE_VIEW_EVENTS)


def on_host(host: str) -> Column:
    """Check whether the event's hostname equals `host`, including case and whitespace."""
    return col("hostname") == host


def in_daily_shard() -> Column:
    """Check whether the row is in its date's final daily shard rather than the intraday shard."""
    return col("table_suffix") == col("event_date")


def has_user() -> Column:
    """Check whether the event has a browser ID, which is null without user consent."""
    return col(USER_COL).isNotNull()


def has_session() -> Column:
    """Check whether the event has both a browser ID and a session ID."""
    return has_user() & col("ga_session_id").isNotNull()


def session_key(separator: str = "") -> Column:
    """Concatenate the browser ID and session ID, returning null if either is null.

    The reports and externally maintained tables use no separator, so `a1` + `23` and `a12` + `3`
    collide there. A separator such as `:` prevents key collisions.
    """
    return concat(USER_COL, lit(separator), col("ga_session_id").cast("string"))


def event_digest() -> Column:
    """Return a SHA-256 digest of all event fields, used to detect duplicate events.

    Fields are serialised to JSON first. Unlike Spark's hash functions, this distinguishes null
    arrays from empty ones and preserves which field each value belongs to.
    """
    return unhex(sha2(to_json(struct(*EVENT_FIELDS)), 256))


def has_transaction() -> Column:
    """Check whether the transaction ID is neither null nor `NOT_SET`. Never returns null."""
    transaction_id = col("transaction_id")
    return transaction_id.isNotNull() & (transaction_id != NOT_SET)


def valid_transaction() -> Column:
    """Return the event's transaction ID if it is valid, otherwise null."""
    return when(has_transaction(), col("transaction_id"))


def is_registration_step(steps: tuple[str, ...]) -> Column:
    """Check for a registration event whose trimmed, lowercased step is in `steps`."""
    return has_event_name("registration_step") & lower_trimmed(
        "registration_step"
    ).isin(*steps)


def is_cart_source(ignore_case: bool) -> Column:
    """Check whether an item's `add_to_cart_type` is a known source. Whitespace is never trimmed."""
    if ignore_case:
        return lower("add_to_cart_type").isin(
            *(source.lower() for source in CART_SOURCES)
        )
    return col("add_to_cart_type").isin(*CART_SOURCES)


def step_flags(*names: str) -> dict[str, Column]:
    """Return a `has_<name>` predicate for each event name, for use in aggregations."""
    return {f"has_{name}": has_event_name(name) for name in names}
