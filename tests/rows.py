"""Builders for small test input tables. All IDs, URLs and amounts are synthetic."""

import datetime as dt
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from clickloom.functions.times import HOUR, utc_midnight
from clickloom.operators.flatten import flatten_events
from clickloom.settings import LIVE_HOST
from clickloom.sources.schemas import INPUT_SCHEMAS

SITE_URL = f"https://{LIVE_HOST}"
PRODUCT_PAGE_URL = f"{SITE_URL}/categories/pumps/acme-7"
NOON = utc_midnight(dt.date(2026, 1, 10)) + 12 * HOUR

BRAND_RULES = [
    {"rule_order": 20, "url_token": "acme", "brand": "Acme"},
    {"rule_order": 10, "url_token": "acme-pro", "brand": "Acme Pro"},
    {"rule_order": 30, "url_token": "Z.+(x", "brand": "O'Zed"},
]
CATEGORY_RULES = [
    {"slug": "pumps", "category_lookup": "Pumps", "master_category": "Flow"},
    {"slug": "gloves", "category_lookup": "Gloves", "master_category": "Safety"},
]


def make_param(key, value):
    """Build a parameter entry, storing the value in the field that matches its type."""
    field = {int: "int_value", float: "double_value"}.get(type(value), "string_value")
    return {"key": key, "value": {field: value}}


def item(item_id="A", name="Pump", category="Pumps", quantity=1, price=2.5, **params):
    return {
        "item_id": item_id,
        "item_name": name,
        "item_category": category,
        "quantity": quantity,
        "price": price,
        "item_params": [make_param(key, value) for key, value in params.items()],
    }


def event(
    name="page_view",
    user="u",
    session=1,
    at=0,
    date="20260110",
    *,
    shard=None,
    host=LIVE_HOST,
    account=None,
    order=None,
    revenue=None,
    items=None,
    **params,
):
    """Build an export row `at` microseconds after `NOON`. Extra kwargs become event parameters."""
    if session is not None:
        params["ga_session_id"] = session
    return {
        "table_suffix": shard or date,
        "event_date": date,
        "event_timestamp": NOON + at,
        "event_name": name,
        "user_pseudo_id": user,
        "user_id": account,
        "event_params": [make_param(key, value) for key, value in params.items()],
        "device": {"web_info": {"hostname": host}},
        "ecommerce": {"transaction_id": order, "purchase_revenue": revenue},
        "items": items,
    }


def make_incompressible_events(count=4000, size=1000):
    """Build events for one date with `size` random characters each, to resist shuffle compression."""
    titles = (random.Random(i).randbytes(size // 2).hex() for i in range(count))
    return [
        event("scroll", user=str(i), page_title=title) for i, title in enumerate(titles)
    ]


def make_delivery(delivery_id, row, hour=0):
    delivered_at = dt.datetime(2026, 2, 1, hour, tzinfo=dt.timezone.utc)
    return {**row, "delivery_id": delivery_id, "delivered_at": delivered_at}


def arrow_table(table_name, rows):
    return pa.Table.from_pylist(rows, to_arrow_schema(INPUT_SCHEMAS[table_name]))


def make_flat_events(spark, rows):
    return flatten_events(spark.createDataFrame(arrow_table("web_events", rows)))


def write_inputs(data_dir, **tables):
    """Write all input tables. Omitted rule tables use the rules above; others default to empty."""
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    tables = {"brand_rules": BRAND_RULES, "category_rules": CATEGORY_RULES, **tables}
    for name in INPUT_SCHEMAS:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)
