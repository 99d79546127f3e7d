"""Small synthetic input tables with a high density of edge cases.

Values are sampled from low-cardinality sets so that ties, duplicates, key collisions and events
exactly on a time boundary are common. The data is skewed: one user has a third of the events.
"""

import datetime as dt
import json
import random

from clickloom.functions.times import DAY, HOUR, MINUTE, SECOND, WEEK
from clickloom.settings import INFO_LINK_CLASSES, LIVE_HOST
from tests.rows import SITE_URL, make_delivery, make_param, event

EVENT_NAMES = (
    *["page_view"] * 5,
    *["view_item", "add_to_cart", "purchase"] * 2,
    "screen_view",
    "session_start",
    "user_engagement",
    "view_search_results",
    "view_item_list",
    "remove_from_cart",
    "view_cart",
    "begin_checkout",
    "add_payment_info",
    "registration_step",
    "site_error",
)
USERS = (None, "", "a1", "a12", "\uff5e", "\U0001f6d2")
SESSIONS = (3, 23, -1)
DATES = (
    "20241231",
    "20250101",
    "20251130",
    "20251201",
    "20260109",
    "20260131",
    "20260201",
)
PATHS = (
    "",
    "/",
    "?next=/cart/",
    "/search/?q=pump",
    "/cart/",
    "/cart/search/",
    "/my-account/orders#top",
    "/Addons/7",
    "/categories/pumps",
    "/categories/pumps/",
    "/categories/pumps/\n",
    "/categories/pumps/?sort=up",
    "/categories/pumps//",
    "/categories//acme",
    "/categories/pumps/acme-7",
    "/categories/pumps/acme-7?a=1\n#b",
    "/categories/pumps/acme-7?x=1&variationCode=2",
    "/de/categories/gloves/ACME-PRO-1/",
    "/categories/gloves/z.+(x",
    "/categories/gloves/zzz(x",
    "/categories/new\r/plain",
    "/categories/new\n/acme",
    "/Categories/pumps/acme ",
)
URLS = (
    *(SITE_URL + path for path in PATHS),
    "",
    "shop/categories/pumps/",
    f"\xa0{SITE_URL}/cart/",
)
MARKETS = ("us", "us", "us", "US", " us\t", "de", "", "(not set)")
ITEM_NAMES = ("Pump", "Pump", " pump\xa0", "Gl\xf6ve", "", None)
ITEM_CATEGORIES = ("Pumps", "Pumps", "PUMPS ", None)
EVENT_STRING_PARAMS = {
    "market_id": MARKETS,
    "priority_region": ("West", "East"),
    "page_location": URLS,
    "page_title": ("Home", 'A "b",\nc', "\uff5e", "\U0001f6d2"),
    "page_referrer": (SITE_URL, "HTTPS://Mail.example.net?x", "app", ""),
    "search_term": ("pump", " Big\u2003 PUMP\n", "big pump", "\u3000", ""),
    "registration_step": (
        " PageView\t",
        "Registration Complete",
        "registration_complete",
        "name",
    ),
}


class EdgeCaseTableGenerator:
    def __init__(self, seed):
        self.random = random.Random(seed)

    def pick(self, *choices):
        return self.random.choice(choices)

    def params(self, param_choices, rare=()):
        """Generate shuffled parameters that may be missing, duplicated, empty or wrongly typed."""
        entries = []
        for key, choices in param_choices.items():
            for _ in range(self.pick(*[0 if key in rare else 1] * 8, 0, 1, 2, 3)):
                valid_entry = make_param(key, self.pick(*choices))
                entries.append(
                    self.pick(*[valid_entry] * 20, {"key": key}, make_param(key, 0.5))
                )
        entries += self.pick(
            *[[]] * 20, [None], [make_param(None, "x"), None, make_param(None, 1)]
        )
        self.random.shuffle(entries)
        return self.pick(*[entries] * 40, None, [])

    def item(self):
        param_choices = {
            "add_to_cart_type": (
                "PDP",
                "PDP",
                "pdp",
                " pdp",
                "Search",
                "quick_order",
                "other",
                "",
            ),
            "line_of_business": ("Flow", "Safety"),
            "item_sku": (9, 10, "11"),
        }
        return {
            "item_id": self.pick(*"AAABBCDEFGHIJKLM", "", None),
            "item_name": self.pick(*ITEM_NAMES),
            "item_category": self.pick(*ITEM_CATEGORIES),
            "item_variant": self.pick("Part", "Tool", None),
            "quantity": self.pick(0, 1, 3, None),
            "price": self.pick(0.1, 19.99, None),
            "item_params": self.params(param_choices),
        }

    def event(self):
        user = self.pick("gateway", self.pick(*USERS), f"u{self.random.randrange(60)}")
        offset_micros = (
            self.pick(*[0] * 6, -30 * DAY, -WEEK, 35 * HOUR, WEEK)
            + self.pick(0, 0, 1, 9, 10, 20, 50, 60, 61, 95) * MINUTE
            + self.pick(0, 0, 0, -1, 1, 30 * SECOND)
        )
        date = self.pick("20260110", self.pick(*DATES))
        row = event(self.pick(*EVENT_NAMES), user, at=offset_micros, date=date)
        param_choices = {
            **EVENT_STRING_PARAMS,
            "ga_session_id": (*SESSIONS, *SESSIONS, "3"),
            "engagement_time_msec": (-5, 0, 1, 2_500),
            "value": (10.1, 20.2, -30.3, 5),
            "error_id": ("checkout", "checkout", "Checkout", "login", ""),
        }
        items = [
            self.pick(*[self.item()] * 15, None)
            for _ in range(self.pick(0, 1, 1, 2, 4))
        ]
        web_info = {
            "hostname": self.pick(
                *[LIVE_HOST] * 9, f"{LIVE_HOST.upper()}\u2009", "test", None
            )
        }
        transaction = {
            "transaction_id": self.pick(
                f"T{self.random.randrange(30)}", "", "(not set)", None
            ),
            "purchase_revenue": self.pick(1.005, 0.0, -4.5, 99.99, None),
        }
        is_purchase = row["event_name"] == "purchase"
        is_intraday = date == "20260109" or self.random.random() < 0.05
        return row | {
            "table_suffix": f"intraday_{date}" if is_intraday else date,
            "user_id": self.pick(*[None] * 30, "", f"u{self.random.randrange(70)}"),
            "event_params": self.params(param_choices, rare=["error_id"]),
            "device": self.pick(
                *[{"web_info": web_info}] * 30, {"web_info": None}, None
            ),
            "ecommerce": self.pick(
                *[transaction if is_purchase else None] * 15, transaction, {}
            ),
            "items": self.pick(items, items, None),
        }

    def with_repeats(self, row_factory, count):
        rows = [row_factory() for _ in range(count)]
        rows += self.random.choices(rows, k=count // 10)
        self.random.shuffle(rows)
        return rows

    def side_row(self):
        """Generate a row with the columns of all three externally maintained tables."""
        return {
            "date": self.pick(*[dt.date(2026, 1, 10)] * 4, dt.date(2026, 1, 31), None),
            "session_id": self.pick("gateway3", "gateway23", "a123", "u53", "3", None),
            "market_id": self.pick(*MARKETS, None),
            "item_name": self.pick(*ITEM_NAMES),
            "item_category": self.pick(*ITEM_CATEGORIES),
            "link_classes": self.pick(INFO_LINK_CLASSES, f"{INFO_LINK_CLASSES} ", None),
            "duration_seconds": self.pick(-1, 0, 9, 10, 90_000, None),
            "view_item_sessions": self.pick(0, 1, 2, None),
            "sessions_purchase": self.pick(0, 0, 1, None),
            "item_revenue": self.pick(0.1, 7.25, None),
        }

    def tables(self, num_events=2_000):
        events = self.with_repeats(self.event, num_events)
        for row in self.random.sample(events, 20):
            events += [row | {"items": None}, row | {"items": []}]

        key_cols = ("event_date", "event_timestamp", "event_name", "user_pseudo_id")
        delivered = self.random.sample(events, 40) + [self.event() for _ in range(20)]
        late_events = [
            make_delivery(
                delivery_id,
                self.event() | {key: row[key] for key in key_cols},
                self.pick(0, 1, 2),
            )
            for delivery_id, row in enumerate(self.random.choices(delivered, k=150))
        ]
        lines = [
            {
                "line_id": i,
                "file_name": "f",
                "line_text": json.dumps(row)[: self.pick(40, None)],
            }
            for i, row in enumerate(events[:50])
        ]
        return {
            "web_events": events,
            "late_events": late_events,
            "export_lines": lines,
            "item_interactions": self.with_repeats(self.side_row, 60),
            "item_durations": self.with_repeats(self.side_row, 80),
            "item_sessions_market": self.with_repeats(self.side_row, 150),
        }
