"""Site-specific tracking constants and default job arguments."""

import datetime as dt

LIVE_HOST = "www.shop.example.com"

# Library calls never read the system clock, so they are reproducible. The CLI passes today's date.
DEFAULT_RUN_DATE = dt.date(2026, 2, 1)

# Start of the date range for each event-based report.
REPORT_START_DATES = {
    "all_users_daily_kpis": dt.date(2025, 1, 1),
    "search_users_daily_kpis": dt.date(2025, 1, 1),
    "product_page_funnel": dt.date(2025, 1, 1),
    "category_page_funnel": dt.date(2025, 1, 1),
    "catalog_page_funnel": dt.date(2025, 1, 1),
    "segmented_funnel": dt.date(2025, 2, 1),
    "arpu_by_site_search": dt.date(2025, 3, 1),
    "purchase_funnel_by_market": dt.date(2025, 4, 1),
    "checkout_error_recovery": dt.date(2025, 5, 1),
    "item_performance_by_source": dt.date(2025, 5, 1),
    "item_view_rows": dt.date(2025, 5, 1),
    "item_cart_source_rows": dt.date(2025, 5, 1),
    "add_to_cart_by_page": dt.date(2025, 8, 5),
    "item_cart_sessions_by_source": dt.date(2025, 8, 5),
    "item_source_by_market": dt.date(2025, 8, 9),
    "checkout_error_sessions": dt.date(2025, 9, 15),
    "registration_funnel": dt.date(2025, 11, 20),
    "page_performance": dt.date(2025, 12, 1),
    "page_performance_param_sku": dt.date(2025, 12, 1),
}

USER_COL = "user_pseudo_id"
TIMESTAMP_COL = "event_timestamp"
SESSION_KEY = (USER_COL, "ga_session_id")

# Placeholder for a missing label, written by the tracker and shown in dashboards.
NOT_SET = "(not set)"

# Event names that count as a page view, and those that mark a user as active.
PAGE_VIEW_EVENTS = ("page_view", "screen_view")
ACTIVITY_EVENTS = ("user_engagement", "session_start")

# Purchase funnel event names, from product impression to purchase.
PURCHASE_STAGES = ("view_item_list", "view_item", "add_to_cart", "purchase")

# Recognised add-to-cart sources, spelled exactly as the site sends them.
CART_SOURCES = (
    "PDP",
    "Search",
    "pcp",
    "quick_order",
    "my_account_orders",
    "my_account_lists",
    "pdp_related",
    "cms_product_carousel",
    "product_recommendations",
)

# Lowercase step names for the start and completion of the registration form.
REGISTRATION_STARTED = ("pageview",)
REGISTRATION_COMPLETED = ("registration complete", "registration_complete")

# Thresholds for an engaged item view: dwell time, and clicks on links with these CSS classes.
ENGAGED_SECONDS = 10
ENGAGED_CLICKS = 2
INFO_LINK_CLASSES = "product-details__info-link scroll-to-link"

# The reporting day starts at this UTC hour.
DAY_START_HOUR = 5
