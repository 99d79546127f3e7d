"""URL parsing, normalisation and page classification.

URLs can contain line breaks. `(?d)` makes `.` stop at line feeds only, and `\\z` matches only the
end of the input, whereas Java's `$` also matches before a trailing line feed. Where a substring
check can rule out a match, it runs first because it is much cheaper than the regex.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    get,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    when,
)

from clickloom.functions.events import has_event_name

CATALOG_PREFIX = "/categories/"

# URL components.
QUERY_OR_FRAGMENT_PATTERN = r"(?d)[?#].*"
ORIGIN_PATTERN = r"^https?://[^/]+"
PATH_PATTERN = r"https?://[^/]+([^?#]*)"
HOST_PATTERN = r"https?://([^/?#]+)"
WEB_URL_PATTERN = r"https?://[^/]"

# Catalog page patterns for cohort funnels, matched against the full URL.
CATEGORY_URL_PATTERN = r"/categories/[^/]+/?([?]|\z)"
PRODUCT_URL_PATTERN = r"(?d)/categories/.*/.+"
VARIATION_URL_PATTERN = r"[?&]variationCode="

# Catalog page patterns for site segments, matched against the path only.
CATEGORY_PATH_PATTERN = r"(?d)^(.*/)?categories/[^/]+/\z"
PRODUCT_PATH_PATTERN = r"(?d)^(.*/)?categories/[^/]+/[^/]+/?\z"

# Catalog page patterns for page labels, matched against the full URL.
CATEGORY_SLUG_PATTERN = r"/categories/([^/]+)/"
ENDS_AT_CATEGORY_PATTERN = r"/categories/[^/]+/?\z"
ENDS_BELOW_CATEGORY_PATTERN = r"(?d)/categories/.*/.*/?\z"
LAST_PATH_SEGMENT_PATTERN = r"(?d)/categories/.*/([^/]+)/?\z"

# Dashboard names of the site segments: all traffic, then one for each section.
OVERALL_SEGMENT = "1. Overall"
SECTION_SEGMENTS = {
    "search": "2. Search",
    "category": "3. PCP",
    "product": "4. Product",
    "cart": "5. Cart",
    "account": "6. My Account",
}


def clean_address(address: Column) -> Column:
    """Strip the URL's query and fragment to get the join key for page views and item events."""
    has_query_or_fragment = address.contains("?") | address.contains("#")
    return when(
        has_query_or_fragment, regexp_replace(address, QUERY_OR_FRAGMENT_PATTERN, "")
    ).otherwise(address)


def full_path(address: Column) -> Column:
    """Strip the URL's scheme and host, keeping the path, query and fragment."""
    return regexp_replace(address, ORIGIN_PATTERN, "")


def page_path(address: Column) -> Column:
    """Extract the URL path: empty for a bare host, or `/` if the input is not an HTTP(S) URL."""
    return coalesce(_regexp_extract_or_null(address, PATH_PATTERN), lit("/"))


def extract_host(address: Column) -> Column:
    """Return the URL's host in lowercase, or null if there is none."""
    return _regexp_extract_or_null(lower(address), HOST_PATTERN)


def is_web_address(address: Column) -> Column:
    """Check whether the URL has an HTTP(S) scheme and a host, so that a path can be extracted."""
    return address.rlike(WEB_URL_PATTERN)


def is_category_address(address: Column) -> Column:
    """Check whether the URL ends at a top-level category, ignoring any query string."""
    return address.contains(CATALOG_PREFIX) & address.rlike(CATEGORY_URL_PATTERN)


def is_product_address(address: Column) -> Column:
    """Check whether anything follows a category's trailing slash, even just a query string."""
    return address.contains(CATALOG_PREFIX) & address.rlike(PRODUCT_URL_PATTERN)


def is_catalog_address(address: Column) -> Column:
    """Check whether the URL points to a category or product page."""
    return is_category_address(address) | is_product_address(address)


def is_variation_link(address: Column) -> Column:
    """Check whether the URL selects a product variation via the `variationCode` parameter."""
    return address.contains("variationCode=") & address.rlike(VARIATION_URL_PATTERN)


def section_flags(path: Column) -> dict[str, Column]:
    """Return a path predicate for each site section. Sections can overlap."""
    in_catalog = path.contains("categories/")
    return {
        "search": path.contains("/search/"),
        "category": in_catalog & path.endswith("/") & path.rlike(CATEGORY_PATH_PATTERN),
        "product": (in_catalog & path.rlike(PRODUCT_PATH_PATTERN))
        | path.contains("/Addons/"),
        "cart": path.contains("/cart/"),
        "account": path.contains("/my-account/"),
    }


def section(path: Column) -> Column:
    """Return the first site section that matches the path, or null."""
    return coalesce(*(when(flag, name) for name, flag in section_flags(path).items()))


def segment_flags(path: Column) -> dict[str, Column]:
    """Return a predicate for each site segment. Search events count as search on any page."""
    flags = section_flags(path)
    flags["search"] |= has_event_name("view_search_results")
    segments = {SECTION_SEGMENTS[name]: flag for name, flag in flags.items()}
    return {OVERALL_SEGMENT: lit(True), **segments}


def category_slug(address: Column) -> Column:
    """Return the slug from the first `/categories/<slug>/` in the URL, or null."""
    return _regexp_extract_or_null(address, CATEGORY_SLUG_PATTERN)


def page_type(address: Column) -> Column:
    """Return `category`, the last segment of a URL below a category (possibly null), or `Other`."""
    return (
        when(address.rlike(ENDS_AT_CATEGORY_PATTERN), "category")
        .when(
            address.rlike(ENDS_BELOW_CATEGORY_PATTERN),
            _regexp_extract_or_null(address, LAST_PATH_SEGMENT_PATTERN),
        )
        .otherwise("Other")
    )


def _regexp_extract_or_null(text: Column, pattern: str) -> Column:
    """Return the first capture group, or null if the pattern doesn't match.

    `regexp_extract` returns an empty string for both a failed match and an empty capture.
    """
    return get(regexp_extract_all(text, lit(pattern), 1), 0)
