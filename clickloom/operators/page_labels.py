"""Derive a page's brand, category and type from its URL and manually maintained rule tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    explode,
    length,
    lit,
    lower,
    min_by,
    regexp_extract_all,
    substring,
    when,
)

from clickloom.functions.urls import CATALOG_PREFIX, category_slug, page_type
from clickloom.operators.joins import lookup_join

PAGE_LABELS = ("pdp_brand", "category_lookup", "master_category", "page_type")

# Up to this many brand rules are inlined into one expression; a larger table is joined instead.
MAX_INLINED_BRANDS = 200


def with_page_labels(
    pages: DataFrame, brand_rules: DataFrame, category_rules: DataFrame
) -> DataFrame:
    """Add all `PAGE_LABELS` to rows with a `page_location`."""
    labelled = with_category(with_brand(pages, brand_rules), category_rules)
    return labelled.withColumn("page_type", page_type(col("page_location")))


def with_category(pages: DataFrame, category_rules: DataFrame) -> DataFrame:
    """Add `category_lookup` and `master_category` based on the URL slug. Supports streaming."""
    url = col("page_location")
    default_category = when(url.contains(CATALOG_PREFIX), "Other Category").otherwise(
        "Non-Category Page"
    )
    return (
        pages.withColumn("slug", category_slug(url))
        .join(category_rules, "slug", "left")
        .select(
            *pages.columns,
            coalesce("category_lookup", lit("Other")).alias("category_lookup"),
            coalesce("master_category", default_category).alias("master_category"),
        )
    )


def with_brand(
    pages: DataFrame, brand_rules: DataFrame, max_inlined: int = MAX_INLINED_BRANDS
) -> DataFrame:
    """Add `pdp_brand` from the first rule whose token follows a slash after `/categories/`.

    Matching is case-insensitive. Unmatched product URLs get `Non-Brand`, and other URLs get null.
    The subpath after `/categories/` is extracted once, so each rule is a plain substring search.
    """
    subpaths = regexp_extract_all(
        lower("page_location"), lit(f"(?d){CATALOG_PREFIX}(.*)"), 1
    )
    with_subpath = pages.withColumn("_below", array_join(subpaths, "\n"))
    rules = brand_rules.select(
        "rule_order", concat(lit("/"), lower("url_token")).alias("marker"), "brand"
    )

    collected_rules = rules.take(max_inlined + 1)
    if len(collected_rules) <= max_inlined:
        subpath = col("_below")
        brands = [
            when(subpath.contains(rule.marker), rule.brand)
            for rule in sorted(collected_rules)
        ]
    else:
        with_subpath = lookup_join(
            with_subpath, _match_brands_by_join(with_subpath, rules), ["_below"]
        )
        brands = [col("_brand")]

    default_brand = when(col("_below").rlike("(?d)./."), "Non-Brand")
    return with_subpath.select(
        *pages.columns, coalesce(*brands, default_brand).alias("pdp_brand")
    )


def _match_brands_by_join(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Equi-join the URL suffix at each slash to the rules by prefix, then filter to full matches."""
    (prefix_len,) = rules.select(F.min(length("marker"))).first()
    suffix_array = regexp_extract_all("_below", lit("(?d)(?=(/.*))"), 1)
    suffixes = (
        pages.select("_below").distinct().withColumn("rest", explode(suffix_array))
    )
    return (
        suffixes.join(
            rules,
            substring("rest", 1, prefix_len) == substring("marker", 1, prefix_len),
        )
        .filter(col("rest").startswith(col("marker")))
        .groupBy("_below")
        .agg(min_by("brand", "rule_order").alias("_brand"))
    )
