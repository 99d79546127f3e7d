WITH
-- Every row of the export, with its parameters as columns.
parameters AS (
    SELECT
        *,
        strptime(event_date, '%Y%m%d')::DATE AS date,
        list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS ga_session_id,
        list_filter(event_params, lambda p: p.key = 'engagement_time_msec')[1].value.int_value AS engaged_msec,
        list_filter(event_params, lambda p: p.key = 'value')[1].value.double_value AS event_value,
        list_filter(event_params, lambda p: p.key = 'market_id')[1].value.string_value AS market_id,
        list_filter(event_params, lambda p: p.key = 'priority_region')[1].value.string_value AS priority_region,
        list_filter(event_params, lambda p: p.key = 'page_location')[1].value.string_value AS page_location,
        list_filter(event_params, lambda p: p.key = 'page_title')[1].value.string_value AS page_title,
        list_filter(event_params, lambda p: p.key = 'page_referrer')[1].value.string_value AS page_referrer,
        list_filter(event_params, lambda p: p.key = 'search_term')[1].value.string_value AS search_term,
        list_filter(event_params, lambda p: p.key = 'registration_step')[1].value.string_value AS registration_step,
        [p.value.string_value FOR p IN event_params IF p.key = 'error_id'] AS error_ids,
        device.web_info.hostname AS hostname,
        ecommerce.purchase_revenue AS purchase_revenue,
        nullif(ecommerce.transaction_id, '(not set)') AS order_id
    FROM web_events
),
hits AS (
    SELECT
        *,
        date_trunc('month', date)::DATE AS month,
        user_pseudo_id || ga_session_id AS session_id,
        user_pseudo_id || ' ' || ga_session_id AS session_pair,
        event_name IN ('page_view', 'screen_view') AS is_view,
        coalesce(list_contains(error_ids, 'checkout'), false) AS is_checkout_error,
        CASE WHEN event_name = 'registration_step' THEN
            lower(regexp_replace(registration_step, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'))
        END AS form_step,
        regexp_replace(page_location, '[?#].*', '', 'g') AS join_key,
        coalesce(regexp_extract_all(page_location, 'https?://[^/]+([^?#]*)', 1)[1], '/') AS path,
        list_filter([
            CASE WHEN path LIKE '%/search/%' THEN 'search' END,
            CASE WHEN regexp_matches(path, '^(.*/)?categories/[^/]+/$') THEN 'category' END,
            CASE WHEN regexp_matches(path, '^(.*/)?categories/[^/]+/[^/]+/?$|/Addons/') THEN 'product' END,
            CASE WHEN path LIKE '%/cart/%' THEN 'cart' END,
            CASE WHEN path LIKE '%/my-account/%' THEN 'account' END
        ], lambda s: s IS NOT NULL) AS sections,
        list_filter([
            '1. Overall',
            CASE WHEN 'search' IN sections OR event_name = 'view_search_results' THEN '2. Search' END,
            CASE WHEN 'category' IN sections THEN '3. PCP' END,
            CASE WHEN 'product' IN sections THEN '4. Product' END,
            CASE WHEN 'cart' IN sections THEN '5. Cart' END,
            CASE WHEN 'account' IN sections THEN '6. My Account' END
        ], lambda s: s IS NOT NULL) AS segments
    FROM parameters
),
-- One row per item of each event.
hit_items AS (
    SELECT
        * EXCLUDE (item),
        item.item_id, item.item_name, item.item_category, item.item_variant, item.quantity, item.price,
        list_filter(item.item_params, lambda p: p.key = 'add_to_cart_type')[1].value.string_value AS add_to_cart_type,
        list_filter(item.item_params, lambda p: p.key = 'line_of_business')[1].value.string_value AS line_of_business,
        list_filter(item.item_params, lambda p: p.key = 'item_sku')[1].value.int_value AS sku_number
    FROM (SELECT *, unnest(items) AS item, generate_subscripts(items, 1) - 1 AS item_position FROM hits)
),
-- The different page views of each session.
session_views AS (
    SELECT DISTINCT session_pair, event_timestamp, path, sections[1] AS section
    FROM hits
    WHERE is_view AND session_pair IS NOT NULL
),
-- One row per buyer and order number.
user_orders AS (
    SELECT user_pseudo_id, order_id, min(date) AS date, coalesce(max(purchase_revenue), 0) AS revenue
    FROM hits
    WHERE event_name = 'purchase' AND user_pseudo_id IS NOT NULL AND order_id IS NOT NULL
    GROUP BY ALL
),
-- The recognised add-to-cart sources.
cart_sources(source) AS (
    SELECT unnest([
        'PDP', 'Search', 'pcp', 'quick_order', 'my_account_orders', 'my_account_lists',
        'pdp_related', 'cms_product_carousel', 'product_recommendations'
    ])
),
-- The labels of every address.
page_labels AS (
    SELECT
        page_location,
        coalesce(
            (
                SELECT arg_min(brand, rule_order) FROM brand_rules
                WHERE contains(lower(page_location), lower(url_token))
                    AND regexp_matches(page_location, '(?i)/categories/.*/' || regexp_escape(url_token))
            ),
            CASE WHEN regexp_matches(page_location, '(?i)/categories/.+/.+') THEN 'Non-Brand' END
        ) AS pdp_brand,
        coalesce(rule.category_lookup, 'Other') AS category_lookup,
        coalesce(
            rule.master_category,
            if(page_location LIKE '%/categories/%', 'Other Category', 'Non-Category Page')
        ) AS master_category,
        CASE
            WHEN regexp_matches(page_location, '/categories/[^/]+/?$') THEN 'category'
            WHEN regexp_matches(page_location, '/categories/.*/.*/?$')
                THEN regexp_extract_all(page_location, '/categories/.*/([^/]+)/?$', 1)[1]
            ELSE 'Other'
        END AS page_type
    FROM (SELECT DISTINCT page_location FROM parameters)
    LEFT JOIN category_rules AS rule
        ON slug = regexp_extract_all(page_location, '/categories/([^/]+)/', 1)[1]
)
