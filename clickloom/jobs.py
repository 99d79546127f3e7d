"""Job registry. Each job takes a SparkSession and the data directory, and returns a DataFrame."""

from clickloom.analyses.attribution import (
    cart_page_attribution,
    markov_section_attribution,
    purchase_source_attribution,
)
from clickloom.analyses.audience import (
    customer_funnel,
    kpi_cube,
    rolling_active_users,
    weekly_retention,
)
from clickloom.analyses.buyers import buyer_rfm_scores, registration_cohort_revenue
from clickloom.analyses.campaigns import campaign_attribution
from clickloom.analyses.funnels import (
    brand_category_funnel,
    funnel_step_times,
    ordered_session_funnel,
    search_term_conversion,
    seven_day_user_funnel,
)
from clickloom.analyses.journeys import top_session_journeys
from clickloom.analyses.merchandise import (
    cart_abandonment,
    cart_removals,
    items_bought_together,
    list_position_click_through,
    reorder_intervals,
    top_items_by_market,
)
from clickloom.analyses.navigation import (
    category_engagement_time,
    click_depth,
    landing_page_performance,
    page_importance,
    page_transitions,
    referrer_conversion,
)
from clickloom.audits.anomalies import checkout_error_spikes, robot_like_users
from clickloom.audits.definitions import (
    cart_source_audit,
    host_traffic_audit,
    page_rule_comparison,
    session_key_collisions,
)
from clickloom.audits.export import (
    delivery_lateness,
    export_quality_audit,
    parameter_catalog,
)
from clickloom.audits.item_figures import reconcile_item_figures
from clickloom.estimates.distributions import approx_dwell_quantiles, approx_heavy_pages
from clickloom.estimates.reach import (
    approx_funnel_users,
    approx_reach_rollup,
    approx_segment_overlap,
)
from clickloom.estimates.sampling import sample_users
from clickloom.facts.drilldowns import (
    checkout_error_users,
    item_cart_session_rows,
    product_page_sessions,
    search_user_sessions,
)
from clickloom.facts.durations import derive_item_durations
from clickloom.facts.flat_tables import flatten_event_items, flatten_event_params
from clickloom.facts.pages import classify_pages, enrich_page_views, url_path_traffic
from clickloom.facts.sessions import (
    inactivity_sessions,
    session_facts,
    session_segments,
)
from clickloom.facts.transactions import transaction_ledger
from clickloom.facts.users import (
    first_error_per_user,
    stitch_identities,
    user_day_facts,
)
from clickloom.models.forecast import forecast_daily_sessions
from clickloom.models.purchase import cart_conversion_model, purchase_propensity
from clickloom.models.recommendations import recommend_items
from clickloom.models.segments import cluster_users
from clickloom.plans.backfill import backfill_product_page_funnel
from clickloom.plans.late_events import merge_late_events, restate_daily_kpis
from clickloom.plans.loading import (
    ingest_export_lines,
    overlay_intraday_shards,
    store_event_shards,
)
from clickloom.plans.nightly import load_sources_to_reports
from clickloom.plans.profiles import upsert_user_profiles
from clickloom.plans.publishing import export_ordered_report, republish_report
from clickloom.plans.refresh import refresh_all_reports
from clickloom.plans.retention import purge_inactive_users
from clickloom.reports.checkout import checkout_error_recovery, checkout_error_sessions
from clickloom.reports.engagement import (
    item_cart_source_rows,
    item_engagement,
    item_view_rows,
)
from clickloom.reports.items import (
    item_cart_sessions_by_source,
    item_metrics_with_cart_source,
    item_performance_by_source,
    item_source_by_market,
)
from clickloom.reports.kpis import all_users_daily_kpis, search_users_daily_kpis
from clickloom.reports.page_funnels import (
    catalog_page_funnel,
    category_page_funnel,
    product_page_funnel,
)
from clickloom.reports.pages import (
    add_to_cart_by_page,
    page_performance,
    page_performance_param_sku,
)
from clickloom.reports.segments import segmented_funnel
from clickloom.reports.users import (
    arpu_by_site_search,
    purchase_funnel_by_market,
    registration_funnel,
)
from clickloom.streaming.checkout import (
    stream_cart_to_purchase,
    stream_checkout_error_windows,
    stream_error_recovery,
)
from clickloom.streaming.event_store import stream_event_store
from clickloom.streaming.traffic import stream_category_traffic, stream_daily_kpis
from clickloom.streaming.visits import stream_session_outcomes

JOB_GROUPS = {
    "Dashboard reports": (
        checkout_error_sessions,
        checkout_error_recovery,
        item_view_rows,
        item_cart_source_rows,
        item_engagement,
        item_source_by_market,
        item_cart_sessions_by_source,
        item_metrics_with_cart_source,
        item_performance_by_source,
        all_users_daily_kpis,
        search_users_daily_kpis,
        product_page_funnel,
        category_page_funnel,
        catalog_page_funnel,
        add_to_cart_by_page,
        page_performance,
        page_performance_param_sku,
        segmented_funnel,
        purchase_funnel_by_market,
        registration_funnel,
        arpu_by_site_search,
    ),
    "Loads, merges and the daily run": (
        backfill_product_page_funnel,
        merge_late_events,
        restate_daily_kpis,
        ingest_export_lines,
        store_event_shards,
        overlay_intraday_shards,
        upsert_user_profiles,
        purge_inactive_users,
        refresh_all_reports,
        republish_report,
        export_ordered_report,
        load_sources_to_reports,
    ),
    "Fact tables": (
        product_page_sessions,
        search_user_sessions,
        checkout_error_users,
        item_cart_session_rows,
        flatten_event_params,
        flatten_event_items,
        enrich_page_views,
        classify_pages,
        url_path_traffic,
        session_facts,
        session_segments,
        inactivity_sessions,
        transaction_ledger,
        derive_item_durations,
        user_day_facts,
        first_error_per_user,
        stitch_identities,
    ),
    "Audits": (
        robot_like_users,
        checkout_error_spikes,
        page_rule_comparison,
        host_traffic_audit,
        session_key_collisions,
        cart_source_audit,
        export_quality_audit,
        parameter_catalog,
        delivery_lateness,
        reconcile_item_figures,
    ),
    "Analyses": (
        purchase_source_attribution,
        cart_page_attribution,
        campaign_attribution,
        markov_section_attribution,
        kpi_cube,
        rolling_active_users,
        weekly_retention,
        customer_funnel,
        registration_cohort_revenue,
        buyer_rfm_scores,
        ordered_session_funnel,
        funnel_step_times,
        seven_day_user_funnel,
        brand_category_funnel,
        search_term_conversion,
        top_session_journeys,
        list_position_click_through,
        cart_abandonment,
        cart_removals,
        top_items_by_market,
        items_bought_together,
        reorder_intervals,
        landing_page_performance,
        referrer_conversion,
        category_engagement_time,
        page_transitions,
        page_importance,
        click_depth,
    ),
    "Live tables": (
        stream_checkout_error_windows,
        stream_error_recovery,
        stream_cart_to_purchase,
        stream_event_store,
        stream_daily_kpis,
        stream_category_traffic,
        stream_session_outcomes,
    ),
    "Estimates": (
        approx_dwell_quantiles,
        approx_heavy_pages,
        approx_funnel_users,
        approx_reach_rollup,
        approx_segment_overlap,
        sample_users,
    ),
    "Models": (
        forecast_daily_sessions,
        purchase_propensity,
        cart_conversion_model,
        recommend_items,
        cluster_users,
    ),
}

JOBS = {job.__name__: job for group in JOB_GROUPS.values() for job in group}
