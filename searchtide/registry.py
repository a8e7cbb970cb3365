"""Registry of the queries and streaming jobs that can be run by name."""

from searchtide.marts import attribution, intent, searches
from searchtide.models import conversion, forecast, intent_scores, related_terms
from searchtide.plans import (
    changes,
    current_rows,
    history,
    incremental,
    landing,
    publish,
    refresh,
)
from searchtide.quality import estimates, loads, lookups, raw_searches, totals
from searchtide.reports import funnels, guarded, orders, reach, sketches
from searchtide.sources import readiness
from searchtide.streaming import bursts, checkouts, marts, outages
from searchtide.terms import buckets, demand, journeys, spelling

_QUERIES = (
    attribution.attribution_base,
    intent.term_intent_flags,
    searches.search_base,
    current_rows.term_scores_upsert,
    current_rows.search_facts_upsert,
    history.dashboard_backfill,
    history.archive_roll_forward,
    incremental.usage_incremental_merge,
    incremental.volume_bucket_incremental,
    incremental.dashboard_incremental_merge,
    publish.search_volume_bucket,
    publish.search_volume_bucket_approx,
    publish.search_usage_daily,
    publish.search_usage_daily_approx,
    publish.search_dashboard,
    publish.search_dashboard_approx,
    refresh.daily_refresh,
    refresh.daily_refresh_approx,
    changes.dashboard_change_feed,
    landing.source_landing,
    readiness.source_readiness,
    estimates.bucket_estimate_drift,
    loads.archive_audit,
    loads.source_lateness,
    lookups.join_coverage,
    lookups.term_score_conflicts,
    lookups.unscored_terms,
    raw_searches.search_filter_audit,
    raw_searches.search_facts_validation,
    raw_searches.search_id_collisions,
    totals.session_reconciliation,
    totals.daily_volume_anomalies,
    funnels.funnel_by_search_type,
    funnels.funnel_geo_rollup,
    funnels.funnel_by_volume_bucket,
    funnels.funnel_by_intent,
    funnels.click_position_stats,
    funnels.app_session_outcomes,
    guarded.usage_history_guarded,
    guarded.dashboard_history_guarded,
    orders.attributed_gmv_daily,
    orders.vertical_traffic_by_line,
    orders.term_gmv_last_search,
    reach.usage_by_local_day,
    reach.usage_rate_weekly,
    reach.rolling_search_reach,
    sketches.session_sketch_rollup,
    sketches.heavy_terms_approx,
    sketches.order_value_quantiles_approx,
    sketches.intent_audience_overlap_approx,
    buckets.volume_bucket_by_region,
    buckets.volume_bucket_migration,
    demand.top_terms_by_submarket,
    demand.trending_terms_weekly,
    demand.null_result_terms,
    journeys.term_reformulations,
    journeys.term_eventual_conversion,
    spelling.misspelled_term_matches,
    spelling.term_spelling_groups,
    conversion.search_conversion_model,
    forecast.search_volume_forecast,
    intent_scores.term_score_model,
    related_terms.related_terms_model,
    bursts.stream_search_bursts,
    marts.stream_search_base,
    marts.stream_volume_bucket,
    marts.stream_usage_daily,
    checkouts.stream_attributed_orders,
    checkouts.stream_search_to_checkout,
    outages.stream_null_result_rate,
)
_STREAM_JOBS = (
    marts.BASE_JOB,
    marts.BUCKET_JOB,
    marts.USAGE_JOB,
    checkouts.ORDERS_JOB,
    checkouts.MATCHES_JOB,
    outages.NULL_RATE_JOB,
    bursts.BURSTS_JOB,
)

# Each query takes a SparkSession and a source directory and returns a DataFrame.
QUERIES = {query.__name__: query for query in _QUERIES}
STREAM_JOBS = {job.name: job for job in _STREAM_JOBS}
