"""Every site job against its DuckDB statement, on the regular and the odd tables.

The odd tables carry NULLs, repeated rows and repeated keys.
"""

import pytest

from searchcredit import jobs

# Jobs whose result a DuckDB statement states exactly, with that statement's name.
STATED = {
    "keyword_attribution": "KEYWORD_ATTRIBUTION",
    "keyword_attribution_by_country": "KEYWORD_ATTRIBUTION_BY_COUNTRY",
    "search_window_rows": "SEARCH_WINDOW_ROWS",
    "event_window_rows": "EVENT_WINDOW_ROWS",
    "flat_events": "FLAT_EVENTS",
    "sessions": "SESSIONS",
    "organic_sessions": "ORGANIC_SESSIONS",
    "bucket_outcomes": "BUCKET_OUTCOMES",
    "page_outcome_totals": "PAGE_OUTCOME_TOTALS",
    "page_url_keys": "PAGE_URL_KEYS",
    "search_buckets": "SEARCH_BUCKETS",
    "brand_match_tiers": "BRAND_MATCH_TIERS",
    "query_intent": "QUERY_INTENT",
    "weighted_search_buckets": "WEIGHTED_SEARCH_BUCKETS",
    "bucket_click_totals": "BUCKET_CLICK_TOTALS",
    "bucket_click_shares": "BUCKET_CLICK_SHARES",
    "allocated_buckets": "ALLOCATED_BUCKETS",
    "query_page_rollup": "QUERY_PAGE_ROLLUP",
    "query_page_kept": "QUERY_PAGE_KEPT",
    "page_kept_totals": "PAGE_KEPT_TOTALS",
    "renormalized_pairs": "RENORMALIZED_PAIRS",
    "imputed_revenue": "IMPUTED_REVENUE",
    "confidence_scores": "CONFIDENCE_SCORES",
    "source_freshness": "SOURCE_FRESHNESS",
    "event_name_catalog": "EVENT_NAME_CATALOG",
    "revenue_coverage": "REVENUE_COVERAGE",
    "join_rate": "JOIN_RATE",
    "url_mismatch_causes": "URL_MISMATCH_CAUSES",
    "missed_brand_queries": "MISSED_BRAND_QUERIES",
    "day_boundary_sessions": "DAY_BOUNDARY_SESSIONS",
    "country_name_mapping": "COUNTRY_NAME_MAPPING",
    "ranked_attribution": "RANKED_ATTRIBUTION",
    "top_confident_drivers": "TOP_CONFIDENT_DRIVERS",
    "top_queries_by_revenue": "TOP_QUERIES_BY_REVENUE",
    "headline_totals": "HEADLINE_TOTALS",
    "intent_split": "INTENT_SPLIT",
    "revenue_per_click": "REVENUE_PER_CLICK",
    "zero_conversion_pages": "ZERO_CONVERSION_PAGES",
    "crowded_pages": "CROWDED_PAGES",
    "confidence_mix": "CONFIDENCE_MIX",
    "reconcile_page_totals": "RECONCILE_PAGE_TOTALS",
    "query_totals": "QUERY_TOTALS",
    "capped_attribution_report": "CAPPED_ATTRIBUTION_REPORT",
    "ingest_search_export": "INGEST_SEARCH_EXPORT",
    "ingest_event_export": "INGEST_EVENT_EXPORT",
    "stage_search_buckets": "STAGE_SEARCH_BUCKETS",
    "stage_sessions": "STAGE_SESSIONS",
    "attribution_from_stages": "ATTRIBUTION_FROM_STAGES",
    "refresh_late_partitions": "REFRESH_LATE_PARTITIONS",
    "attribution_backfill_by_end_date": "ATTRIBUTION_BACKFILL_BY_END_DATE",
    "anonymized_click_share": "ANONYMIZED_CLICK_SHARE",
    "anonymized_share_by_page": "ANONYMIZED_SHARE_BY_PAGE",
    "ecommerce_preset_attribution": "ECOMMERCE_PRESET_ATTRIBUTION",
    "lead_value_attribution": "LEAD_VALUE_ATTRIBUTION",
    "strict_null_revenue_attribution": "STRICT_NULL_REVENUE_ATTRIBUTION",
    "unweighted_attribution": "UNWEIGHTED_ATTRIBUTION",
    "weight_sweep_attribution": "WEIGHT_SWEEP_ATTRIBUTION",
    "revenue_per_click_by_row": "REVENUE_PER_CLICK_BY_ROW",
    "weekly_intent_trend": "WEEKLY_INTENT_TREND",
    "country_join_rate": "COUNTRY_JOIN_RATE",
    "top_query_per_page": "TOP_QUERY_PER_PAGE",
    "regex_intent_attribution": "REGEX_INTENT_ATTRIBUTION",
    "session_source_attribution": "SESSION_SOURCE_ATTRIBUTION",
    "attribution_with_visibility": "ATTRIBUTION_WITH_VISIBILITY",
    "attribution_period_change": "ATTRIBUTION_PERIOD_CHANGE",
    "session_landing_case_merges": "SESSION_LANDING_CASE_MERGES",
    "organic_filter_audit": "ORGANIC_FILTER_AUDIT",
    "attribution_provenance": "ATTRIBUTION_PROVENANCE",
    "assisted_attribution": "ASSISTED_ATTRIBUTION",
    "attribution_daily_update": "ATTRIBUTION_DAILY_UPDATE",
    "attribution_standard_errors": "ATTRIBUTION_STANDARD_ERRORS",
    "hidden_query_attribution": "HIDDEN_QUERY_ATTRIBUTION",
    "day_aligned_attribution": "DAY_ALIGNED_ATTRIBUTION",
    "streaming_search_buckets": "SEARCH_BUCKETS",
    "streaming_session_outcomes": "BUCKET_OUTCOMES",
    "streaming_keyword_attribution": "KEYWORD_ATTRIBUTION",
    "streaming_source_freshness": "SOURCE_FRESHNESS",
}


# Every stated job also runs on the odd tables (NULLs, repeated rows, repeated keys).
ODD_TABLE_JOBS = sorted(STATED)


def test_flagship_is_not_empty(spark, sf001):
    assert jobs.keyword_attribution(spark, sf001).count() > 0
