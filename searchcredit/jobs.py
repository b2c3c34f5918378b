"""Runnable jobs for one site: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds the site's exports as ``search_impressions.parquet``,
``web_events.parquet`` and ``country_codes.parquet``. The site's brand lists
and run window are in :data:`SITE`; everything else uses the defaults. Jobs
that persist data write under the session's shared folder
(``spark.checkpoint.dir``), in a sub-folder keyed by ``data_dir``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from searchcredit.config import AttributionConfig, ecommerce_preset, unweighted
from searchcredit.operators import allocation as A
from searchcredit.operators import events as E
from searchcredit.operators import intent as I
from searchcredit.operators import search as S
from searchcredit.plans import attribution as P
from searchcredit.plans import assisted, daily_update, day_boundary, hidden_queries, spelling, topics, traffic_shifts, uncertainty
from searchcredit.plans import diagnostics as D
from searchcredit.plans import evidence as V
from searchcredit.plans import reports as R
from searchcredit.plans import staging as ST
from searchcredit.sources.exports import EVENT_REQUIRED, read_country_codes, read_event_export, read_search_export
from searchcredit.sources.tables import files_digest, run_path, table_path, write_table

# The shop's brand: its name as typed (with and without a space), the tokens
# that spell it, and the phrase that uses one token in a non-brand sense.
SITE = AttributionConfig(
    brand_terms=("tallowbrook", "tallow brook"),
    brand_tokens=("tallow", "brook"),
    brand_min_token_matches=2,
    brand_negative_terms=("beef tallow",),
    days=28,
    end_date=dt.date(2026, 11, 25),
)
# End dates of the weekly history of 28-day windows.
BACKFILL_END_DATES = (dt.date(2026, 11, 4), dt.date(2026, 11, 11), dt.date(2026, 11, 18), dt.date(2026, 11, 25))
# The two 28-day windows that period reports compare.
PREVIOUS_END, CURRENT_END = dt.date(2026, 10, 28), dt.date(2026, 11, 25)
LEAD_VALUE = 25.0
# The site's own intent vocabulary as regular expressions over lower-cased queries.
INTENT_PATTERNS = {
    "transactional_pattern": r"\b(buy|prices?|pricing|demo|sign[- ]?up|order|trial|quote|cheap(er|est)?|discounts?|coupons?|kaufen)\b",
    "commercial_pattern": r"\b(best|top|reviews?|compares?|comparison|alternatives?|vs)\b",
    "navigational_pattern": r"\b(login|sign[- ]?in|contacts?|hours|address|phone)\b|near me$",
}
# Where the newer event export keeps a session's own traffic source.
SESSION_MEDIUM = "session_traffic_source_last_click.manual_campaign.medium"
SESSION_CHANNEL = "session_traffic_source_last_click.cross_channel_campaign.default_channel_group"
REPORT_CAP = 200


def _path(data_dir: str, table: str) -> str:
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The site's search export, schema-checked."""
    return read_search_export(spark, _path(data_dir, "search_impressions"))


def events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The site's analytics events, schema-checked."""
    return read_event_export(spark, _path(data_dir, "web_events"))


def sourced_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events of the property whose export names each session's traffic source, schema-checked."""
    required = EVENT_REQUIRED | {SESSION_MEDIUM: T.StringType()}
    return read_event_export(spark, _path(data_dir, "sourced_events"), required=required)


def countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The map from analytics country names to search-export codes."""
    return read_country_codes(spark, _path(data_dir, "country_codes"))


def _run(spark: SparkSession, data_dir: str, cfg: AttributionConfig = SITE) -> P.AttributionRun:
    """All stages of one materialised run over the site's exports."""
    return P.attribution_run(search(spark, data_dir), events(spark, data_dir), cfg, materialize=True)


def _search_side(spark: SparkSession, data_dir: str) -> P.AttributionRun:
    """The stages that need the search export alone; the other export may be missing."""
    return P.AttributionRun(P.search_buckets_for(search(spark, data_dir), SITE), None, SITE)


def _event_side(spark: SparkSession, data_dir: str) -> P.AttributionRun:
    """The stages that need the event export alone; the other export may be missing."""
    return P.AttributionRun(None, P.sessions_for(events(spark, data_dir), SITE), SITE)


def _result(spark: SparkSession, data_dir: str, cfg: AttributionConfig = SITE) -> DataFrame:
    return _run(spark, data_dir, cfg).result


# ---------------------------------------------------------------- search side


def search_window_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search rows the attribution may use: web, in the window, visible query, clicks > 0."""
    return S.usable_search_rows(search(spark, data_dir), SITE.window, SITE.search_type)


def search_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clicks and impressions per lower-cased query and (page key, date, device)."""
    return _search_side(spark, data_dir).search_buckets


def page_url_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page key of every distinct URL in both exports."""
    return D.page_url_keys(search(spark, data_dir), events(spark, data_dir))


def brand_match_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which brand rules fire for each distinct query."""
    return I.brand_match_tiers(D.distinct_queries(search_window_rows(spark, data_dir)), SITE)


def query_intent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-way intent of each distinct query."""
    return I.classify_intent(D.distinct_queries(search_window_rows(spark, data_dir)), SITE)


def weighted_search_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search buckets with intent, intent weight and weighted clicks."""
    return _search_side(spark, data_dir).weighted


def bucket_click_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per bucket, weighted clicks and competing queries."""
    return _search_side(spark, data_dir).bucket_totals


def bucket_click_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each query's share of its bucket's weighted clicks."""
    buckets = P.search_buckets_for(search(spark, data_dir), SITE)
    return P.AttributionRun(buckets, None, SITE, materialize=True).shares


def anonymized_click_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of the window's web clicks with a hidden query."""
    return S.anonymized_click_share(search(spark, data_dir), SITE.window, SITE.search_type)


def anonymized_share_by_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per search page, the share of web clicks with a hidden query."""
    return S.anonymized_share_by_page(search(spark, data_dir), SITE.window, SITE.search_type)


def approx_page_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per search page, clicks and an estimate of its distinct queries."""
    return D.approx_page_candidates(search_window_rows(spark, data_dir))


# ---------------------------------------------------------------- event side


def event_window_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events written to the window's day tables."""
    return E.event_window_rows(events(spark, data_dir), SITE.window)


def flat_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """One flat row per window event with what sessions need."""
    return E.flatten_events(event_window_rows(spark, data_dir), SITE)


def sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per analytics session in the window."""
    return _event_side(spark, data_dir).sessions


def organic_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions from organic search with a landing page."""
    return _event_side(spark, data_dir).organic


def bucket_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Organic outcomes per landing page, date and device."""
    return _event_side(spark, data_dir).outcomes


def page_outcome_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Organic outcomes per landing page."""
    return _event_side(spark, data_dir).page_totals


def day_boundary_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Organic sessions spanning more than one event date."""
    return D.day_boundary_sessions(flat_events(spark, data_dir), SITE)


def country_name_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Analytics country names with their search-export codes."""
    return D.country_name_mapping(event_window_rows(spark, data_dir), countries(spark, data_dir))


def event_name_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event names with event and user counts."""
    return D.event_name_catalog(events(spark, data_dir))


def approx_event_name_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event names with exact counts and approximate users."""
    return D.approx_event_name_catalog(events(spark, data_dir))


def revenue_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per conversion event, how many events carry readable money."""
    return D.revenue_coverage(event_window_rows(spark, data_dir), SITE)


def source_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest date in each export."""
    return D.source_freshness(search(spark, data_dir), events(spark, data_dir))


# ---------------------------------------------------------------- allocation stages


def allocated_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket outcomes split among queries by weighted click share."""
    return _run(spark, data_dir).allocated


def query_page_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per query and page, clicks and raw outcomes over the window."""
    return _run(spark, data_dir).pairs.select(
        "query", "page_norm", "intent", "total_clicks", "att_sessions_raw", "att_conversions_raw",
        "att_revenue_raw", "avg_competitors_per_bucket",
    )


def query_page_kept(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query-page pairs with enough clicks to receive attribution."""
    return _run(spark, data_dir).kept.select(
        "query", "page_norm", "intent", "total_clicks", "att_sessions_raw", "att_conversions_raw",
        "att_revenue_raw", "avg_competitors_per_bucket",
    )


def page_kept_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per page, the kept pairs' raw outcomes and candidates."""
    return _run(spark, data_dir).kept_totals


def renormalized_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept pairs scaled to their page's organic totals."""
    return _run(spark, data_dir).renormalized.select(
        "query", "page_norm", "intent", "total_clicks", "att_sessions", "att_conversions", "att_revenue"
    )


def imputed_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept pairs' revenue raised to conversions times the lead value where larger."""
    r = _run(spark, data_dir).renormalized
    return r.select(
        "query",
        "page_norm",
        "att_conversions",
        A.imputed_revenue(F.col("att_revenue"), F.col("att_conversions"), LEAD_VALUE).alias("att_revenue"),
    )


def confidence_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confidence label of each kept pair."""
    r = _run(spark, data_dir).renormalized
    return r.select(
        "query",
        "page_norm",
        "candidates_on_page",
        "total_clicks",
        A.confidence(F.col("candidates_on_page"), F.col("total_clicks")).alias("confidence"),
    )


# ---------------------------------------------------------------- the flagship and its variants


def keyword_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship, written as a table in a new folder of the shared folder and returned from it."""
    path = run_path(spark, data_dir, "keyword_attribution")
    write_table(_result(spark, data_dir), path)
    return spark.read.parquet(path).select(*A.RESULT_COLUMNS)


def keyword_attribution_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship with country as a fourth bucket key."""
    return P.keyword_attribution_by_country(
        search(spark, data_dir), events(spark, data_dir), countries(spark, data_dir), SITE, materialize=True
    )


def lead_value_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship with revenue imputed at 25.0 per attributed conversion."""
    return _result(spark, data_dir, SITE.replace(value_per_conversion=LEAD_VALUE))


def strict_null_revenue_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lead-value flagship where a NULL on either side gives NULL revenue."""
    return _result(spark, data_dir, SITE.replace(value_per_conversion=LEAD_VALUE, strict_null_revenue=True))


def unweighted_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship split by plain click share."""
    return _result(spark, data_dir, unweighted(SITE))


def ecommerce_preset_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship with the e-commerce preset."""
    return _result(spark, data_dir, ecommerce_preset(SITE))


def regex_intent_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship with the site's intent vocabulary given as regular expressions."""
    return _result(spark, data_dir, SITE.replace(**INTENT_PATTERNS))


def session_source_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship on the newer event export, whose sessions name their own medium.

    Sessions already under way at the window's start count too.
    """
    cfg = SITE.replace(medium_field=SESSION_MEDIUM)
    return P.keyword_attribution(search(spark, data_dir), sourced_events(spark, data_dir), cfg, materialize=True)


def weight_sweep_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship under the default, unweighted and e-commerce settings in one job."""
    configs = {"default": SITE, "unweighted": unweighted(SITE), "ecommerce": ecommerce_preset(SITE)}
    out = P.weight_sweep(search(spark, data_dir), events(spark, data_dir), configs, materialize=True)
    return out.select("config", *A.RESULT_COLUMNS)


def attribution_backfill_by_end_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship for four weekly 28-day windows, with their end dates."""
    out = P.attribution_backfill(
        search(spark, data_dir), events(spark, data_dir), SITE, BACKFILL_END_DATES, materialize=True
    )
    return out.select("end_date", *A.RESULT_COLUMNS)


# ---------------------------------------------------------------- reports


def ranked_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """All attribution rows with their report rank."""
    return R.ranked_attribution(_result(spark, data_dir))


def capped_attribution_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probe both sources, then the 200 highest-ranked attribution rows."""
    s, e = search(spark, data_dir), events(spark, data_dir)
    D.source_freshness(s, e).collect()
    return R.top_rows(P.keyword_attribution(s, e, SITE, materialize=True), REPORT_CAP)


def top_confident_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three best HIGH-confidence rows."""
    return R.top_confident_drivers(_result(spark, data_dir))


def top_queries_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twelve queries with the most attributed revenue."""
    return R.top_queries_by_revenue(_result(spark, data_dir))


def headline_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row headline of the attribution."""
    return R.headline_totals(_result(spark, data_dir))


def intent_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per intent totals and shares."""
    return R.intent_split(_result(spark, data_dir))


def revenue_per_click(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attributed revenue per click by intent."""
    return R.revenue_per_click(_result(spark, data_dir))


def revenue_per_click_by_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attributed revenue per click of each attribution row."""
    return R.revenue_per_click_rows(_result(spark, data_dir))


def weekly_intent_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per weekly window end date, each intent's clicks, revenue and share of that window's revenue."""
    return R.intent_trend(attribution_backfill_by_end_date(spark, data_dir))


def top_query_per_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per page, its highest-earning query and that query's share of the page's attributed revenue."""
    return R.top_query_per_page(_result(spark, data_dir))


def attribution_with_visibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attributed revenue beside impressions, click rate and average position."""
    web = S.in_window(search(spark, data_dir), SITE.window).where(S.is_search_type(SITE.search_type))
    return R.with_visibility(_result(spark, data_dir), web)


def attribution_period_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query-page pairs that gained, lost, appeared or vanished against the 28 days before."""
    history = P.attribution_backfill(
        search(spark, data_dir), events(spark, data_dir), SITE, (PREVIOUS_END, CURRENT_END), materialize=True
    )
    return R.period_change(history, PREVIOUS_END, CURRENT_END)


def zero_conversion_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages with HIGH rows but no attributed conversions."""
    return R.zero_conversion_pages(_result(spark, data_dir))


def crowded_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages with eleven or more competing queries."""
    return R.crowded_pages(_result(spark, data_dir))


def confidence_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, pages, clicks and revenue per confidence level."""
    return R.confidence_mix(_result(spark, data_dir))


def reconcile_page_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attributed against organic totals per page."""
    run = _run(spark, data_dir)
    return R.reconcile_page_totals(run.result, run.page_totals)


def query_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per query totals over its pages."""
    return R.query_totals(_result(spark, data_dir))


# ---------------------------------------------------------------- evidence


def attribution_provenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per page, how much of its organic traffic and revenue its kept queries earned, and how much is moved to them."""
    return V.attribution_provenance(_run(spark, data_dir))


def fitted_intent_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intent weights measured from the site's own conversions, beside the defaults."""
    return V.fitted_intent_weights(_run(spark, data_dir))


# ---------------------------------------------------------------- diagnostics


def join_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much traffic finds a partner bucket on each side."""
    run = _run(spark, data_dir)
    return D.join_rate(run.search_buckets, run.outcomes)


def country_join_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join rate of the four-key buckets (page, date, device, country) after mapping country names."""
    buckets = P.search_buckets_for(search(spark, data_dir), SITE, extra_keys=("country",))
    sessions = P.sessions_with_country(events(spark, data_dir), countries(spark, data_dir), SITE)
    outcomes = E.bucket_outcomes(E.organic_sessions(sessions, SITE), extra_keys=("country",))
    return D.join_rate(buckets, outcomes, keys=["page_norm", "data_date", "device", "country"])


def url_mismatch_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Why search pages find no analytics landing page."""
    run = _run(spark, data_dir)
    return D.url_mismatch_causes(run.search_buckets, run.outcomes)


def missed_brand_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-branded queries that look like brand variants."""
    return D.missed_brand_queries(search_buckets(spark, data_dir), SITE)


def session_landing_case_merges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landing URLs that lower-casing joins with others, with the sessions on each."""
    return D.landing_case_merges(E.event_window_rows(sourced_events(spark, data_dir), SITE.window), SITE)


def organic_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions and outcomes by event medium, session medium and channel group, to see what the organic filter leaves out."""
    rows = E.event_window_rows(sourced_events(spark, data_dir), SITE.window)
    return D.organic_filter_audit(rows, SITE, SESSION_MEDIUM, SESSION_CHANNEL)


# ---------------------------------------------------------------- ingest and staging


def ingest_search_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The search export as a date-partitioned table of the required columns."""
    return ST.ingest_search_export(spark, _path(data_dir, "search_impressions"), run_path(spark, data_dir, "search_export"))


def ingest_event_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The event export as one table partitioned by event date."""
    return ST.ingest_event_export(spark, _path(data_dir, "web_events"), run_path(spark, data_dir, "event_export"))


def stage_search_buckets(spark: SparkSession, data_dir: str, cfg: AttributionConfig = SITE) -> DataFrame:
    """The window's search buckets persisted by date."""
    inputs = files_digest(spark, _path(data_dir, "search_impressions"))
    target = table_path(spark, data_dir, "stage_search_buckets")
    return ST.stage_search_buckets(search(spark, data_dir), cfg, target, inputs)


def stage_sessions(spark: SparkSession, data_dir: str, cfg: AttributionConfig = SITE) -> DataFrame:
    """The window's sessions persisted by date."""
    inputs = files_digest(spark, _path(data_dir, "web_events"))
    return ST.stage_sessions(events(spark, data_dir), cfg, table_path(spark, data_dir, "stage_sessions"), inputs)


def _staged(
    spark: SparkSession, data_dir: str, cfg: AttributionConfig, any_inputs: bool = False
) -> tuple[str, str, str, str]:
    """Both staged tables, built where they don't hold what ``cfg`` needs, and the exports' digests."""
    buckets_path = table_path(spark, data_dir, "stage_search_buckets")
    sessions_path = table_path(spark, data_dir, "stage_sessions")
    searched = files_digest(spark, _path(data_dir, "search_impressions"))
    visited = files_digest(spark, _path(data_dir, "web_events"))
    ST.ensure_staged(
        spark,
        buckets_path,
        ST.bucket_settings(cfg, searched),
        lambda: stage_search_buckets(spark, data_dir, cfg),
        any_inputs,
    )
    ST.ensure_staged(
        spark, sessions_path, ST.session_settings(cfg, visited), lambda: stage_sessions(spark, data_dir, cfg), any_inputs
    )
    return buckets_path, sessions_path, searched, visited


def attribution_from_stages(
    spark: SparkSession, data_dir: str, cfg: AttributionConfig = ecommerce_preset(SITE)
) -> DataFrame:
    """The e-commerce preset attribution from the staged tables only.

    They are staged again first when the window, the settings baked into them
    or the exports' files have changed, or when their last run was stopped.
    """
    buckets_path, sessions_path, _, _ = _staged(spark, data_dir, cfg)
    return P.attribution_from_stages(
        spark.read.parquet(buckets_path), ST.staged_sessions(spark, sessions_path, cfg), cfg, materialize=True
    ).select(*A.RESULT_COLUMNS)


def refresh_late_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the three latest staged partitions of both stages from the current exports."""
    buckets_path, sessions_path, searched, visited = _staged(spark, data_dir, SITE, any_inputs=True)
    return ST.refresh_late_partitions(
        search(spark, data_dir),
        events(spark, data_dir),
        SITE,
        buckets_path,
        sessions_path,
        days=3,
        search_inputs=searched,
        event_inputs=visited,
    )


def attribution_daily_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move the stored result on by one day and return the rows that changed."""
    # Exports whose earlier days were published again start a new stored result.
    inputs = "-".join(files_digest(spark, _path(data_dir, t)) for t in ("search_impressions", "web_events"))
    cfg = SITE.replace(end_date=SITE.end_date + dt.timedelta(days=1))
    return daily_update.daily_update(search(spark, data_dir), events(spark, data_dir), cfg, table_path(spark, data_dir, f"daily_result/{inputs}"))


# ---------------------------------------------------------------- corrections and errors


def attribution_standard_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each pair's conversions and revenue depend on single days."""
    return uncertainty.attribution_standard_errors(_run(spark, data_dir))


def hidden_query_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship with clicks of hidden queries keeping their own share."""
    return hidden_queries.hidden_query_attribution(search(spark, data_dir), events(spark, data_dir), SITE, materialize=True)


def day_aligned_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship with analytics days cut where the search export cuts them."""
    return day_boundary.day_aligned_attribution(search(spark, data_dir), events(spark, data_dir), SITE, materialize=True)


def assisted_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship beside conversions that its visitors make in a later session from another channel."""
    return assisted.assisted_attribution(search(spark, data_dir), events(spark, data_dir), SITE, materialize=True)


def spelling_merged_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship with misspelt queries counted under their main spelling."""
    return spelling.spelling_merged_attribution(search(spark, data_dir), events(spark, data_dir), SITE, materialize=True)


def topic_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Queries and landing pages in topics that their clicks suggest, with attributed revenue."""
    return topics.topic_attribution(search(spark, data_dir), events(spark, data_dir), SITE, materialize=True)


def page_traffic_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each page's daily clicks, sessions and revenue moved to a new level, over twelve weeks."""
    return traffic_shifts.page_traffic_shifts(search(spark, data_dir), events(spark, data_dir), SITE.replace(days=84), materialize=True)


# ---------------------------------------------------------------- streaming


def streaming_search_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search buckets kept current over the search export read as a stream."""
    from searchcredit.streaming import streams

    return streams.search_buckets_stream(spark, data_dir, "search_impressions", SITE, table_path(spark, data_dir, "stream_search_buckets"))


def streaming_session_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Organic bucket outcomes kept current over the event export read as a stream."""
    from searchcredit.streaming import streams

    return streams.session_outcomes_stream(spark, data_dir, "web_events", SITE, table_path(spark, data_dir, "stream_sessions"))


def streaming_keyword_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship kept current over both exports read as streams."""
    from searchcredit.streaming import streams

    return streams.keyword_attribution_stream(
        spark,
        data_dir,
        SITE,
        table_path(spark, data_dir, "stream_search_buckets"),
        table_path(spark, data_dir, "stream_sessions"),
    )


def streaming_source_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest date seen in each export while rows stream in."""
    from searchcredit.streaming import streams

    return streams.source_freshness_stream(spark, data_dir, table_path(spark, data_dir, "stream_freshness"))
