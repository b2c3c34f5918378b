"""Health checks and tuning aids over the exports and the attribution's stages."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from searchcredit.config import AttributionConfig
from searchcredit.functions.params import event_param, param_pairs
from searchcredit.functions.skew import join_splitting_hot_keys
from searchcredit.functions.text import WHITESPACE_CLASS
from searchcredit.functions.urls import cased_page_key, has_www, loose_page_key, page_key, url_scheme
from searchcredit.operators import events as E
from searchcredit.operators.intent import brand_tiers, intent_of
from searchcredit.plans.joins import join_small
from searchcredit.sources.tables import ensure_checkpoint_dir

BUCKET = ["page_norm", "data_date", "device"]


def source_freshness(search: DataFrame, events: DataFrame) -> DataFrame:
    """Latest date in each export: the pre-flight probe of both sources."""
    s = search.agg(F.max("data_date").alias("max_date")).select(
        F.lit("search_impressions").alias("source"), "max_date"
    )
    e = events.agg(F.max(F.try_to_date(F.col("event_date"), "yyyyMMdd")).alias("max_date")).select(
        F.lit("web_events").alias("source"), "max_date"
    )
    return s.unionByName(e)


def event_name_catalog(events: DataFrame) -> DataFrame:
    """Every event name (exact case) with its event count and distinct users."""
    return events.groupBy("event_name").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("user_pseudo_id").alias("users")
    )


def approx_event_name_catalog(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Event names with exact counts and HyperLogLog estimates of distinct users."""
    return events.groupBy("event_name").agg(
        F.count(F.lit(1)).alias("events"),
        F.approx_count_distinct("user_pseudo_id", rsd).cast("double").alias("approx_users"),
    )


def approx_page_candidates(usable_rows: DataFrame) -> DataFrame:
    """Per search page, exact clicks and an estimate (about 1.6% standard error) of its distinct queries.

    The sketches stay small on pages with few queries, which are most pages.
    """
    sketch = F.hll_sketch_agg(F.lower("query"), F.lit(12))
    return usable_rows.groupBy(page_key("url").alias("page_norm")).agg(
        F.sum("clicks").cast("bigint").alias("clicks"),
        F.greatest(F.hll_sketch_estimate(sketch), F.lit(1)).cast("double").alias("approx_queries"),
    )


def revenue_coverage(window_events: DataFrame, cfg: AttributionConfig) -> DataFrame:
    """Per conversion event name: events, those with readable money, those with only an integer value."""
    from_revenue = (F.col("event_name") == F.lit(cfg.revenue_event)) & F.col("ecommerce.purchase_revenue").isNotNull()
    from_double = event_param("value", cfg.value_slot).isNotNull()
    int_only = event_param("value", "int_value").isNotNull()
    valued = from_revenue | from_double
    conv = window_events.where(F.col("event_name").isin(*cfg.conversion_events))
    return conv.groupBy("event_name").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(valued).alias("valued_events"),
        F.count_if(~valued & int_only).alias("int_only_events"),
        F.sum(E.event_value(cfg.revenue_event, cfg.value_slot)).alias("total_value"),
    )


def join_rate(search_buckets: DataFrame, outcomes: DataFrame, keys: list[str] = BUCKET) -> DataFrame:
    """Share of search clicks whose bucket found organic sessions, and the reverse for sessions.

    ``keys`` is the bucket key; a NULL part never matches.
    """
    s = search_buckets.groupBy(*keys).agg(F.sum("clicks").alias("clicks"))
    o = outcomes.groupBy(*keys).agg(F.sum("sessions").alias("sessions"))
    both = s.withColumn("_s", F.lit(True)).join(o.withColumn("_o", F.lit(True)), keys, "full")
    sums = both.agg(
        F.coalesce(F.sum("clicks"), F.lit(0)).cast("bigint").alias("search_clicks"),
        F.coalesce(F.sum(F.when(F.col("_o"), F.col("clicks"))), F.lit(0)).cast("bigint").alias("matched_clicks"),
        F.coalesce(F.sum("sessions"), F.lit(0)).cast("bigint").alias("organic_sessions"),
        F.coalesce(F.sum(F.when(F.col("_s"), F.col("sessions"))), F.lit(0)).cast("bigint").alias("matched_sessions"),
    )
    return sums.select(
        "search_clicks",
        "matched_clicks",
        F.try_divide(F.col("matched_clicks").cast("double"), F.col("search_clicks").cast("double")).alias("click_join_rate"),
        "organic_sessions",
        "matched_sessions",
        F.try_divide(F.col("matched_sessions").cast("double"), F.col("organic_sessions").cast("double")).alias("session_join_rate"),
    )


def url_mismatch_causes(search_buckets: DataFrame, outcomes: DataFrame) -> DataFrame:
    """For search pages with no analytics landing page: the closest landing page and why they differ."""
    search_pages = search_buckets.groupBy("page_norm").agg(F.sum("clicks").cast("bigint").alias("clicks"))
    landing = outcomes.select("page_norm").distinct()
    unmatched = search_pages.join(landing, "page_norm", "left_anti")
    by_loose = landing.groupBy(loose_page_key("page_norm").alias("_loose")).agg(F.min("page_norm").alias("matched_page"))
    joined = unmatched.withColumn("_loose", loose_page_key("page_norm")).join(by_loose, "_loose", "left")
    cause = (
        F.when(F.col("matched_page").isNull(), F.lit("no_match"))
        .when(url_scheme("page_norm") != url_scheme("matched_page"), F.lit("scheme"))
        .when(has_www("page_norm") != has_www("matched_page"), F.lit("www"))
        .otherwise(F.lit("fragment"))
    )
    return joined.select("page_norm", "clicks", "matched_page", cause.alias("cause"))


def words_of(query: Column) -> Column:
    """Maximal runs of non-white-space characters."""
    return F.filter(F.split(query, WHITESPACE_CLASS + "+"), lambda w: w != F.lit(""))


def _typo_hit(words: Column, terms: tuple[str, ...], max_distance: int = 2) -> Column:
    """A word, or two adjacent words joined by one space, within ``max_distance`` edits of a term.

    ``words`` should be a column reference: an expression would be re-evaluated
    inside every lambda call.
    """
    pairs = F.transform(
        F.sequence(F.lit(1), F.greatest(F.size(words) - 1, F.lit(1))),
        lambda i: F.concat(F.get(words, i - 1), F.lit(" "), F.get(words, i)),
    )
    hit = None
    for t in terms:
        term = F.lit(t)
        one = F.exists(words, lambda w: F.levenshtein(w, term, max_distance) >= 0) | F.exists(
            pairs, lambda p: F.coalesce(F.levenshtein(p, term, max_distance) >= 0, F.lit(False))
        )
        hit = one if hit is None else (hit | one)
    return hit if hit is not None else F.lit(False)


def missed_brand_queries(
    search_buckets: DataFrame, cfg: AttributionConfig, rows_per_split: int = 1_000_000
) -> DataFrame:
    """Non-branded queries that look like brand variants, with the first reason that applies, per page."""
    pairs = search_buckets.groupBy("query", "page_norm").agg(F.sum("clicks").cast("bigint").alias("clicks"))
    # Read twice below: for the pages' totals and for the candidates.
    ensure_checkpoint_dir(pairs.sparkSession)
    pairs = pairs.checkpoint(eager=True)
    tiers = brand_tiers(F.col("query"), cfg)
    labelled = pairs.select(
        "query",
        "page_norm",
        "clicks",
        intent_of(F.col("query"), cfg).alias("intent"),
        tiers["vetoed"].alias("_vetoed"),
        tiers["token_hits"].alias("_token_hits"),
    )
    # One row per page: its pairs and the most clicks of a branded pair (NULL when none).
    per_page = labelled.groupBy("page_norm").agg(
        F.count(F.lit(1)).alias("_pairs"),
        F.max(F.when(F.col("intent") == "branded", F.col("clicks"))).alias("_brand_max"),
    )
    candidates = join_splitting_hot_keys(
        labelled.where((F.col("intent") != "branded") & ~F.col("_vetoed")),
        per_page,
        ["page_norm"],
        "_pairs",
        ["query"],
        rows_per_split,
    ).withColumn("_words", words_of(F.col("query")))
    squeezed = F.regexp_replace(F.col("query"), WHITESPACE_CLASS, "")
    spaced_terms = sorted({re.sub(WHITESPACE_CLASS, "", t) for t in cfg.lower_terms} - {""})
    spacing = None
    for t in spaced_terms:
        hit = squeezed.contains(F.lit(t))
        spacing = hit if spacing is None else (spacing | hit)
    reason = (
        F.when(spacing if spacing is not None else F.lit(False), F.lit("spacing"))
        .when(_typo_hit(F.col("_words"), cfg.lower_terms), F.lit("typo"))
        .when(F.col("_token_hits") >= 1, F.lit("tokens"))
        .when(
            (F.col("intent") == "informational")
            & F.col("_brand_max").isNotNull()
            & (F.col("clicks") > F.col("_brand_max")),
            F.lit("outclicks_brand"),
        )
    )
    return (
        candidates.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select("query", "page_norm", "intent", "clicks", "reason")
    )


def day_boundary_sessions(flat: DataFrame, cfg: AttributionConfig) -> DataFrame:
    """How many organic sessions carry more than one event date."""
    sessions = E.sessionize(
        flat,
        cfg,
        extra_aggs=[F.min("data_date").alias("_first"), F.max("data_date").alias("_last")],
    )
    organic = E.organic_sessions(sessions, cfg)
    sums = organic.agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(F.col("_first") != F.col("_last")).alias("multi_day_sessions"),
    )
    return sums.select(
        "sessions",
        "multi_day_sessions",
        F.try_divide(F.col("multi_day_sessions").cast("double"), F.col("sessions").cast("double")).alias("multi_day_share"),
    )


def country_name_mapping(window_events: DataFrame, country_codes: DataFrame) -> DataFrame:
    """Each analytics country name with its search-export code (NULL when unmapped) and event count."""
    names = window_events.groupBy(F.col("geo.country").alias("country_name")).agg(F.count(F.lit(1)).alias("events"))
    mapped = join_small(names, country_codes.select("country_name", "alpha3"), ["country_name"], "left")
    return mapped.select("country_name", "alpha3", "events")


def page_url_keys(search: DataFrame, events: DataFrame) -> DataFrame:
    """Page key of every distinct URL in both exports."""
    s = search.select(F.lit("search").alias("source"), F.col("url")).where(F.col("url").isNotNull())
    entries = events.select(F.inline(param_pairs("string_value")))
    e = entries.where((F.col("k") == F.lit("page_location")) & F.col("v").isNotNull()).select(
        F.lit("events").alias("source"), F.col("v").alias("url")
    )
    urls = s.unionByName(e).distinct()
    return urls.select("source", "url", page_key("url").alias("page_key"))


def distinct_queries(usable_rows: DataFrame) -> DataFrame:
    return usable_rows.select(F.lower("query").alias("query")).distinct()


def landing_case_merges(window_events: DataFrame, cfg: AttributionConfig) -> DataFrame:
    """Landing URLs whose page key also stands for URLs in other letter case, with the sessions on each."""
    url = event_param("page_location", "string_value")
    both = F.struct(page_key(url).alias("page_norm"), cased_page_key(url).alias("cased_page"))
    flat = E.flatten_events(window_events, cfg, extra=[F.when(url.isNotNull(), both).alias("landing")])
    sessions = E.sessionize(flat, cfg, extra_aggs=[E.earliest("landing").alias("landing")])
    urls = sessions.where(F.col("landing").isNotNull()).groupBy("landing.page_norm", "landing.cased_page").agg(
        F.count(F.lit(1)).alias("sessions")
    )
    # One row per URL by now, and few URLs share a key.
    page = Window.partitionBy("page_norm")
    merged = urls.select(
        "*", F.sum("sessions").over(page).alias("page_sessions"), F.count(F.lit(1)).over(page).alias("_urls")
    )
    return merged.where(F.col("_urls") > 1).select("page_norm", "cased_page", "sessions", "page_sessions")


def organic_filter_audit(
    window_events: DataFrame, cfg: AttributionConfig, medium_field: str, channel_field: str
) -> DataFrame:
    """Landed sessions and their outcomes by event-level medium, session-level medium and channel group."""
    extra = [F.lower(F.col(medium_field)).alias("source_medium"), F.col(channel_field).alias("channel_group")]
    sessions = E.sessionize(
        E.flatten_events(window_events, cfg, extra=extra),
        cfg,
        extra_aggs=[E.earliest(c).alias(c) for c in ("source_medium", "channel_group")],
    )
    return (
        sessions.where(F.col("landing_page").isNotNull())
        .groupBy(F.lower("session_medium").alias("event_medium"), "source_medium", "channel_group")
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.sum("conversions").alias("conversions"),
            F.sum("revenue").alias("revenue"),
        )
    )
