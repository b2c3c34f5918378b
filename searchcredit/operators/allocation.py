"""Allocation: share bucket outcomes among queries, roll up, keep, renormalise, score.

All steps are generic in the bucket key (page, date, device, optionally
country) and in ``run_keys``: extra leading key columns that let one job run
several windows or configurations side by side. ``shared_keys`` are the run
keys that the outcome side carries too; the others exist on the search side only.

Totals per bucket and per page are computed with ``groupBy`` (partial
aggregation, so hot keys shrink before the shuffle) and joined back, never with
a whole-partition window, which would put a hot page on a single task. Given
``split_above``, the join back splits buckets or pages with more rows than
that over several tasks (see ``functions.skew``); adaptive execution cannot,
because one side of the join is an aggregate rather than a plain shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searchcredit.config import (
    HIGH_MAX_CANDIDATES,
    HIGH_MIN_CLICKS,
    LOW_MAX_CLICKS_EXCLUSIVE,
    LOW_MIN_CANDIDATES,
    AttributionConfig,
)
from searchcredit.functions.numbers import round_half_away
from searchcredit.functions.skew import join_splitting_hot_keys

BUCKET_KEYS = ("page_norm", "data_date", "device")
METRICS = ("sessions", "conversions", "revenue")
RESULT_COLUMNS = (
    "query",
    "page",
    "intent",
    "clicks",
    "att_sessions",
    "att_conversions",
    "att_revenue",
    "candidates_on_page",
    "avg_competitors_per_bucket",
    "confidence",
)


def bucket_click_totals(
    weighted: DataFrame, bucket_keys: Sequence[str] = BUCKET_KEYS, run_keys: Sequence[str] = ()
) -> DataFrame:
    """Per bucket, weighted clicks and the number of queries (one row per query), before any threshold."""
    return weighted.groupBy(*run_keys, *bucket_keys).agg(
        F.sum("weighted_clicks").alias("bucket_weighted_clicks"),
        F.count(F.lit(1)).alias("bucket_query_count"),
    )


def _join_per_key(big, per_key, keys, count_col, split_above):
    """Inner join of many rows per key to one row per key, splitting hot keys when asked."""
    if split_above is None:
        return big.join(per_key, list(keys), "inner")
    return join_splitting_hot_keys(big, per_key, keys, count_col, ["query"], split_above)


def bucket_click_shares(
    weighted: DataFrame,
    bucket_keys: Sequence[str] = BUCKET_KEYS,
    run_keys: Sequence[str] = (),
    split_above: int | None = None,
) -> DataFrame:
    """Each query's share of its bucket's weighted clicks; NULL when the bucket total is 0.

    The inner equi-join drops rows whose bucket key has a NULL part. With
    ``split_above``, buckets with more queries than that are split over tasks.
    """
    totals = bucket_click_totals(weighted, bucket_keys, run_keys)
    joined = _join_per_key(weighted, totals, [*run_keys, *bucket_keys], "bucket_query_count", split_above)
    return joined.select(
        *run_keys,
        "query",
        *bucket_keys,
        "intent",
        "clicks",
        F.try_divide(F.col("weighted_clicks"), F.col("bucket_weighted_clicks")).alias("share"),
        "bucket_query_count",
    )


def allocate_outcomes(
    weighted: DataFrame,
    outcomes: DataFrame,
    bucket_keys: Sequence[str] = BUCKET_KEYS,
    run_keys: Sequence[str] = (),
    shared_keys: Sequence[str] = (),
    split_above: int | None = None,
) -> DataFrame:
    """Split each bucket's outcomes among its queries by weighted click share.

    The bucket totals and the outcomes (one row per bucket each) are joined
    first, so the many-rows-per-bucket search side meets them in a single
    join, where a hot bucket can be split (``split_above``). A search bucket
    with no outcome gets zeros; an outcome bucket no search row reached, or
    with a NULL key part, contributes nothing.
    """
    totals = bucket_click_totals(weighted, bucket_keys, run_keys)
    out = outcomes.select(*shared_keys, *bucket_keys, *METRICS)
    per_bucket = totals.join(out, [*shared_keys, *bucket_keys], "left")
    joined = _join_per_key(weighted, per_bucket, [*run_keys, *bucket_keys], "bucket_query_count", split_above)
    share = F.try_divide(F.col("weighted_clicks"), F.col("bucket_weighted_clicks"))
    return joined.select(
        *run_keys,
        "query",
        *bucket_keys,
        "intent",
        "clicks",
        *((share * F.coalesce(F.col(m), F.lit(0))).alias(f"att_{m}_raw") for m in METRICS),
        "bucket_query_count",
    )


def rollup_query_page(allocated: DataFrame, run_keys: Sequence[str] = ()) -> DataFrame:
    """Per query and page: clicks and raw outcomes summed over buckets, mean bucket competition.

    Intent is a grouping key: a query has one intent, and a string key keeps
    the aggregate hash-based.
    """
    return allocated.groupBy(*run_keys, "query", "page_norm", "intent").agg(
        F.sum("clicks").alias("total_clicks"),
        *(F.sum(f"att_{m}_raw").alias(f"att_{m}_raw") for m in METRICS),
        F.avg("bucket_query_count").alias("avg_competitors_per_bucket"),
    )


def apply_min_clicks(pairs: DataFrame, min_clicks: int) -> DataFrame:
    """Keep query-page pairs with at least ``min_clicks`` clicks over the window."""
    return pairs.where(F.col("total_clicks") >= F.lit(min_clicks))


def page_kept_totals(kept: DataFrame, run_keys: Sequence[str] = ()) -> DataFrame:
    """Per page, the kept pairs' raw outcomes and how many kept queries compete; a NULL query (hidden clicks) is no candidate."""
    return kept.groupBy(*run_keys, "page_norm").agg(
        *(F.sum(f"att_{m}_raw").alias(f"page_kept_{m}") for m in METRICS),
        F.count("query").alias("candidates_on_page"),
    )


def renormalize(
    kept: DataFrame,
    page_totals: DataFrame,
    run_keys: Sequence[str] = (),
    shared_keys: Sequence[str] = (),
    split_above: int | None = None,
) -> DataFrame:
    """Scale each metric so a page's kept pairs add up to its organic total.

    The target is the page's organic total, or the kept sum itself when the
    page has none; a kept sum of 0 gives NULL. Adds ``candidates_on_page``.
    """
    kept_sums = page_kept_totals(kept, run_keys)
    totals = page_totals.select(*shared_keys, "page_norm", *(f"page_total_{m}" for m in METRICS))
    # Both page tables have one row per page; joining them first leaves one
    # join with the pairs, where a hot page can be split (``split_above``).
    per_page = kept_sums.join(totals, [*shared_keys, "page_norm"], "left")
    joined = _join_per_key(kept, per_page, [*run_keys, "page_norm"], "candidates_on_page", split_above)
    scaled = [
        (
            F.col(f"att_{m}_raw")
            * F.try_divide(
                F.coalesce(F.col(f"page_total_{m}").cast("double"), F.col(f"page_kept_{m}")),
                F.nullif(F.col(f"page_kept_{m}"), F.lit(0.0)),
            )
        ).alias(f"att_{m}")
        for m in METRICS
    ]
    return joined.select(
        *run_keys,
        "query",
        "page_norm",
        "intent",
        "total_clicks",
        *scaled,
        "candidates_on_page",
        "avg_competitors_per_bucket",
    )


def imputed_revenue(revenue: Column, conversions: Column, value_per_conversion: float, strict: bool = False) -> Column:
    """The larger of revenue and conversions times a lead value.

    NULL sides are ignored unless ``strict``, where either NULL gives NULL.
    """
    imputed = conversions * F.lit(float(value_per_conversion))
    if strict:
        return F.when(revenue.isNull() | conversions.isNull(), F.lit(None).cast("double")).otherwise(
            F.greatest(revenue, imputed)
        )
    return F.greatest(revenue, imputed)


def confidence(candidates: Column, clicks: Column) -> Column:
    """HIGH for few candidates and enough clicks; LOW for crowded pages or thin pairs; else MEDIUM."""
    return (
        F.when((candidates <= HIGH_MAX_CANDIDATES) & (clicks >= HIGH_MIN_CLICKS), F.lit("HIGH"))
        .when((candidates >= LOW_MIN_CANDIDATES) | (clicks < LOW_MAX_CLICKS_EXCLUSIVE), F.lit("LOW"))
        .otherwise(F.lit("MEDIUM"))
    )


def finalize(renormalized: DataFrame, cfg: AttributionConfig, run_keys: Sequence[str] = ()) -> DataFrame:
    """Impute revenue, score confidence, round once, and name the result columns."""
    revenue = imputed_revenue(
        F.col("att_revenue"), F.col("att_conversions"), cfg.value_per_conversion, cfg.strict_null_revenue
    )
    return renormalized.select(
        *run_keys,
        "query",
        F.col("page_norm").alias("page"),
        "intent",
        F.col("total_clicks").cast("bigint").alias("clicks"),
        round_half_away(F.col("att_sessions"), 2).alias("att_sessions"),
        round_half_away(F.col("att_conversions"), 4).alias("att_conversions"),
        round_half_away(revenue, 2).alias("att_revenue"),
        F.col("candidates_on_page").cast("bigint").alias("candidates_on_page"),
        round_half_away(F.col("avg_competitors_per_bucket"), 1).alias("avg_competitors_per_bucket"),
        confidence(F.col("candidates_on_page"), F.col("total_clicks")).alias("confidence"),
    )
