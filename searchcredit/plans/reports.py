"""Reports over an attribution result: ranking, top lists, headline, splits, page checks.

Ranking of the full result is distributed (see ``functions.ranking``); top-k
lists use ``orderBy().limit(k)``, which Spark runs as a per-partition top-k
merged on one task that holds at most k rows per partition.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from searchcredit.functions.ranking import global_rank
from searchcredit.functions.urls import page_key
from searchcredit.operators.allocation import RESULT_COLUMNS


def _z(c: str) -> Column:
    return F.coalesce(F.col(c), F.lit(0.0))


def report_order() -> list[Column]:
    """Revenue, conversions, sessions descending (NULLs last), then query and page by code point."""
    return [
        F.col("att_revenue").desc_nulls_last(),
        F.col("att_conversions").desc_nulls_last(),
        F.col("att_sessions").desc_nulls_last(),
        F.col("query").asc(),
        F.col("page").asc(),
    ]


def ranked_attribution(result: DataFrame) -> DataFrame:
    """Every result row with ``result_rank`` 1..n in report order."""
    ranked = global_rank(result, report_order(), "result_rank")
    return ranked.select("result_rank", *RESULT_COLUMNS)


def top_rows(result: DataFrame, k: int, rank_col: str = "result_rank") -> DataFrame:
    """The first ``k`` rows in report order, numbered 1..k."""
    top = result.orderBy(*report_order()).limit(k)
    w = Window.orderBy(*report_order())
    return top.select(F.row_number().over(w).alias(rank_col), *RESULT_COLUMNS)


def top_confident_drivers(result: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` highest-ranked HIGH-confidence rows."""
    top = top_rows(result.where(F.col("confidence") == "HIGH"), k, "driver_rank")
    return top.select(
        "driver_rank", "query", "page", "intent", "clicks", "att_sessions", "att_conversions", "att_revenue"
    )


def top_queries_by_revenue(result: DataFrame, k: int = 12) -> DataFrame:
    """The ``k`` queries with the most attributed revenue over all their pages."""
    per_query = result.groupBy("query", "intent").agg(
        F.sum("clicks").alias("clicks"), F.sum(_z("att_revenue").cast("decimal(28,2)")).alias("att_revenue")
    )
    # Cents add up exactly, so queries that earned the same rank by their clicks.
    order = [F.col("att_revenue").desc(), F.col("clicks").desc(), F.col("query").asc()]
    top = per_query.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("query_rank"),
        "query",
        "intent",
        F.col("clicks").cast("bigint").alias("clicks"),
        F.col("att_revenue").cast("double").alias("att_revenue"),
    )


def headline_totals(result: DataFrame) -> DataFrame:
    """One row: result rows, clicks, attributed totals and the branded shares."""
    branded = F.col("intent") == "branded"
    sums = result.agg(
        F.count(F.lit(1)).alias("result_rows"),
        F.coalesce(F.sum("clicks"), F.lit(0)).cast("bigint").alias("clicks"),
        F.coalesce(F.sum(_z("att_sessions")), F.lit(0.0)).alias("att_sessions"),
        F.coalesce(F.sum(_z("att_conversions")), F.lit(0.0)).alias("att_conversions"),
        F.coalesce(F.sum(_z("att_revenue")), F.lit(0.0)).alias("att_revenue"),
        F.coalesce(F.sum(F.when(branded, F.col("clicks")).otherwise(0)), F.lit(0)).alias("_bc"),
        F.coalesce(F.sum(F.when(branded, _z("att_revenue")).otherwise(0.0)), F.lit(0.0)).alias("_br"),
    )
    return sums.select(
        "result_rows",
        "clicks",
        "att_sessions",
        "att_conversions",
        "att_revenue",
        F.try_divide(F.col("_bc").cast("double"), F.col("clicks").cast("double")).alias("branded_click_share"),
        F.try_divide(F.col("_br"), F.col("att_revenue")).alias("branded_revenue_share"),
    )


def intent_split(result: DataFrame) -> DataFrame:
    """Per intent: totals and the intent's share of each metric over all intents."""
    per = result.groupBy("intent").agg(
        F.count(F.lit(1)).alias("result_rows"),
        F.sum("clicks").cast("bigint").alias("clicks"),
        F.sum(_z("att_sessions")).alias("att_sessions"),
        F.sum(_z("att_conversions")).alias("att_conversions"),
        F.sum(_z("att_revenue")).alias("att_revenue"),
    )
    totals = result.agg(
        F.sum("clicks").cast("double").alias("c"),
        F.sum(_z("att_sessions")).alias("s"),
        F.sum(_z("att_conversions")).alias("v"),
        F.sum(_z("att_revenue")).alias("r"),
    )
    return per.select(
        "intent",
        "result_rows",
        "clicks",
        "att_sessions",
        "att_conversions",
        "att_revenue",
        F.try_divide(F.col("clicks").cast("double"), totals.select("c").scalar()).alias("click_share"),
        F.try_divide(F.col("att_sessions"), totals.select("s").scalar()).alias("session_share"),
        F.try_divide(F.col("att_conversions"), totals.select("v").scalar()).alias("conversion_share"),
        F.try_divide(F.col("att_revenue"), totals.select("r").scalar()).alias("revenue_share"),
    )


def revenue_per_click(result: DataFrame) -> DataFrame:
    """Per intent: clicks, attributed revenue, and revenue per click."""
    per = result.groupBy("intent").agg(
        F.sum("clicks").cast("bigint").alias("clicks"), F.sum(_z("att_revenue")).alias("att_revenue")
    )
    return per.select(
        "intent",
        "clicks",
        "att_revenue",
        F.try_divide(F.col("att_revenue"), F.col("clicks").cast("double")).alias("revenue_per_click"),
    )


def zero_conversion_pages(result: DataFrame) -> DataFrame:
    """Pages with HIGH rows whose rows all have no attributed conversions."""
    per = result.groupBy("page").agg(
        F.count_if(F.col("confidence") == "HIGH").alias("high_rows"),
        F.sum("clicks").cast("bigint").alias("clicks"),
        F.max(F.abs(_z("att_conversions"))).alias("_conv"),
    )
    return per.where((F.col("high_rows") > 0) & (F.col("_conv") == 0.0)).select("page", "high_rows", "clicks")


def crowded_pages(result: DataFrame, min_candidates: int = 11) -> DataFrame:
    """Pages with at least ``min_candidates`` kept queries and the revenue on their LOW rows."""
    total = result.agg(F.sum(_z("att_revenue")).alias("t")).scalar()
    per = result.where(F.col("candidates_on_page") >= min_candidates).groupBy("page", "candidates_on_page").agg(
        F.sum("clicks").cast("bigint").alias("clicks"),
        F.sum(F.when(F.col("confidence") == "LOW", _z("att_revenue")).otherwise(0.0)).alias("low_revenue"),
    )
    return per.select(
        "page",
        "candidates_on_page",
        "clicks",
        "low_revenue",
        F.try_divide(F.col("low_revenue"), total).alias("low_revenue_share"),
    )


def confidence_mix(result: DataFrame) -> DataFrame:
    """Per confidence level: rows, distinct pages, clicks, revenue and revenue share."""
    total = result.agg(F.sum(_z("att_revenue")).alias("t")).scalar()
    per = result.groupBy("confidence").agg(
        F.count(F.lit(1)).alias("result_rows"),
        F.count_distinct("page").alias("pages"),
        F.sum("clicks").cast("bigint").alias("clicks"),
        F.sum(_z("att_revenue")).alias("att_revenue"),
    )
    return per.select(
        "confidence", "result_rows", "pages", "clicks", "att_revenue",
        F.try_divide(F.col("att_revenue"), total).alias("revenue_share"),
    )


def reconcile_page_totals(result: DataFrame, page_totals: DataFrame) -> DataFrame:
    """Per page, attributed totals against organic totals and the gaps between them."""
    attributed = result.groupBy("page").agg(
        F.sum(_z("att_sessions")).alias("attributed_sessions"),
        F.sum(_z("att_conversions")).alias("attributed_conversions"),
        F.sum(_z("att_revenue")).alias("attributed_revenue"),
    )
    actual = page_totals.select(
        F.col("page_norm").alias("page"),
        F.col("page_total_sessions").cast("bigint").alias("actual_sessions"),
        F.col("page_total_conversions").cast("bigint").alias("actual_conversions"),
        F.col("page_total_revenue").alias("actual_revenue"),
    )
    joined = attributed.join(actual, "page", "full")

    def gap(actual_col: str, attributed_col: str) -> Column:
        return F.coalesce(F.col(actual_col).cast("double"), F.lit(0.0)) - F.coalesce(F.col(attributed_col), F.lit(0.0))

    return joined.select(
        "page",
        "attributed_sessions",
        "attributed_conversions",
        "attributed_revenue",
        "actual_sessions",
        "actual_conversions",
        "actual_revenue",
        gap("actual_sessions", "attributed_sessions").alias("session_gap"),
        gap("actual_conversions", "attributed_conversions").alias("conversion_gap"),
        gap("actual_revenue", "attributed_revenue").alias("revenue_gap"),
    )


def query_totals(result: DataFrame) -> DataFrame:
    """Per query: pages reached, clicks, attributed totals and HIGH-confidence clicks."""
    return result.groupBy("query", "intent").agg(
        F.count(F.lit(1)).alias("pages"),
        F.sum("clicks").cast("bigint").alias("clicks"),
        F.sum(_z("att_sessions")).alias("att_sessions"),
        F.sum(_z("att_conversions")).alias("att_conversions"),
        F.sum(_z("att_revenue")).alias("att_revenue"),
        F.coalesce(F.sum(F.when(F.col("confidence") == "HIGH", F.col("clicks"))), F.lit(0)).cast("bigint").alias("high_clicks"),
    )


def revenue_per_click_rows(result: DataFrame) -> DataFrame:
    """Attributed revenue per click for every result row (NULL where revenue is NULL)."""
    return result.select(
        "query",
        "page",
        "intent",
        "clicks",
        "att_revenue",
        F.try_divide(F.col("att_revenue"), F.col("clicks").cast("double")).alias("revenue_per_click"),
    )


def intent_trend(history: DataFrame) -> DataFrame:
    """Per window end date and intent: clicks, attributed revenue, and the intent's share of that window's revenue.

    ``history`` is the attribution of several windows with an ``end_date`` column.
    """
    per = history.groupBy("end_date", "intent").agg(
        F.count(F.lit(1)).alias("result_rows"),
        F.sum("clicks").cast("bigint").alias("clicks"),
        F.sum(_z("att_revenue")).alias("att_revenue"),
    )
    totals = history.groupBy("end_date").agg(F.sum(_z("att_revenue")).alias("_window_revenue"))
    return per.join(totals, "end_date", "inner").select(
        "end_date",
        "intent",
        "result_rows",
        "clicks",
        "att_revenue",
        F.try_divide(F.col("att_revenue"), F.col("_window_revenue")).alias("revenue_share"),
    )


def with_visibility(result: DataFrame, web_rows: DataFrame) -> DataFrame:
    """Each result row with its query's impressions, click rate and average position on that page.

    ``web_rows`` are the window's search rows, those without clicks included.
    """
    shown = web_rows.groupBy(F.lower("query").alias("query"), page_key("url").alias("page")).agg(
        F.sum("impressions").alias("impressions"), F.sum("sum_position").alias("_positions")
    )
    impressions = F.col("impressions").cast("double")
    return result.join(shown, ["query", "page"], "left").select(
        "query",
        "page",
        "intent",
        "clicks",
        "impressions",
        F.try_divide(F.col("clicks").cast("double"), impressions).alias("click_rate"),
        F.try_divide(F.col("_positions"), impressions).alias("avg_position"),
        "att_revenue",
        F.try_divide(F.col("att_revenue"), impressions).alias("revenue_per_impression"),
        "confidence",
    )


def period_change(history: DataFrame, previous: dt.date, current: dt.date) -> DataFrame:
    """Pairs of two windows side by side: what each earned before and now, and whether it is new, lost or kept.

    ``history`` is the attribution of both windows with an ``end_date`` column.
    """

    def of(end: dt.date, column: str) -> Column:
        return F.max(F.when(F.col("end_date") == F.lit(end), F.col(column)))

    pairs = history.groupBy("query", "page").agg(
        F.max("intent").alias("intent"),
        of(previous, "clicks").alias("previous_clicks"),
        of(current, "clicks").alias("clicks"),
        of(previous, "att_conversions").alias("previous_conversions"),
        of(current, "att_conversions").alias("att_conversions"),
        of(previous, "att_revenue").alias("previous_revenue"),
        of(current, "att_revenue").alias("att_revenue"),
    )
    change = F.when(F.col("previous_clicks").isNull(), "new").when(F.col("clicks").isNull(), "lost").otherwise("kept")
    return pairs.select(
        "query",
        "page",
        "intent",
        change.alias("change"),
        *pairs.columns[3:],
        (_z("att_revenue") - _z("previous_revenue")).alias("revenue_change"),
    )


def top_query_per_page(result: DataFrame) -> DataFrame:
    """Per page: the query with the most attributed revenue (ties to the smallest query), and its share.

    The pick is a ``min`` over ``(-revenue, query, intent)`` inside the page
    aggregate, combined map-side, so a page with very many queries never sits
    whole on one task as it would in a window.
    """
    rev = _z("att_revenue")
    per = result.groupBy("page").agg(
        F.min(F.struct((-rev).alias("neg"), F.col("query").alias("q"), F.col("intent").alias("i"))).alias("_top"),
        F.sum(rev).alias("page_revenue"),
        F.max("candidates_on_page").alias("candidates_on_page"),
    )
    top_revenue = -F.col("_top.neg")
    return per.select(
        "page",
        F.col("_top.q").alias("top_query"),
        F.col("_top.i").alias("top_intent"),
        top_revenue.alias("top_revenue"),
        "page_revenue",
        F.try_divide(top_revenue, F.col("page_revenue")).alias("top_share"),
        "candidates_on_page",
    )
