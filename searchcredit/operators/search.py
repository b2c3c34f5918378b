"""Search-export operators: usable rows, buckets and hidden-query shares."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchcredit.config import DateWindow
from searchcredit.functions.urls import page_key

BUCKET_KEYS = ("page_norm", "data_date", "device")


def in_window(search: DataFrame, window: DateWindow) -> DataFrame:
    return search.where(F.col("data_date").between(F.lit(window.start), F.lit(window.end)))


def is_search_type(search_type: str = "WEB"):
    return F.upper(F.col("search_type")) == F.lit(search_type.upper())


def usable_search_rows(search: DataFrame, window: DateWindow, search_type: str = "WEB") -> DataFrame:
    """Rows the attribution may use: in the window, web type (any case), visible query, clicks > 0.

    A query of only white space is kept; repeated rows stay repeated.
    """
    return in_window(search, window).where(
        F.col("query").isNotNull()
        & (F.col("query") != F.lit(""))
        & is_search_type(search_type)
        & (F.col("clicks") > 0)
    )


def search_buckets(rows: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    """Clicks and impressions per lower-cased query and bucket.

    The bucket is (page key, date, lower-cased device) plus ``extra_keys``
    (such as country). Letter case merges queries; white space does not.
    Spark sums partially on the map side, so repeated keys shrink before the shuffle.
    """
    keyed = rows.select(
        F.lower("query").alias("query"),
        page_key("url").alias("page_norm"),
        "data_date",
        F.lower("device").alias("device"),
        *extra_keys,
        "clicks",
        "impressions",
    )
    return keyed.groupBy("query", *BUCKET_KEYS, *extra_keys).agg(
        F.sum("clicks").alias("clicks"), F.sum("impressions").alias("impressions")
    )


def _hidden() -> F.Column:
    return F.col("query").isNull() | (F.col("query") == F.lit(""))


def hidden_search_rows(search: DataFrame, window: DateWindow, search_type: str = "WEB") -> DataFrame:
    """Rows that would be usable but for their hidden query, which is NULL in all of them."""
    rows = in_window(search, window).where(_hidden() & is_search_type(search_type) & (F.col("clicks") > 0))
    return rows.withColumn("query", F.lit(None).cast("string"))


def anonymized_click_share(search: DataFrame, window: DateWindow, search_type: str = "WEB") -> DataFrame:
    """One row: the window's web clicks, those with a hidden query, and their share."""
    web = in_window(search, window).where(is_search_type(search_type))
    totals = web.agg(
        F.coalesce(F.sum("clicks"), F.lit(0)).cast("bigint").alias("total_clicks"),
        F.coalesce(F.sum(F.when(_hidden(), F.col("clicks")).otherwise(0)), F.lit(0)).cast("bigint").alias("hidden_clicks"),
    )
    return totals.withColumn(
        "hidden_share", F.try_divide(F.col("hidden_clicks").cast("double"), F.col("total_clicks").cast("double"))
    )


def anonymized_share_by_page(search: DataFrame, window: DateWindow, search_type: str = "WEB") -> DataFrame:
    """Per search page, web clicks, clicks with a hidden query, and that share."""
    web = in_window(search, window).where(is_search_type(search_type))
    per_page = web.groupBy(page_key("url").alias("page_norm")).agg(
        F.sum("clicks").alias("total_clicks"),
        F.sum(F.when(_hidden(), F.col("clicks")).otherwise(0)).alias("hidden_clicks"),
    )
    return per_page.where(F.col("total_clicks") > 0).select(
        "page_norm",
        F.col("total_clicks").cast("bigint").alias("total_clicks"),
        F.col("hidden_clicks").cast("bigint").alias("hidden_clicks"),
        (F.col("hidden_clicks") / F.col("total_clicks")).alias("hidden_share"),
    )
