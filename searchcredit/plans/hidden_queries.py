"""Attribution in which clicks with a hidden query compete, instead of leaving their share to the visible ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchcredit.config import AttributionConfig
from searchcredit.operators import search as S
from searchcredit.plans.attribution import AttributionRun, attribution_run


def hidden_query_attribution(search: DataFrame, events: DataFrame, cfg: AttributionConfig, materialize: bool = False) -> DataFrame:
    """The attribution with one more query, NULL, per bucket that holds its hidden clicks.

    Nothing tells what was searched for, so hidden clicks weigh what the page's
    visible clicks weigh on average. They count whatever their number, and are
    no candidate when a visible pair's confidence is rated.
    """
    visible = attribution_run(search, events, cfg, materialize)
    hidden = S.search_buckets(S.hidden_search_rows(search, cfg.window, cfg.search_type))
    usual = visible.weighted.groupBy("page_norm").agg((F.sum("weighted_clicks") / F.sum("clicks")).alias("intent_weight"))
    hidden = hidden.join(usual, "page_norm", "left").withColumns({"intent": F.lit("hidden"), "intent_weight": F.coalesce("intent_weight", F.lit(1.0))})
    hidden = hidden.withColumn("weighted_clicks", F.col("clicks") * F.col("intent_weight"))

    run = AttributionRun(None, visible.sessions, cfg, weighted=visible.weighted.unionByName(hidden), materialize=materialize)
    is_hidden = F.col("intent") == "hidden"
    run.kept = run.pairs.where((F.col("total_clicks") >= cfg.min_clicks) | is_hidden)
    return run.result.select(
        "query", "page", "intent", "clicks", "att_sessions", "att_conversions", "att_revenue",
        F.when(~is_hidden, F.col("confidence")).alias("confidence"),
    )
