"""Conversions that organic visitors make in a later session from another channel."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from searchcredit.config import AttributionConfig
from searchcredit.functions.numbers import round_half_away
from searchcredit.operators import events as E
from searchcredit.plans.attribution import AttributionRun, attribution_run

SPAN = 3_600_000_000  # an hour in microseconds


def assisted_sessions(sessions: DataFrame, cfg: AttributionConfig) -> DataFrame:
    """Converting sessions that are not organic, each with the same user's latest organic session before it as ``credited``.

    ``sessions`` has ``start``, the time of each session's first event. A user may
    hold a large share of all sessions, so they are compared within an hour, and
    across hours by each hour's latest organic session alone.
    """
    organic = F.coalesce(F.col("landing_page").isNotNull() & F.lower("session_medium").isin(*cfg.organic_mediums), F.lit(False))
    visits = sessions.where("user_pseudo_id is not null and start is not null").select(
        "user_pseudo_id", "start", "conversions", "revenue", F.floor(F.col("start") / SPAN).alias("hour"), organic.alias("organic"),
        F.when(organic, F.struct("start", "session_id", F.col("landing_page").alias("page_norm"), "data_date", "device")).alias("visit"),
    )
    visits = visits.where("organic or conversions > 0")
    hours = Window.partitionBy("user_pseudo_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    earlier = visits.groupBy("user_pseudo_id", "hour").agg(F.max("visit").alias("latest")).select(
        "user_pseudo_id", "hour", F.max("latest").over(hours).alias("earlier")
    )
    within = Window.partitionBy("user_pseudo_id", "hour").orderBy("start").rangeBetween(Window.unboundedPreceding, -1)
    placed = visits.withColumn("same_hour", F.max("visit").over(within)).where("not organic")
    credited = placed.join(earlier, ["user_pseudo_id", "hour"]).withColumn("credited", F.coalesce("same_hour", "earlier"))
    return credited.where("credited is not null").select("user_pseudo_id", "start", "conversions", "revenue", "credited")


def assisted_attribution(search: DataFrame, events: DataFrame, cfg: AttributionConfig, materialize: bool = False) -> DataFrame:
    """The attribution with assisted conversions and revenue beside the direct ones, split among queries the same way."""
    run = attribution_run(search, events, cfg, materialize)
    flat = E.flatten_events(E.event_window_rows(events, cfg.window), cfg)
    run.sessions = E.sessionize(flat, cfg, extra_aggs=[F.min("event_timestamp").alias("start")])
    if materialize:
        run.sessions = run.sessions.checkpoint()
    outcomes = assisted_sessions(run.sessions, cfg).groupBy("credited.page_norm", "credited.data_date", "credited.device").agg(
        F.count(F.lit(1)).alias("sessions"), F.sum("conversions").alias("conversions"), F.sum("revenue").alias("revenue")
    )
    assisted = AttributionRun(None, None, cfg, weighted=run.weighted, outcomes=outcomes, materialize=materialize).renormalized.select(
        "query", F.col("page_norm").alias("page"),
        round_half_away(F.col("att_conversions"), 4).alias("assisted_conversions"), round_half_away(F.col("att_revenue"), 2).alias("assisted_revenue"),
    )
    return run.result.join(assisted, ["query", "page"], "left").select(
        "query", "page", "intent", "clicks", "att_conversions", "att_revenue", "assisted_conversions", "assisted_revenue", "confidence"
    )
