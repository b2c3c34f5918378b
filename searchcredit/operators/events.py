"""Analytics-export operators: flatten events, rebuild sessions, total organic outcomes.

Sessions are rebuilt with one ``groupBy(user, session)`` whose aggregates are
all algebraic (``min`` of a struct, counts and sums). Spark combines them on
the map side, so a user or session id holding a large share of the events is
reduced before the shuffle instead of landing whole on one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from searchcredit.config import AttributionConfig, DateWindow
from searchcredit.functions.params import event_param
from searchcredit.functions.urls import page_key

SESSION_KEYS = ("user_pseudo_id", "session_id")
OUTCOME_KEYS = ("page_norm", "data_date", "device")


def event_window_rows(events: DataFrame, window: DateWindow) -> DataFrame:
    """Events written to the day tables of ``window``; the day table decides, not the timestamp."""
    return events.where(F.col("event_date").between(F.lit(window.start_key), F.lit(window.end_key)))


def event_value(revenue_event: str = "purchase", value_slot: str = "double_value") -> Column:
    """Purchase revenue on the revenue event, else the ``value`` parameter's slot, else 0.

    Only the configured slot is read: by default a value sent as an integer counts as 0.
    """
    return F.coalesce(
        F.when(F.col("event_name") == F.lit(revenue_event), F.col("ecommerce.purchase_revenue")),
        event_param("value", value_slot).cast("double"),
        F.lit(0.0),
    )


def flatten_events(events: DataFrame, cfg: AttributionConfig, extra: Sequence[Column] = ()) -> DataFrame:
    """One flat row per event with what sessions need; nested fields are read once here."""
    if cfg.medium_field:
        medium = F.lower(F.col(cfg.medium_field))
    else:
        medium = event_param("medium", "string_value")
    return events.select(
        "user_pseudo_id",
        event_param("ga_session_id", "int_value").alias("session_id"),
        F.try_to_date(F.col("event_date"), "yyyyMMdd").alias("data_date"),
        F.lower(F.col("device.category")).alias("device"),
        page_key(event_param("page_location", "string_value")).alias("page_url"),
        "event_name",
        "event_timestamp",
        medium.alias("medium"),
        event_value(cfg.revenue_event, cfg.value_slot).alias("event_value"),
        *extra,
    )


def first_seen(value: str, condition: Column | None = None) -> Column:
    """Time and value of the earliest event (by timestamp) where it is not NULL, ties to the smallest value."""
    ok = F.col(value).isNotNull() & F.col("event_timestamp").isNotNull()
    if condition is not None:
        ok = ok & condition
    return F.min(F.when(ok, F.struct(F.col("event_timestamp").alias("t"), F.col(value).alias("v"))))


def earliest(value: str, condition: Column | None = None) -> Column:
    """The value alone of :func:`first_seen`."""
    return first_seen(value, condition)["v"]


def session_medium(cfg: AttributionConfig) -> Column:
    """What ``session_start`` events report, else any event; a session-level medium needs no such preference."""
    if cfg.medium_field:
        return earliest("medium")
    return F.coalesce(earliest("medium", F.col("event_name") == F.lit(cfg.session_start_event)), earliest("medium"))


def sessionize(
    flat: DataFrame,
    cfg: AttributionConfig,
    extra_aggs: Sequence[Column] = (),
    run_keys: Sequence[str] = (),
) -> DataFrame:
    """One row per (user, session id): date, device, landing page, medium, conversions, revenue.

    Events with no session id are dropped; NULL users that share an id form one
    session. The medium prefers what ``session_start`` events report.
    """
    is_conversion = F.col("event_name").isin(*cfg.conversion_events)
    return (
        flat.where(F.col("session_id").isNotNull())
        .groupBy(*run_keys, *SESSION_KEYS)
        .agg(
            earliest("data_date").alias("data_date"),
            earliest("device").alias("device"),
            earliest("page_url").alias("landing_page"),
            session_medium(cfg).alias("session_medium"),
            F.count_if(is_conversion).alias("conversions"),
            F.coalesce(F.sum(F.when(is_conversion, F.col("event_value"))), F.lit(0.0)).alias("revenue"),
            *extra_aggs,
        )
    )


def sessionize_windows(
    flat: DataFrame, cfg: AttributionConfig, slice_key: str, windows: DataFrame, window_key: str
) -> DataFrame:
    """The sessions of several overlapping windows, as :func:`sessionize` gives them for each alone.

    ``slice_key`` numbers the spans of time between the windows' edges, and
    ``windows`` has a row for each slice of each window. Events are reduced to
    one row per session and slice first; only those rows are copied per window.
    """
    is_conversion = F.col("event_name").isin(*cfg.conversion_events)
    is_start = F.lit(not cfg.medium_field) & (F.col("event_name") == F.lit(cfg.session_start_event))
    firsts = {
        "data_date": first_seen("data_date"),
        "device": first_seen("device"),
        "landing_page": first_seen("page_url"),
        "start_medium": first_seen("medium", is_start),
        "any_medium": first_seen("medium"),
    }
    slices = (
        flat.where(F.col("session_id").isNotNull())
        .groupBy(slice_key, *SESSION_KEYS)
        .agg(
            *(state.alias(name) for name, state in firsts.items()),
            F.count_if(is_conversion).alias("conversions"),
            F.sum(F.when(is_conversion, F.col("event_value"))).alias("revenue"),
        )
    )
    merged = (
        slices.join(F.broadcast(windows), slice_key)
        .groupBy(window_key, *SESSION_KEYS)
        .agg(
            *(F.min(name)["v"].alias(name) for name in firsts),
            F.sum("conversions").alias("conversions"),
            F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"),
        )
    )
    return merged.select(
        window_key,
        *SESSION_KEYS,
        "data_date",
        "device",
        "landing_page",
        F.coalesce("start_medium", "any_medium").alias("session_medium"),
        "conversions",
        "revenue",
    )


def organic_sessions(sessions: DataFrame, cfg: AttributionConfig) -> DataFrame:
    """Sessions with a landing page whose medium is organic, ignoring case."""
    return sessions.where(
        F.col("landing_page").isNotNull() & F.lower(F.col("session_medium")).isin(*cfg.organic_mediums)
    )


def bucket_outcomes(organic: DataFrame, extra_keys: Sequence[str] = (), run_keys: Sequence[str] = ()) -> DataFrame:
    """Organic sessions, conversions and revenue per landing page, date and device (NULL device is a group)."""
    return (
        organic.withColumnRenamed("landing_page", "page_norm")
        .groupBy(*run_keys, *OUTCOME_KEYS, *extra_keys)
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.sum("conversions").alias("conversions"),
            F.sum("revenue").alias("revenue"),
        )
    )


def page_outcome_totals(outcomes: DataFrame, run_keys: Sequence[str] = ()) -> DataFrame:
    """Per landing page, all its organic outcomes, including buckets no query reached."""
    return outcomes.groupBy(*run_keys, "page_norm").agg(
        F.sum("sessions").alias("page_total_sessions"),
        F.sum("conversions").alias("page_total_conversions"),
        F.sum("revenue").alias("page_total_revenue"),
    )
