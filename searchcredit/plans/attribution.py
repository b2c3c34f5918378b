"""The attribution pipeline and its variants.

Plans are lazy by default. With ``materialize`` (what the site jobs use), the
stages several branches read are checkpointed once and hot buckets and pages
are split over join tasks, which runs small Spark jobs while the plan is built.

``AttributionRun`` names every intermediate stage, so a caller can persist the
search buckets and sessions and retune brands, weights or thresholds without
rescanning the exports. The search branch and the event branch meet only in
the bucket join; each is reduced by a map-side-combined aggregate first, which
keeps both joins many-to-one.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from searchcredit.config import AttributionConfig, DateWindow
from searchcredit.operators import allocation as A
from searchcredit.operators import events as E
from searchcredit.operators import intent as I
from searchcredit.operators import search as S
from searchcredit.sources.exports import EVENT_REQUIRED, SEARCH_REQUIRED, check_required
from searchcredit.sources.tables import ensure_checkpoint_dir


# Rows per key above which a bucket or page is split over several join tasks.
HOT_KEY_ROWS = 1_000_000


class AttributionRun:
    """All stages of one attribution run, built lazily from search buckets and sessions.

    ``sessions`` may be None when ``outcomes`` (bucket outcomes) are given directly.
    ``run_keys`` are extra leading keys on the search side (a window's end
    date, a configuration name); ``shared_keys`` are those of them that the
    session side carries too. ``extra_bucket_keys`` widen the bucket (country).
    With ``materialize``, shared stages are checkpointed once and buckets or
    pages with more than ``split_hot_keys_above`` rows (default
    ``HOT_KEY_ROWS``) are split over several join tasks.
    """

    def __init__(
        self,
        search_buckets: DataFrame,
        sessions: DataFrame | None,
        cfg: AttributionConfig,
        extra_bucket_keys: Sequence[str] = (),
        run_keys: Sequence[str] = (),
        shared_keys: Sequence[str] = (),
        weighted: DataFrame | None = None,
        outcomes: DataFrame | None = None,
        materialize: bool = False,
        split_hot_keys_above: int | None = None,
    ) -> None:
        self.search_buckets = search_buckets
        self.sessions = sessions
        self.cfg = cfg
        self.bucket_keys = (*A.BUCKET_KEYS, *extra_bucket_keys)
        self.extra_bucket_keys = tuple(extra_bucket_keys)
        self.run_keys = tuple(run_keys)
        self.shared_keys = tuple(shared_keys)
        self._weighted = weighted
        self._outcomes = outcomes
        self.materialize = materialize
        if split_hot_keys_above is None and materialize:
            split_hot_keys_above = HOT_KEY_ROWS
        self.split_above = split_hot_keys_above

    def _shared(self, df: DataFrame) -> DataFrame:
        """A stage read by several later branches: computed once when ``materialize`` is set.

        Several branches of the plan read the weighted buckets, the bucket
        outcomes and the query-page pairs; adaptive execution reuses a shuffle
        only when two branches are identical, which column pruning and inferred
        filters often prevent. A reliable checkpoint in the shared folder
        computes the stage once and cuts its lineage, so a lost executor
        re-reads the checkpoint instead of re-running the scans.
        """
        if not self.materialize:
            return df
        ensure_checkpoint_dir(df.sparkSession)
        return df.checkpoint(eager=True)

    @cached_property
    def weighted(self) -> DataFrame:
        if self._weighted is not None:
            return self._shared(self._weighted)
        return self._shared(I.weight_clicks(I.classify_intent(self.search_buckets, self.cfg), self.cfg))

    @cached_property
    def organic(self) -> DataFrame:
        return E.organic_sessions(self.sessions, self.cfg)

    @cached_property
    def outcomes(self) -> DataFrame:
        if self._outcomes is not None:
            return self._outcomes
        return self._shared(E.bucket_outcomes(self.organic, self.extra_bucket_keys, self.shared_keys))

    @cached_property
    def page_totals(self) -> DataFrame:
        return E.page_outcome_totals(self.outcomes, self.shared_keys)

    @cached_property
    def bucket_totals(self) -> DataFrame:
        return A.bucket_click_totals(self.weighted, self.bucket_keys, self.run_keys)

    @cached_property
    def shares(self) -> DataFrame:
        return A.bucket_click_shares(self.weighted, self.bucket_keys, self.run_keys, self.split_above)

    @cached_property
    def allocated(self) -> DataFrame:
        return A.allocate_outcomes(
            self.weighted, self.outcomes, self.bucket_keys, self.run_keys, self.shared_keys, self.split_above
        )

    @cached_property
    def pairs(self) -> DataFrame:
        return self._shared(A.rollup_query_page(self.allocated, self.run_keys))

    @cached_property
    def kept(self) -> DataFrame:
        return A.apply_min_clicks(self.pairs, self.cfg.min_clicks)

    @cached_property
    def kept_totals(self) -> DataFrame:
        return A.page_kept_totals(self.kept, self.run_keys)

    @cached_property
    def renormalized(self) -> DataFrame:
        return A.renormalize(self.kept, self.page_totals, self.run_keys, self.shared_keys, self.split_above)

    @cached_property
    def result(self) -> DataFrame:
        return A.finalize(self.renormalized, self.cfg, self.run_keys)


def search_buckets_for(search: DataFrame, cfg: AttributionConfig, extra_keys: Sequence[str] = ()) -> DataFrame:
    """The window's search buckets from the raw search export."""
    rows = S.usable_search_rows(search, cfg.window, cfg.search_type)
    return S.search_buckets(rows, extra_keys)


def sessions_for(events: DataFrame, cfg: AttributionConfig) -> DataFrame:
    """The window's sessions from the raw event export."""
    flat = E.flatten_events(E.event_window_rows(events, cfg.window), cfg)
    return E.sessionize(flat, cfg)


def attribution_run(
    search: DataFrame, events: DataFrame, cfg: AttributionConfig, materialize: bool = False
) -> AttributionRun:
    """Every stage of one attribution run over the raw exports; required columns are checked first."""
    check_required(search.schema, SEARCH_REQUIRED, "search export")
    medium = {cfg.medium_field: T.StringType()} if cfg.medium_field else {}
    check_required(events.schema, EVENT_REQUIRED | medium, "event export")
    I.check_patterns(search.sparkSession, cfg)
    return AttributionRun(search_buckets_for(search, cfg), sessions_for(events, cfg), cfg, materialize=materialize)


def keyword_attribution(
    search: DataFrame, events: DataFrame, cfg: AttributionConfig, materialize: bool = False
) -> DataFrame:
    """Per query and landing page: attributed organic sessions, conversions, revenue, competition, confidence."""
    return attribution_run(search, events, cfg, materialize).result


# ---------------------------------------------------------------- country as a fourth bucket key


def sessions_with_country(events: DataFrame, country_codes: DataFrame, cfg: AttributionConfig) -> DataFrame:
    """Sessions carrying ``country``: the mapped code of their earliest event that has one.

    The name map is small and fixed by the world's list of countries; it is
    broadcast only after its row count is checked.
    """
    from searchcredit.plans.joins import join_small

    window_events = E.event_window_rows(events, cfg.window).withColumn("country_name", F.col("geo.country"))
    mapped = join_small(window_events, country_codes.select("country_name", "alpha3"), ["country_name"], "left")
    flat = E.flatten_events(mapped, cfg, extra=[F.col("alpha3")])
    return E.sessionize(flat, cfg, extra_aggs=[E.earliest("alpha3").alias("country")])


def keyword_attribution_by_country(
    search: DataFrame, events: DataFrame, country_codes: DataFrame, cfg: AttributionConfig, materialize: bool = False
) -> DataFrame:
    """The attribution with country added to the bucket key on both sides."""
    check_required(search.schema, SEARCH_REQUIRED, "search export")
    check_required(events.schema, EVENT_REQUIRED, "event export")
    buckets = search_buckets_for(search, cfg, extra_keys=("country",))
    sessions = sessions_with_country(events, country_codes, cfg)
    return AttributionRun(buckets, sessions, cfg, extra_bucket_keys=("country",), materialize=materialize).result


# ---------------------------------------------------------------- several windows in one job


def _window_tags(date_col: Column, windows: Mapping[dt.date, DateWindow]) -> Column:
    """Array of the window end dates whose window holds ``date_col``."""
    tags = [F.when(date_col.between(F.lit(w.start), F.lit(w.end)), F.lit(end)) for end, w in windows.items()]
    return F.array_compact(F.array(*tags))


def window_slices(windows: Mapping[dt.date, DateWindow]) -> tuple[Column, list[tuple[int, dt.date]]]:
    """Time cut at every window's edges: the slice of an event, and which slices make up each window."""
    after = {w.end + dt.timedelta(days=1) for w in windows.values()}
    edges = sorted({w.start for w in windows.values()} | after)
    # A slice's number is how many edges lie on or before the event's day table.
    number = sum(((F.col("event_date") >= F.lit(e.strftime("%Y%m%d"))).cast("int") for e in edges), F.lit(0))
    members = [(k, end) for end, w in windows.items() for k, e in enumerate(edges, 1) if w.start <= e <= w.end]
    return number, members


def attribution_backfill(
    search: DataFrame,
    events: DataFrame,
    cfg: AttributionConfig,
    end_dates: Sequence[dt.date],
    materialize: bool = False,
) -> DataFrame:
    """The attribution for several windows of ``cfg.days`` days, one per end date, with ``end_date``.

    The union of the windows is scanned once, and all keys lead with
    ``end_date``. Each window's sessions come from its own events only; events
    are reduced per span between the windows' edges before windows share them.
    """
    windows = {e: DateWindow.ending(e, cfg.days) for e in end_dates}
    lo = min(w.start for w in windows.values())
    hi = max(w.end for w in windows.values())
    span = DateWindow(lo, hi)
    wide = cfg.replace(end_date=hi, days=(hi - lo).days + 1)

    rows = S.usable_search_rows(search, span, cfg.search_type)
    rows = rows.withColumn("end_date", F.explode(_window_tags(F.col("data_date"), windows)))
    buckets = S.search_buckets(rows, extra_keys=("end_date",))

    number, members = window_slices(windows)
    flat = E.flatten_events(E.event_window_rows(events, span), wide, extra=[number.alias("slice")])
    slices = events.sparkSession.createDataFrame(members, "slice int, end_date date")
    sessions = E.sessionize_windows(flat, wide, "slice", slices, "end_date")

    # The bucket grouping above carried end_date as a trailing key; runs lead with it.
    run = AttributionRun(
        buckets, sessions, cfg, run_keys=("end_date",), shared_keys=("end_date",), materialize=materialize
    )
    return run.result


# ---------------------------------------------------------------- several configurations in one job


def weight_sweep(
    search: DataFrame, events: DataFrame, configs: Mapping[str, AttributionConfig], materialize: bool = False
) -> DataFrame:
    """The attribution under several classification and weight settings, with a ``config`` column.

    Search buckets and sessions are built once; only intent and weights differ
    per setting, so the event side is shared by every configuration.
    """
    cfgs = list(configs.values())
    base = cfgs[0]
    for c in cfgs[1:]:
        if (c.window, c.min_clicks, c.value_per_conversion, c.strict_null_revenue, c.conversion_events) != (
            base.window,
            base.min_clicks,
            base.value_per_conversion,
            base.strict_null_revenue,
            base.conversion_events,
        ):
            raise ValueError("a weight sweep varies only classification and weights")
    buckets = search_buckets_for(search, base)
    weighted = None
    for name, c in configs.items():
        one = I.weight_clicks(I.classify_intent(buckets, c), c).withColumn("config", F.lit(name))
        weighted = one if weighted is None else weighted.unionByName(one)
    run = AttributionRun(
        buckets, sessions_for(events, base), base, run_keys=("config",), weighted=weighted, materialize=materialize
    )
    return run.result


# ---------------------------------------------------------------- from persisted stages


def attribution_from_stages(
    staged_buckets: DataFrame, staged_sessions: DataFrame, cfg: AttributionConfig, materialize: bool = False
) -> DataFrame:
    """The attribution from persisted search buckets and sessions, for a retuned configuration."""
    w = cfg.window
    buckets = staged_buckets.where(F.col("data_date").between(F.lit(w.start), F.lit(w.end)))
    # Sessions without a parsable date never meet a search bucket but still count in page totals.
    sessions = staged_sessions.where(
        F.col("data_date").between(F.lit(w.start), F.lit(w.end)) | F.col("data_date").isNull()
    )
    return AttributionRun(buckets, sessions, cfg, materialize=materialize).result
