"""Run parameters of the attribution and their validation.

A run is fully described by one frozen :class:`AttributionConfig`; every
operator turns the parts it needs into Spark literals, so a config never
reaches the executors as Python objects.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
from collections.abc import Mapping
from dataclasses import dataclass, field

INTENTS = ("branded", "transactional", "commercial", "navigational", "informational")

# Default intent weights: how strongly a click of each intent claims its bucket's outcomes.
DEFAULT_WEIGHTS = {
    "branded": 3.0,
    "transactional": 2.0,
    "commercial": 1.5,
    "navigational": 1.0,
    "informational": 0.5,
}

# Whole words or phrases that mark a generic query's intent, tested in this order.
TRANSACTIONAL_WORDS = (
    "buy", "price", "prices", "pricing", "demo", "signup", "sign-up", "sign up",
    "order", "trial", "quote",
)
COMMERCIAL_WORDS = (
    "best", "top", "review", "reviews", "compare", "compares", "comparison",
    "alternative", "alternatives", "vs",
)
NAVIGATIONAL_WORDS = (
    "login", "signin", "sign-in", "sign in", "contact", "contacts", "hours",
    "address", "phone",
)
# Extra transactional words of the documented e-commerce preset.
ECOMMERCE_EXTRA_TRANSACTIONAL = ("cheap", "discount", "coupon")

# Analytics events that count as conversions by default.
DEFAULT_CONVERSION_EVENTS = ("form_submit", "generate_lead", "purchase")

# Confidence cut-offs: HIGH needs few candidates and enough clicks, LOW marks crowded or thin pairs.
HIGH_MAX_CANDIDATES = 3
HIGH_MIN_CLICKS = 10
LOW_MIN_CANDIDATES = 11
LOW_MAX_CLICKS_EXCLUSIVE = 5


@dataclass(frozen=True)
class DateWindow:
    """An inclusive range of dates, ``start`` to ``end``."""

    start: dt.date
    end: dt.date

    def __post_init__(self) -> None:
        if self.start > self.end:
            raise ValueError(f"window start {self.start} is after its end {self.end}")

    @classmethod
    def ending(cls, end: dt.date | str, days: int = 28) -> "DateWindow":
        """The ``days`` days that end on ``end``, both ends included."""
        if days < 1:
            raise ValueError("a window needs at least one day")
        end_date = _as_date(end)
        return cls(end_date - dt.timedelta(days=days - 1), end_date)

    @property
    def start_key(self) -> str:
        """Start as ``yyyyMMdd`` text, the form of the event export's day tables."""
        return self.start.strftime("%Y%m%d")

    @property
    def end_key(self) -> str:
        return self.end.strftime("%Y%m%d")

    def dates(self) -> list[dt.date]:
        return [self.start + dt.timedelta(days=i) for i in range((self.end - self.start).days + 1)]


def _as_date(value: dt.date | str) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(value)


@dataclass(frozen=True)
class AttributionConfig:
    """Everything that parameterises one attribution run.

    ``end_date`` defaults to three days before today, since the search export
    lags by about that much; ``days`` sets how far back the window reaches.
    """

    brand_terms: tuple[str, ...]
    brand_tokens: tuple[str, ...] = ()
    brand_min_token_matches: int = 2
    brand_negative_terms: tuple[str, ...] = ()
    days: int = 28
    end_date: dt.date | None = None
    min_clicks: int = 5
    value_per_conversion: float = 0.0
    strict_null_revenue: bool = False
    weights: Mapping[str, float] = field(default_factory=lambda: dict(DEFAULT_WEIGHTS))
    transactional_words: tuple[str, ...] = TRANSACTIONAL_WORDS
    commercial_words: tuple[str, ...] = COMMERCIAL_WORDS
    navigational_words: tuple[str, ...] = NAVIGATIONAL_WORDS
    # Regular expressions that take the place of a word list, searched for in the lower-cased query.
    transactional_pattern: str | None = None
    commercial_pattern: str | None = None
    navigational_pattern: str | None = None
    conversion_events: tuple[str, ...] = DEFAULT_CONVERSION_EVENTS
    organic_mediums: tuple[str, ...] = ("organic",)
    search_type: str = "WEB"
    revenue_event: str = "purchase"
    value_slot: str = "double_value"
    session_start_event: str = "session_start"
    # Dotted column with the session's own medium, for exports that have one; None reads the medium parameter.
    medium_field: str | None = None

    def __post_init__(self) -> None:
        object.__setattr__(self, "brand_terms", tuple(self.brand_terms))
        object.__setattr__(self, "brand_tokens", tuple(self.brand_tokens))
        object.__setattr__(self, "brand_negative_terms", tuple(self.brand_negative_terms))
        object.__setattr__(self, "conversion_events", tuple(self.conversion_events))
        object.__setattr__(self, "organic_mediums", tuple(m.lower() for m in self.organic_mediums))
        if self.end_date is not None:
            object.__setattr__(self, "end_date", _as_date(self.end_date))
        weights = dict(DEFAULT_WEIGHTS)
        weights.update(self.weights)
        object.__setattr__(self, "weights", weights)
        self.validate()

    def validate(self) -> None:
        """Reject configurations that would silently brand every query."""
        if not self.brand_terms and not self.brand_tokens:
            raise ValueError("give at least one brand term or brand token")
        if any(t is None or t.strip() == "" for t in self.brand_terms):
            raise ValueError("a brand term is empty, which would brand every query")
        if any(t is None or t.strip() == "" for t in self.brand_tokens):
            raise ValueError("a brand token is empty")
        if any(t is None or t == "" for t in self.brand_negative_terms):
            raise ValueError("a negative brand term is empty, which would veto every query")
        if self.brand_tokens and self.brand_min_token_matches < 1:
            raise ValueError("brand_min_token_matches must be at least 1 when tokens are given")
        if self.days < 1:
            raise ValueError("days must be at least 1")
        if self.min_clicks < 0:
            raise ValueError("min_clicks must not be negative")
        unknown = set(self.weights) - set(INTENTS)
        if unknown:
            raise ValueError(f"weights for unknown intents: {sorted(unknown)}")
        if any(w < 0 for w in self.weights.values()):
            raise ValueError("intent weights must not be negative")
        if not self.conversion_events:
            raise ValueError("give at least one conversion event")
        if "" in self.intent_patterns:
            raise ValueError("an intent pattern is empty, which would match every query")
        if self.value_slot not in ("double_value", "int_value", "float_value"):
            raise ValueError("value_slot must be double_value, int_value or float_value")

    @property
    def intent_patterns(self) -> tuple[str, ...]:
        """The regular expressions that are set."""
        patterns = (self.transactional_pattern, self.commercial_pattern, self.navigational_pattern)
        return tuple(p for p in patterns if p is not None)

    @property
    def window(self) -> DateWindow:
        end = self.end_date or (dt.date.today() - dt.timedelta(days=3))
        return DateWindow.ending(end, self.days)

    @property
    def lower_terms(self) -> tuple[str, ...]:
        return tuple(dict.fromkeys(t.lower() for t in self.brand_terms))

    @property
    def lower_tokens(self) -> tuple[str, ...]:
        return tuple(dict.fromkeys(t.lower() for t in self.brand_tokens))

    @property
    def lower_negatives(self) -> tuple[str, ...]:
        return tuple(dict.fromkeys(t.lower() for t in self.brand_negative_terms))

    def replace(self, **changes) -> "AttributionConfig":
        return dataclasses.replace(self, **changes)

    @classmethod
    def from_mapping(cls, mapping: Mapping) -> "AttributionConfig":
        """A config from plain values (as read from JSON): lists for tuples, ISO text for dates.

        ``preset`` may name ``ecommerce`` or ``unweighted``, applied after the other keys.
        """
        values = dict(mapping)
        preset = values.pop("preset", None)
        names = {f.name for f in dataclasses.fields(cls)}
        unknown = set(values) - names
        if unknown:
            raise ValueError(f"unknown settings: {sorted(unknown)}")
        for name, value in list(values.items()):
            if isinstance(value, list):
                values[name] = tuple(value)
        cfg = cls(**values)
        if preset is None:
            return cfg
        presets = {"ecommerce": ecommerce_preset, "unweighted": unweighted}
        if preset not in presets:
            raise ValueError(f"unknown preset {preset!r}")
        return presets[preset](cfg)


def ecommerce_preset(cfg: AttributionConfig) -> AttributionConfig:
    """The documented e-commerce tuning: transactional weight 2.5 and discount words."""
    weights = dict(cfg.weights)
    weights["transactional"] = 2.5
    return cfg.replace(
        weights=weights,
        transactional_words=tuple(cfg.transactional_words) + ECOMMERCE_EXTRA_TRANSACTIONAL,
    )


def unweighted(cfg: AttributionConfig) -> AttributionConfig:
    """Every intent weight 1, so outcomes split by plain click share."""
    return cfg.replace(weights={i: 1.0 for i in INTENTS})


ECOMMERCE_PRESET = ecommerce_preset
