"""Run settings: windows, validation and loading from plain values."""

import datetime as dt

import pytest

from searchcredit.config import AttributionConfig, DateWindow, ecommerce_preset, unweighted


def test_window_is_inclusive_and_keyed_by_day_table_names():
    w = DateWindow.ending("2026-11-25", 28)
    assert (w.start, w.end) == (dt.date(2026, 10, 29), dt.date(2026, 11, 25))
    assert (w.start_key, w.end_key) == ("20261029", "20261125")
    assert len(w.dates()) == 28


def test_default_end_is_three_days_ago():
    cfg = AttributionConfig(brand_terms=("acme",))
    assert cfg.window.end == dt.date.today() - dt.timedelta(days=3)


@pytest.mark.parametrize(
    "kwargs",
    [
        dict(brand_terms=("acme",), days=0),
        dict(brand_terms=("acme",), min_clicks=-1),
        dict(brand_terms=("acme",), weights={"other": 1.0}),
        dict(brand_terms=("acme",), weights={"branded": -1.0}),
        dict(brand_terms=("acme",), conversion_events=()),
        dict(brand_terms=("acme",), brand_negative_terms=("",)),
        dict(brand_terms=("acme",), value_slot="text"),
    ],
)
def test_invalid_settings_are_rejected(kwargs):
    with pytest.raises(ValueError):
        AttributionConfig(**kwargs)


def test_presets_change_only_their_settings():
    base = AttributionConfig(brand_terms=("acme",))
    e = ecommerce_preset(base)
    assert e.weights == {**base.weights, "transactional": 2.5}
    assert e.transactional_words[: len(base.transactional_words)] == base.transactional_words
    assert set(unweighted(base).weights.values()) == {1.0}


def test_from_mapping_rejects_unknown_keys():
    with pytest.raises(ValueError, match="unknown settings"):
        AttributionConfig.from_mapping({"brand_terms": ["acme"], "brand": "x"})
    with pytest.raises(ValueError, match="unknown preset"):
        AttributionConfig.from_mapping({"brand_terms": ["acme"], "preset": "luxury"})


def test_brand_lists_are_lower_cased_and_deduplicated():
    cfg = AttributionConfig(brand_terms=("Acme", "acme"), brand_tokens=("Rocket", "rocket", "Blue"))
    assert cfg.lower_terms == ("acme",)
    assert cfg.lower_tokens == ("rocket", "blue")
