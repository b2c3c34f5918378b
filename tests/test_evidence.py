"""Provenance and fitted weights on hand-worked buckets."""

import numpy as np
import pytest

from searchcredit.plans import evidence
from tests.test_allocation_case import X, run


def test_provenance_parts_add_up(spark):
    got = {r.page: r for r in evidence.attribution_provenance(run(spark)).collect()}
    assert set(got) == {f"{X}/pricing", f"{X}/contact", f"{X}/orphan"}
    pricing = got[f"{X}/pricing"]
    assert (pricing.candidates_on_page, pricing.total_sessions, pricing.unmatched_sessions) == (2, 90, 28)
    assert (pricing.kept_revenue, pricing.dropped_revenue, pricing.unmatched_revenue) == (pytest.approx(520), pytest.approx(20), 240)
    assert pricing.moved_revenue_share == pytest.approx(260 / 780)
    orphan = got[f"{X}/orphan"]
    assert (orphan.candidates_on_page, orphan.unmatched_revenue, orphan.moved_revenue_share) == (0, 70, None)


def test_least_squares_meets_the_conditions_of_a_minimum():
    rnd = np.random.default_rng(3)
    for _ in range(30):
        clicks = rnd.poisson(2, (40, 5)).astype(float)
        won = clicks @ np.maximum(rnd.normal(0, 1, 5), 0) - rnd.random(40)
        x = evidence.nonnegative_least_squares(clicks.T @ clicks, clicks.T @ won)
        slope = clicks.T @ (clicks @ x - won)
        assert (x >= 0).all() and (slope > -1e-6).all() and np.abs(slope * x).max() < 1e-6


def test_fitted_weights_follow_the_buckets(spark):
    got = {r.intent: r for r in evidence.fitted_intent_weights(run(spark)).collect()}
    assert set(got) == {"branded", "transactional", "navigational", "informational"}
    assert got["navigational"].conversion_rate == pytest.approx(2 / 6)  # alone in its bucket: 2 conversions from 6 clicks
    assert max(r.fitted_weight for r in got.values()) == 3.0
    assert got["branded"].clicks == 10 and got["branded"].default_weight == 3.0
