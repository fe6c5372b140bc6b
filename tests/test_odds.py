"""Odds ratios against a dense logistic fit, and factors that cannot be estimated."""

from __future__ import annotations

import numpy as np
import pytest

from crashlens.plans.odds import FACTORS, fit_logistic, severe_injury_odds_ratios
from tests.conftest import table

PERSON = ["CRASH_ID", "UNIT_NBR", "PRSN_NBR", "PRSN_TYPE_ID", "PRSN_INJRY_SEV_ID", "PRSN_AGE",
          "PRSN_HELMET_ID", "PRSN_ALC_RSLT_ID"]
CRASH = ["CRASH_ID", "RPT_SEQ_NBR", "CRASH_SPEED_LIMIT"]


def dense_fit(x, y):
    """Newton's method on one row per case."""
    x, beta = np.column_stack([np.ones(len(x)), x]), np.zeros(x.shape[1] + 1)
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ beta))
        beta += np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]), x.T @ (y - p))
    p = 1 / (1 + np.exp(-x @ beta))
    return beta, np.sqrt(np.diag(np.linalg.inv(x.T @ (x * (p * (1 - p))[:, None]))))


def made_up_cases(n=1500):
    """Persons whose severity depends on the factors; nobody severe is a pedestrian."""
    rng = np.random.default_rng(8)
    persons, x, y = [], [], []
    for i in range(n):
        helmet = rng.integers(3)
        walks, drunk, old, fast = rng.random(4) < (0.1, 0.2, 0.15, 0.5)
        odds = -1.5 - 0.8 * (helmet == 1) + 0.7 * (helmet == 2) + 1.1 * drunk + 0.6 * old + 0.4 * fast
        severe = not walks and rng.random() < 1 / (1 + np.exp(-odds))
        persons.append((1 + int(fast), 1, i, "PEDESTRIAN" if walks else "DRIVER",
                        ("KILLED" if i % 2 else "SUSPECTED SERIOUS INJURY") if severe else "NOT INJURED",
                        70 + i % 9 if old else 69 - i % 50,
                        [None, "WORN, DAMAGED", "NOT WORN"][helmet],
                        rng.choice(["Positive", "POSITIVE"]).item() if drunk else None))
        x.append((helmet == 1, helmet == 2, walks, drunk, old, fast))
        y.append(severe)
    return persons, np.array(x, float), np.array(y, float)


def test_matches_a_dense_fit(spark):
    persons, x, y = made_up_cases()
    left_out = [(1, 2, 1, "DRIVER", "UNKNOWN", 30, None, None), (1, 2, 2, "DRIVER", None, 30, None, None),
                (1, 2, 3, "DRIVER", "KILLED", None, None, None), (3, 1, 1, "DRIVER", "KILLED", 30, None, None),
                (4, 1, 1, "DRIVER", "KILLED", 30, None, None), (9, 1, 1, "DRIVER", "KILLED", 30, None, None)]
    crashes = [(1, 1, 60), (1, 2, 59), (2, 1, 60), (3, 1, -1), (4, 1, None)]
    got = {r[0]: tuple(r)[1:] for r in severe_injury_odds_ratios(
        table(spark, "persons", persons + left_out + persons[:200], PERSON),
        table(spark, "crashes", crashes, CRASH)).collect()}
    assert list(got) == list(FACTORS)
    assert [v[:2] for v in got.values()] == [(int(c.sum()), int((c * y).sum())) for c in x.T]
    used = [i for i, f in enumerate(FACTORS) if f != "pedestrian"]
    beta, error = dense_fit(x[:, used], y)
    for i, b, e in zip(used, beta[1:], error[1:]):
        assert got[FACTORS[i]][2:] == pytest.approx(
            (np.exp(b), np.exp(b - 1.96 * e), np.exp(b + 1.96 * e)), rel=1e-6)
    assert got["pedestrian"][2:] == (None, None, None)


def test_open_coefficients_are_nan():
    x = np.array([[1, a, a, b] for a in (0, 1) for b in (0, 1)], float)
    beta, _ = fit_logistic(x, np.full(4, 50.0), np.array([10.0, 20, 15, 30]))
    assert np.isnan(beta[1:3]).all() and np.isfinite(beta[[0, 3]]).all()


def test_no_cases(spark):
    got = severe_injury_odds_ratios(table(spark, "persons", [], PERSON),
                                    table(spark, "crashes", [], CRASH)).collect()
    assert [tuple(r)[1:] for r in got] == [(0, 0, None, None, None)] * len(FACTORS)
