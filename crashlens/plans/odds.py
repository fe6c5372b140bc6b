"""Risk factors of severe injury, each adjusted for the others."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.operators.versions import latest_versions

SEVERE = ("KILLED", "SUSPECTED SERIOUS INJURY")
FACTORS = ("helmet_worn", "helmet_not_worn", "pedestrian", "alcohol_positive", "age_70_plus",
           "speed_limit_60_plus")


def injury_counts(persons: DataFrame, crashes: DataFrame) -> DataFrame:
    """Persons (``n``) and severely injured ones per combination of the factors.

    Repeated person rows count once. Persons without a known injury, age or
    speed limit are left out; an unknown factor means it does not apply.
    """
    def holds(condition: F.Column, name: str) -> F.Column:
        return F.coalesce(condition, F.lit(False)).cast("int").alias(name)

    limits = latest_versions(crashes, cols=["CRASH_SPEED_LIMIT"]).where("CRASH_SPEED_LIMIT >= 0")
    cases = persons.distinct().where(
        (F.col("PRSN_INJRY_SEV_ID") != "UNKNOWN") & F.col("PRSN_AGE").isNotNull()).join(
        limits.select("CRASH_ID", "CRASH_SPEED_LIMIT"), "CRASH_ID")
    return cases.select(
        F.col("PRSN_INJRY_SEV_ID").isin(*SEVERE).alias("severe"),
        holds(F.col("PRSN_HELMET_ID").startswith("WORN"), "helmet_worn"),
        holds(F.col("PRSN_HELMET_ID").startswith("NOT WORN"), "helmet_not_worn"),
        holds(F.col("PRSN_TYPE_ID") == "PEDESTRIAN", "pedestrian"),
        holds(F.upper("PRSN_ALC_RSLT_ID") == "POSITIVE", "alcohol_positive"),
        holds(F.col("PRSN_AGE") >= 70, "age_70_plus"),
        holds(F.col("CRASH_SPEED_LIMIT") >= 60, "speed_limit_60_plus")).groupBy(*FACTORS).agg(
        F.count(F.lit(1)).alias("n"), F.count_if("severe").alias("severe"))


def fit_logistic(x: np.ndarray, n: np.ndarray, k: np.ndarray, steps: int = 60
                 ) -> tuple[np.ndarray, np.ndarray]:
    """Coefficients and standard errors of an unpenalised logistic model by Newton's method.

    Row ``i`` of ``x`` stands for ``n[i]`` cases, ``k[i]`` of them positive. A
    coefficient that the cases leave open (columns that follow from each
    other, or one that grows without end) is NaN.
    """
    beta = np.zeros(x.shape[1])

    def likelihood(b: np.ndarray) -> float:
        return float((k * (x @ b) - n * np.logaddexp(0, x @ b)).sum())

    for _ in range(steps):
        p = 1 / (1 + np.exp(-x @ beta))
        information = x.T @ (x * (n * p * (1 - p))[:, None])
        step = np.linalg.pinv(information, rcond=1e-12, hermitian=True) @ (x.T @ (k - n * p))
        # A full step may overshoot; halve it until the fit no longer worsens.
        while likelihood(beta + step) < likelihood(beta) - 1e-9 * n.sum() and np.abs(step).max() > 1e-12:
            step /= 2
        beta = beta + step
        if np.abs(step).max() < 1e-10:
            break
    p = 1 / (1 + np.exp(-x @ beta))
    information = x.T @ (x * (n * p * (1 - p))[:, None])
    scale = np.sqrt(np.maximum(np.diag(x.T @ (x * n[:, None])), 1))
    values, vectors = np.linalg.eigh(information / np.outer(scale, scale))
    loose = values < 1e-9 * max(values.max(), 1e-300)
    open_ended = (np.abs(vectors[:, loose]) > 1e-4).any(axis=1)
    errors = np.sqrt(np.maximum(np.diag(np.linalg.pinv(information, rcond=1e-12, hermitian=True)), 0))
    return np.where(open_ended, np.nan, beta), np.where(open_ended, np.nan, errors)


def severe_injury_odds_ratios(persons: DataFrame, crashes: DataFrame) -> DataFrame:
    """Per factor, how much it raises the odds of severe injury, the other factors being equal.

    Odds ratios come from a logistic model of all factors, with their 95 %
    confidence limits. A factor leaves the model if the persons with it, or those without
    it, are none or all alike in severity; its ratio is NULL. Spark reduces the
    persons to one count per combination of the factors, 64 at most, which the
    model is fitted to.
    """
    rows = injury_counts(persons, crashes).collect()
    x = np.array([[r[f] for f in FACTORS] for r in rows], float).reshape(-1, len(FACTORS))
    n, k = (np.array([r[c] for r in rows], float) for c in ("n", "severe"))
    exposed, severe = x.T @ n, x.T @ k
    used = [i for i in range(len(FACTORS))
            if 0 < severe[i] < exposed[i] and 0 < k.sum() - severe[i] < n.sum() - exposed[i]]
    estimates: dict[int, tuple[float, ...]] = {}
    if used:
        beta, error = fit_logistic(np.column_stack([np.ones(len(rows)), x[:, used]]), n, k)
        for i, b, e in zip(used, beta[1:], error[1:]):
            if np.isfinite(b):
                estimates[i] = tuple(float(np.exp(b + z * e)) for z in (0, -1.96, 1.96))
    return persons.sparkSession.createDataFrame(
        [(f, int(exposed[i]), int(severe[i]), *estimates.get(i, (None,) * 3))
         for i, f in enumerate(FACTORS)],
        "factor string, exposed_count bigint, severe_count bigint, odds_ratio double, "
        "ci_low double, ci_high double")
