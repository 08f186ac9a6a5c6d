"""Scores, classes and labels as Column expressions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from mobiscope.config import (
    ATTRACTIVENESS_BREAKS,
    ATTRACTIVENESS_LABELS,
    ATTRACTIVENESS_WEIGHTS,
    BLANK_SPOT_PREFIX,
    DEMAND_CLUSTERS,
    SCORE_EXACT_SCALE,
    SCORE_ROUND_DIGITS,
    WEAK_SIGNAL_CATEGORY,
)


def weighted_index(
    weights: Mapping[str, float] = ATTRACTIVENESS_WEIGHTS,
    exact_scale: int = SCORE_EXACT_SCALE,
    digits: int = SCORE_ROUND_DIGITS,
) -> Column:
    """Linear score ``sum(col * weight)``, rounded half up.

    The raw double is first taken to ``exact_scale`` decimals so rounding does
    not depend on binary representation (0.2495 rounds to 0.250). Any NULL or
    NaN term makes the score NULL.
    """
    raw = None
    for name, weight in weights.items():
        term = F.col(name) * F.lit(weight)
        raw = term if raw is None else raw + term
    exact = raw.try_cast(f"decimal({9 + exact_scale},{exact_scale})")
    return F.round(exact, digits).cast("double")


def classify_breaks(
    score: Column,
    breaks: Sequence[float] = ATTRACTIVENESS_BREAKS,
    labels: Sequence[str] = ATTRACTIVENESS_LABELS,
) -> Column:
    """Label of the first break the score is below; the last label above all breaks."""
    if len(labels) != len(breaks) + 1:
        raise ValueError("need exactly one more label than breaks")
    expr = None
    for brk, label in zip(breaks, labels):
        cond = score < F.lit(brk)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.when(score.isNotNull(), labels[-1])


def blank_spot_label(
    category: Column,
    cluster: Column,
    weak_category: str = WEAK_SIGNAL_CATEGORY,
    clusters: Sequence[str] = DEMAND_CLUSTERS,
    prefix: str = BLANK_SPOT_PREFIX,
) -> Column:
    """``prefix + cluster`` for weak signal in a known demand cluster, else NULL; exact matching."""
    return F.when(
        (category == weak_category) & cluster.isin(*clusters), F.concat(F.lit(prefix), cluster)
    )
