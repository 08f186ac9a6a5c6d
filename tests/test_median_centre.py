"""Median centres against a plain search, and their law for a majority of the weight."""

from __future__ import annotations

import numpy as np
from mobiscope.operators.median_centre import median_points


def mean_distance(at, points):
    return float((points[2] * np.hypot(points[0] - at[0], points[1] - at[1])).sum() / points[2].sum())


def search(points):
    """Least mean distance by a pattern search from the best point."""
    best = min(((p[0], p[1]) for p in points.T), key=lambda p: mean_distance(p, points))
    step = 1000.0
    while step > 1e-4:
        around = [(best[0] + a * step, best[1] + b * step) for a in (-1, 0, 1) for b in (-1, 0, 1)]
        better = min(around, key=lambda p: mean_distance(p, points))
        if mean_distance(better, points) < mean_distance(best, points):
            best = better
        else:
            step /= 2
    return best


def test_equals_a_plain_search():
    rng = np.random.default_rng(5)
    groups = []
    for n in [1, 2, 3, 3, 4, 5, 8, 40] * 12:
        groups.append(np.vstack([rng.uniform(0, 5000, (2, n)) + 700_000, rng.integers(1, 900, n)]))
    found = median_points(np.array([g.shape[1] for g in groups]), *np.concatenate(groups, axis=1)).T
    for (x, y, distance), points in zip(found, groups):
        expected = search(points)
        assert abs(distance - mean_distance((x, y), points)) < 1e-6
        assert distance <= mean_distance(expected, points) + 1e-6
        # A point is the best one if the pulls of all others don't outweigh those at the point itself.
        far = np.hypot(points[0] - x, points[1] - y)
        away = far > 1e-3
        pull = (points[2] * (points[:2] - [[x], [y]]) / np.where(away, far, 1))[:, away].sum(axis=1)
        assert np.hypot(*pull) <= points[2][~away].sum() + 1e-6 * points[2].sum()


def test_majority_and_points_on_a_line():
    far = np.array([[10.0, 1e6, -1e6, 3e6], [20.0, 5e5, 7e5, 1.0], [51.0, 20.0, 20.0, 9.0]])
    line = np.array([[0.0, 100.0, 200.0, 300.0, 1000.0], [0.0] * 5, [1.0] * 5])
    found = median_points(np.array([4, 5]), *np.concatenate([far, line], axis=1)).T
    assert np.allclose(found[0][:2], [10, 20]) and np.allclose(found[1][:2], [200, 0])
