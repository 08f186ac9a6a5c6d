"""Median centre: the point with the least weighted mean distance to a group's points.

A stray point hardly moves it, unlike the mean centre. There is no closed form,
so all groups of an Arrow batch are solved together by a fixed-point iteration.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mobiscope.operators.dwell import HOUR_KEYS, ping_dwell

# Iteration ends at steps below this many metres.
STEP = 1e-6
MAX_STEPS = 2000
# Points worked on at once.
SLICE_POINTS = 500_000


def median_center(typed: DataFrame) -> DataFrame:
    """The median centre of each subscriber-hour's located pings, weighted by dwell.

    Where their total dwell is 0, each ping weighs 1. ``x``, ``y`` and
    ``mean_distance`` are null in an hour without a located ping. ``typed`` needs
    ``row_key``, as for :func:`mobiscope.operators.dwell.ping_dwell`.

    Pings of one position are merged before the hour is brought together, and only
    the last ping of a second has a dwell, so an hour with dwell has at most 3,600 points.
    """
    located = F.col("x").isNotNull() & F.col("y").isNotNull() & ~F.isnan("x") & ~F.isnan("y")
    positions = ping_dwell(typed).groupBy(*HOUR_KEYS, "x", "y").agg(F.sum("dwell").alias("dwell"), F.count(F.lit(1)).alias("pings"))
    total = F.sum(F.when(located, F.col("dwell"))).over(Window.partitionBy(*HOUR_KEYS))
    weighted = positions.withColumn("weight", F.when(total > 0, F.col("dwell")).otherwise(F.col("pings")).cast("double"))
    point = F.when(located & (F.col("weight") > 0), F.struct("x", "y", "weight"))
    return (
        weighted.groupBy(*HOUR_KEYS)
        .agg(F.collect_list(point).alias("points"))
        .mapInArrow(_solve_batches, "subscriber_id string, hour_start timestamp_ntz, x double, y double, mean_distance double")
    )


def _solve_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ends = np.cumsum(batch["points"].value_lengths().to_numpy())
        cuts = np.flatnonzero(np.diff(ends // SLICE_POINTS)) + 1
        for a, b in zip([0, *cuts], [*cuts, batch.num_rows]):
            piece = batch.slice(a, b - a)
            counts = piece["points"].value_lengths().to_numpy()
            points = [column.to_numpy() for column in piece["points"].flatten().flatten()]
            solved = np.zeros((3, len(counts)))
            filled = counts > 0
            if filled.any():
                solved[:, filled] = median_points(counts[filled], *points)
            results = [pa.array(v, mask=~filled) for v in solved]
            yield pa.record_batch([*(piece[k] for k in HOUR_KEYS), *results], [*HOUR_KEYS, "x", "y", "mean_distance"])


def median_points(counts: np.ndarray, x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Median centres of groups that lie one after another, as rows ``x, y, mean distance``.

    ``counts`` holds the groups' numbers of points, at least 1; weights are positive.

    Each step tests whether the group's point nearest to the estimate is the
    median centre itself. If not, it moves to the better of two places:
    Weiszfeld's, which never makes it worse, and Newton's, which is fast near the end.
    """
    total = np.add.reduceat(weight, np.cumsum(counts) - counts)
    result = np.stack([np.add.reduceat(weight * v, np.cumsum(counts) - counts) / total for v in (x, y)])
    left = np.arange(len(counts))
    points, sizes = np.stack([x, y, weight]), counts
    for _ in range(MAX_STEPS):
        group, first = np.repeat(np.arange(len(sizes)), sizes), np.cumsum(sizes) - sizes
        place, w = points[:2], points[2]

        def sums(values: np.ndarray) -> np.ndarray:
            return np.add.reduceat(values, first, axis=-1)

        def pull(at: np.ndarray) -> tuple[np.ndarray, ...]:
            """Offsets and distances from ``at``, weight by distance, their sum of pulls, and the weight at ``at`` itself."""
            offset = place - at[:, group]
            far = np.hypot(*offset)
            force = np.divide(w, far, out=np.zeros_like(w), where=far > 0)
            return offset, far, force, sums(force * offset), sums(np.where(far > 0, 0, w))

        now = result[:, left]
        offset, far, force, pulled, here = pull(now)
        closest = np.flatnonzero(far == np.minimum.reduceat(far, first)[group])
        vertex = place[:, closest[np.unique(group[closest], return_index=True)[1]]]
        _, _, _, vertex_pull, vertex_weight = pull(vertex)
        done = np.hypot(*vertex_pull) <= vertex_weight + 1e-12 * total[left]

        strength = np.hypot(*pulled)
        held = np.divide(here, strength, out=np.ones_like(here), where=strength > 0)
        sum_force = sums(force)
        slow = np.maximum(0, 1 - held) * np.divide(pulled, sum_force, out=np.zeros_like(pulled), where=sum_force > 0)
        unit = np.divide(offset, far, out=np.zeros_like(offset), where=far > 0)
        xx, yy, xy = sums(force * unit[1] ** 2), sums(force * unit[0] ** 2), -sums(force * unit[0] * unit[1])
        det = xx * yy - xy * xy
        newton = np.stack([yy * pulled[0] - xy * pulled[1], xx * pulled[1] - xy * pulled[0]])
        newton = np.divide(newton, det, out=slow.copy(), where=(det > 1e-12 * sum_force**2) & (here == 0))
        costs = [sums(w * np.hypot(*(place - (now + step)[:, group]))) for step in (slow, newton)]
        step = np.where(costs[1] < costs[0], newton, slow)
        result[:, left] = np.where(done, vertex, now + step)
        going = ~done & (np.hypot(*step) > STEP)
        if not going.any():
            break
        points, sizes, left = points[:, going[group]], sizes[going], left[going]
    group = np.repeat(np.arange(len(counts)), counts)
    distance = weight * np.hypot(x - result[0][group], y - result[1][group])
    return np.vstack([result, np.add.reduceat(distance, np.cumsum(counts) - counts) / total])
