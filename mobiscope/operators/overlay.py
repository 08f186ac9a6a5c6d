"""Areas that two polygon layers share.

The large outlines are indexed by square bins, each with the edges that touch
it (:func:`mobiscope.operators.spatial_join.polygon_cells`), and the small ones
are cut into the same bins. So a shared area is a sum over bins, and none needs
a whole outline. Only bins with a border or an uneven cell need geometry.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mobiscope.config import DEFAULT_BIN_SIZE
from mobiscope.functions import geometry as geo
from mobiscope.operators.spatial_join import polygon_cells

# Crossings of edges and strips held at once while one bin is measured.
HELD_VALUES = 1_000_000


def _edge_rows(edges: pa.Array) -> np.ndarray:
    return np.stack([column.to_numpy(zero_copy_only=False) for column in edges.flatten()], axis=1)


@F.arrow_udf(T.DoubleType())
def _common_area(
    edges: pa.Array, odd: pa.Array, right: pa.Array, shapes: pa.Array, x0: pa.Array, y0: pa.Array, x1: pa.Array, y1: pa.Array
) -> pa.Array:
    """Per row: the area in the box that an outline and any of the shapes cover; null shapes cover everything."""
    bounds = np.stack([v.to_numpy(zero_copy_only=False) for v in (x0, y0, x1, y1)], axis=1)
    areas = (bounds[:, 2] - bounds[:, 0]) * (bounds[:, 3] - bounds[:, 1])
    plain = (edges.value_lengths().to_numpy(zero_copy_only=False) == 0) & shapes.is_null().to_numpy(zero_copy_only=False)
    odd, right = odd.to_numpy(zero_copy_only=False).astype(bool), right.to_numpy(zero_copy_only=False)
    areas[plain & ~odd] = 0
    for i in np.flatnonzero(~plain):
        cells = None if not shapes[i].is_valid else [_edge_rows(s.values) for s in shapes[i]]
        areas[i] = covered_area(_edge_rows(edges[i].values), odd[i], right[i], cells, *bounds[i])
    return pa.array(areas)


def covered_area(
    outline: np.ndarray, odd: bool, right: float, shapes: list[np.ndarray] | None, x0: float, y0: float, x1: float, y1: float
) -> float:
    """The area in a box that lies inside an outline and inside any of ``shapes``.

    Edges are rows ``ax, ay, bx, by``. The outline has those of one bin, with its
    ``odd`` and ``right``; a shape has all of its edges. Inside means inside
    an odd number of rings.

    The box is cut into strips at every end and crossing of edges. No edges
    cross within a strip, so its width at half height gives the exact area.
    """
    edges = np.concatenate([outline, *(shapes or [])])
    layer = np.repeat(np.arange(1 + len(shapes or [])), [len(outline), *map(len, shapes or [])])
    ax, ay, bx, by = edges.T
    dx, dy = bx - ax, by - ay
    heights = [np.array([y0, y1]), ay, by]
    for side in (x0, x1):
        meets = (ax < side) != (bx < side)
        heights.append((ay + (side - ax) * np.divide(dy, dx, out=np.zeros_like(dx), where=dx != 0))[meets])
    rows = max(1, HELD_VALUES // max(1, len(edges)))
    for i in range(0, len(edges), rows):
        own = slice(i, i + rows)
        turn = dx[own, None] * dy - dy[own, None] * dx
        gap_x, gap_y = ax - ax[own, None], ay - ay[own, None]
        safe = np.where(turn == 0, 1, turn)
        along, across = (gap_x * dy - gap_y * dx) / safe, (gap_x * dy[own, None] - gap_y * dx[own, None]) / safe
        met = (turn != 0) & (along > 0) & (along < 1) & (across > 0) & (across < 1)
        heights.append((ay[own, None] + along * dy[own, None])[met])
    cuts = np.unique(np.clip(np.concatenate(heights), y0, y1))
    middles, thickness = (cuts[1:] + cuts[:-1]) / 2, np.diff(cuts)
    area = 0.0
    for i in range(0, len(middles), rows):
        y = middles[i : i + rows, None]
        active = (np.minimum(ay, by) < y) & (y < np.maximum(ay, by))
        x = np.where(active, ax + (y - ay) * np.divide(dx, dy, out=np.zeros_like(dx), where=dy != 0), np.inf)
        order = np.argsort(x, axis=1)
        x, active = np.take_along_axis(x, order, 1), np.take_along_axis(active, order, 1)
        side = np.ones((len(y), 1))
        widths = np.diff(np.concatenate([side * x0, np.clip(x, x0, x1), side * x1], axis=1), axis=1)

        def inside(number: int, start: np.ndarray | int = 0) -> np.ndarray:
            """Whether each stretch between edges is inside, by the number of the layer's edges to its right."""
            own = active & (layer[order] == number)
            passed = np.concatenate([np.cumsum(own[:, ::-1], axis=1)[:, ::-1], side * 0], axis=1)
            return (passed + start) % 2 == 1

        beyond = sum(((outline[:, k] > right) & (outline[:, k + 1] > y)).sum(axis=1, keepdims=True) for k in (0, 2))
        covered = inside(0, beyond + int(odd))
        if shapes is not None:
            covered &= np.any([inside(k + 1) for k in range(len(shapes))], axis=0)
        area += float(thickness[i : i + rows] @ (widths * covered).sum(axis=1))
    return area


def _bin_box(bin_size: float) -> list[Column]:
    return [F.col("_bx") * bin_size, F.col("_by") * bin_size, (F.col("_bx") + 1) * bin_size, (F.col("_by") + 1) * bin_size]


def outline_areas(parts: DataFrame, key: str, bin_size: float = DEFAULT_BIN_SIZE) -> DataFrame:
    """``key, area`` of outlines given by their :func:`polygon_cells`."""
    area = _common_area("_edges", "_odd", "_right", F.lit(None).cast(T.ArrayType(geo.EDGES)), *_bin_box(bin_size))
    return parts.select(key, area.alias("area")).groupBy(key).agg(F.sum("area").alias("area"))


def binned_shapes(shapes: DataFrame, key: str, geometry: str = "geometry", bin_size: float = DEFAULT_BIN_SIZE) -> DataFrame:
    """One row per small shape and bin: the box of the shape in the bin, its edges and the area it covers there.

    A key may have several geometries; what any of them covers counts once. The
    edges are null for a rectangle, which covers its whole box.
    """
    boxed = (
        shapes.where(F.col(geometry).isNotNull())
        .select(key, geometry, geo.bounding_box(F.col(geometry)).alias("_b"))
        .groupBy(key)
        .agg(
            F.collect_set(geometry).alias("_g"),
            *[F.min(f"_b.{c}").alias(c) for c in ("xmin", "ymin")],
            *[F.max(f"_b.{c}").alias(c) for c in ("xmax", "ymax")],
        )
        .where("xmin < xmax and ymin < ymax")
    )
    simple = (F.size("_g") == 1) & geo.is_rectangle(F.col("_g")[0])

    def bins(low: str, high: str) -> Column:
        return F.explode(F.sequence(F.floor(F.col(low) / bin_size), F.ceil(F.col(high) / bin_size) - 1))

    left, low, right, high = _bin_box(bin_size)
    placed = (
        boxed.withColumn("_shapes", F.when(~simple, F.transform("_g", geo.polygon_edges)))
        .withColumn("_bx", bins("xmin", "xmax"))
        .withColumn("_by", bins("ymin", "ymax"))
        .select(
            key, "_bx", "_by", "_shapes",
            F.greatest("xmin", left).alias("_x0"), F.greatest("ymin", low).alias("_y0"),
            F.least("xmax", right).alias("_x1"), F.least("ymax", high).alias("_y1"),
        )
    )
    everywhere = F.array().cast(geo.EDGES), F.lit(True), F.lit(0.0)
    return placed.withColumn("_own", _common_area(*everywhere, "_shapes", "_x0", "_y0", "_x1", "_y1"))


def shared_areas(parts: DataFrame, shapes: DataFrame, outline_key: str, shape_key: str) -> DataFrame:
    """``outline_key, shape_key, overlap_area`` for every pair that meets in a bin.

    Takes outlines as :func:`polygon_cells` and shapes as :func:`binned_shapes`, both with the same bin size.
    """
    area = _common_area("_edges", "_odd", "_right", "_shapes", "_x0", "_y0", "_x1", "_y1")
    return (
        parts.join(shapes, ["_bx", "_by"])
        .select(outline_key, shape_key, area.alias("area"))
        .groupBy(outline_key, shape_key)
        .agg(F.sum("area").alias("overlap_area"))
    )


def cover_shares(
    outlines: DataFrame, shapes: DataFrame, outline_key: str, shape_key: str, bin_size: float = DEFAULT_BIN_SIZE, least: float = 1.0
) -> DataFrame:
    """Shared area of each large outline and small shape, and its share of either; areas under ``least`` are left out.

    Returns ``outline_key, shape_key, overlap_area, shape_share, outline_share``. Both layers are cut into bins
    once and checkpointed, so the session needs a checkpoint folder.
    """
    parts = polygon_cells(outlines, [outline_key], bin_size=bin_size).checkpoint()
    pieces = binned_shapes(shapes, shape_key, bin_size=bin_size).checkpoint()
    whole_shapes = pieces.groupBy(shape_key).agg(F.sum("_own").alias("_shape_area"))
    whole_outlines = outline_areas(parts, outline_key, bin_size).withColumnRenamed("area", "_outline_area")
    return (
        shared_areas(parts, pieces, outline_key, shape_key)
        .where(F.col("overlap_area") >= least)
        .join(whole_shapes, shape_key)
        .join(whole_outlines, outline_key)
        .select(
            outline_key,
            shape_key,
            "overlap_area",
            (F.col("overlap_area") / F.col("_shape_area")).alias("shape_share"),
            (F.col("overlap_area") / F.col("_outline_area")).alias("outline_share"),
        )
    )
