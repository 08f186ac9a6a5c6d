"""Point-in-polygon and nearest-polygon joins.

Spark has no spatial predicate, and a bare range condition plans as a nested
loop join. Here each polygon is indexed by the square bins its bounding box
covers; a point falls in exactly one bin, so the candidate pairs come from an
ordinary equi-join on ``(bx, by)`` and each (point, polygon) pair meets at most
once. The exact even-odd test with edges included then runs per candidate
inside the JVM (:mod:`mobiscope.functions.geometry`).

Spark decides between a broadcast and a shuffle join from the measured size of
the polygon side (adaptive execution), so a large polygon layer never has to
fit in memory; a hot bin on the point side is split by adaptive skew-join
handling. The result does not depend on ``bin_size``, which only trades bin
count per polygon against candidates per bin; the default suits 1 km cells.

Outlines much larger than a bin, such as provinces, are indexed by cells
instead (:func:`polygon_cells`): a cell wholly inside needs no test, and a cell
on the border holds only the edges that touch it. So the index grows with the
length of the border and the number of cells, not with their product.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mobiscope.config import DEFAULT_BIN_SIZE
from mobiscope.functions import geometry as geo


def _bin(v: Column, bin_size: float) -> Column:
    return F.floor(v / F.lit(bin_size)).cast("long")


def polygon_bins(
    polygons: DataFrame,
    keys: Sequence[str],
    geometry: str = "geometry",
    bin_size: float = DEFAULT_BIN_SIZE,
    margin: float = 0.0,
) -> DataFrame:
    """One row per polygon and bin touched by its bounding box grown by ``margin``.

    Polygons with a NULL geometry or no edges are left out. Columns: ``keys``,
    ``_edges``, ``_bbox``, ``_rect`` (an axis-aligned rectangle, so the box
    test is exact), ``_bx``, ``_by``.
    """
    indexed = (
        polygons.where(F.col(geometry).isNotNull())
        .select(
            *keys,
            geo.polygon_edges(F.col(geometry)).alias("_edges"),
            geo.bounding_box(F.col(geometry)).alias("_bbox"),
            geo.is_rectangle(F.col(geometry)).alias("_rect"),
        )
        .where(F.size("_edges") > 0)
    )
    b = F.col("_bbox")
    return indexed.select(
        "*",
        F.explode(F.sequence(_bin(b["xmin"] - margin, bin_size), _bin(b["xmax"] + margin, bin_size))).alias("_bx"),
    ).select(
        "*",
        F.explode(F.sequence(_bin(b["ymin"] - margin, bin_size), _bin(b["ymax"] + margin, bin_size))).alias("_by"),
    )


def polygon_cells(
    polygons: DataFrame, keys: Sequence[str], geometry: str = "geometry", bin_size: float = DEFAULT_BIN_SIZE
) -> DataFrame:
    """One row per polygon and bin that it covers wholly or in part, with the edges that touch the bin.

    Columns: ``keys``, ``_bx``, ``_by``, ``_edges``, ``_odd`` and ``_right``. A
    point of the bin is inside if what its edges count
    (:func:`mobiscope.functions.geometry.cell_contains_point`) and ``_odd`` add up
    to an odd number. ``_odd`` says whether an odd number of the
    other edges cross the line through the bin's right side above the bin.

    Rings must be closed. Rows equal in keys and geometry count as one polygon.
    """
    margin = F.lit(bin_size * 1e-6)
    e = F.col("_e")
    # The hash is taken before the edges are dealt out, so that no edge carries its whole polygon.
    edges = (
        polygons.where(F.col(geometry).isNotNull())
        .select(*keys, F.xxhash64(geometry).alias("_shape"), geo.polygon_edges(F.col(geometry)).alias("_edges"))
        .select(*keys, "_shape", F.explode("_edges").alias("_e"))
    )
    by_column = edges.select(
        "*",
        F.explode(
            F.sequence(
                _bin(F.least(e["ax"], e["bx"]) - margin, bin_size), _bin(F.greatest(e["ax"], e["bx"]) + margin, bin_size)
            )
        ).alias("_bx"),
    )
    left, right = F.col("_bx") * bin_size, (F.col("_bx") + 1) * bin_size

    def height(at: Column) -> Column:
        """Height of the edge at ``at``, or at its nearer end."""
        share = F.try_divide(at - e["ax"], e["bx"] - e["ax"])
        return e["ay"] + F.greatest(F.lit(0.0), F.least(F.lit(1.0), share)) * (e["by"] - e["ay"])

    upright = e["ax"] == e["bx"]
    one = F.when(upright, e["ay"]).otherwise(height(left - margin))
    other = F.when(upright, e["by"]).otherwise(height(right + margin))
    touched = by_column.select(
        *keys,
        "_shape",
        "_bx",
        "_e",
        ((e["ax"] > right) != (e["bx"] > right)).alias("_passes"),
        _bin(F.least(one, other) - margin, bin_size).alias("_low"),
        _bin(F.greatest(one, other) + margin, bin_size).alias("_high"),
    )
    place = [*keys, "_shape", "_bx"]
    on_border = touched.select(*place, F.explode(F.sequence("_low", "_high")).alias("_by"), "_e", F.lit(False).alias("_odd"))
    lows = touched.where("_passes").groupBy(*place).agg(F.sort_array(F.collect_list("_low")).alias("_lows"))
    between = F.sequence(F.get("_lows", F.lit(0)), F.element_at("_lows", -1))
    odd = F.filter(between, lambda row: F.size(F.filter("_lows", lambda low: low > row)) % 2 == 1)
    below_odd = lows.select(*place, F.explode(odd).alias("_by"), F.lit(None).cast(geo.EDGE).alias("_e"), F.lit(True).alias("_odd"))
    return (
        on_border.unionByName(below_odd)
        .groupBy(*place, "_by")
        .agg(F.collect_list("_e").alias("_edges"), F.max("_odd").alias("_odd"))
        .select(*keys, "_bx", "_by", "_edges", "_odd", right.alias("_right"))
    )


def points_in_polygons(
    points: DataFrame,
    polygons: DataFrame,
    keys: Sequence[str] = ("grid_id",),
    x: str = "x",
    y: str = "y",
    geometry: str = "geometry",
    bin_size: float = DEFAULT_BIN_SIZE,
    how: str = "inner",
    index: str = "boxes",
) -> DataFrame:
    """Every (point, polygon) pair where the polygon contains the point.

    A point matches when it is inside an odd number of the polygon's rings or
    on any ring edge, with no tolerance: a point on an edge shared by two
    polygons, or a corner shared by four, matches each of them. Points with a
    NULL coordinate and polygons with a NULL geometry match nothing.

    ``how="inner"`` returns the point columns plus ``keys`` per match;
    ``"left_anti"`` returns the located points that match no polygon, and
    ``"left"`` every located point with NULL keys where nothing matches. The
    exact test is part of the join condition, so each form is one join.

    ``index="boxes"`` suits polygons of about the size of a bin;
    ``index="cells"`` suits large outlines (see :func:`polygon_cells`).
    """
    if index not in ("boxes", "cells"):
        raise ValueError("index must be 'boxes' or 'cells'")
    px, py = F.col(x), F.col(y)
    pts = points.where(px.isNotNull() & py.isNotNull()).select(
        "*", _bin(px, bin_size).alias("_pbx"), _bin(py, bin_size).alias("_pby")
    )
    same_bin = (F.col("_pbx") == F.col("_bx")) & (F.col("_pby") == F.col("_by"))
    if index == "cells":
        cells = polygon_cells(polygons, list(keys), geometry, bin_size)
        inside = geo.cell_contains_point(F.col("_edges"), F.col("_odd"), F.col("_right"), px, py)
        return pts.join(cells, same_bin & inside, how).drop("_pbx", "_pby", "_bx", "_by", "_edges", "_odd", "_right")
    bins = polygon_bins(polygons, list(keys), geometry, bin_size)
    b = F.col("_bbox")
    # Rectangles (most grid cells) are decided by the closed box alone; only
    # other shapes run the per-edge test.
    cond = (
        same_bin
        & px.between(b["xmin"], b["xmax"])
        & py.between(b["ymin"], b["ymax"])
        & (F.col("_rect") | geo.contains_point(F.col("_edges"), px, py))
    )
    joined = pts.join(bins, cond, how)
    return joined.drop("_pbx", "_pby", "_bx", "_by", "_edges", "_bbox", "_rect")


def nearest_polygon(
    points: DataFrame,
    polygons: DataFrame,
    point_keys: Sequence[str],
    key: str = "grid_id",
    max_distance: float = 2000.0,
    x: str = "x",
    y: str = "y",
    geometry: str = "geometry",
    bin_size: float | None = None,
) -> DataFrame:
    """For each point, the polygon whose boundary is nearest, within ``max_distance``.

    Distance is the least Euclidean distance from the point to any ring edge.
    Ties go to the smallest ``key``. Each point gives one row; ``key`` and
    ``distance`` are NULL when no polygon is close enough. Polygon bins are
    grown by ``max_distance`` so every candidate shares the point's one bin.

    Bins are twice ``max_distance`` wide unless given, so that a polygon has a
    few of them. Spark's size estimate ignores that polygons are repeated by bin,
    so it would send even a large layer to all tasks through the driver; the
    join is therefore always a sort-merge join.
    """
    bin_size = bin_size or max(DEFAULT_BIN_SIZE, 2 * max_distance)
    px, py = F.col(x), F.col(y)
    pts = points.select(*point_keys, x, y)
    located = pts.where(px.isNotNull() & py.isNotNull()).select(
        "*", _bin(px, bin_size).alias("_bx"), _bin(py, bin_size).alias("_by")
    )
    bins = polygon_bins(polygons, [key], geometry, bin_size, margin=max_distance)
    b = F.col("_bbox")
    near_box = px.between(b["xmin"] - max_distance, b["xmax"] + max_distance) & py.between(
        b["ymin"] - max_distance, b["ymax"] + max_distance
    )
    best = (
        located.join(bins.drop("_rect").hint("merge"), ["_bx", "_by"])
        .where(near_box)
        .select(*point_keys, key, geo.boundary_distance(F.col("_edges"), px, py).alias("distance"))
        .where(F.col("distance") <= max_distance)
        .groupBy(*point_keys)
        .agg(F.min(F.struct("distance", key)).alias("_best"))
        .select(*point_keys, F.col(f"_best.{key}").alias(key), F.col("_best.distance").alias("distance"))
    )
    return pts.join(best, list(point_keys), "left").select(*point_keys, key, "distance")
