"""Planar polygon geometry as Column expressions.

Polygons are ``array<array<struct<x,y>>>``: a list of closed rings. The region
of a polygon is the set of points inside an odd number of its rings (even-odd
rule), so holes and multi-part shapes need no special type. Everything here is
written with Spark's higher-order array functions (``transform``, ``filter``,
``exists``, ``aggregate``), so it runs inside the JVM on each row with no
Python involved.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mobiscope.schemas import POLYGON

EDGE = T.StructType([T.StructField(n, T.DoubleType()) for n in ("ax", "ay", "bx", "by")])
EDGES = T.ArrayType(EDGE)


def _empty_edges() -> Column:
    return F.array().cast(EDGES)


def ring_edges(ring: Column) -> Column:
    """Edges between consecutive points of a ring; empty for a null ring or one point."""
    n = F.size(ring)
    edges = F.transform(
        F.sequence(F.lit(1), n - 1),
        lambda i: F.struct(
            ring[i - 1]["x"].alias("ax"),
            ring[i - 1]["y"].alias("ay"),
            ring[i]["x"].alias("bx"),
            ring[i]["y"].alias("by"),
        ),
    )
    return F.when(ring.isNotNull() & (n >= 2), edges).otherwise(_empty_edges())


def polygon_edges(geometry: Column) -> Column:
    """All ring edges of a polygon in one array; NULL for a NULL polygon."""
    return F.when(geometry.isNotNull(), F.flatten(F.transform(geometry, ring_edges)))


def _cross(e: Column, px: Column, py: Column) -> Column:
    return (e["bx"] - e["ax"]) * (py - e["ay"]) - (e["by"] - e["ay"]) * (px - e["ax"])


def on_edge(e: Column, px: Column, py: Column) -> Column:
    """Whether point (px, py) lies on segment ``e``, ends included, with no tolerance."""
    return (
        (_cross(e, px, py) == 0)
        & px.between(F.least(e["ax"], e["bx"]), F.greatest(e["ax"], e["bx"]))
        & py.between(F.least(e["ay"], e["by"]), F.greatest(e["ay"], e["by"]))
    )


def crosses(e: Column, px: Column, py: Column) -> Column:
    """Whether a ray from (px, py) towards +x crosses edge ``e`` (even-odd rule)."""
    straddles = (e["ay"] > py) != (e["by"] > py)
    return straddles & ((_cross(e, px, py) > 0) == (e["by"] > e["ay"]))


def crossing_count(edges: Column, px: Column, py: Column) -> Column:
    return F.aggregate(edges, F.lit(0), lambda acc, e: acc + F.when(crosses(e, px, py), 1).otherwise(0))


def contains_point(edges: Column, px: Column, py: Column) -> Column:
    """Point inside an odd number of rings, or on any ring edge (boundaries count)."""
    return F.exists(edges, lambda e: on_edge(e, px, py)) | (crossing_count(edges, px, py) % 2 == 1)


def cell_contains_point(edges: Column, odd: Column, right: Column, px: Column, py: Column) -> Column:
    """The test of :func:`contains_point` from the edges that touch the point's cell alone.

    Each end of an edge beyond ``right``, the cell's right side, counts as a
    crossing if it is higher than the point. In closed rings such ends come in
    pairs, so the parity stays as it is, and an edge that doesn't touch the cell
    counts the same for all of its points. ``odd`` is the parity of those.
    """

    def counts(e: Column) -> Column:
        ends = [(e[x] > right) & (e[y] > py) for x, y in (("ax", "ay"), ("bx", "by"))]
        return sum((end.cast("int") for end in ends), crosses(e, px, py).cast("int"))

    parity = F.aggregate(edges, odd.cast("int"), lambda n, e: n + counts(e)) % 2 == 1
    return F.exists(edges, lambda e: on_edge(e, px, py)) | parity


def segment_distance(e: Column, px: Column, py: Column) -> Column:
    """Euclidean distance from (px, py) to segment ``e``."""
    dx = e["bx"] - e["ax"]
    dy = e["by"] - e["ay"]
    len2 = dx * dx + dy * dy
    t = F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.try_divide((px - e["ax"]) * dx + (py - e["ay"]) * dy, len2)))
    t = F.when(len2 > 0, t).otherwise(F.lit(0.0))
    qx = e["ax"] + t * dx
    qy = e["ay"] + t * dy
    return F.sqrt((px - qx) * (px - qx) + (py - qy) * (py - qy))


def boundary_distance(edges: Column, px: Column, py: Column) -> Column:
    """Least distance from (px, py) to any edge; NULL when there are no edges."""
    return F.array_min(F.transform(edges, lambda e: segment_distance(e, px, py)))


def _points(geometry: Column) -> Column:
    return F.flatten(F.filter(geometry, lambda r: r.isNotNull()))


def bounding_box(geometry: Column) -> Column:
    """Struct ``(xmin, ymin, xmax, ymax)`` over all ring points; NULLs for no points."""
    pts = _points(geometry)
    xs = F.transform(pts, lambda p: p["x"])
    ys = F.transform(pts, lambda p: p["y"])
    return F.struct(
        F.array_min(xs).alias("xmin"),
        F.array_min(ys).alias("ymin"),
        F.array_max(xs).alias("xmax"),
        F.array_max(ys).alias("ymax"),
    )


def is_rectangle(geometry: Column) -> Column:
    """Whether a polygon is one closed, axis-aligned rectangle of positive area.

    For such a polygon "inside or on an edge" is exactly the closed bounding
    box, so the per-edge test can be skipped.
    """
    ring = F.try_element_at(geometry, F.lit(1))
    box = bounding_box(geometry)
    on_corner = F.forall(
        ring,
        lambda p: ((p["x"] == box["xmin"]) | (p["x"] == box["xmax"]))
        & ((p["y"] == box["ymin"]) | (p["y"] == box["ymax"])),
    )
    axis_parallel = F.forall(ring_edges(ring), lambda e: (e["ax"] == e["bx"]) | (e["ay"] == e["by"]))
    closed = F.try_element_at(ring, F.lit(1)) == F.try_element_at(ring, F.lit(5))
    return F.coalesce(
        (F.size(geometry) == 1)
        & (F.size(ring) == 5)
        & closed
        & on_corner
        & axis_parallel
        & (box["xmin"] < box["xmax"])
        & (box["ymin"] < box["ymax"]),
        F.lit(False),
    )


def perimeter(geometry: Column) -> Column:
    """Total length of all ring edges."""
    return F.aggregate(
        polygon_edges(geometry),
        F.lit(0.0),
        lambda acc, e: acc + F.sqrt((e["bx"] - e["ax"]) ** 2 + (e["by"] - e["ay"]) ** 2),
    )


def _ring_sums(ring: Column) -> Column:
    """Shoelace sums of one ring: twice the signed area and six times the signed moments."""

    def term(e: Column) -> Column:
        return e["ax"] * e["by"] - e["bx"] * e["ay"]

    zero = F.struct(F.lit(0.0).alias("a2"), F.lit(0.0).alias("mx6"), F.lit(0.0).alias("my6"))
    return F.aggregate(
        ring_edges(ring),
        zero,
        lambda acc, e: F.struct(
            (acc["a2"] + term(e)).alias("a2"),
            (acc["mx6"] + (e["ax"] + e["bx"]) * term(e)).alias("mx6"),
            (acc["my6"] + (e["ay"] + e["by"]) * term(e)).alias("my6"),
        ),
    )


def ring_area(ring: Column) -> Column:
    """Signed area of one ring, positive if it runs counterclockwise."""
    return _ring_sums(ring)["a2"] / 2


def region_area_centroid(geometry: Column) -> Column:
    """Struct ``(area, cx, cy)`` of the even-odd region of a polygon.

    Each ring contributes its unsigned area with sign ``(-1)^depth``, where
    depth is the number of other rings holding its first point; this is exact
    for rings that do not cross each other (outer rings, holes, islands in
    holes, separate parts). The centroid is NULL when the area is 0.
    """
    rings = F.coalesce(geometry, F.array().cast(POLYGON))
    n = F.size(rings)

    def ring_part(ring: Column, i: Column) -> Column:
        sums = _ring_sums(ring)
        first = F.try_element_at(ring, F.lit(1))
        depth = F.size(
            F.filter(
                F.sequence(F.lit(0), n - 1),
                lambda j: (j != i)
                & (F.size(rings[j]) > 0)
                & (F.size(ring) > 0)
                & (crossing_count(ring_edges(rings[j]), first["x"], first["y"]) % 2 == 1),
            )
        )
        sign = F.when(depth % 2 == 0, F.lit(1.0)).otherwise(F.lit(-1.0))
        orient = F.signum(sums["a2"])
        return F.struct(
            (sign * F.abs(sums["a2"]) / 2).alias("area"),
            (sign * orient * sums["mx6"] / 6).alias("mx"),
            (sign * orient * sums["my6"] / 6).alias("my"),
        )

    parts = F.transform(rings, ring_part)
    zero = F.struct(F.lit(0.0).alias("area"), F.lit(0.0).alias("mx"), F.lit(0.0).alias("my"))
    total = F.aggregate(
        parts,
        zero,
        lambda acc, p: F.struct(
            (acc["area"] + p["area"]).alias("area"),
            (acc["mx"] + p["mx"]).alias("mx"),
            (acc["my"] + p["my"]).alias("my"),
        ),
    )
    area = total["area"]
    return F.when(
        geometry.isNotNull(),
        F.struct(
            area.alias("area"),
            F.try_divide(total["mx"], F.when(area != 0, area)).alias("cx"),
            F.try_divide(total["my"], F.when(area != 0, area)).alias("cy"),
        ),
    )


def shares_edge(edges_a: Column, edges_b: Column) -> Column:
    """Whether two edge lists hold collinear segments overlapping over a positive length."""

    def overlap(e: Column, f: Column) -> Column:
        dx = e["bx"] - e["ax"]
        dy = e["by"] - e["ay"]
        len2 = dx * dx + dy * dy
        collinear = (_cross(e, f["ax"], f["ay"]) == 0) & (_cross(e, f["bx"], f["by"]) == 0)
        ta = F.try_divide((f["ax"] - e["ax"]) * dx + (f["ay"] - e["ay"]) * dy, len2)
        tb = F.try_divide((f["bx"] - e["ax"]) * dx + (f["by"] - e["ay"]) * dy, len2)
        length = F.least(F.lit(1.0), F.greatest(ta, tb)) - F.greatest(F.lit(0.0), F.least(ta, tb))
        return (len2 > 0) & collinear & (length > 0)

    return F.exists(edges_a, lambda e: F.exists(edges_b, lambda f: overlap(e, f)))
