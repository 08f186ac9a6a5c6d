"""Presence for readers outside the team: counts that protect small groups, a map layer, and sites to build."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mobiscope.functions import bands as bandfn
from mobiscope.functions import geometry as geo
from mobiscope.plans import mobility as mob
from mobiscope.plans import signal
from mobiscope.sources import tables

GROUP = ["local_date", "hour_class"]


def protected_presence(matches: DataFrame, minimum: int) -> DataFrame:
    """Presence per zone, date and band, without groups of fewer than ``minimum`` subscribers.

    The withheld groups of one date and band are pooled into one row without a
    zone, which is left out too if it has too few subscribers. A subscriber
    seen in several of them counts once there.
    """
    tables.shared_dir(matches.sparkSession)
    # One row per subscriber and group, so that no later step sees single hours.
    members = (
        matches.select("grid_id", "local_date", bandfn.band_name(F.col("hour")).alias("hour_class"), "subscriber_id")
        .groupBy("grid_id", *GROUP, "subscriber_id")
        .agg(F.count(F.lit(1)).alias("hours"))
        .checkpoint()
    )
    groups = members.groupBy("grid_id", *GROUP).agg(
        F.sum("hours").alias("device_hours"), F.count(F.lit(1)).alias("subscribers")
    )
    withheld = groups.where(F.col("subscribers") < minimum)
    pooled = (
        members.join(withheld.select("grid_id", *GROUP), ["grid_id", *GROUP], "left_semi")
        .groupBy(*GROUP, "subscriber_id")
        .agg(F.sum("hours").alias("hours"))
        .groupBy(*GROUP)
        .agg(F.sum("hours").alias("device_hours"), F.count(F.lit(1)).alias("subscribers"))
        .join(withheld.groupBy(*GROUP).agg(F.count(F.lit(1)).alias("pooled_zones")), GROUP)
        .withColumn("grid_id", F.lit(None).cast("long"))
    )
    columns = ["grid_id", *GROUP, "device_hours", "subscribers", "pooled_zones"]
    shown = groups.withColumn("pooled_zones", F.lit(0).cast("long")).select(*columns).unionByName(pooled.select(*columns))
    return shown.where(F.col("subscribers") >= minimum)


def presence_public_release(
    spark: SparkSession, tables_dir: str, minimum: int = 5, locations: DataFrame | None = None
) -> DataFrame:
    """Presence counts that can leave the company; see :func:`protected_presence`."""
    return protected_presence(mob.located_zone_matches(spark, tables_dir, locations), minimum)


# ---------------------------------------------------------------- map layer


def _strictly_inside(edges: Column, p: Column) -> Column:
    inside = geo.crossing_count(edges, p["x"], p["y"]) % 2 == 1
    return inside & ~F.exists(edges, lambda e: geo.on_edge(e, p["x"], p["y"]))


def _ring_text(ring: Column) -> Column:
    return F.concat(F.lit("("), F.array_join(F.transform(ring, lambda p: F.concat_ws(" ", p["x"], p["y"])), ", "), F.lit(")"))


def with_outlines_and_holes(polygons: DataFrame, geometry: str = "geometry") -> DataFrame:
    """Replace a column of rings by ``parts``, ``holes`` and the shape as well-known text, ``wkt``.

    Rings must not cross. A ring inside an even number of others is the outline
    of a part; any other is a hole in the smallest ring around it, so an island
    in a lake becomes a part of its own. A null geometry gives nulls.
    """
    others = [c for c in polygons.columns if c != geometry]
    rings = F.filter(F.col(geometry), lambda ring: F.size(ring) > 0)
    # Each step is a column of its own, so that no lambda repeats the work of the one before.
    described = polygons.select(
        *others,
        F.transform(
            rings,
            lambda ring, i: F.struct(
                i.alias("ring"),
                F.abs(geo.ring_area(ring)).alias("area"),
                geo.ring_edges(ring).alias("edges"),
                ring.alias("points"),
                _ring_text(ring).alias("text"),
            ),
        ).alias("_rings"),
    )

    def placed(r: Column) -> Column:
        around = F.filter(
            F.col("_rings"),
            lambda o: (o["ring"] != r["ring"]) & (o["area"] > r["area"]) & F.exists(r["points"], lambda p: _strictly_inside(o["edges"], p)),
        )
        return F.struct(
            r["ring"].alias("ring"), r["text"].alias("text"), F.transform(around, lambda o: F.struct(o["area"], o["ring"].alias("ring"))).alias("around")
        )

    nested = described.select(*others, F.transform("_rings", placed).alias("_rings"))
    outlines = F.filter("_rings", lambda r: F.size(r["around"]) % 2 == 0)
    holes = F.filter("_rings", lambda r: F.size(r["around"]) % 2 == 1)
    split = nested.select(*others, outlines.alias("_outlines"), holes.alias("_holes"))

    def part(outline: Column) -> Column:
        own = F.filter("_holes", lambda hole: F.array_min(hole["around"])["ring"] == outline["ring"])
        return F.concat(F.lit("("), F.array_join(F.concat(F.array(outline["text"]), F.transform(own, lambda h: h["text"])), ", "), F.lit(")"))

    parts = F.size("_outlines")
    text = F.array_join(F.transform("_outlines", part), ", ")
    wkt = (
        F.when(parts == 0, "POLYGON EMPTY")
        .when(parts == 1, F.concat(F.lit("POLYGON "), text))
        .when(parts > 1, F.concat(F.lit("MULTIPOLYGON ("), text, F.lit(")")))
    )
    known = F.col("_outlines").isNotNull()
    return split.select(*others, F.when(known, parts).alias("parts"), F.when(known, F.size("_holes")).alias("holes"), F.when(known, wkt).alias("wkt"))


def presence_map_layer(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, locations: DataFrame | None = None
) -> DataFrame:
    """Publish every zone with its presence and mean attractiveness as CSV files with shapes as well-known text.

    Common map tools load such files. Returns the published rows.
    """
    tables.shared_dir(spark)
    out_dir = out_dir or tables.output_dir(spark, "map_layer", tables_dir)
    mobility = mob.run_subscriber_mobility(spark, tables_dir, locations).checkpoint()
    index = mob.attractiveness_index(mobility, tables.read_table(spark, tables_dir, "demand_grid"))
    layer = (
        with_outlines_and_holes(tables.read_table(spark, tables_dir, "zones"))
        .join(mobility.groupBy("grid_id").agg(F.sum("device_hours").alias("device_hours")), "grid_id", "left")
        .join(index.groupBy("grid_id").agg(F.avg("attractiveness").alias("mean_score")), "grid_id", "left")
        .select("grid_id", F.coalesce("device_hours", F.lit(0)).alias("device_hours"), "mean_score", "parts", "holes", "wkt")
    )
    layer.write.mode("overwrite").option("header", True).csv(out_dir)
    return spark.read.schema(layer.schema).option("header", True).csv(out_dir)


# ---------------------------------------------------------------- new sites


def greedy_coverage(demand: DataFrame, sites: int, reach: float) -> DataFrame:
    """Choose places one after another, each time the one that serves the most demand not yet served.

    ``demand`` has ``grid_id, x, y, device_hours``, one row per cell. A site
    stands at a cell and serves all cells within ``reach``. Ties go to the
    smallest ``grid_id``. Only pairs of cells within reach are ever formed; the
    driver holds no more than the chosen sites.
    """
    spark = demand.sparkSession
    tables.shared_dir(spark)
    place = [F.floor(F.col(c) / reach).cast("long") for c in ("x", "y")]
    served = demand.select("grid_id", "x", "y", "device_hours", place[0].alias("bx"), place[1].alias("by"))
    site = demand.select(
        F.col("grid_id").alias("site"), F.col("x").alias("sx"), F.col("y").alias("sy"), F.explode(F.sequence(place[0] - 1, place[0] + 1)).alias("bx"), place[1].alias("by")
    ).withColumn("by", F.explode(F.sequence(F.col("by") - 1, F.col("by") + 1)))
    close = (F.col("x") - F.col("sx")) ** 2 + (F.col("y") - F.col("sy")) ** 2 <= reach**2
    pairs = site.join(served, ["bx", "by"]).where(close).select("site", "grid_id", "device_hours").checkpoint()
    total = demand.agg(F.sum("device_hours")).first()[0]
    rows, chosen, done = [], [], 0
    while len(chosen) < sites and done < (total or 0):
        taken = pairs.where(F.col("site").isin(chosen)).select("grid_id").distinct()
        best = (
            pairs.join(taken, "grid_id", "left_anti")
            .groupBy("site")
            .agg(F.count(F.lit(1)).alias("cells"), F.sum("device_hours").alias("hours"))
            .orderBy(F.desc("hours"), "site")
            .first()
        )
        chosen.append(best["site"])
        done += best["hours"]
        rows.append((len(chosen), best["site"], best["cells"], best["hours"], done / total))
    return spark.createDataFrame(
        rows, "site_rank int, grid_id long, new_cells long, new_device_hours long, served_share double"
    )


def new_site_shortlist(
    spark: SparkSession, tables_dir: str, sites: int = 20, reach: float = 1500.0, locations: DataFrame | None = None
) -> DataFrame:
    """Sites that together reach the most presence in the home operator's blank spots; see :func:`greedy_coverage`."""
    tables.shared_dir(spark)
    exposed = signal.blank_spot_exposure(spark, tables_dir, locations).where(F.col("device_hours") > 0)
    box = geo.bounding_box(F.col("geometry"))
    centres = (
        tables.read_table(spark, tables_dir, "demand_grid")
        .select("grid_id", box.alias("box"))
        .groupBy("grid_id")
        .agg(*[((F.min(f"box.{c}min") + F.max(f"box.{c}max")) / 2).alias(c) for c in ("x", "y")])
    )
    return greedy_coverage(exposed.join(centres, "grid_id").select("grid_id", "x", "y", "device_hours").checkpoint(), sites, reach)
