"""The demand grid, rebuilt from raw demand factors whenever a survey adds regions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mobiscope.operators.normalize import min_max_normalize
from mobiscope.plans.clusters import demand_value, local_morans_i, touching_pairs
from mobiscope.sources import tables


def dominant_category(poi_counts: F.Column) -> F.Column:
    """The category with the most points of interest, the first by binary order on ties; null if none has any.

    A category may be listed several times; entries without one are ignored.
    """
    named = F.filter(poi_counts, lambda p: p["category"].isNotNull())
    per_category = F.transform(
        F.array_distinct(F.transform(named, lambda p: p["category"])),
        lambda c: F.struct((-_total(F.filter(named, lambda p: p["category"] == c))).alias("less"), c.alias("category")),
    )
    best = F.array_min(per_category)
    return F.when(best["less"] < 0, best["category"])


def _total(poi_counts: F.Column) -> F.Column:
    return F.aggregate(poi_counts, F.lit(0).cast("long"), lambda n, p: n + F.coalesce(p["pois"], F.lit(0)))


def normalised_factors(factors: DataFrame) -> DataFrame:
    """Each cell's factors between 0 and 1 over all cells, 1 for the most points of interest and the least distances.

    A factor is null where its value is null or NaN, or if all cells have the same.
    """
    raw = factors.select(
        "grid_id",
        "geometry",
        _total(F.col("poi_counts")).alias("poi"),
        *[F.when(~F.isnan(f"{c}_distance"), -F.col(f"{c}_distance")).alias(c) for c in ("builtup", "road")],
        dominant_category(F.col("poi_counts")).alias("poi_category"),
    )
    scaled = min_max_normalize(raw, ["poi", "builtup", "road"])
    return scaled.select(
        "grid_id", *[F.col(f"norm_{c}").alias(f"{c}_norm") for c in ("poi", "builtup", "road")], "poi_category", "geometry"
    )


def run_demand_refresh(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish the demand grid with normalised factors, dominant category and spatial cluster.

    The cluster is that of ``demand_hotspot_clusters``, null for a cell without any factor. The table is
    replaced as a whole, so a run after a stopped one leaves the same table.
    """
    out_dir = out_dir or tables.output_dir(spark, "demand_grid", tables_dir)
    tables.shared_dir(spark)
    grid = normalised_factors(tables.read_table(spark, tables_dir, "demand_factors")).checkpoint()
    cells = demand_value(grid)
    clusters = local_morans_i(cells.select("grid_id", "value"), touching_pairs(cells))
    published = grid.join(clusters.select("grid_id", F.col("cluster").alias("demand_cluster")), "grid_id", "left").select(
        "grid_id", "poi_norm", "builtup_norm", "road_norm", "poi_category", "demand_cluster", "geometry"
    )
    tables.write_layer(published, out_dir)
    return tables.read_layer(spark, out_dir, published.schema)
