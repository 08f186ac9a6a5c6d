"""Reports over the signal layers, the coverage table and blank spots.

All inputs come from the coverage job's stages (:mod:`mobiscope.plans.coverage`)
or the raw signal layers; each report is one declarative plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mobiscope.config import DEFAULT_BIN_SIZE, DEMAND_CLUSTERS, HOME_OPERATOR, WEAK_SIGNAL_CATEGORY
from mobiscope.functions import geometry as geo
from mobiscope.operators.components import connected_components
from mobiscope.operators.ranking import top_k_per_group
from mobiscope.operators.spatial_join import polygon_bins
from mobiscope.plans import coverage as cov
from mobiscope.plans import mobility as mob
from mobiscope.sources import tables

_ADMIN = ["admin_1", "admin_2", "admin_3", "admin_4"]


def _measured(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measured rows with a cell and a usable level (not NULL, not NaN)."""
    w = tables.read_table(spark, tables_dir, "signal_weighted")
    dbm = F.col("weighted_dbm")
    return w.where(F.col("grid_id").isNotNull() & dbm.isNotNull() & ~F.isnan(dbm))


def blank_spot_admin_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per regency and operator: coverage rows, blank-spot rows, distinct blank-spot cells."""
    blank = cov.run_blank_spot_status(spark, tables_dir)
    flagged = F.col("blank_spot_status").isNotNull()
    return blank.groupBy("admin_2", "operator").agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.count(F.when(flagged, 1)).cast("long").alias("blank_rows"),
        F.count_distinct(F.when(flagged, F.col("grid_id"))).cast("long").alias("blank_cells"),
    )


def operator_signal_gap(spark: SparkSession, tables_dir: str, home: str = HOME_OPERATOR) -> DataFrame:
    """Per cell: home operator's best level minus the best other operator's (smallest code on ties)."""
    m = _measured(spark, tables_dir)
    is_home = F.col("operator") == home
    # min of (-level, operator) is the highest level, then the smallest code.
    per_cell = m.groupBy("grid_id").agg(
        F.max(F.when(is_home, F.col("weighted_dbm"))).alias("home_dbm"),
        F.min(F.when(~is_home, F.struct((-F.col("weighted_dbm")).alias("neg"), "operator"))).alias("best"),
    )
    return per_cell.where(F.col("home_dbm").isNotNull() & F.col("best").isNotNull()).select(
        "grid_id",
        "home_dbm",
        F.col("best.operator").alias("best_other_operator"),
        (-F.col("best.neg")).alias("best_other_dbm"),
        (F.col("home_dbm") + F.col("best.neg")).alias("gap"),
    )


def best_operator_per_cell(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per cell: the operator with the strongest measured level (smallest code on ties) and operators measured."""
    m = _measured(spark, tables_dir)
    per_cell = m.groupBy("grid_id").agg(
        F.min(F.struct((-F.col("weighted_dbm")).alias("neg"), "operator")).alias("best"),
        F.count_distinct("operator").cast("long").alias("operators_measured"),
    )
    return per_cell.select(
        "grid_id",
        F.col("best.operator").alias("operator"),
        (-F.col("best.neg")).alias("best_dbm"),
        "operators_measured",
    )


def cells_missing_signal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Demand cells that no signal layer covers, with their number of demand rows."""
    demand = tables.read_table(spark, tables_dir, "demand_grid")
    covered = (
        tables.read_table(spark, tables_dir, "signal_mean")
        .select("grid_id")
        .unionByName(tables.read_table(spark, tables_dir, "signal_weighted").select("grid_id"))
        .where(F.col("grid_id").isNotNull())
    )
    return (
        demand.join(covered, "grid_id", "left_anti")
        .groupBy("grid_id")
        .agg(F.count(F.lit(1)).cast("long").alias("demand_rows"))
    )


def latest_measurements(weighted: DataFrame) -> DataFrame:
    """Per cell, operator and source, the row with the highest ``feature_id`` and how many it supersedes."""
    return (
        weighted.where(F.col("grid_id").isNotNull())
        .groupBy("grid_id", "operator", "source")
        .agg(
            F.max(F.struct("feature_id", "weighted_dbm", "weighted_category", "weighted_label")).alias("k"),
            (F.count(F.lit(1)) - 1).cast("long").alias("superseded"),
        )
        .select(
            "grid_id",
            "operator",
            "source",
            F.col("k.feature_id").alias("feature_id"),
            F.col("k.weighted_dbm").alias("weighted_dbm"),
            F.col("k.weighted_category").alias("weighted_category"),
            F.col("k.weighted_label").alias("weighted_label"),
            "superseded",
        )
    )


def merge_latest(current: DataFrame | None, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` (latest rows per key) into ``current``.

    A key's row is replaced as a whole, with its count of superseded rows,
    unless the current one has a higher ``feature_id``. The same update applied
    twice therefore leaves the table unchanged.
    """
    if current is None:
        return updates
    keys = ["grid_id", "operator", "source"]
    values = [c for c in updates.columns if c not in keys]
    both = current.withColumn("is_update", F.lit(False)).unionByName(updates.withColumn("is_update", F.lit(True)))
    return (
        both.groupBy(*keys)
        .agg(F.max_by(F.struct(*values), F.struct("feature_id", "is_update")).alias("kept"))
        .select(*keys, "kept.*")
    )


def coverage_latest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the latest measurements into the current coverage table and publish it.

    Each merge writes the next numbered version of the table and starts from
    the newest complete one, so a merge that is stopped loses nothing. Older
    versions stay until whoever runs the job expires them.
    """
    out_dir = out_dir or tables.output_dir(spark, "coverage_latest", tables_dir)
    updates = latest_measurements(tables.read_table(spark, tables_dir, "signal_weighted"))
    newest = tables.newest_version(spark, out_dir)
    current = tables.read_layer(spark, f"{out_dir}/version-{newest}", updates.schema) if newest else None
    path = f"{out_dir}/version-{newest + 1}"
    tables.write_layer(merge_latest(current, updates), path)
    return tables.read_layer(spark, path, updates.schema)


def blank_spot_changes(history: DataFrame, demand: DataFrame) -> DataFrame:
    """Per cell, operator and publication: whether it is a blank spot, what changed, and since when.

    A publication without the cell is skipped: changes refer to the latest
    earlier one that has it. Cells without a demand row drop out.
    """
    in_demand = F.coalesce(F.col("demand_cluster").isin(*DEMAND_CLUSTERS), F.lit(False))
    cells = demand.groupBy("grid_id").agg(F.bool_or(in_demand).alias("in_demand"))
    weak = F.coalesce(F.col("signal_category") == WEAK_SIGNAL_CATEGORY, F.lit(False))
    status = (
        history.join(cells, "grid_id")
        .groupBy("grid_id", "operator", "published_on")
        .agg(F.bool_or(weak & F.col("in_demand")).alias("is_blank"))
    )
    in_time = Window.partitionBy("grid_id", "operator").orderBy("published_on")
    blank, was_blank = F.col("is_blank"), F.lag("is_blank").over(in_time)
    began = F.when(blank & ~F.coalesce("was_blank", F.lit(False)), F.col("published_on"))
    return status.withColumns({"was_blank": was_blank, "previous_on": F.lag("published_on").over(in_time)}).select(
        "grid_id",
        "operator",
        "published_on",
        "is_blank",
        "previous_on",
        F.when(F.col("was_blank").isNull(), "first")
        .when(blank & ~F.col("was_blank"), "new")
        .when(~blank & F.col("was_blank"), "fixed")
        .when(blank, "still_blank")
        .otherwise("still_clear")
        .alias("change"),
        F.when(blank, F.last(began, ignorenulls=True).over(in_time)).alias("blank_since"),
    )


def blank_spot_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Blank-spot status of each cell and operator across coverage publications, to see which were fixed."""
    return blank_spot_changes(
        tables.read_table(spark, tables_dir, "coverage_history"), tables.read_table(spark, tables_dir, "demand_grid")
    )


def coverage_sample_weighted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One measured signal level per publication, cell and operator, weighted by the samples behind each measurement.

    Modelled rows have no samples and never count. Measurements of all sources
    are merged; ``measurements`` and ``sources`` say how many there were.
    """
    level = F.col("signal_dbm")
    measured = tables.read_table(spark, tables_dir, "coverage_history").where(
        F.col("grid_id").isNotNull() & level.isNotNull() & ~F.isnan(level) & (F.col("sample_count") >= 1)
    )
    return measured.groupBy("published_on", "grid_id", "operator").agg(
        (F.sum(F.col("sample_count") * level) / F.sum("sample_count")).alias("signal_dbm"),
        F.sum("sample_count").alias("samples"),
        F.count(F.lit(1)).alias("measurements"),
        F.count_distinct("source").alias("sources"),
    )


def coverage_category_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coverage rows per regency and operator in each exact category ``P1``..``P4`` and the rest."""
    c = cov.run_signal_coverage(spark, tables_dir)
    cat = F.col("signal_category")
    known = ["P1", "P2", "P3", "P4"]
    return c.groupBy("admin_2", "operator").agg(
        *[F.count(F.when(cat == k, 1)).cast("long").alias(k.lower()) for k in known],
        F.count(F.when(cat.isNull() | ~cat.isin(*known), 1)).cast("long").alias("other"),
    )


def cluster_category_crosstab(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Blank-spot rows per operator, demand cluster and signal category (exact values, NULL a value)."""
    blank = cov.run_blank_spot_status(spark, tables_dir)
    return blank.groupBy("operator", "demand_cluster", "signal_category").agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.count_distinct("grid_id").cast("long").alias("cells"),
    )


def admin_name_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coverage rows of a demand cell whose four admin names match none of that cell's demand rows.

    One anti-join with NULL-safe equality on the names (NULL equals only NULL).
    """
    c = cov.run_signal_coverage(spark, tables_dir)
    d = tables.read_table(spark, tables_dir, "demand_grid").select("grid_id", *_ADMIN).distinct()
    d = d.select("grid_id", *[F.col(a).alias(f"_d_{a}") for a in _ADMIN])
    has_demand = c.join(d.select("grid_id").distinct(), "grid_id", "left_semi")
    cond = has_demand["grid_id"] == d["grid_id"]
    for a in _ADMIN:
        cond = cond & has_demand[a].eqNullSafe(d[f"_d_{a}"])
    return has_demand.join(d, cond, "left_anti").select(
        "feature_id", "grid_id", "operator", "source", *_ADMIN
    )


def model_measurement_agreement(spark: SparkSession, tables_dir: str, home: str = HOME_OPERATOR) -> DataFrame:
    """Per cell, the latest modelled and the latest measured home-operator category, and whether they agree."""
    mean = (
        tables.read_table(spark, tables_dir, "signal_mean")
        .groupBy("grid_id")
        .agg(F.max(F.struct("feature_id", "mean_category")).alias("m"))
    )
    measured = (
        tables.read_table(spark, tables_dir, "signal_weighted")
        .where((F.col("operator") == home) & F.col("grid_id").isNotNull())
        .groupBy("grid_id")
        .agg(F.max(F.struct("feature_id", "weighted_category")).alias("w"))
    )
    model = F.col("m.mean_category")
    meas = F.col("w.weighted_category")
    return mean.join(measured, "grid_id").select(
        "grid_id",
        model.alias("model_category"),
        meas.alias("measured_category"),
        F.coalesce(model == meas, F.lit(False)).alias("agree"),
    )


def signal_quantiles_approx(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Per regency and operator: exact row count, approximate 10th and 50th percentile levels.

    ``percentile_approx`` merges fixed-size quantile sketches, so no group is
    ever gathered in one place; rank error is about ``1/accuracy``.
    """
    c = cov.run_signal_coverage(spark, tables_dir)
    dbm = F.col("signal_dbm")
    q = F.percentile_approx(dbm, [0.1, 0.5], accuracy)
    return (
        c.where(dbm.isNotNull() & ~F.isnan(dbm))
        .groupBy("admin_2", "operator")
        .agg(F.count(F.lit(1)).cast("long").alias("rows"), q.alias("q"))
        .select("admin_2", "operator", "rows", F.col("q")[0].alias("p10"), F.col("q")[1].alias("p50"))
    )


# ---------------------------------------------------------------- blank spots and presence


def home_blank_spots(blank: DataFrame, home: str = HOME_OPERATOR) -> DataFrame:
    """Blank-spot rows of the home operator (operator matches exactly, status not NULL)."""
    return blank.where((F.col("operator") == home) & F.col("blank_spot_status").isNotNull())


def blank_spot_exposure(
    spark: SparkSession, tables_dir: str, locations: DataFrame | None = None
) -> DataFrame:
    """Per flagged home-operator blank-spot cell: subscriber-hours over the week and flagged rows."""
    flagged = (
        home_blank_spots(cov.run_blank_spot_status(spark, tables_dir))
        .groupBy("grid_id")
        .agg(F.count(F.lit(1)).cast("long").alias("flag_rows"))
    )
    presence = (
        mob.run_subscriber_mobility(spark, tables_dir, locations)
        .groupBy("grid_id")
        .agg(F.sum("device_hours").alias("device_hours"))
    )
    return flagged.join(presence, "grid_id", "left").select(
        "grid_id", F.coalesce(F.col("device_hours"), F.lit(0)).cast("long").alias("device_hours"), "flag_rows"
    )


def blank_spot_priority(
    spark: SparkSession, tables_dir: str, top: int = 20, locations: DataFrame | None = None
) -> DataFrame:
    """Flagged blank-spot cells ranked within each province by mean attractiveness, top ``top`` with ties."""
    flagged = home_blank_spots(cov.run_blank_spot_status(spark, tables_dir)).select("grid_id").distinct()
    scores = (
        mob.run_attractiveness_index(spark, tables_dir, locations)
        .groupBy("grid_id")
        .agg(F.avg("attractiveness").alias("mean_score"))
        .where(F.col("mean_score").isNotNull())
    )
    provinces = tables.read_table(spark, tables_dir, "demand_grid").select("grid_id", "admin_1").distinct()
    cells = flagged.join(scores, "grid_id").join(provinces, "grid_id")
    ranked = top_k_per_group(cells, ["admin_1"], "mean_score", top, salt_on=["grid_id"])
    return ranked.select("admin_1", "grid_id", "mean_score", "rank")


def blank_spot_regions(
    spark: SparkSession, tables_dir: str, bin_size: float = DEFAULT_BIN_SIZE
) -> DataFrame:
    """Connected regions of home-operator blank-spot cells sharing an edge of positive length.

    Candidate neighbours come from a binned self-join on bounding boxes (only
    cells whose boxes touch meet, never all pairs); the exact shared-edge test
    runs per candidate. Regions are the connected components of that graph,
    found by repeated minimum-label propagation (see
    :func:`mobiscope.operators.components.connected_components`).
    """
    flagged = home_blank_spots(cov.run_blank_spot_status(spark, tables_dir))
    shapes = flagged.where(F.col("geometry").isNotNull()).select("grid_id", "geometry").distinct()
    shapes = shapes.withColumn("_shape", F.xxhash64("geometry"))
    bins = polygon_bins(shapes, ["grid_id", "_shape"], "geometry", bin_size)
    a = bins.select(*[F.col(c).alias(f"a{c}") for c in bins.columns])
    b = bins.select(*[F.col(c).alias(f"b{c}") for c in bins.columns])
    boxes_touch = (
        (F.col("a_bbox.xmin") <= F.col("b_bbox.xmax"))
        & (F.col("b_bbox.xmin") <= F.col("a_bbox.xmax"))
        & (F.col("a_bbox.ymin") <= F.col("b_bbox.ymax"))
        & (F.col("b_bbox.ymin") <= F.col("a_bbox.ymax"))
    )
    candidates = (
        a.join(b, (F.col("a_bx") == F.col("b_bx")) & (F.col("a_by") == F.col("b_by")))
        .where((F.col("agrid_id") < F.col("bgrid_id")) & boxes_touch)
        .select("agrid_id", "a_shape", "a_edges", "bgrid_id", "b_shape", "b_edges")
        .dropDuplicates(["agrid_id", "a_shape", "bgrid_id", "b_shape"])
    )
    edges = (
        candidates.where(geo.shares_edge(F.col("a_edges"), F.col("b_edges")))
        .select(F.col("agrid_id").alias("src"), F.col("bgrid_id").alias("dst"))
        .distinct()
    )
    vertices = flagged.select(F.col("grid_id").alias("id")).distinct()
    labels = connected_components(vertices, edges)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).cast("long").alias("region_cells"))
    return labels.join(sizes, "component").select(
        F.col("id").alias("grid_id"), F.col("component").alias("region_id"), "region_cells"
    )


def coverage_gap_fill(
    spark: SparkSession,
    tables_dir: str,
    radius: float = 1500.0,
    bin_size: float = DEFAULT_BIN_SIZE,
) -> DataFrame:
    """Inverse-distance-squared estimate of the modelled level for demand cells without one.

    Centres are bounding-box middles. Each measured centre is indexed in the
    bins within ``radius`` of it, so a target meets each candidate once
    through its single bin.
    """
    mean = tables.read_table(spark, tables_dir, "signal_mean")
    dbm = F.col("mean_dbm")
    measured = mean.where(dbm.isNotNull() & ~F.isnan(dbm) & F.col("geometry").isNotNull())
    box = geo.bounding_box(F.col("geometry"))
    measured = measured.select(
        ((box["xmin"] + box["xmax"]) / 2).alias("mx"),
        ((box["ymin"] + box["ymax"]) / 2).alias("my"),
        "mean_dbm",
    )
    demand = tables.read_table(spark, tables_dir, "demand_grid")
    measured_cells = mean.where(dbm.isNotNull() & ~F.isnan(dbm) & F.col("geometry").isNotNull()).select("grid_id")
    targets = (
        demand.join(measured_cells, "grid_id", "left_anti")
        .select("grid_id", geo.bounding_box(F.col("geometry")).alias("b"))
        .groupBy("grid_id")
        .agg(
            F.min("b.xmin").alias("xmin"),
            F.min("b.ymin").alias("ymin"),
            F.max("b.xmax").alias("xmax"),
            F.max("b.ymax").alias("ymax"),
        )
        .select(
            "grid_id",
            ((F.col("xmin") + F.col("xmax")) / 2).alias("tx"),
            ((F.col("ymin") + F.col("ymax")) / 2).alias("ty"),
        )
    )

    def to_bin(v):
        return F.floor(v / F.lit(bin_size)).cast("long")

    m_bins = measured.select(
        "*",
        F.explode(F.sequence(to_bin(F.col("mx") - radius), to_bin(F.col("mx") + radius))).alias("_bx"),
    ).select("*", F.explode(F.sequence(to_bin(F.col("my") - radius), to_bin(F.col("my") + radius))).alias("_by"))
    t_bins = targets.select("*", to_bin(F.col("tx")).alias("_bx"), to_bin(F.col("ty")).alias("_by"))
    d2 = (F.col("mx") - F.col("tx")) ** 2 + (F.col("my") - F.col("ty")) ** 2
    pairs = t_bins.join(m_bins, ["_bx", "_by"]).where(d2 <= radius * radius).select(
        "grid_id", "mean_dbm", d2.alias("d2")
    )
    w = F.try_divide(F.lit(1.0), F.col("d2"))
    est = pairs.groupBy("grid_id").agg(
        F.count(F.lit(1)).cast("long").alias("neighbours"),
        F.try_divide(F.sum(w * F.col("mean_dbm")), F.sum(w)).alias("estimate"),
    )
    return targets.join(est, "grid_id", "left").select(
        "grid_id", F.coalesce(F.col("neighbours"), F.lit(0)).cast("long").alias("neighbours"), "estimate"
    )
