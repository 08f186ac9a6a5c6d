"""Dwell-weighted mean centre of each subscriber-hour.

Written as sums over the per-second profile of :mod:`mobiscope.operators.dwell`
so Spark can aggregate partially before shuffling, and so the dwell window and
the grouping share one exchange (both are keyed by subscriber-hour).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mobiscope.operators.dwell import HOUR_KEYS, second_profile

ON_ZERO_WEIGHT = ("mean", "drop")


def hour_sums(typed: DataFrame) -> DataFrame:
    """Per subscriber-hour sums: ``ping_count, n_loc, W, swx, swy, sx, sy``.

    ``W`` is the total dwell of located pings; ``swx``/``swy`` the
    dwell-weighted coordinate sums; ``sx``/``sy`` plain sums over located pings.
    """
    prof = second_profile(typed)
    weight = F.when(F.col("last_loc"), F.col("gap")).otherwise(F.lit(0))
    return prof.groupBy(*HOUR_KEYS).agg(
        F.sum("n").alias("ping_count"),
        F.sum("n_loc").alias("n_loc"),
        F.sum(weight).cast("long").alias("W"),
        F.sum(F.when(F.col("last_loc"), F.col("gap") * F.col("last_x"))).alias("swx"),
        F.sum(F.when(F.col("last_loc"), F.col("gap") * F.col("last_y"))).alias("swy"),
        F.sum("sx").alias("sx"),
        F.sum("sy").alias("sy"),
    )


def mean_center(typed: DataFrame, on_zero_weight: str = "mean") -> DataFrame:
    """One point per subscriber-hour.

    With total dwell ``W > 0`` the point is the dwell-weighted mean of located
    pings. With ``W = 0`` (one ping, or all pings in the hour's last second)
    ``on_zero_weight="mean"`` uses the plain mean of located pings and
    ``"drop"`` omits the hour. An hour without located pings has NULL x and y
    under ``"mean"`` and is omitted under ``"drop"``.

    Columns: ``subscriber_id, local_date, hour, hour_start, x, y, ping_count,
    total_dwell``.
    """
    if on_zero_weight not in ON_ZERO_WEIGHT:
        raise ValueError(f"on_zero_weight must be one of {ON_ZERO_WEIGHT}")
    sums = hour_sums(typed)
    positive = F.col("W") > 0
    x = F.when(positive, F.col("swx") / F.col("W"))
    y = F.when(positive, F.col("swy") / F.col("W"))
    if on_zero_weight == "mean":
        x = x.when(F.col("n_loc") > 0, F.col("sx") / F.col("n_loc"))
        y = y.when(F.col("n_loc") > 0, F.col("sy") / F.col("n_loc"))
    else:
        sums = sums.where(positive)
    return sums.select(
        "subscriber_id",
        F.to_date("hour_start").alias("local_date"),
        F.hour("hour_start").alias("hour"),
        "hour_start",
        x.alias("x"),
        y.alias("y"),
        F.col("ping_count").cast("long").alias("ping_count"),
        F.col("W").alias("total_dwell"),
    )


def weighted_mean_center(
    points: DataFrame, group_by: Sequence[str] = (), weight: str | None = None, x: str = "x", y: str = "y"
) -> DataFrame:
    """The weighted mean centre of any points, per group or, without ``group_by``, of all.

    Without ``weight`` every point weighs 1. Points with a null or NaN
    coordinate, or a null, NaN or negative weight, are ignored; a group whose
    weights are all 0 gets its plain mean. Returns ``group_by``, ``x, y,
    points, total_weight`` for each group with a point.
    """
    given = points.select(
        *group_by,
        F.col(x).cast("double").alias("_x"),
        F.col(y).cast("double").alias("_y"),
        (F.col(weight).cast("double") if weight else F.lit(1.0)).alias("_w"),
    )
    usable = (F.col("_w") >= 0) & ~F.isnan("_w")
    for c in ("_x", "_y"):
        usable = usable & F.col(c).isNotNull() & ~F.isnan(c)
    sums = (
        given.where(usable)
        .groupBy(*group_by)
        .agg(
            F.count(F.lit(1)).alias("points"),
            F.sum("_w").alias("total_weight"),
            *[F.sum(F.col("_w") * F.col(c)).alias(f"_w{c}") for c in ("_x", "_y")],
            *[F.avg(c).alias(f"_mean{c}") for c in ("_x", "_y")],
        )
        .where(F.col("points") > 0)
    )
    centre = [
        F.when(F.col("total_weight") > 0, F.col(f"_w_{c}") / F.col("total_weight"))
        .otherwise(F.col(f"_mean_{c}"))
        .alias(c)
        for c in ("x", "y")
    ]
    return sums.select(*group_by, *centre, "points", "total_weight")


def standard_distance(typed: DataFrame) -> DataFrame:
    """Dwell-weighted standard distance of each subscriber-hour's pings around its centre.

    Weights are the dwell times when their total is positive, otherwise 1 per
    located ping. Two passes over the per-second profile (centre first, then
    squared deviations) keep the result accurate for large coordinates; the
    centre comes from window sums over the exchange the dwell window already
    made, so the second pass adds no shuffle. Also returns the hour's
    ``ping_count``, ``located_pings`` and ``total_dwell``.
    """
    prof = second_profile(typed)
    hw = Window.partitionBy(*HOUR_KEYS)
    weight = F.when(F.col("last_loc"), F.col("gap")).otherwise(F.lit(0))
    with_totals = prof.select(
        "*",
        F.sum(weight).over(hw).alias("tot_w"),
        F.sum(F.when(F.col("last_loc"), F.col("gap") * F.col("last_x"))).over(hw).alias("tot_wx"),
        F.sum(F.when(F.col("last_loc"), F.col("gap") * F.col("last_y"))).over(hw).alias("tot_wy"),
        F.sum("n_loc").over(hw).alias("tot_n"),
        F.sum("sx").over(hw).alias("tot_x"),
        F.sum("sy").over(hw).alias("tot_y"),
    )
    positive = F.col("tot_w") > 0
    cx = F.when(positive, F.col("tot_wx") / F.col("tot_w")).when(F.col("tot_n") > 0, F.col("tot_x") / F.col("tot_n"))
    cy = F.when(positive, F.col("tot_wy") / F.col("tot_w")).when(F.col("tot_n") > 0, F.col("tot_y") / F.col("tot_n"))
    centred = with_totals.withColumn("cx", cx).withColumn("cy", cy)
    dev_last = (F.col("last_x") - F.col("cx")) ** 2 + (F.col("last_y") - F.col("cy")) ** 2
    # Unweighted case: a second's spread around its own mean, plus that mean's
    # distance from the centre. No large squares are subtracted.
    own_x, own_y = F.col("sx") / F.col("n_loc"), F.col("sy") / F.col("n_loc")
    off_centre = (own_x - F.col("cx")) ** 2 + (own_y - F.col("cy")) ** 2
    dev_all = F.col("n_loc") * (F.col("var_x") + F.col("var_y") + off_centre)
    term = F.when(positive, F.when(F.col("last_loc"), F.col("gap") * dev_last).otherwise(0.0)).otherwise(
        F.when(F.col("n_loc") > 0, dev_all).otherwise(0.0)
    )
    denom = F.when(F.col("tot_w") > 0, F.col("tot_w")).otherwise(F.col("tot_n"))
    return (
        centred.groupBy(*HOUR_KEYS)
        .agg(
            F.first("cx").alias("x"),
            F.first("cy").alias("y"),
            F.sum(term).alias("_ss"),
            F.first("tot_w").alias("tot_w"),
            F.first("tot_n").alias("tot_n"),
            F.sum("n").alias("_rows"),
        )
        .select(
            *HOUR_KEYS,
            "x",
            "y",
            F.when(F.col("tot_n") > 0, F.sqrt(F.greatest(F.lit(0.0), F.col("_ss")) / denom)).alias(
                "standard_distance"
            ),
            F.col("_rows").cast("long").alias("ping_count"),
            F.col("tot_n").cast("long").alias("located_pings"),
            F.col("tot_w").cast("long").alias("total_dwell"),
        )
    )
