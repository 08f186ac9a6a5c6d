"""Time-of-day bands as Column expressions built from a band list."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from mobiscope.config import BANDS, UTC_OFFSET_HOURS, Band


def _chain(hour: Column, bands: Sequence[Band], value) -> Column:
    expr = None
    for band in bands:
        cond = hour.between(band.first_hour, band.last_hour)
        expr = F.when(cond, value(band)) if expr is None else expr.when(cond, value(band))
    return expr


def band_name(hour: Column, bands: Sequence[Band] = BANDS) -> Column:
    """Band name of a local hour (NULL outside every band)."""
    return _chain(hour, bands, lambda b: F.lit(b.name))


def _described(band: Band) -> Column:
    return F.struct(
        F.lit(band.name).alias("hour_class"),
        F.lit(band.label).alias("datetime_class"),
        F.lit(band.first_hour).alias("first_hour"),
        F.lit(band.last_hour).alias("last_hour"),
        F.lit(band.hours).alias("band_hours"),
    )


def band_of_hour(hour: Column, bands: Sequence[Band] = BANDS) -> Column:
    """Struct ``(hour_class, datetime_class, first_hour, last_hour, band_hours)`` of a local hour."""
    return _chain(hour, bands, _described)


def band_named(hour_class: Column, bands: Sequence[Band] = BANDS) -> Column:
    """The struct of :func:`band_of_hour` for a named band (NULL for other names)."""
    return F.coalesce(*[F.when(hour_class == band.name, _described(band)) for band in bands])


def band_hours(hour_class: Column, bands: Sequence[Band] = BANDS) -> Column:
    """Length in hours of a named band."""
    expr = None
    for band in bands:
        cond = hour_class == band.name
        expr = F.when(cond, band.hours) if expr is None else expr.when(cond, band.hours)
    return expr


def band_bound_utc(local_date: Column, hour: Column, offset_hours: int = UTC_OFFSET_HOURS) -> Column:
    """UTC wall time of local ``hour``:00 on ``local_date``, as ``timestamp_ntz``."""
    return F.timestamp_add("HOUR", hour - offset_hours, local_date.cast("timestamp_ntz"))
