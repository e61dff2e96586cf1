"""Column expressions derived from a trip's pickup and dropoff times.

Times are zone-free (``timestamp_ntz``) wall-clock readings, so none of these
depend on the session time zone.  ``unix_timestamp`` on ``timestamp_ntz`` reads
the wall clock as is; casting to ``timestamp`` first would shift trips across
clock changes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from farebox.schema import DROPOFF, PICKUP


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trip_seconds(pickup: Column | str = PICKUP, dropoff: Column | str = DROPOFF) -> Column:
    """Dropoff minus pickup in seconds, each cut to whole seconds first.

    From 00:00:00.9 to 00:00:01.1 this gives 1.  NULL if either is NULL; can be
    zero or negative.
    """
    return F.unix_timestamp(_col(dropoff)) - F.unix_timestamp(_col(pickup))


def trip_duration_minutes(pickup: Column | str = PICKUP, dropoff: Column | str = DROPOFF) -> Column:
    """Trip duration in minutes, not rounded."""
    return trip_seconds(pickup, dropoff) / F.lit(60.0)


def pickup_year(ts: Column | str = PICKUP) -> Column:
    return F.year(_col(ts))


def pickup_month(ts: Column | str = PICKUP) -> Column:
    return F.month(_col(ts))


def pickup_day_of_week(ts: Column | str = PICKUP) -> Column:
    """Sunday is 1, Saturday is 7."""
    return F.dayofweek(_col(ts))


def pickup_day_name(ts: Column | str = PICKUP) -> Column:
    """Full English weekday name, e.g. ``Saturday``."""
    return F.date_format(_col(ts), "EEEE")


def pickup_month_name(ts: Column | str = PICKUP) -> Column:
    """Full English month name, e.g. ``January``."""
    return F.date_format(_col(ts), "MMMM")


def pickup_quarter(ts: Column | str = PICKUP) -> Column:
    return F.quarter(_col(ts))


def pickup_hour(ts: Column | str = PICKUP) -> Column:
    return F.hour(_col(ts))


def derived_columns(pickup: Column | str = PICKUP, dropoff: Column | str = DROPOFF) -> dict[str, Column]:
    """The seven derived target columns, in target order."""
    return {
        "trip_duration_minutes": trip_duration_minutes(pickup, dropoff),
        "year": pickup_year(pickup),
        "month": pickup_month(pickup),
        "day_of_week": pickup_day_of_week(pickup),
        "day_name": pickup_day_name(pickup),
        "month_name": pickup_month_name(pickup),
        "quarter": pickup_quarter(pickup),
    }
