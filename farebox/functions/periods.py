"""Column expressions for periods (calendar months) and monthly file names.

A period is always a ``DateType`` value on the first day of its month.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# File-name prefix of the yellow-taxi monthly files.
DEFAULT_PREFIX = "yellow_tripdata_"
FILE_SUFFIX = ".parquet"


def monthly_name_pattern(prefix: str = DEFAULT_PREFIX) -> str:
    """Java regex of an exact monthly file name; groups are year and month."""
    return "^" + re.escape(prefix) + r"([0-9]{4})-(0[1-9]|1[0-2])" + re.escape(FILE_SUFFIX) + "$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


MONTHS = ["01", "02", "03", "04", "05", "06", "07", "08", "09", "10", "11", "12"]


def file_month_key(name: Column | str, prefix: str = DEFAULT_PREFIX) -> Column:
    """``year * 100 + month`` of a monthly file name, NULL for any other name.

    Only the exact form ``<prefix>YYYY-MM.parquet`` counts: a wrong case, an
    unpadded or invalid month, another prefix, a folder or a trailing suffix
    all give NULL.  Fixed-position string tests and an integer keep this cheap,
    since it is evaluated once per trip row.
    """
    name = _col(name)
    p = len(prefix)
    year = F.substring(name, p + 1, 4)
    month = F.substring(name, p + 6, 2)
    ok = (
        (F.length(name) == p + 7 + len(FILE_SUFFIX))
        & name.startswith(prefix)
        & name.endswith(FILE_SUFFIX)
        & (F.substring(name, p + 5, 1) == "-")
        & (F.translate(year, "0123456789", "") == "")
        & month.isin(*MONTHS)
    )
    return F.when(ok, year.cast("int") * 100 + month.cast("int"))


def month_key(ts: Column | str) -> Column:
    """``year * 100 + month`` of a zone-free timestamp's wall clock."""
    ts = _col(ts)
    return F.year(ts) * 100 + F.month(ts)


def period_from_file_name(name: Column | str, prefix: str = DEFAULT_PREFIX) -> Column:
    """First day of the month a monthly file name denotes; NULL for any other name."""
    key = file_month_key(name, prefix)
    return F.make_date(F.floor(key / 100).cast("int"), (key % 100).cast("int"), F.lit(1))


def in_file_month(ts: Column | str, name: Column | str, prefix: str = DEFAULT_PREFIX) -> Column:
    """True when ``ts`` lies in the month the file name denotes; NULL when either is NULL.

    Same as ``in_period(ts, period_from_file_name(name))``: a zone-free time lies
    in ``[first instant of the month, first instant of the next)`` exactly when
    its wall-clock year and month are the period's.
    """
    return month_key(ts) == file_month_key(name, prefix)


def period_start(period: Column | str) -> Column:
    """First instant of the period, as a zone-free timestamp."""
    return _col(period).cast("timestamp_ntz")


def period_end(period: Column | str) -> Column:
    """First instant of the month after the period (exclusive bound)."""
    return F.add_months(_col(period), 1).cast("timestamp_ntz")


def in_period(ts: Column | str, period: Column | str) -> Column:
    """True when ``ts`` lies in ``[period, next period)``; NULL when either is NULL."""
    ts = _col(ts)
    return (ts >= period_start(period)) & (ts < period_end(period))


def period_of(ts: Column | str) -> Column:
    """The period a timestamp falls in."""
    return F.trunc(_col(ts).cast("date"), "month")


def next_period(ts: Column | str, default: Column | None = None) -> Column:
    """The month after the one ``ts`` falls in; ``default`` when ``ts`` is NULL."""
    nxt = F.add_months(period_of(ts), 1)
    return nxt if default is None else F.coalesce(nxt, default)


def period_file_name(period: Column | str, prefix: str = DEFAULT_PREFIX) -> Column:
    """Zero-padded monthly file name of a period."""
    return F.concat(F.lit(prefix), F.date_format(_col(period), "yyyy-MM"), F.lit(FILE_SUFFIX))


def period_file_url(base_url: str, file_name: Column | str) -> Column:
    """Source URL of a monthly file: the base URL followed by the file name."""
    return F.concat(F.lit(base_url), _col(file_name))


def month_sequence(start: Column, stop: Column) -> Column:
    """Array of periods from ``start`` to ``stop`` inclusive; empty when start > stop."""
    return F.when(
        start <= stop, F.sequence(start, stop, F.expr("interval 1 month"))
    ).otherwise(F.array().cast("array<date>"))
