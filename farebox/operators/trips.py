"""Row-local trip operators: the month rule, its quarantine, and enrichment.

All of these are projections and filters, so a plan built from them has no
``Exchange``: each file split is filtered and enriched where it is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.functions.periods import DEFAULT_PREFIX, in_file_month, period_from_file_name
from farebox.functions.trips import derived_columns
from farebox.schema import PICKUP, SOURCE_FILE, TARGET_NAMES

FILE_PERIOD = "file_period"


def with_file_period(df: DataFrame, file_col: str = SOURCE_FILE, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Add ``file_period``, the month named by each row's file (NULL for a stray name)."""
    return df.withColumn(FILE_PERIOD, period_from_file_name(F.col(file_col), prefix))


def filter_to_file_month(df: DataFrame, file_col: str = SOURCE_FILE, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Keep rows whose pickup lies in the month named by their file.

    Only pickup is tested: trips ending in the next month, negative fares and
    NULL measures stay.  A NULL pickup, a row in another month's file, and every
    row of a file whose name names no month are dropped, not moved.
    """
    return df.where(in_file_month(F.col(PICKUP), F.col(file_col), prefix))


def drop_reason(file_col: str = SOURCE_FILE, prefix: str = DEFAULT_PREFIX):
    """Why the month rule drops a row: ``null_pickup``, ``wrong_month`` or NULL when kept."""
    return (
        F.when(F.col(PICKUP).isNull(), F.lit("null_pickup"))
        .when(F.coalesce(in_file_month(F.col(PICKUP), F.col(file_col), prefix), F.lit(False)), F.lit(None))
        .otherwise(F.lit("wrong_month"))
    )


def misfiled_trips(df: DataFrame, file_col: str = SOURCE_FILE, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Rows the month rule drops, with ``file_period`` and ``reason``."""
    return (
        with_file_period(df, file_col, prefix)
        .withColumn("reason", drop_reason(file_col, prefix))
        .where(F.col("reason").isNotNull())
    )


def enrich_trips(df: DataFrame) -> DataFrame:
    """Append the duration and six calendar columns; all rows and columns stay."""
    return df.withColumns(derived_columns())


def to_target_rows(df: DataFrame) -> DataFrame:
    """Filter to the file month, enrich, and keep the 26 target columns in order."""
    return enrich_trips(filter_to_file_month(df)).select(*TARGET_NAMES)
