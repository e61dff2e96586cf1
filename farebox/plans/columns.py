"""One job per derived column: each returns the rows it is computed from and the column.

These expose the column functions on their own, over the landed trip rows or
the control tables, so each can be checked and reused in isolation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions import (
    next_period,
    period_file_name,
    period_file_url,
    period_from_file_name,
    pickup_day_name,
    pickup_day_of_week,
    pickup_month,
    pickup_month_name,
    pickup_quarter,
    pickup_year,
    trip_duration_minutes,
)
from farebox.plans.control import landed_periods
from farebox.schema import DROPOFF, PICKUP, SOURCE_FILE
from farebox.sources.tables import TripTables

# Source of the monthly files; the catalog's URLs start with it.
SOURCE_BASE_URL = "https://trips.example.net/monthly/"


def _times(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TripTables(spark, tables_dir).trip_records.select(SOURCE_FILE, PICKUP, DROPOFF)


def trip_duration_minutes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed rows' times and their duration in minutes."""
    return _times(spark, tables_dir).withColumn("trip_duration_minutes", trip_duration_minutes())


def pickup_year_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed rows' times and the pickup year."""
    return _times(spark, tables_dir).withColumn("year", pickup_year())


def pickup_month_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed rows' times and the pickup month (1-12)."""
    return _times(spark, tables_dir).withColumn("month", pickup_month())


def pickup_day_of_week_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed rows' times and the pickup weekday (Sunday 1 to Saturday 7)."""
    return _times(spark, tables_dir).withColumn("day_of_week", pickup_day_of_week())


def pickup_day_name_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed rows' times and the full English weekday name."""
    return _times(spark, tables_dir).withColumn("day_name", pickup_day_name())


def pickup_month_name_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed rows' times and the full English month name."""
    return _times(spark, tables_dir).withColumn("month_name", pickup_month_name())


def pickup_quarter_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed rows' times and the pickup quarter."""
    return _times(spark, tables_dir).withColumn("quarter", pickup_quarter())


def period_from_file_name_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct file name of the trip rows and the landing listing, with its period."""
    t = TripTables(spark, tables_dir)
    names = (
        t.trip_records.select(F.col(SOURCE_FILE).alias("file_name"))
        .union(t.legacy_trip_records.select(F.col(SOURCE_FILE).alias("file_name")))
        .union(t.landed_files.select("file_name"))
        .distinct()
    )
    return names.withColumn("period", period_from_file_name("file_name"))


def next_period_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stored month of the target: its latest pickup and the period after it."""
    w = TripTables(spark, tables_dir).warehouse_trips
    latest = w.groupBy("year", "month").agg(F.max(PICKUP).alias("latest_pickup"))
    return latest.select("latest_pickup", next_period("latest_pickup").alias("next_period"))


def period_file_url_job(spark: SparkSession, tables_dir: str, base_url: str = SOURCE_BASE_URL) -> DataFrame:
    """Per landed period: the month after it, its file name and its source URL (an ingest manifest)."""
    periods = landed_periods(TripTables(spark, tables_dir).landed_files)
    nxt = periods.select(F.add_months("period", 1).alias("period"))
    named = nxt.withColumn("file_name", period_file_name("period"))
    return named.withColumn("url", period_file_url(base_url, "file_name"))
