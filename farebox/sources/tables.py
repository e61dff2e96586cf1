"""Named Parquet tables of a trip-data folder, and the cleaned trips built from them.

A folder holds ``trip_records`` (current-format rows of the landed monthly
files, tagged with ``source_file``), ``legacy_trip_records`` (the older
format), ``warehouse_trips`` (the target's current rows), ``landed_files``
(the landing-area listing), ``source_catalog`` (what the remote source answered
per file), ``load_runs`` (load history) and ``zone_lookup``.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from farebox.operators.conform import conform_schema
from farebox.operators.trips import filter_to_file_month


def table_path(tables_dir: str, name: str) -> str:
    return tables_dir.rstrip("/") + "/" + name + ".parquet"


class TripTables:
    """Lazy readers of the tables in one folder; nothing is read until an action runs."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(table_path(self.tables_dir, name))

    @cached_property
    def trip_records(self) -> DataFrame:
        return self.read("trip_records")

    @cached_property
    def legacy_trip_records(self) -> DataFrame:
        return self.read("legacy_trip_records")

    @cached_property
    def warehouse_trips(self) -> DataFrame:
        return self.read("warehouse_trips")

    @cached_property
    def landed_files(self) -> DataFrame:
        return self.read("landed_files")

    @cached_property
    def source_catalog(self) -> DataFrame:
        return self.read("source_catalog")

    @cached_property
    def load_runs(self) -> DataFrame:
        return self.read("load_runs")

    @cached_property
    def zone_lookup(self) -> DataFrame:
        return self.read("zone_lookup")

    def all_trip_rows(self, with_reason: bool = False) -> DataFrame:
        """Rows of both file formats in target types, ``source_file`` first."""
        return conform_schema(self.trip_records, with_reason=with_reason).unionByName(
            conform_schema(self.legacy_trip_records, with_reason=with_reason)
        )

    def kept_trips(self) -> DataFrame:
        """Cleaned trips: rows of both formats whose pickup lies in their file's month.

        Identical rows all stay.  This is the input of every report.
        """
        return filter_to_file_month(self.all_trip_rows())
