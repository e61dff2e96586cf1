"""A stored report of daily figures per pickup zone that follows the target.

The report is a Parquet table partitioned by ``year, month`` like the target. Beside it lies
the entry of the target's load log that each month was computed from. A refresh compares the
two logs, recomputes only the months whose entry is new, and reads no trip of any other month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.schema import PICKUP
from farebox.sinks.target import TripTarget

REPORT_SCHEMA = "pickup_date date, PULocationID int, trips bigint, revenue double, avg_duration_minutes double, year int, month int"
SOURCE_SCHEMA = "period date, loaded_at timestamp_ntz, run_id string"


def zone_days(trips: DataFrame) -> DataFrame:
    """Trips, revenue and mean duration per pickup date and zone; trips without a zone are a group of their own."""
    figures = trips.groupBy(F.to_date(PICKUP).alias("pickup_date"), "PULocationID").agg(
        F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("revenue"), F.avg("trip_duration_minutes").alias("avg_duration_minutes")
    )
    return figures.withColumns({"year": F.year("pickup_date"), "month": F.month("pickup_date")})


class ZoneDayReport:
    """The stored report of one target, in the target's folder unless another is given."""

    def __init__(self, target: TripTarget, folder: str | None = None):
        self.target, self.spark = target, target.spark
        self.folder = (folder or f"{target.root}/zone_day_report").rstrip("/")
        self.data_path, self.source_path = self.folder + "/days", self.folder + "/computed_from"

    def computed_from(self) -> DataFrame:
        """The load of each month that the report shows."""
        if not self.target.has(self.source_path):
            return self.spark.createDataFrame([], SOURCE_SCHEMA)
        return self.spark.read.schema(SOURCE_SCHEMA).parquet(self.source_path)

    def read(self) -> DataFrame:
        days = self.spark.read.schema(REPORT_SCHEMA).parquet(self.data_path)
        return days.select("pickup_date", "PULocationID", "trips", "revenue", "avg_duration_minutes")

    def refresh(self) -> DataFrame:
        """Bring the report up to date with the target, and return all of it.

        Without a report all months are computed, without a new load nothing is written. The
        note of what was computed is written last, so after a failure the same months are
        computed again.
        """
        self.target.ensure()
        self.target.bootstrap_log()
        loads = self.target.load_log().select("period", "loaded_at", "run_id")
        shown = self.computed_from()
        # One row for each month, on both sides.
        current, known = ({r["period"]: (r["loaded_at"], r["run_id"]) for r in log.collect()} for log in (loads, shown))
        changed = sorted(p for p in {*current, *known} if current.get(p) != known.get(p))
        if changed or not self.target.has(self.data_path):
            self.target.replace_partitions(zone_days(self.target.rows_of_months(changed)), self.data_path, changed)
            log = [(period, *load) for period, load in sorted(current.items())]
            self.spark.createDataFrame(log, SOURCE_SCHEMA).coalesce(1).write.mode("overwrite").parquet(self.source_path)
        return self.read()
