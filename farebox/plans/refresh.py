"""The monthly entry point: ingest newly published files, list the landing area again, load.

This is the whole pipeline as one Spark application: the ingest lands files on
executors, the listing is taken after the ingest (not before), and the load
then takes the unbroken run of months after the target's position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.plans.loads import incremental_load_log
from farebox.sinks.target import TripTarget, utc_now
from farebox.sources.fetch import incremental_ingest
from farebox.sources.landing import list_landing
from farebox.sources.trip_rows import CombinedRows, LandingFolderRows


def monthly_refresh(
    target: TripTarget,
    landed_files: DataFrame,
    source_catalog: DataFrame,
    landing_dir: str,
    landed_rows,
    start_year: int = 2019,
    timeout: float = 60.0,
    source_base: str | None = None,
    mirror_base: str | None = None,
) -> DataFrame:
    """Run ingest then load; returns the load log entries of this run (period, rows_loaded).

    ``landed_files`` lists what had landed before this run and ``landed_rows``
    answers for those files' rows; files landed by this run are read from
    ``landing_dir``.  A server error during ingest raises before anything is
    loaded.
    """
    spark = target.spark
    new = incremental_ingest(landed_files, source_catalog, landing_dir, start_year, timeout, source_base, mirror_base)
    new_names = [r["file_name"] for r in new.select("file_name").collect()]
    now = F.lit(utc_now().replace(microsecond=0)).cast("timestamp_ntz")
    listing = landed_files.select("file_name", "size_bytes", "landed_at")
    if new_names:
        fresh = list_landing(spark, landing_dir).select("file_name", F.col("length").alias("size_bytes"), now.alias("landed_at"))
        listing = listing.unionByName(fresh.join(listing.select("file_name"), "file_name", "left_anti"))
    folder = LandingFolderRows(spark, landing_dir)
    source = CombinedRows({n: folder for n in new_names}, landed_rows)
    return incremental_load_log(target, listing, source)
