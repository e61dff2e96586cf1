"""Structured Streaming jobs over a landing folder of monthly trip files.

The stream is one of file names. Each run takes the files that have arrived since the last
one (``trigger(availableNow=True)``) and stops; the checkpoint folder records which files
were taken, so a restart neither skips nor repeats a file. A batch reads each of its files
with the file's own schema, so a folder may hold both file formats side by side.

Every batch writes to a folder named by its batch id and overwrites that folder when it is
replayed. Window counts are kept as each batch's partial counts and added up when they are
read, so a file counts in full however late it arrives, and no window state is held in
memory. Partial counts are partitioned by window month.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.functions.periods import period_from_file_name, period_of
from farebox.operators.conform import REJECT_REASON
from farebox.operators.joins import bounded_broadcast
from farebox.operators.trips import enrich_trips, filter_to_file_month
from farebox.schema import PICKUP, TARGET_NAMES, TARGET_SCHEMA, TRIP_FILE_NAMES, TRIP_FILE_SCHEMA
from farebox.session import files_kept_open
from farebox.sources.landing import read_trip_files

FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def for_each_batch_of_files(
    spark: SparkSession,
    landing_dir: str,
    checkpoint_dir: str,
    handle: Callable[[DataFrame, int], None],
    max_files_per_trigger: int | None = None,
) -> None:
    """Call ``handle(rows, batch_id)`` with the conformed rows of newly arrived files.

    Only monthly files are read, whatever else lies in the folder. Only the batch's file names
    reach the driver.
    """
    reader = spark.readStream.format("binaryFile").schema(FILE_SCHEMA).option("pathGlobFilter", "*.parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)

    def run(batch: DataFrame, batch_id: int) -> None:
        monthly = batch.where(period_from_file_name(F.element_at(F.split("path", "/"), -1)).isNotNull())
        paths = sorted(r["path"] for r in monthly.collect())
        if paths:
            handle(read_trip_files(spark, paths), batch_id)

    query = (
        reader.load(landing_dir)
        .select("path")
        .writeStream.foreachBatch(run)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def stream_load(spark: SparkSession, landing_dir: str, target_path: str, quarantine_path: str, checkpoint_dir: str) -> DataFrame:
    """Load every arrived file's in-month rows, enriched, into a Parquet target partitioned by year and month.

    Unlike the incremental batch load, every file counts, in any order, once.
    Rows that do not fit the target go to ``quarantine_path``.  Returns the
    target's rows.
    """

    def load(rows: DataFrame, batch_id: int) -> None:
        kept = filter_to_file_month(rows)
        good = enrich_trips(kept.where(F.col(REJECT_REASON).isNull())).select(*TARGET_NAMES)
        with files_kept_open(spark):
            good.write.mode("overwrite").partitionBy("year", "month").parquet(f"{target_path}/batch={batch_id}")
        kept.where(F.col(REJECT_REASON).isNotNull()).write.mode("overwrite").parquet(f"{quarantine_path}/batch={batch_id}")

    for_each_batch_of_files(spark, landing_dir, checkpoint_dir, load)
    if not _exists(spark, target_path):
        return spark.createDataFrame([], TARGET_SCHEMA)
    schema = T.StructType([*TARGET_SCHEMA.fields, T.StructField("batch", T.LongType(), True)])
    return spark.read.schema(schema).parquet(target_path).select(*TARGET_NAMES)


def quarter_hour_counts(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str) -> DataFrame:
    """(window_start, PULocationID, trips): kept trips per quarter of an hour over all files so far."""

    def count(rows: DataFrame, batch_id: int) -> None:
        start = F.window(PICKUP, "15 minutes")["start"].cast("timestamp_ntz").alias("window_start")
        counts = filter_to_file_month(rows).groupBy(start, "PULocationID").agg(F.count(F.lit(1)).alias("trips"))
        counts.withColumn("window_month", F.date_format("window_start", "yyyy-MM")).write.mode("overwrite").partitionBy(
            "window_month"
        ).parquet(f"{out_dir}/batch={batch_id}")

    for_each_batch_of_files(spark, landing_dir, checkpoint_dir, count)
    schema = "window_start timestamp_ntz, PULocationID int, trips bigint, batch bigint, window_month string"
    parts = spark.read.schema(schema).parquet(out_dir) if _exists(spark, out_dir) else spark.createDataFrame([], schema)
    return parts.groupBy("window_start", "PULocationID").agg(F.sum("trips").alias("trips"))


def stream_trip_counts_15min(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str) -> DataFrame:
    """Kept trips per pickup zone in 15-minute pickup windows, maintained as files arrive."""
    end = (F.col("window_start") + F.expr("INTERVAL 15 MINUTES")).alias("window_end")
    return quarter_hour_counts(spark, landing_dir, out_dir, checkpoint_dir).select("window_start", end, "PULocationID", "trips")


def stream_borough_demand_sliding(
    spark: SparkSession, landing_dir: str, zone_lookup: DataFrame, out_dir: str, checkpoint_dir: str
) -> DataFrame:
    """Kept trips per pickup borough in one-hour windows sliding every 15 minutes.

    Built from the counts per quarter of an hour, each of which lies in four windows.
    """
    zones = bounded_broadcast(zone_lookup.select(F.col("location_id").alias("PULocationID"), "borough"))
    counts = quarter_hour_counts(spark, landing_dir, out_dir, checkpoint_dir).join(zones, "PULocationID", "left")
    by_borough = counts.groupBy("window_start", "borough").agg(F.sum("trips").alias("trips"))
    starts = F.array(*[F.col("window_start") - F.expr(f"INTERVAL {m} MINUTES") for m in (0, 15, 30, 45)])
    sliding = by_borough.withColumn("window_start", F.explode(starts)).groupBy("window_start", "borough").agg(F.sum("trips").alias("trips"))
    return sliding.select("window_start", (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"), "borough", "trips")


def _dedupe_batch(spark: SparkSession, out_dir: str):
    def handle(rows: DataFrame, batch_id: int) -> None:
        # Copies inside the batch collapse in the map-side partial aggregate,
        # so a hot group of identical rows costs one row per task.
        fresh = rows.select(*TRIP_FILE_NAMES).dropDuplicates().withColumn("pickup_month", period_of(PICKUP))
        months = [r[0] for r in fresh.select("pickup_month").distinct().collect()]
        known = [m for m in months if m is not None]
        emitted = spark.read.schema(DEDUPED_SCHEMA).parquet(out_dir) if _exists(spark, out_dir) else None
        if emitted is not None:
            # Only rows emitted by earlier batches for the same pickup months can match.
            same_month = F.col("pickup_month").isin(known) if known else F.lit(False)
            if None in months:
                same_month = same_month | F.col("pickup_month").isNull()
            seen = emitted.where((F.col("batch") < batch_id) & same_month).select(*TRIP_FILE_NAMES)
            cond = [fresh[c].eqNullSafe(seen[c]) for c in TRIP_FILE_NAMES]
            fresh = fresh.join(seen, cond, "left_anti")
        with files_kept_open(spark):
            (
                fresh.withColumn("batch", F.lit(batch_id).cast("long"))
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("pickup_month", "batch")
                .parquet(out_dir)
            )

    return handle


def _exists(spark: SparkSession, path: str) -> bool:
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark._jsc.hadoopConfiguration()).exists(p))


DEDUPED_SCHEMA = T.StructType(
    TRIP_FILE_SCHEMA.fields + [T.StructField("pickup_month", T.DateType(), True), T.StructField("batch", T.LongType(), True)]
)


def stream_dedupe(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str) -> DataFrame:
    """Each distinct row of the streamed files once (all 20 columns, NULLs equal).

    Each micro-batch is deduplicated on its own, then compared with the rows
    earlier batches emitted for the same pickup months; the output,
    partitioned by pickup month, is the dedup state, and a batch reads only
    its own months of it.  No row is dropped for arriving late.  A batch's new rows are
    written in one job under its batch id, so a replayed batch rewrites the
    same rows and a restart emits nothing twice.
    """
    for_each_batch_of_files(spark, landing_dir, checkpoint_dir, _dedupe_batch(spark, out_dir))
    if not _exists(spark, out_dir):
        return spark.createDataFrame([], TRIP_FILE_SCHEMA)
    return spark.read.schema(DEDUPED_SCHEMA).parquet(out_dir).select(*TRIP_FILE_NAMES)
