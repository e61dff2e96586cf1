"""Alerts on landings that arrive before their previous month's file.

The landing listing is read as a stream of small files, one or more landing
events each, in ``landed_at`` order.  A monthly file for period P alerts when no
file of the month before P landed earlier than it.  Only the earliest period
that ever landed needs no predecessor: once a still earlier one lands, the file
that had been exempt until then alerts too.

What has been seen is kept as one small Parquet folder per batch id under the
output folder (one row per monthly file, so it grows with months, not trips).
Each batch emits the alerts that earlier batches have not; a replayed batch
overwrites its own folders, so a restart re-emits none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions.periods import DEFAULT_PREFIX, period_from_file_name

LANDING_SCHEMA = "file_name string, size_bytes bigint, landed_at timestamp_ntz"
SEEN_SCHEMA = "period date, file_name string, landed_at timestamp_ntz, batch long"
ALERT_SCHEMA = "period date, file_name string, landed_at timestamp_ntz, missing_period date"


def gap_alerts(seen: DataFrame) -> DataFrame:
    """Alerts for all monthly landings seen so far."""
    earliest = seen.agg(F.min("period").alias("period")).first()["period"]
    before = seen.select(F.col("period").alias("missing_period"), F.col("landed_at").alias("_before"))
    late = seen.where(F.col("period") > F.lit(earliest)).withColumn("missing_period", F.add_months("period", -1))
    in_order = (late["missing_period"] == before["missing_period"]) & (F.col("_before") < F.col("landed_at"))
    return late.join(before, in_order, "left_anti").select("period", "file_name", "landed_at", "missing_period")


def stream_landing_gap_alerts(
    spark: SparkSession, events_dir: str, out_dir: str, checkpoint_dir: str, prefix: str = DEFAULT_PREFIX,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Run the alert stream over landing events in ``events_dir``; returns every alert raised."""
    reader = spark.readStream.schema(LANDING_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    events = reader.parquet(events_dir)
    monthly = events.select(
        period_from_file_name("file_name", prefix).alias("period"), "file_name", "landed_at"
    ).where(F.col("period").isNotNull())

    def handle(batch: DataFrame, batch_id: int) -> None:
        seen_dir = f"{out_dir}/seen"
        batch.withColumn("batch", F.lit(batch_id)).write.mode("overwrite").parquet(f"{seen_dir}/batch={batch_id}")
        seen = spark.read.schema(SEEN_SCHEMA).parquet(seen_dir).where(F.col("batch") <= batch_id)
        alerts = gap_alerts(seen)
        if batch_id:
            known = spark.read.schema(ALERT_SCHEMA + ", batch long").parquet(f"{out_dir}/alerts").where(F.col("batch") < batch_id)
            alerts = alerts.join(known, ["period", "file_name", "landed_at"], "left_anti")
        alerts.write.mode("overwrite").parquet(f"{out_dir}/alerts/batch={batch_id}")

    q = (
        monthly.writeStream.foreachBatch(handle)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))
    return spark.read.schema(ALERT_SCHEMA + ", batch long").parquet(f"{out_dir}/alerts").drop("batch")
