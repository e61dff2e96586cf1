"""Jobs over the control tables: the landing listing, the source catalog and the load history.

These tables have one row per file or per attempt, so they grow with the
number of months, not with trip volume.  Windows without a partition key over
them (a running minimum over periods, say) still hold only one row per month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.functions.periods import DEFAULT_PREFIX, month_sequence, next_period, period_file_name, period_from_file_name
from farebox.operators.joins import bounded_broadcast
from farebox.schema import PICKUP, TARGET_NAMES
from farebox.sources.tables import TripTables

# Listings, catalogs and logs hold one row per file; this bounds a broadcast of them.
CONTROL_MAX_ROWS = 1_000_000


def landed_inventory(landed_files: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """The listing with each name's period (NULL for stray names)."""
    return landed_files.select("file_name", "size_bytes", period_from_file_name("file_name", prefix).alias("period"))


def landed_periods(landed_files: DataFrame, prefix: str = DEFAULT_PREFIX) -> DataFrame:
    """Distinct periods of monthly file names in the listing."""
    return landed_inventory(landed_files, prefix).where(F.col("period").isNotNull()).select("period").distinct()


def list_landed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every object in the landing listing with its size and the month its name denotes."""
    return landed_inventory(TripTables(spark, tables_dir).landed_files)


def period_bounds(inventory: DataFrame) -> DataFrame:
    """One row: first and last period and their file names (all NULL without monthly files)."""
    monthly = inventory.where(F.col("period").isNotNull())
    return monthly.agg(
        F.min("period").alias("first_period"),
        F.max("period").alias("last_period"),
        F.min_by("file_name", "period").alias("first_file"),
        F.max_by("file_name", "period").alias("last_file"),
    )


def landed_period_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First and last landed month and their file names."""
    return period_bounds(landed_inventory(TripTables(spark, tables_dir).landed_files))


def missing_periods(periods: DataFrame) -> DataFrame:
    """Months strictly between the first and last of ``periods`` that are absent from it."""
    bounds = periods.agg(F.min("period").alias("lo"), F.max("period").alias("hi"))
    every = bounds.select(F.explode(month_sequence(F.col("lo"), F.col("hi"))).alias("period"))
    return every.join(periods, "period", "left_anti")


def missing_landed_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gaps inside the landed range: the months that stop an incremental load."""
    return missing_periods(landed_periods(TripTables(spark, tables_dir).landed_files))


def periods_in_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each period the source catalog knows, whether its monthly file has landed."""
    t = TripTables(spark, tables_dir)
    wanted = t.source_catalog.where(F.col("period").isNotNull()).select("period").distinct()
    wanted = wanted.withColumn("file_name", period_file_name("period"))
    names = bounded_broadcast(t.landed_files.select("file_name").distinct(), CONTROL_MAX_ROWS)
    present = wanted.join(names, "file_name", "left_semi").withColumn("landed", F.lit(True))
    return wanted.join(present.select("period", "landed"), "period", "left").select(
        "period", "file_name", F.coalesce("landed", F.lit(False)).alias("landed")
    )


def catalog_answers(source_catalog: DataFrame) -> DataFrame:
    """Per file name: the latest answer (greatest ``checked_at``) and how often the file was checked.

    Repeated identical rows count once.
    """
    rows = source_catalog.dropDuplicates()
    return rows.groupBy("file_name").agg(
        F.max_by(
            F.struct("http_status", "content_length", "url", "period", "checked_at"), "checked_at"
        ).alias("latest"),
        F.count_distinct("checked_at").alias("checks"),
    )


def source_release_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file the source was checked for: latest answer, number of checks, landed or not."""
    t = TripTables(spark, tables_dir)
    answers = catalog_answers(t.source_catalog)
    names = bounded_broadcast(t.landed_files.select("file_name").distinct().withColumn("landed", F.lit(True)), CONTROL_MAX_ROWS)
    return answers.join(names, "file_name", "left").select(
        "file_name",
        F.col("latest.period").alias("period"),
        F.col("latest.http_status").alias("latest_status"),
        F.col("latest.checked_at").alias("latest_checked_at"),
        "checks",
        F.coalesce("landed", F.lit(False)).alias("landed"),
    )


def landed_size_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each landed monthly file has the size the source announced for it."""
    t = TripTables(spark, tables_dir)
    landed = landed_inventory(t.landed_files).where(F.col("period").isNotNull())
    announced = (
        t.source_catalog.where(F.col("http_status") == 200)
        .groupBy("file_name")
        .agg(F.max_by("content_length", "checked_at").alias("announced_bytes"))
    )
    out = landed.join(announced, "file_name", "left")
    status = (
        F.when(F.col("announced_bytes").isNull(), F.lit("unknown"))
        .when(F.col("announced_bytes") == F.col("size_bytes"), F.lit("match"))
        .otherwise(F.lit("mismatch"))
    )
    return out.select("file_name", "size_bytes", "announced_bytes", status.alias("status"))


def out_of_order_landings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly files that landed after the file of some later month."""
    inv = landed_inventory(TripTables(spark, tables_dir).landed_files).where(F.col("period").isNotNull())
    files = inv.join(TripTables(spark, tables_dir).landed_files.select("file_name", "landed_at"), "file_name")
    per_period = files.groupBy("period").agg(F.min("landed_at").alias("_first"))
    later = Window.orderBy("period").rowsBetween(1, Window.unboundedFollowing)
    suffix = per_period.select("period", F.min("_first").over(later).alias("first_later_landed_at"))
    out = files.join(suffix, "period").where(F.col("first_later_landed_at") < F.col("landed_at"))
    return out.select("period", "file_name", "landed_at", "first_later_landed_at")


def attempts(load_runs: DataFrame) -> DataFrame:
    """One row per load attempt (a log line written twice counts once)."""
    return load_runs.dropDuplicates(["run_id"])


def load_run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per period: attempts, failures, the latest attempt's state, and whether any succeeded."""
    runs = attempts(TripTables(spark, tables_dir).load_runs)
    out = runs.groupBy("period").agg(
        F.count_distinct("run_id").alias("attempts"),
        F.sum((F.col("status") == "failed").cast("long")).alias("failed_attempts"),
        F.max(F.struct("started_at", "run_id", "status", "finished_at")).alias("_last"),
        F.max((F.col("status") == "succeeded")).alias("ever_succeeded"),
    )
    return out.select(
        "period",
        "attempts",
        "failed_attempts",
        F.col("_last.status").alias("last_status"),
        F.col("_last.started_at").alias("last_started_at"),
        F.col("_last.finished_at").alias("last_finished_at"),
        "ever_succeeded",
    )


def succeeded_runs(load_runs: DataFrame) -> DataFrame:
    """Per period, the number of distinct succeeded attempts."""
    return (
        load_runs.where(F.col("status") == "succeeded")
        .groupBy("period")
        .agg(F.count_distinct("run_id").alias("succeeded_runs"))
    )


def double_loaded(load_runs: DataFrame) -> DataFrame:
    """Periods with more than one succeeded attempt."""
    return succeeded_runs(load_runs).where(F.col("succeeded_runs") > 1)


def double_loaded_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Target months loaded more than once, with their total and distinct row counts."""
    t = TripTables(spark, tables_dir)
    periods = double_loaded(t.load_runs)
    rows = t.warehouse_trips.withColumn("period", F.make_date("year", "month", F.lit(1)))
    rows = rows.join(bounded_broadcast(periods.select("period"), CONTROL_MAX_ROWS), "period", "left_semi")
    per_row = rows.groupBy("period", *TARGET_NAMES).agg(F.count(F.lit(1)).alias("_c"))
    counts = per_row.groupBy("period").agg(
        F.sum("_c").alias("target_rows"), F.count(F.lit(1)).alias("distinct_target_rows")
    )
    out = periods.join(counts, "period", "left")
    return out.select(
        "period",
        "succeeded_runs",
        F.coalesce("target_rows", F.lit(0)).cast("long").alias("target_rows"),
        F.coalesce("distinct_target_rows", F.lit(0)).cast("long").alias("distinct_target_rows"),
    )


def high_water_mark_of(target: DataFrame) -> DataFrame:
    """One row: the latest pickup in ``target`` and the period after it (both NULL when empty)."""
    return target.agg(F.max(PICKUP).alias("high_water_mark")).select(
        "high_water_mark", next_period("high_water_mark").alias("next_period")
    )


def high_water_mark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest loaded pickup time, from which the next load resumes."""
    return high_water_mark_of(TripTables(spark, tables_dir).warehouse_trips)


def unbroken_run(periods: DataFrame, start) -> DataFrame:
    """Periods from ``start`` onward, up to the first month missing from ``periods``.

    Period ``k`` months after the start is in the run exactly when it is the
    k-th period present, so one ordered numbering over the (few) periods
    replaces a month-by-month loop.  Empty when the start month itself is
    missing or ``start`` is None.
    """
    if start is None:
        return periods.where(F.lit(False)).select("period")
    lo = F.lit(start).cast("date")
    cand = periods.where(F.col("period") >= lo)
    numbered = cand.withColumn("_rn", F.row_number().over(Window.orderBy("period")))
    return numbered.where(F.col("period") == F.add_months(lo, F.col("_rn") - 1)).select("period")


def pending_start(target: DataFrame, periods: DataFrame):
    """The month after the target's latest pickup, or the first landed period if the target is empty.

    Returns a ``datetime.date`` or None; it reads one aggregate row.
    """
    hwm = target.agg(next_period(F.max(PICKUP)).alias("start")).first()["start"]
    if hwm is not None:
        return hwm
    return periods.agg(F.min("period").alias("first")).first()["first"]


def pending_periods_of(target: DataFrame, landed_files: DataFrame) -> DataFrame:
    periods = landed_periods(landed_files)
    return unbroken_run(periods, pending_start(target, periods))


def pending_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The unbroken run of landed months the next load would take."""
    t = TripTables(spark, tables_dir)
    return pending_periods_of(t.warehouse_trips, t.landed_files)
