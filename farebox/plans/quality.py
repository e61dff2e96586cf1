"""Data-quality jobs over the landed trip rows and the target.

Per-file profiles aggregate map-side first; duplicate detection groups on the
full row (NULLs compare equal in grouping), so a run of identical rows shrinks
to one partial row per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions.periods import DEFAULT_PREFIX, in_file_month, month_key, period_from_file_name
from farebox.functions.text import nfc
from farebox.functions.trips import derived_columns
from farebox.operators.conform import REJECT_REASON, conform_schema, drift_actions, match_columns, split_rejects
from farebox.operators.joins import bounded_broadcast
from farebox.operators.trips import enrich_trips, filter_to_file_month, misfiled_trips, to_target_rows
from farebox.schema import DROPOFF, PICKUP, SOURCE_FILE, SOURCE_NAMES, TARGET_NAMES, TRIP_FILE_NAMES
from farebox.session import run_dir
from farebox.sources.tables import TripTables


def _stored_as_target_names(df: DataFrame) -> DataFrame:
    """Rename stored columns to target spelling (case only), values and types untouched."""
    mapping = match_columns(df.columns, SOURCE_NAMES)
    return df.select(F.col(SOURCE_FILE), *[F.col(mapping[n]).alias(n) for n in SOURCE_NAMES])


def scan_month_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current-format landed rows exactly as stored, each tagged with its file."""
    return TripTables(spark, tables_dir).trip_records.select(*TRIP_FILE_NAMES)


def filter_to_file_month_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current-format rows whose pickup lies in the month their file names."""
    return filter_to_file_month(TripTables(spark, tables_dir).trip_records).select(*TRIP_FILE_NAMES)


def enrich_trips_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every current-format row, unfiltered, with the seven derived columns appended."""
    return enrich_trips(TripTables(spark, tables_dir).trip_records.select(*TRIP_FILE_NAMES))


def conform_schema_job(spark: SparkSession, tables_dir: str, quarantine_path: str | None = None) -> DataFrame:
    """Both formats in target names and types; rows that do not fit go to a quarantine table.

    The quarantine table holds the file name, the rule broken and the row.
    Returns the fitting rows.
    """
    t = TripTables(spark, tables_dir)
    conformed = t.all_trip_rows(with_reason=True)
    good, bad = split_rejects(conformed)
    path = quarantine_path or run_dir(spark, "conform-quarantine")
    bad.write.mode("overwrite").parquet(path)
    return good


def quarantine_misfiled_trips(spark: SparkSession, tables_dir: str, output_path: str | None = None) -> DataFrame:
    """Every row the month rule drops, with the reason, written to its own table and read back."""
    rows = misfiled_trips(TripTables(spark, tables_dir).all_trip_rows())
    out = rows.select(
        SOURCE_FILE, "file_period", PICKUP, DROPOFF, "VendorID", "PULocationID", "total_amount", "reason"
    )
    path = output_path or run_dir(spark, "misfiled")
    out.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _file_profile(df: DataFrame) -> DataFrame:
    """Per-file counts for one stored format, computed over distinct rows with their multiplicity."""
    cols = df.columns
    distinct = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_c"))
    kept = F.coalesce(in_file_month(F.col(PICKUP), F.col(SOURCE_FILE)), F.lit(False))
    c = F.col("_c")
    return distinct.groupBy(SOURCE_FILE).agg(
        F.sum(c).alias("total_rows"),
        F.sum(F.when(kept, c).otherwise(0)).alias("kept_rows"),
        F.sum(F.when(F.col(PICKUP).isNotNull() & ~kept, c).otherwise(0)).alias("wrong_month_rows"),
        F.sum(F.when(F.col(PICKUP).isNull(), c).otherwise(0)).alias("null_pickup_rows"),
        F.sum(F.when(F.col(DROPOFF).isNull(), c).otherwise(0)).alias("null_dropoff_rows"),
        F.sum(F.when(kept & (F.col(DROPOFF) < F.col(PICKUP)), c).otherwise(0)).alias("negative_duration_rows"),
        (F.sum(c) - F.count(F.lit(1))).alias("duplicate_rows"),
        F.min(PICKUP).alias("min_pickup"),
        F.max(PICKUP).alias("max_pickup"),
    )


def file_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed file: rows kept and dropped by the month rule, NULL times, negative durations, copies."""
    t = TripTables(spark, tables_dir)
    prof = _file_profile(t.trip_records).unionByName(_file_profile(t.legacy_trip_records))
    return prof.select(
        SOURCE_FILE,
        period_from_file_name(SOURCE_FILE).alias("file_period"),
        *[F.col(c).cast("long").alias(c) for c in (
            "total_rows", "kept_rows", "wrong_month_rows", "null_pickup_rows", "null_dropoff_rows",
            "negative_duration_rows", "duplicate_rows",
        )],
        "min_pickup",
        "max_pickup",
    )


def duplicate_trip_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct current-format rows occurring more than once, with their number of copies."""
    rows = TripTables(spark, tables_dir).trip_records.select(*TRIP_FILE_NAMES)
    return rows.groupBy(*TRIP_FILE_NAMES).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)


def null_profile_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL count per (file, source column) for every file of both formats."""
    t = TripTables(spark, tables_dir)
    parts = []
    for df in (t.trip_records, t.legacy_trip_records):
        df = _stored_as_target_names(df)
        agg = df.groupBy(SOURCE_FILE).agg(
            F.count(F.lit(1)).alias("total_rows"),
            *[F.sum(F.col(n).isNull().cast("long")).alias(n) for n in SOURCE_NAMES],
        )
        pairs = F.array(*[F.struct(F.lit(n).alias("column_name"), F.col(n).alias("null_rows")) for n in SOURCE_NAMES])
        parts.append(
            agg.select(SOURCE_FILE, "total_rows", F.explode(pairs).alias("_p")).select(
                SOURCE_FILE, "_p.column_name", "_p.null_rows", "total_rows"
            )
        )
    return parts[0].unionByName(parts[1])


def flag_value_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each raw store-and-forward flag value, how often it occurs and whether it fits the target."""
    t = TripTables(spark, tables_dir)
    flags = _stored_as_target_names(t.trip_records).select("store_and_fwd_flag").unionByName(
        _stored_as_target_names(t.legacy_trip_records).select("store_and_fwd_flag")
    )
    counts = flags.groupBy("store_and_fwd_flag").agg(F.count(F.lit(1)).alias("rows"))
    v = F.col("store_and_fwd_flag")
    return counts.select(
        v.alias("flag_value"),
        "rows",
        F.char_length(v).cast("int").alias("char_length"),
        F.when(v.isNotNull(), v.isin("Y", "N")).alias("valid"),
        (v.isNull() | (F.char_length(v) <= 1)).alias("fits_target"),
    )


def schema_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stored column of each format: what conforming it to the target needs."""
    t = TripTables(spark, tables_dir)
    rows = drift_actions("trip_records", t.trip_records.schema) + drift_actions(
        "legacy_trip_records", t.legacy_trip_records.schema
    )
    schema = "table_name string, column_name string, stored_type string, target_type string, action string"
    return spark.createDataFrame(rows, schema)


def transform_month_file(
    spark: SparkSession, tables_dir: str, file_name: str = "yellow_tripdata_2022-01.parquet"
) -> DataFrame:
    """One landed monthly file as target rows: its own month's rows, typed and enriched.

    ``file_name`` must be a monthly file name; the rows of that file are read
    from whichever format holds it and conformed from that format's schema.
    """
    import re

    from farebox.functions.periods import monthly_name_pattern

    if not re.match(monthly_name_pattern(DEFAULT_PREFIX), file_name):
        raise ValueError(f"not a monthly file name: {file_name!r}")
    t = TripTables(spark, tables_dir)
    parts = [conform_schema(df.where(F.col(SOURCE_FILE) == file_name)) for df in (t.trip_records, t.legacy_trip_records)]
    return to_target_rows(parts[0].unionByName(parts[1]))


def trips_with_zone_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned, enriched trips with pickup and dropoff borough and zone names."""
    t = TripTables(spark, tables_dir)
    trips = enrich_trips(t.kept_trips()).select(*TARGET_NAMES)
    zones = bounded_broadcast(t.zone_lookup.select("location_id", "borough", "zone"))
    pu = zones.select(F.col("location_id").alias("PULocationID"), F.col("borough").alias("pu_borough"), F.col("zone").alias("pu_zone"))
    do = zones.select(F.col("location_id").alias("DOLocationID"), F.col("borough").alias("do_borough"), F.col("zone").alias("do_zone"))
    return trips.join(pu, "PULocationID", "left").join(do, "DOLocationID", "left").select(
        *TARGET_NAMES, "pu_borough", "pu_zone", "do_borough", "do_zone"
    )


def audit_target_derived_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stored (year, month): rows whose derived columns disagree with their times, and misplaced rows."""
    w = TripTables(spark, tables_dir).warehouse_trips
    fresh = derived_columns()
    diffs = []
    for name, expr in fresh.items():
        stored = F.col(name)
        if name == "trip_duration_minutes":
            both = stored.isNotNull() & expr.isNotNull()
            close = F.abs(stored - expr) <= F.lit(1e-9) * F.greatest(F.abs(stored), F.abs(expr))
            same = F.when(both, close).otherwise(stored.isNull() & expr.isNull())
        else:
            same = stored.eqNullSafe(expr)
        diffs.append(~same)
    mismatch = diffs[0]
    for d in diffs[1:]:
        mismatch = mismatch | d
    outside = ~F.coalesce(month_key(F.col(PICKUP)) == F.col("year") * 100 + F.col("month"), F.lit(False))
    return w.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(mismatch.cast("long")).alias("mismatched_rows"),
        F.sum(outside.cast("long")).alias("outside_month_rows"),
    )


def reconcile_landing_vs_target(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Month by month, rows the landed files would load against rows the target holds."""
    t = TripTables(spark, tables_dir)
    rows = t.all_trip_rows().select(SOURCE_FILE, PICKUP)
    period = period_from_file_name(SOURCE_FILE)
    landed = (
        rows.withColumn("period", period)
        .where(F.col("period").isNotNull())
        .groupBy("period")
        .agg(F.sum(F.coalesce(in_file_month(F.col(PICKUP), F.col(SOURCE_FILE)), F.lit(False)).cast("long")).alias("landed_kept_rows"))
    )
    target = (
        t.warehouse_trips.groupBy("year", "month")
        .agg(F.count(F.lit(1)).alias("target_rows"))
        .select(F.make_date("year", "month", F.lit(1)).alias("period"), "target_rows")
    )
    out = landed.join(target, "period", "full")
    return out.select(
        "period",
        "landed_kept_rows",
        F.coalesce("target_rows", F.lit(0)).alias("target_rows"),
        (F.coalesce("target_rows", F.lit(0)) - F.col("landed_kept_rows")).alias("difference"),
    )


def clean_name(col: str):
    """Whitespace-trimmed, NFC, title-cased-if-all-caps name; empty, N/A and Unknown become NULL."""
    v = F.trim(F.regexp_replace(nfc(F.col(col)), r"\s+", " "))
    all_caps = (F.upper(v) == v) & (F.lower(v) != v) & (v != "N/A")
    v = F.when(all_caps, F.initcap(v)).otherwise(v)
    return F.when((v == "") | F.lower(v).isin("n/a", "unknown"), F.lit(None).cast("string")).otherwise(v)


def zone_names_normalized(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The zone lookup with borough, zone and service-zone names cleaned."""
    z = TripTables(spark, tables_dir).zone_lookup
    return z.select("location_id", *[clean_name(c).alias(c) for c in ("borough", "zone", "service_zone")])


__all__ = [
    "audit_target_derived_columns",
    "conform_schema_job",
    "duplicate_trip_rows",
    "enrich_trips_job",
    "file_quality_report",
    "filter_to_file_month_job",
    "flag_value_report",
    "null_profile_by_file",
    "quarantine_misfiled_trips",
    "reconcile_landing_vs_target",
    "scan_month_files",
    "schema_drift_report",
    "transform_month_file",
    "trips_with_zone_names",
    "zone_names_normalized",
]


def transform_all_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a backfill loads: rows of both formats that the month rule keeps and the target can hold, enriched."""
    rows = TripTables(spark, tables_dir).all_trip_rows(with_reason=True)
    return to_target_rows(rows.where(F.col(REJECT_REASON).isNull()))
