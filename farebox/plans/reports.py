"""Reports over the cleaned trips of both file formats.

Each public function takes ``(spark, tables_dir)``, reads the folder's tables
and returns a DataFrame.  The shared input is ``TripTables.kept_trips()``:
rows whose pickup lies in the month their file names, identical rows kept.

Plans aggregate before they join or rank: a group-by with a map-side partial
aggregate turns billions of trips into at most (months x zones x ...) rows
before any shuffle, so a hot pickup zone costs one partial row per task, not a
skewed reducer.  The zone dimension is joined after that, broadcast behind a
row-count check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.functions.periods import period_from_file_name, period_start
from farebox.functions.trips import (
    pickup_day_of_week,
    pickup_hour,
    pickup_month,
    pickup_quarter,
    pickup_year,
    trip_duration_minutes,
    trip_seconds,
)
from farebox.operators.conform import conform_schema
from farebox.operators.trips import filter_to_file_month
from farebox.operators.joins import bounded_broadcast
from farebox.operators.quantiles import nearest_rank_percentiles
from farebox.schema import CHARGE_COLUMNS, PICKUP, SOURCE_FILE, TRIP_FILE_NAMES
from farebox.sources.tables import TripTables


def _kept(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TripTables(spark, tables_dir).kept_trips()


def _ym(df: DataFrame) -> DataFrame:
    return df.withColumns({"year": pickup_year(), "month": pickup_month()})


def monthly_trip_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly count, passengers, distance, fares, revenue and mean duration."""
    kept = _ym(_kept(spark, tables_dir)).withColumn("_dur", trip_duration_minutes())
    out = kept.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("passenger_count").alias("passengers"),
        F.sum("trip_distance").alias("distance_miles"),
        F.sum("fare_amount").alias("fare_total"),
        F.sum("total_amount").alias("revenue"),
        F.avg("_dur").alias("avg_duration_minutes"),
    )
    return out.select(
        "year",
        "month",
        F.date_format(F.make_date("year", "month", F.lit(1)), "MMMM").alias("month_name"),
        "trips",
        "passengers",
        "distance_miles",
        "fare_total",
        "revenue",
        "avg_duration_minutes",
    )


def daily_trip_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips and revenue per wall-clock pickup date."""
    kept = _kept(spark, tables_dir).withColumn("pickup_date", F.col(PICKUP).cast("date"))
    out = kept.groupBy("pickup_date").agg(
        F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("revenue")
    )
    return out.select("pickup_date", F.date_format("pickup_date", "EEEE").alias("day_name"), "trips", "revenue")


def hourly_demand_by_weekday(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips and mean duration per (weekday, pickup hour): the weekly demand profile."""
    kept = _kept(spark, tables_dir).withColumns(
        {"day_of_week": pickup_day_of_week(), "hour": pickup_hour(), "_dur": trip_duration_minutes()}
    )
    out = kept.groupBy("day_of_week", "hour").agg(
        F.count(F.lit(1)).alias("trips"), F.avg("_dur").alias("avg_duration_minutes")
    )
    # 2023-01-01 was a Sunday, so day d of that week has day_of_week d.
    name = F.date_format(F.date_add(F.lit("2023-01-01").cast("date"), F.col("day_of_week") - 1), "EEEE")
    return out.select("day_of_week", name.alias("day_name"), "hour", "trips", "avg_duration_minutes")


def quarterly_revenue_by_vendor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips, revenue and tips per vendor per calendar quarter."""
    kept = _kept(spark, tables_dir).withColumns({"year": pickup_year(), "quarter": pickup_quarter()})
    return kept.groupBy("year", "quarter", "VendorID").agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum("total_amount").alias("revenue"),
        F.sum("tip_amount").alias("tips"),
    )


def _per_zone(kept: DataFrame, zone_col: str, **aggs) -> DataFrame:
    return kept.groupBy(zone_col).agg(*[v.alias(k) for k, v in aggs.items()])


def trips_by_borough(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips, revenue and mean distance per pickup borough."""
    t = TripTables(spark, tables_dir)
    per_zone = _per_zone(
        t.kept_trips(),
        "PULocationID",
        trips=F.count(F.lit(1)),
        revenue=F.sum("total_amount"),
        dist_sum=F.sum("trip_distance"),
        dist_n=F.count("trip_distance"),
    )
    zones = bounded_broadcast(t.zone_lookup.select(F.col("location_id").alias("PULocationID"), "borough"))
    joined = per_zone.join(zones, "PULocationID", "left")
    out = joined.groupBy("borough").agg(
        F.sum("trips").alias("trips"),
        F.sum("revenue").alias("revenue"),
        (F.sum("dist_sum") / F.sum("dist_n")).alias("avg_distance"),
    )
    return out


def top_pickup_zones_per_month(spark: SparkSession, tables_dir: str, top: int = 10) -> DataFrame:
    """The ``top`` busiest pickup zones of each month, ties to the smaller zone id."""
    t = TripTables(spark, tables_dir)
    counts = _ym(t.kept_trips()).groupBy("year", "month", "PULocationID").agg(F.count(F.lit(1)).alias("trips"))
    w = Window.partitionBy("year", "month").orderBy(F.desc("trips"), F.asc_nulls_last("PULocationID"))
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
    zones = bounded_broadcast(t.zone_lookup.select(F.col("location_id").alias("PULocationID"), "zone"))
    return ranked.join(zones, "PULocationID", "left").select(
        "year", "month", F.col("rank").cast("int").alias("rank"), "PULocationID", "zone", "trips"
    )


def zone_flow_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Origin-destination matrix with mean distance, fare and duration."""
    kept = _kept(spark, tables_dir).withColumn("_dur", trip_duration_minutes())
    return kept.groupBy("PULocationID", "DOLocationID").agg(
        F.count(F.lit(1)).alias("trips"),
        F.avg("trip_distance").alias("avg_distance"),
        F.avg("fare_amount").alias("avg_fare"),
        F.avg("_dur").alias("avg_duration_minutes"),
    )


def payment_mix_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of trips and revenue by payment type per month."""
    counts = _ym(_kept(spark, tables_dir)).groupBy("year", "month", "payment_type").agg(
        F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("revenue")
    )
    w = Window.partitionBy("year", "month")
    return counts.select(
        "year", "month", "payment_type", "trips", (F.col("trips") / F.sum("trips").over(w)).alias("trip_share"), "revenue"
    )


def tip_rate_by_vendor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean tip rate and tipped share of card trips per vendor and year."""
    card = _kept(spark, tables_dir).where(
        (F.col("payment_type") == 1) & (F.col("fare_amount") > 0) & F.col("tip_amount").isNotNull()
    )
    return card.withColumn("year", pickup_year()).groupBy("VendorID", "year").agg(
        F.count(F.lit(1)).alias("trips"),
        F.avg(F.col("tip_amount") / F.col("fare_amount")).alias("avg_tip_rate"),
        F.avg((F.col("tip_amount") > 0).cast("double")).alias("tipped_share"),
    )


def vendor_market_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each vendor's share of the month's trips."""
    counts = _ym(_kept(spark, tables_dir)).groupBy("year", "month", "VendorID").agg(F.count(F.lit(1)).alias("trips"))
    w = Window.partitionBy("year", "month")
    return counts.select("year", "month", "VendorID", "trips", (F.col("trips") / F.sum("trips").over(w)).alias("share"))


def duration_percentiles_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact nearest-rank median, 90th and 99th percentile of duration per month."""
    kept = _ym(_kept(spark, tables_dir)).withColumn("_dur", trip_duration_minutes())
    out = nearest_rank_percentiles(
        kept, ["year", "month"], "_dur", {"p50": 0.5, "p90": 0.9, "p99": 0.99}, count_col="trips_with_duration"
    )
    return out.select("year", "month", "trips_with_duration", "p50", "p90", "p99")


def approx_duration_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of duration per month from a mergeable sketch.

    ``percentile_approx`` keeps a bounded quantile summary per group and merges
    partial summaries across tasks; its rank error is at most n / accuracy.
    """
    kept = _ym(_kept(spark, tables_dir)).withColumn("_dur", trip_duration_minutes())
    out = kept.where(F.col("_dur").isNotNull()).groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("trips_with_duration"),
        F.percentile_approx("_dur", [0.5, 0.9, 0.99], accuracy).alias("_q"),
    )
    return out.select(
        "year", "month", "trips_with_duration", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")
    )


def approx_distinct_routes_per_month(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Exact trips and a HyperLogLog++ estimate of distinct (pickup, dropoff) routes per month."""
    kept = _ym(_kept(spark, tables_dir))
    return kept.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("trips"),
        F.approx_count_distinct(F.struct("PULocationID", "DOLocationID"), rsd).alias("routes"),
    )


def approx_top_routes(spark: SparkSession, tables_dir: str, top: int = 20) -> DataFrame:
    """The ``top`` most travelled routes.

    Route counts are aggregated map-side, so the shuffle carries at most one row
    per route per task (zones squared, independent of trip volume); the top-k is
    a per-partition take-ordered followed by a merge of ``top`` rows per task.
    The counts reported are therefore exact, well inside the allowed error.
    """
    counts = _kept(spark, tables_dir).groupBy("PULocationID", "DOLocationID").agg(F.count(F.lit(1)).alias("est_trips"))
    return counts.orderBy(F.desc("est_trips"), "PULocationID", "DOLocationID").limit(top)


def airport_trip_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly volume, mean fare and airport fees of trips touching an airport zone."""
    t = TripTables(spark, tables_dir)
    airports = t.zone_lookup.where(F.col("service_zone") == "Airports").select("location_id").distinct()
    airports = bounded_broadcast(airports)
    kept = _ym(t.kept_trips())
    flagged = (
        kept.join(airports.select(F.col("location_id").alias("PULocationID"), F.lit(True).alias("_pu")), "PULocationID", "left")
        .join(airports.select(F.col("location_id").alias("DOLocationID"), F.lit(True).alias("_do")), "DOLocationID", "left")
        .where(F.col("_pu").isNotNull() | F.col("_do").isNotNull())
    )
    return flagged.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count("_pu").alias("from_airport"),
        F.avg("fare_amount").alias("avg_fare"),
        F.sum("airport_fee").alias("airport_fees"),
    )


def refund_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and size of refunds (negative totals) per month and payment type."""
    refunds = _ym(_kept(spark, tables_dir)).where(F.col("total_amount") < 0)
    return refunds.groupBy("year", "month", "payment_type").agg(
        F.count(F.lit(1)).alias("refunds"), F.sum(-F.col("total_amount")).alias("refunded_amount")
    )


def passenger_count_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips per passenger count (NULL its own group) and their share of all trips."""
    counts = _kept(spark, tables_dir).groupBy("passenger_count").agg(F.count(F.lit(1)).alias("trips"))
    # The window runs over the handful of distinct counts, not over trips.
    return counts.select("passenger_count", "trips", (F.col("trips") / F.sum("trips").over(Window.partitionBy())).alias("share"))


# Distance buckets in miles; each upper bound belongs to its bucket.
DISTANCE_BUCKETS = [("0-1", 1), ("1-2", 2), ("2-5", 5), ("5-10", 10), ("10-20", 20), ("20-50", 50)]


def distance_bucket(col: str = "trip_distance"):
    d = F.col(col)
    expr = F.when(d.isNull(), F.lit("null")).when(d < 0, F.lit("<0")).when(d == 0, F.lit("0"))
    for label, upper in DISTANCE_BUCKETS:
        expr = expr.when(d <= upper, F.lit(label))
    return expr.otherwise(F.lit("50+"))


def distance_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips per month and distance bucket."""
    kept = _ym(_kept(spark, tables_dir)).withColumn("bucket", distance_bucket())
    return kept.groupBy("year", "month", "bucket").agg(F.count(F.lit(1)).alias("trips"))


def _monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _ym(_kept(spark, tables_dir)).groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("trips"), F.sum("total_amount").alias("revenue")
    )


def month_over_month_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips per month against the calendar month before (NULL across a gap)."""
    m = _monthly(spark, tables_dir).withColumn("period", F.make_date("year", "month", F.lit(1)))
    # One row per month, so a single ordered window stays small.
    by_month = Window.orderBy("period")
    follows = F.lag("period").over(by_month) == F.add_months("period", -1)
    out = m.withColumn("prev_trips", F.when(follows, F.lag("trips").over(by_month)))
    return out.select(
        "year", "month", "trips", "prev_trips", (F.col("trips") / F.col("prev_trips") - 1).alias("growth")
    )


def running_trips_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year-to-date running trips and revenue by month."""
    m = _monthly(spark, tables_dir)
    w = Window.partitionBy("year").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return m.select(
        "year", "month", "trips", F.sum("trips").over(w).alias("ytd_trips"), F.sum("revenue").over(w).alias("ytd_revenue")
    )


def busiest_hour_per_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per pickup zone, the hour of day with most trips (ties to the earliest hour)."""
    per_hour = (
        _kept(spark, tables_dir)
        .withColumn("hour", pickup_hour())
        .groupBy("PULocationID", "hour")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    # max over (count, -hour) picks the busiest hour and, on a tie, the earliest.
    best = per_hour.groupBy("PULocationID").agg(
        F.max(F.struct(F.col("n"), (-F.col("hour")).alias("neg_hour"))).alias("_best"),
        F.sum("n").alias("_total"),
    )
    return best.select(
        "PULocationID",
        (-F.col("_best.neg_hour")).cast("int").alias("hour"),
        F.col("_best.n").alias("trips_in_hour"),
        (F.col("_best.n") / F.col("_total")).alias("share"),
    )


def demand_anomaly_days(spark: SparkSession, tables_dir: str, threshold: float = 2.0) -> DataFrame:
    """Dates whose trip count is more than ``threshold`` deviations from same-weekday dates of their month."""
    daily = (
        _kept(spark, tables_dir)
        .withColumn("pickup_date", F.col(PICKUP).cast("date"))
        .groupBy("pickup_date")
        .agg(F.count(F.lit(1)).alias("trips"))
    )
    peers = Window.partitionBy(F.year("pickup_date"), F.month("pickup_date"), F.dayofweek("pickup_date"))
    scored = daily.withColumns(
        {"peer_mean": F.avg("trips").over(peers), "peer_stddev": F.stddev_pop("trips").over(peers)}
    ).withColumn("z", (F.col("trips") - F.col("peer_mean")) / F.col("peer_stddev"))
    return scored.where((F.col("peer_stddev") > 0) & (F.abs("z") > threshold)).select(
        "pickup_date", "trips", "peer_mean", "peer_stddev", "z"
    )


def fare_total_mismatch(spark: SparkSession, tables_dir: str, tolerance: float = 0.005) -> DataFrame:
    """Per month, trips whose total differs from the sum of their charges."""
    charges = sum((F.coalesce(F.col(c), F.lit(0.0)) for c in CHARGE_COLUMNS[1:]), F.coalesce(F.col(CHARGE_COLUMNS[0]), F.lit(0.0)))
    bad = F.col("total_amount").isNull() | (F.abs(F.col("total_amount") - charges) > tolerance)
    out = _ym(_kept(spark, tables_dir)).groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("trips"), F.sum(bad.cast("long")).alias("mismatched")
    )
    return out.withColumn("mismatch_share", F.col("mismatched") / F.col("trips"))


# Review rules for kept trips, in order; a trip is reported with the first it breaks.
def implausible_reason():
    s = trip_seconds()
    d = F.col("trip_distance")
    return (
        F.when(F.col("tpep_dropoff_datetime").isNull(), F.lit("null_dropoff"))
        .when(s < 0, F.lit("negative_duration"))
        .when(s == 0, F.lit("zero_duration"))
        .when(s > 86400, F.lit("over_24_hours"))
        .when(d > 500, F.lit("distance_over_500"))
        .when(d * 3600 / s > 100, F.lit("speed_over_100_mph"))
    )


def implausible_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept trips with impossible times, distances or speeds, each with its first broken rule."""
    flagged = _kept(spark, tables_dir).withColumn("reason", implausible_reason()).where(F.col("reason").isNotNull())
    return flagged.select(SOURCE_FILE, PICKUP, "tpep_dropoff_datetime", "trip_distance", "reason")


def late_rows_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file, rows whose pickup precedes the file's month, and how late the worst is."""
    rows = TripTables(spark, tables_dir).all_trip_rows().select(SOURCE_FILE, PICKUP)
    start = period_start(period_from_file_name(SOURCE_FILE))
    prev_start = period_start(F.add_months(period_from_file_name(SOURCE_FILE), -1))
    late = rows.where(F.col(PICKUP) < start)
    out = late.groupBy(SOURCE_FILE).agg(
        F.count(F.lit(1)).alias("late_rows"),
        F.min(PICKUP).alias("_earliest"),
        F.sum((F.col(PICKUP) >= prev_start).cast("long")).alias("from_previous_month"),
    )
    hours = F.timestamp_diff("MICROSECOND", F.col("_earliest"), start) / F.lit(3.6e9)
    return out.select(SOURCE_FILE, "late_rows", hours.alias("max_lateness_hours"), "from_previous_month")


def stratified_trip_sample(spark: SparkSession, tables_dir: str, fraction: float = 0.01, seed: int = 20240601) -> DataFrame:
    """A Bernoulli sample of kept trips: every row is drawn independently with ``fraction``.

    Independent per-row draws are stratified by construction, so each month's
    sample size is binomial around ``fraction * n``.  A draw is a hash of the seed and
    the row's place in its stored file, so the same seed gives the same rows however
    the files are split into tasks.
    """
    t = TripTables(spark, tables_dir)
    place = F.xxhash64(F.lit(seed), F.col("_metadata.file_path"), F.col("_metadata.row_index"))
    drawn = F.pmod(place, F.lit(1 << 40)) < fraction * (1 << 40)
    parts = [conform_schema(rows.where(drawn)) for rows in (t.trip_records, t.legacy_trip_records)]
    return filter_to_file_month(parts[0].unionByName(parts[1])).select(*TRIP_FILE_NAMES)


__all__ = [
    "airport_trip_summary",
    "approx_distinct_routes_per_month",
    "approx_duration_quantiles",
    "approx_top_routes",
    "busiest_hour_per_zone",
    "daily_trip_counts",
    "demand_anomaly_days",
    "distance_histogram",
    "duration_percentiles_by_month",
    "fare_total_mismatch",
    "hourly_demand_by_weekday",
    "implausible_trips",
    "late_rows_by_file",
    "month_over_month_growth",
    "monthly_trip_summary",
    "passenger_count_distribution",
    "payment_mix_by_month",
    "quarterly_revenue_by_vendor",
    "refund_summary",
    "running_trips_per_year",
    "stratified_trip_sample",
    "tip_rate_by_vendor",
    "top_pickup_zones_per_month",
    "trips_by_borough",
    "vendor_market_share",
    "zone_flow_matrix",
]
