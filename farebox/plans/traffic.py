"""Where taxis are, how many are busy, and how slowly they move, from the cleaned trips.

Every report scans the trips once and adds them up per zone, hour or instant before
anything is ordered, so windows run over at most a day's hours or minutes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.functions.trips import pickup_hour, trip_seconds
from farebox.operators.quantiles import nearest_rank_percentiles
from farebox.schema import DROPOFF, PICKUP
from farebox.sources.tables import TripTables


def zone_taxi_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Departures and arrivals per zone, date and hour, and how many taxis the zone gained since midnight.

    A trip departs at its pickup and arrives at its dropoff, each in its own zone and hour;
    a NULL zone or time leaves out only that end of the trip.
    """
    ends = F.array(
        F.struct(F.col("PULocationID").alias("location_id"), F.col(PICKUP).alias("at"), F.lit(0).alias("arrived")),
        F.struct(F.col("DOLocationID").alias("location_id"), F.col(DROPOFF).alias("at"), F.lit(1).alias("arrived")),
    )
    moves = TripTables(spark, tables_dir).kept_trips().select(F.inline(ends)).where("location_id is not null and at is not null")
    hourly = moves.groupBy("location_id", F.to_date("at").alias("service_date"), F.hour("at").alias("hour")).agg(
        F.sum(1 - F.col("arrived")).alias("departures"), F.sum("arrived").alias("arrivals")
    )
    since_midnight = Window.partitionBy("location_id", "service_date").orderBy("hour")
    return hourly.withColumn("balance", F.sum(F.col("arrivals") - F.col("departures")).over(since_midnight))


def zone_congestion_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact median speed per pickup zone and hour, and how many times slower it is than in the zone's fastest hour."""
    seconds = trip_seconds()
    usable = TripTables(spark, tables_dir).kept_trips().where(F.col("PULocationID").isNotNull() & (F.col("trip_distance") > 0) & (seconds > 0))
    speeds = usable.select("PULocationID", pickup_hour().alias("hour"), (F.col("trip_distance") * 3600 / seconds).alias("speed"))
    median = nearest_rank_percentiles(speeds, ["PULocationID", "hour"], "speed", {"median_speed_mph": 0.5}, count_col="trips")
    fastest = F.max("median_speed_mph").over(Window.partitionBy("PULocationID"))
    return median.select("PULocationID", "hour", "trips", "median_speed_mph", (fastest / F.col("median_speed_mph")).alias("delay_factor"))


def peak_trips_under_way(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per date the most trips under way at once, the first instant of that, and the average over the day.

    A trip is under way from its pickup up to, but not at, its dropoff, and counts on every
    date that it touches. Trips without a dropoff after their pickup never are.
    """
    trips = TripTables(spark, tables_dir).kept_trips().where(F.col(DROPOFF) > F.col(PICKUP)).select(PICKUP, DROPOFF)
    last_instant = F.col(DROPOFF) - F.expr("interval 0.000001 second")
    days = trips.withColumn("service_date", F.explode(F.sequence(F.to_date(PICKUP), F.to_date(last_instant))))
    begin = F.greatest(F.col(PICKUP), F.col("service_date").cast("timestamp_ntz"))
    end = F.least(F.col(DROPOFF), F.date_add("service_date", 1).cast("timestamp_ntz"))
    parts = days.select("service_date", begin.alias("begin"), end.alias("end"))
    busy = (F.col("end") - F.col("begin")).cast("interval second").cast("decimal(18,6)")
    changes = F.array(
        F.struct(F.col("begin").alias("at"), F.lit(1).alias("change"), busy.alias("busy")),
        F.struct(F.col("end").alias("at"), F.lit(-1).alias("change"), F.lit(0).cast("decimal(18,6)").alias("busy")),
    )
    # Trips that last until midnight end on the next date, where nothing is left to count.
    events = parts.select("service_date", F.inline(changes)).where((F.to_date("at") == F.col("service_date")))
    instants = events.groupBy("service_date", "at").agg(F.sum("change").alias("change"), F.sum("busy").alias("busy"))

    # Peaks within each minute first, then over the minutes of the date.
    minute = F.hour("at") * 60 + F.minute("at")
    within = F.sum("change").over(Window.partitionBy("service_date", "minute").orderBy("at"))
    minutes = instants.withColumn("minute", minute).withColumn("_more", within).groupBy("service_date", "minute").agg(
        F.min(F.struct((-F.col("_more")).alias("less"), "at")).alias("peak"), F.sum("change").alias("change"), F.sum("busy").alias("busy")
    )
    before = F.sum("change").over(Window.partitionBy("service_date").orderBy("minute")) - F.col("change")
    peaks = minutes.withColumn("_peak", F.struct((F.col("peak.less") - before).alias("less"), F.col("peak.at").alias("at")))
    return peaks.groupBy("service_date").agg(F.min("_peak").alias("_peak"), F.sum("busy").alias("busy")).select(
        "service_date", (-F.col("_peak.less")).alias("peak_trips"), F.col("_peak.at").alias("peak_at"),
        (F.col("busy").cast("double") / 86400).alias("avg_trips"),
    )
