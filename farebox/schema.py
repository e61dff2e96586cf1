"""Column names and types of trip files and of the target table."""

from __future__ import annotations

from pyspark.sql import types as T

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"
SOURCE_FILE = "source_file"

# The 19 columns of a monthly trip file, with the types the target declares.
SOURCE_COLUMNS: list[tuple[str, T.DataType]] = [
    ("VendorID", T.IntegerType()),
    (PICKUP, T.TimestampNTZType()),
    (DROPOFF, T.TimestampNTZType()),
    ("passenger_count", T.DoubleType()),
    ("trip_distance", T.DoubleType()),
    ("RatecodeID", T.DoubleType()),
    ("store_and_fwd_flag", T.StringType()),
    ("PULocationID", T.IntegerType()),
    ("DOLocationID", T.IntegerType()),
    ("payment_type", T.IntegerType()),
    ("fare_amount", T.DoubleType()),
    ("extra", T.DoubleType()),
    ("mta_tax", T.DoubleType()),
    ("tip_amount", T.DoubleType()),
    ("tolls_amount", T.DoubleType()),
    ("improvement_surcharge", T.DoubleType()),
    ("total_amount", T.DoubleType()),
    ("congestion_surcharge", T.DoubleType()),
    ("airport_fee", T.DoubleType()),
]

# The 7 columns the transform derives from the two timestamps.
DERIVED_COLUMNS: list[tuple[str, T.DataType]] = [
    ("trip_duration_minutes", T.DoubleType()),
    ("year", T.IntegerType()),
    ("month", T.IntegerType()),
    ("day_of_week", T.IntegerType()),
    ("day_name", T.StringType()),
    ("month_name", T.StringType()),
    ("quarter", T.IntegerType()),
]

TARGET_COLUMNS = SOURCE_COLUMNS + DERIVED_COLUMNS

# Character limits the target declares for its text columns (VARCHAR(n)).
MAX_LENGTHS = {"store_and_fwd_flag": 1, "day_name": 10, "month_name": 10}

# Money columns that make up a trip's total, in file order.
CHARGE_COLUMNS = [
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
    "airport_fee",
]


def _struct(cols: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


SOURCE_SCHEMA = _struct(SOURCE_COLUMNS)
TARGET_SCHEMA = _struct(TARGET_COLUMNS)
TRIP_FILE_SCHEMA = _struct([(SOURCE_FILE, T.StringType())] + SOURCE_COLUMNS)

SOURCE_NAMES = [n for n, _ in SOURCE_COLUMNS]
DERIVED_NAMES = [n for n, _ in DERIVED_COLUMNS]
TARGET_NAMES = [n for n, _ in TARGET_COLUMNS]
TRIP_FILE_NAMES = [SOURCE_FILE] + SOURCE_NAMES

# Control tables of the load.
LOAD_LOG_SCHEMA = T.StructType(
    [
        T.StructField("period", T.DateType(), True),
        T.StructField("rows_loaded", T.LongType(), True),
        T.StructField("loaded_at", T.TimestampNTZType(), True),
        T.StructField("run_id", T.StringType(), True),
    ]
)
INVENTORY_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType(), True),
        T.StructField("file_name", T.StringType(), True),
        T.StructField("length", T.LongType(), True),
        T.StructField("period", T.DateType(), True),
    ]
)
QUARANTINE_SCHEMA = T.StructType(TRIP_FILE_SCHEMA.fields + [T.StructField("reject_reason", T.StringType(), True)])
