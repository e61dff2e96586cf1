"""Fitting both stored formats to the target types."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from farebox.operators.conform import SchemaMismatch, conform_schema, drift_actions, split_rejects
from farebox.schema import SOURCE_COLUMNS, TRIP_FILE_NAMES

LEGACY = (
    "source_file string, VendorID bigint, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
    "passenger_count bigint, trip_distance double, RatecodeID bigint, store_and_fwd_flag string, PULocationID bigint, "
    "DOLocationID bigint, payment_type bigint, fare_amount double, extra double, mta_tax double, tip_amount double, "
    "tolls_amount double, improvement_surcharge double, total_amount double, congestion_surcharge double, Airport_fee double"
)


def _legacy_row(vendor=1, flag="N"):
    t = dt.datetime(2020, 1, 3, 8)
    return ("yellow_tripdata_2020-01.parquet", vendor, t, t, 2, 1.5, 1, flag, 10, 20, 1, 7.5, 0.5, 0.5, 1.0, 0.0, 0.3, 9.8, 2.5, None)


def test_legacy_types_and_names(spark):
    df = spark.createDataFrame([_legacy_row()], LEGACY)
    out = conform_schema(df)
    assert out.columns == TRIP_FILE_NAMES
    types = dict(out.dtypes)
    assert types["VendorID"] == "int" and types["passenger_count"] == "double" and types["airport_fee"] == "double"
    r = out.first()
    assert r["passenger_count"] == 2.0 and r["airport_fee"] is None


def test_values_that_do_not_fit_are_marked(spark):
    # Made-up rows for the test: an id past int range and a three-letter flag.
    df = spark.createDataFrame([_legacy_row(), _legacy_row(vendor=3_000_000_000), _legacy_row(flag="NO")], LEGACY)
    good, bad = split_rejects(conform_schema(df, with_reason=True))
    assert good.count() == 1
    assert sorted(r[0] for r in bad.select("reject_reason").collect()) == ["out_of_range:VendorID", "too_long:store_and_fwd_flag"]


def test_raise_mode_fails_on_bad_value(spark):
    df = spark.createDataFrame([_legacy_row(flag="NO")], LEGACY)
    with pytest.raises(Exception):
        conform_schema(df, on_violation="raise").collect()


def test_missing_and_unknown_columns_are_named(spark):
    df = spark.createDataFrame([_legacy_row()], LEGACY)
    with pytest.raises(SchemaMismatch, match="tip_amount"):
        conform_schema(df.drop("tip_amount"))
    with pytest.raises(SchemaMismatch, match="surprise"):
        conform_schema(df.withColumn("surprise", F.lit(1)))


def test_drift_actions(spark):
    df = spark.createDataFrame([_legacy_row()], LEGACY)
    acts = {r[1]: r[4] for r in drift_actions("legacy", df.schema)}
    assert acts["source_file"] == "extra"
    assert acts["VendorID"] == "cast"
    assert acts["Airport_fee"] == "rename"
    assert acts["trip_distance"] == "keep"
    acts = {r[1]: r[4] for r in drift_actions("t", df.drop("extra").schema, SOURCE_COLUMNS)}
    assert acts["extra"] == "missing"


def test_a_fraction_is_rejected_where_the_target_holds_whole_numbers(spark):
    df = spark.createDataFrame([_legacy_row()], LEGACY)
    rows = df.withColumn("PULocationID", F.lit(10.0)).union(df.withColumn("PULocationID", F.lit(10.7)))
    found = [(r["PULocationID"], r["reject_reason"]) for r in conform_schema(rows, with_reason=True).collect()]
    assert sorted(found, key=str) == [(10, None), (None, "out_of_range:PULocationID")]
