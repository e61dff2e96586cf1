"""Scalar column functions: golden rows, edge rows and file-name periods."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from farebox.functions import (
    derived_columns,
    next_period,
    period_file_name,
    period_file_url,
    period_from_file_name,
)
from farebox.operators.trips import filter_to_file_month

TS = dt.datetime

# The five sample rows published with the pipeline, with their derived columns.
GOLDEN = [
    (TS(2022, 1, 1, 0, 35, 40), TS(2022, 1, 1, 0, 53, 29), 17.816666666666666),
    (TS(2022, 1, 1, 0, 33, 43), TS(2022, 1, 1, 0, 42, 7), 8.4),
    (TS(2022, 1, 1, 0, 53, 21), TS(2022, 1, 1, 1, 2, 19), 8.966666666666667),
    (TS(2022, 1, 1, 0, 25, 21), TS(2022, 1, 1, 0, 35, 23), 10.033333333333333),
    (TS(2022, 1, 1, 0, 36, 48), TS(2022, 1, 1, 1, 14, 20), 37.53333333333333),
]


def _frame(spark, rows, file_name="yellow_tripdata_2022-01.parquet"):
    return spark.createDataFrame(
        [(file_name, a, b) for a, b in rows],
        "source_file string, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz",
    )


def test_golden_rows(spark):
    df = _frame(spark, [(a, b) for a, b, _ in GOLDEN]).withColumns(derived_columns())
    got = [tuple(r)[3:] for r in df.collect()]
    want = [(d, 2022, 1, 7, "Saturday", "January", 1) for _, _, d in GOLDEN]
    assert got == want


# (file, pickup, dropoff, kept, seconds, day_of_week, quarter)
EDGES = [
    ("2022-01", TS(2022, 1, 1), TS(2022, 1, 1), True, 0, 7, 1),
    ("2022-01", TS(2022, 1, 31, 23, 59, 59, 999999), TS(2022, 2, 1, 0, 10), True, 601, 2, 1),
    ("2022-01", TS(2022, 2, 1), TS(2022, 2, 1, 0, 5), False, None, None, None),
    ("2022-01", TS(2021, 12, 31, 23, 59, 59), TS(2022, 1, 1, 0, 5), False, None, None, None),
    ("2022-01", TS(2009, 1, 15, 10), TS(2009, 1, 15, 10, 5), False, None, None, None),
    ("2022-01", None, TS(2022, 1, 2, 10), False, None, None, None),
    ("2022-01", TS(2022, 1, 2, 10), None, True, None, 1, 1),
    ("2022-04", TS(2022, 4, 1, 10), TS(2022, 4, 1, 9, 58, 30), True, -90, 6, 2),
    ("2022-01", TS(2022, 1, 1, 0, 0, 0, 900000), TS(2022, 1, 1, 0, 0, 1, 100000), True, 1, 7, 1),
    ("2020-02", TS(2020, 2, 29, 23, 50), TS(2020, 3, 1, 0, 10), True, 1200, 7, 1),
    ("2022-03", TS(2022, 3, 13, 1, 50), TS(2022, 3, 13, 3, 10), True, 4800, 1, 1),
    ("2022-11", TS(2022, 11, 6, 1, 50), TS(2022, 11, 6, 1, 10), True, -2400, 1, 4),
]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_edge_rows_under_two_clocks(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        rows = [(f"yellow_tripdata_{p}.parquet", a, b) for p, a, b, *_ in EDGES]
        df = spark.createDataFrame(
            rows, "source_file string, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz"
        )
        kept = filter_to_file_month(df).withColumns(derived_columns()).collect()
        want = [(e[1], e[2]) for e in EDGES if e[3]]
        assert sorted((r[1], r[2]) for r in kept if r[1]) == sorted(want)
        by_key = {(r[1], r[2]): r for r in kept}
        for _, a, b, keep, secs, dow, q in EDGES:
            if not keep:
                continue
            r = by_key[(a, b)]
            assert r["trip_duration_minutes"] == (None if secs is None else secs / 60)
            assert r["day_of_week"] == dow and r["quarter"] == q
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_identical_rows_and_negative_fares_stay(spark):
    row = ("yellow_tripdata_2022-01.parquet", TS(2022, 1, 5), TS(2022, 1, 5, 0, 10), -5.0)
    df = spark.createDataFrame(
        [row, row], "source_file string, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, fare_amount double"
    )
    assert filter_to_file_month(df).count() == 2


NAMES = [
    ("yellow_tripdata_2022-01.parquet", dt.date(2022, 1, 1)),
    ("yellow_tripdata_2021-12.parquet", dt.date(2021, 12, 1)),
    ("yellow_tripdata_2021-13.parquet", None),
    ("yellow_tripdata_2019-1.parquet", None),
    ("YELLOW_TRIPDATA_2022-06.PARQUET", None),
    ("green_tripdata_2022-01.parquet", None),
    ("yellow_tripdata_2023-05.parquet.tmp", None),
    ("backup/yellow_tripdata_2021-02.parquet", None),
    ("_SUCCESS", None),
    ("zzz.txt", None),
    (None, None),
]


def test_period_from_file_name(spark):
    df = spark.createDataFrame([(n,) for n, _ in NAMES], "name string")
    got = [r[0] for r in df.select(period_from_file_name("name")).collect()]
    assert got == [p for _, p in NAMES]


def test_next_period_file_name_and_url(spark):
    df = spark.createDataFrame(
        [(TS(2021, 12, 31, 23, 59),), (TS(2022, 1, 9),), (None,)], "ts timestamp_ntz"
    )
    start = F.make_date(F.lit(2022), F.lit(1), F.lit(1))
    out = df.select(next_period("ts", start).alias("p")).select(
        "p", period_file_name("p").alias("f"), period_file_url("https://host/monthly/", period_file_name("p")).alias("u")
    ).collect()
    assert [r["p"] for r in out] == [dt.date(2022, 1, 1), dt.date(2022, 2, 1), dt.date(2022, 1, 1)]
    assert out[1]["f"] == "yellow_tripdata_2022-02.parquet"
    assert out[1]["u"] == "https://host/monthly/yellow_tripdata_2022-02.parquet"


def test_transform_month_file_names_and_empty_months(spark):
    from conftest import data_dir

    from farebox.plans.quality import transform_month_file

    d = data_dir("sf0.001")
    for bad in ["yellow_tripdata_2022-13.parquet", "YELLOW_TRIPDATA_2022-01.PARQUET", "zzz.txt"]:
        with pytest.raises(ValueError):
            transform_month_file(spark, d, bad)
    # A month with no landed rows gives no rows, not an error.
    assert transform_month_file(spark, d, "yellow_tripdata_2030-01.parquet").count() == 0
    legacy = transform_month_file(spark, d, "yellow_tripdata_2020-01.parquet")
    assert legacy.count() > 0 and dict(legacy.dtypes)["VendorID"] == "int" and len(legacy.columns) == 26
