"""Properties checked on generated inputs."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from farebox.operators.trips import filter_to_file_month, misfiled_trips
from farebox.plans.control import unbroken_run

MONTHS = [dt.date(2021 + i // 12, i % 12 + 1, 1) for i in range(36)]


def walk(landed: set, start):
    """Month by month from the start while the month has landed."""
    out = []
    p = start
    while p in landed:
        out.append(p)
        p = dt.date(p.year + p.month // 12, p.month % 12 + 1, 1)
    return out


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(landed=st.sets(st.sampled_from(MONTHS), max_size=20), start=st.sampled_from(MONTHS))
def test_unbroken_run_equals_a_walk(spark, landed, start):
    periods = spark.createDataFrame([(p,) for p in sorted(landed)], "period date")
    got = sorted(r["period"] for r in unbroken_run(periods, start).collect())
    assert got == walk(landed, start)


NAMES = st.sampled_from(
    ["yellow_tripdata_2022-01.parquet", "yellow_tripdata_2022-02.parquet", "yellow_tripdata_2022-13.parquet", "zzz.txt"]
)
TIMES = st.one_of(
    st.none(), st.datetimes(min_value=dt.datetime(2021, 12, 25), max_value=dt.datetime(2022, 3, 5))
)


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(st.tuples(NAMES, TIMES), max_size=30))
def test_kept_and_dropped_partition_the_input(spark, rows):
    df = spark.createDataFrame(rows, "source_file string, tpep_pickup_datetime timestamp_ntz")
    kept = sorted(map(tuple, filter_to_file_month(df).collect()), key=repr)
    dropped = misfiled_trips(df).select("source_file", "tpep_pickup_datetime").collect()
    assert len(kept) + len(dropped) == len(rows)
    for name, t in kept:
        y, m = int(name[16:20]), int(name[21:23])
        assert (t.year, t.month) == (y, m)
    assert sorted(map(tuple, kept + [tuple(r) for r in dropped]), key=repr) == sorted(rows, key=repr)


VALUES = st.one_of(
    st.integers(min_value=-5000, max_value=5000).map(lambda s: s / 60.0),
    st.sampled_from([0.0, -0.0, 1e9, -1e9, 1 / 60, 0.5]),
)
