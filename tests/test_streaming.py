"""Streams over a landing folder the test fills in two waves: a restart neither loses nor repeats a file."""

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.readwriter import DataFrameWriter

from farebox.schema import SOURCE_NAMES
from farebox.session import run_dir
from farebox.streaming import landings, trips

TYPES = [pa.int32(), pa.timestamp("us"), pa.timestamp("us"), pa.float64(), pa.float64(), pa.float64(), pa.string(),
         pa.int32(), pa.int32(), pa.int32()] + [pa.float64()] * 9


def _local(path):
    return path[len("file:"):] if path.startswith("file:") else path


def write_month(folder, month, rows):
    """Write a monthly file of made-up trips: (day, hour, minute, zone, flag) per row."""
    y, m = map(int, month.split("-"))
    cols = {n: [] for n in SOURCE_NAMES}
    for day, hour, minute, zone, flag in rows:
        t = dt.datetime(y, m, day, hour, minute)
        vals = [1, t, t + dt.timedelta(minutes=9), 1.0, 2.5, 1.0, flag, zone, 7, 1, 9.0, 0.5, 0.5, 1.0, 0.0, 0.3, 11.3, 0.0, 0.0]
        for n, v in zip(SOURCE_NAMES, vals):
            cols[n].append(v)
    table = pa.table({n: pa.array(cols[n], type=t) for n, t in zip(SOURCE_NAMES, TYPES)})
    os.makedirs(folder, exist_ok=True)
    pq.write_table(table, os.path.join(folder, f"yellow_tripdata_{month}.parquet"))


def unsorted_writes(spark, monkeypatch):
    """Paths of the writes from now on whose tasks may keep several files open, so that they sort no rows."""
    found, write = [], DataFrameWriter.parquet

    def noted(self, path, *args, **kwargs):
        if int(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")) > 1:
            found.append(path)
        return write(self, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", noted)
    return found


WAVE1 = {"2022-01": [(3, 8, 5, 10, "N"), (3, 8, 5, 10, "N"), (3, 8, 20, 11, "NO")], "2022-02": [(1, 0, 0, 10, "N")]}
WAVE2 = {"2022-03": [(5, 23, 59, 12, "Y")], "2021-12": [(31, 12, 0, 10, "N")]}


def test_stream_load_restart(spark):
    root = _local(run_dir(spark, "stream-test"))
    landing = root + "/landing"
    for m, rows in WAVE1.items():
        write_month(landing, m, rows)
    first = trips.stream_load(spark, landing, root + "/t", root + "/q", root + "/ck").count()
    assert first == 3  # the long flag is quarantined, the identical rows both stay
    for m, rows in WAVE2.items():
        write_month(landing, m, rows)
    out = trips.stream_load(spark, landing, root + "/t", root + "/q", root + "/ck")
    assert out.count() == 5  # a late, older month is loaded too
    again = trips.stream_load(spark, landing, root + "/t", root + "/q", root + "/ck")
    assert again.count() == 5
    assert spark.read.parquet(root + "/q").count() == 1


def test_stream_load_writes_months_without_sorting(spark, monkeypatch):
    root = _local(run_dir(spark, "stream-test"))
    for m, rows in WAVE1.items():
        write_month(root + "/landing", m, rows)
    found = unsorted_writes(spark, monkeypatch)
    assert trips.stream_load(spark, root + "/landing", root + "/t", root + "/q", root + "/ck").count() == 3
    assert found == [root + "/t/batch=0"]
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


def test_window_counts_restart(spark):
    root = _local(run_dir(spark, "stream-test"))
    landing = root + "/landing"
    for m, rows in WAVE1.items():
        write_month(landing, m, rows)
    trips.stream_trip_counts_15min(spark, landing, root + "/c", root + "/ck")
    write_month(landing, "2022-03", WAVE2["2022-03"])
    got = {(r[0], r[2]): r[3] for r in trips.stream_trip_counts_15min(spark, landing, root + "/c", root + "/ck").collect()}
    assert got[(dt.datetime(2022, 1, 3, 8, 0), 10)] == 2
    assert got[(dt.datetime(2022, 1, 3, 8, 15), 11)] == 1
    assert got[(dt.datetime(2022, 3, 5, 23, 45), 12)] == 1
    assert sum(got.values()) == 5


def test_dedupe_restart(spark):
    root = _local(run_dir(spark, "stream-test"))
    landing = root + "/landing"
    for m, rows in WAVE1.items():
        write_month(landing, m, rows)
    assert trips.stream_dedupe(spark, landing, root + "/d", root + "/ck").count() == 3
    write_month(landing, "2022-03", WAVE2["2022-03"])
    assert trips.stream_dedupe(spark, landing, root + "/d", root + "/ck").count() == 4


def test_gap_alerts_restart(spark):
    root = _local(run_dir(spark, "stream-test"))
    events = root + "/events"
    os.makedirs(events)
    # Made-up landing events: 2022-03 lands before 2022-02.
    landed = [("yellow_tripdata_2022-01.parquet", dt.datetime(2022, 3, 1)), ("zzz.txt", dt.datetime(2022, 3, 2)),
              ("yellow_tripdata_2022-03.parquet", dt.datetime(2022, 5, 1)), ("yellow_tripdata_2022-02.parquet", dt.datetime(2022, 5, 2))]

    def add(i):
        name, at = landed[i]
        pq.write_table(pa.table({"file_name": [name], "size_bytes": [1], "landed_at": pa.array([at], pa.timestamp("us"))}),
                       os.path.join(events, f"event-{i:03d}.parquet"))
        t = 1_600_000_000 + i
        os.utime(os.path.join(events, f"event-{i:03d}.parquet"), (t, t))

    for i in range(3):
        add(i)
    first = landings.stream_landing_gap_alerts(spark, events, root + "/o", root + "/ck").collect()
    assert [(r["file_name"], r["missing_period"]) for r in first] == [("yellow_tripdata_2022-03.parquet", dt.date(2022, 2, 1))]
    add(3)
    again = landings.stream_landing_gap_alerts(spark, events, root + "/o", root + "/ck").collect()
    assert len(again) == 1


def test_stray_files_do_not_stop_a_stream(spark):
    root = _local(run_dir(spark, "stream-test"))
    write_month(root + "/landing", "2022-01", WAVE1["2022-01"])
    # Made-up strays: a file of another trip kind, an upper-case name and one that is no Parquet file.
    pq.write_table(pa.table({"lpep_pickup_datetime": [1]}), root + "/landing/green_tripdata_2022-01.parquet")
    pq.write_table(pa.table({"x": [1]}), root + "/landing/YELLOW_TRIPDATA_2022-02.parquet")
    with open(root + "/landing/yellow_tripdata_2022-1.parquet", "w") as file:
        file.write("not a trip file")
    run = lambda: trips.stream_load(spark, root + "/landing", root + "/t", root + "/q", root + "/ck").count()
    assert run() == 2
    write_month(root + "/landing", "2022-03", WAVE2["2022-03"])
    assert run() == 3


def test_the_first_landing_alerts_once_an_earlier_month_lands(spark):
    root = _local(run_dir(spark, "stream-test"))
    events = root + "/events"
    os.makedirs(events)
    found = []
    # Made-up landings: February, then January, then December, each before its predecessor.
    for i, month in enumerate(["2022-02", "2022-01", "2021-12", "2022-03"]):
        at = dt.datetime(2022, 5, 1 + i)
        event = pa.table({"file_name": [f"yellow_tripdata_{month}.parquet"], "size_bytes": [1], "landed_at": pa.array([at], pa.timestamp("us"))})
        pq.write_table(event, f"{events}/event-{i}.parquet")
        alerts = landings.stream_landing_gap_alerts(spark, events, root + "/o", root + "/ck").collect()
        found.append(sorted(f"{r['period']:%Y-%m}" for r in alerts))
    assert found == [[], ["2022-02"], ["2022-01", "2022-02"], ["2022-01", "2022-02"]]
