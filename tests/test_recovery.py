"""What must survive failures, second runs and late files, on small made-up months."""

import datetime as dt
import os

import pytest

from conftest import data_dir
from farebox.plans import graphs, reports
from farebox.session import run_dir
from farebox.sources.fetch import SourceError, incremental_ingest
from farebox.streaming import trips as streams
from test_ingest import BASE, name, setup
from test_streaming import _local, write_month


def test_a_file_seven_months_late_is_counted_in_full(spark):
    root = _local(run_dir(spark, "late-test"))
    count = lambda: sum(r["trips"] for r in streams.stream_trip_counts_15min(spark, root + "/l", root + "/c", root + "/ck").collect())
    write_month(root + "/l", "2022-08", [(1, 9, 0, 10, "N")])
    assert count() == 1
    write_month(root + "/l", "2022-01", [(3, 8, 5, 10, "N"), (3, 8, 5, 10, "N"), (4, 8, 5, 11, "N")])
    assert count() == 4
    assert count() == 4


def test_a_failed_month_is_not_skipped(spark):
    catalog, listing, landing, mirror = setup(spark, {"2022-01": 200, "2022-02": 200, "2022-03": 200, "2022-04": 200}, [name("2022-01")])
    missing = f"{mirror[len('file://'):]}{name('2022-03')}"
    content = open(missing, "rb").read()
    os.rename(missing, missing + ".gone")  # made-up fault: the source cannot read its file
    with pytest.raises(SourceError, match="2022-03"):
        incremental_ingest(listing, catalog, landing, source_base=BASE, mirror_base=mirror)
    assert os.listdir(landing) == [name("2022-02")]
    with open(missing, "wb") as file:
        file.write(content)
    listing = spark.createDataFrame([(name(m), 1, dt.datetime(2023, 1, 1)) for m in ("2022-01", "2022-02")], listing.schema)
    incremental_ingest(listing, catalog, landing, source_base=BASE, mirror_base=mirror)
    assert sorted(os.listdir(landing)) == [name(m) for m in ("2022-02", "2022-03", "2022-04")]


class BrokenRows:
    """Made-up source whose rows fail while they are written."""

    def __init__(self, good):
        self.good = good

    def all_rows(self):
        return self.good.all_rows().withColumn("fare_amount", reports.F.expr("CAST(raise_error('broken file') AS DOUBLE)"))


def test_a_seed_draws_the_same_rows_for_any_split(spark):
    draw = lambda: sorted(map(str, reports.stratified_trip_sample(spark, data_dir("sf0.01")).collect()))
    whole = draw()
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        assert draw() == whole and whole
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_graph_results_do_not_read_trips_again(spark):
    plan = graphs.zone_connected_components(spark, data_dir("sf0.001"))._jdf.queryExecution().toString()
    assert "trip_records" not in plan and "FileScan" not in plan
