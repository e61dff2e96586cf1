"""Plan shape: the month rule and enrichment stay inside codegen with no shuffle."""

from farebox.operators.trips import to_target_rows
from farebox.sources.tables import TripTables

from conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_filter_and_enrich_have_no_exchange_or_python(spark):
    t = TripTables(spark, data_dir("sf0.001"))
    plan = _plan(to_target_rows(t.all_trip_rows()))
    assert "Exchange" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "WholeStageCodegen" in plan or "*(" in plan


def test_scan_reads_only_needed_columns(spark):
    from pyspark.sql import functions as F

    t = TripTables(spark, data_dir("sf0.001"))
    df = t.kept_trips().groupBy("VendorID").agg(F.count(F.lit(1)))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "fare_amount" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_broadcast_only_within_the_bound(spark):
    from farebox.operators.joins import bounded_broadcast

    small = spark.range(10).withColumnRenamed("id", "k")
    big = spark.range(1000).withColumnRenamed("id", "k")
    facts = spark.range(100000).withColumnRenamed("id", "k")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        hinted = facts.join(bounded_broadcast(small, max_rows=100), "k")
        plain = facts.join(bounded_broadcast(big, max_rows=100), "k")
        assert "BroadcastHashJoin" in _plan(hinted)
        assert "BroadcastHashJoin" not in _plan(plain)
        assert plain.count() == 1000 and hinted.count() == 10
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
