"""Approximate and sampled jobs, checked against exact answers within their stated bounds."""

import math

from compare import duck
from conftest import data_dir
from farebox.plans import reports
from farebox.plans.oracles import kept_trips_cte, reference_sql


def test_distinct_routes_within_five_percent(spark):
    d = data_dir("sf0.01")
    exact = {(r[0], r[1]): r for r in duck(d).sql(reference_sql("distinct_routes_per_month")).fetchall()}
    got = reports.approx_distinct_routes_per_month(spark, d).collect()
    assert len(got) == len(exact)
    for r in got:
        e = exact[(r["year"], r["month"])]
        assert r["trips"] == e[2]
        assert abs(r["routes"] - e[3]) <= 0.05 * e[3]


def test_duration_quantiles_rank_error(spark):
    d = data_dir("sf0.01")
    con = duck(d)
    exact = reports.duration_percentiles_by_month(spark, d).collect()
    approx = {(r["year"], r["month"]): r for r in reports.approx_duration_quantiles(spark, d).collect()}
    assert len(exact) == len(approx)
    kept = con.sql(
        "WITH " + kept_trips_cte()
        + " SELECT year(tpep_pickup_datetime), month(tpep_pickup_datetime), dur FROM kept WHERE dur IS NOT NULL"
    ).fetchall()
    by_month = {}
    for y, m, v in kept:
        by_month.setdefault((y, m), []).append(v)
    for (y, m), vals in by_month.items():
        vals.sort()
        n = len(vals)
        a = approx[(y, m)]
        assert a["trips_with_duration"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = a[col]
            lo = sum(1 for x in vals if x < v) + 1
            hi = sum(1 for x in vals if x <= v)
            target = math.ceil(q * n)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_top_routes_are_the_busiest(spark):
    d = data_dir("sf0.01")
    top = reports.approx_top_routes(spark, d).collect()
    exact = reports.zone_flow_matrix(spark, d).select("PULocationID", "DOLocationID", "trips").collect()
    counts = sorted((r["trips"] for r in exact), reverse=True)
    n = sum(counts)
    c20 = counts[19]
    assert len(top) == 20
    listed = {(r[0], r[1]) for r in top}
    for r in exact:
        if r["trips"] > c20 + 0.002 * n:
            assert (r[0], r[1]) in listed
    ex = {(r[0], r[1]): r[2] for r in exact}
    for r in top:
        assert abs(r["est_trips"] - ex[(r[0], r[1])]) <= 0.001 * n
        assert ex[(r[0], r[1])] >= c20 - 0.002 * n


def test_sample_size_per_month(spark):
    d = data_dir("sf0.01")
    from pyspark.sql import functions as F

    sample = reports.stratified_trip_sample(spark, d)
    again = reports.stratified_trip_sample(spark, d)
    assert sorted(map(tuple, sample.collect())) == sorted(map(tuple, again.collect()))
    kept = reports.monthly_trip_summary(spark, d).select("year", "month", "trips").collect()
    got = {
        (r[0], r[1]): r[2]
        for r in sample.groupBy(F.year("tpep_pickup_datetime"), F.month("tpep_pickup_datetime")).count().collect()
    }
    for y, m, n in kept:
        k = got.get((y, m), 0)
        assert abs(k - 0.01 * n) <= 4 * math.sqrt(0.01 * 0.99 * n) + 1
