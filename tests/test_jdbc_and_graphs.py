"""JDBC safeguards (no database needed) and graph jobs against brute force on a small built graph."""

import numpy as np
import pytest

from farebox.plans.graphs import connected_components, pagerank
from farebox.sinks.jdbc import InsecureConnection, declared_column_types, quote_identifier, require_encrypted


def test_plain_connection_is_refused():
    # Made-up server names for the test.
    with pytest.raises(InsecureConnection):
        require_encrypted("jdbc:sqlserver://db.example.test:1433;database=trips")
    assert require_encrypted("jdbc:sqlserver://db.example.test:1433;database=trips;encrypt=true")


def test_identifiers_and_declared_types():
    with pytest.raises(ValueError):
        quote_identifier("TAXI_TRIP; DROP TABLE x")
    assert quote_identifier("TAXI_TRIP") == '"TAXI_TRIP"'
    types = declared_column_types()
    assert "store_and_fwd_flag VARCHAR(1)" in types and "day_name VARCHAR(10)" in types


EDGES = [(1, 2, 3), (2, 3, 1), (3, 1, 2), (3, 3, 1), (2, 4, 5), (5, 1, 1)]  # node 4 has no outgoing trips


def test_pagerank_matches_power_iteration(spark):
    df = spark.createDataFrame(EDGES, "src int, dst int, w long")
    got = {r[0]: r[1] for r in pagerank(df, tol=1e-12).collect()}
    ids = sorted({e[0] for e in EDGES} | {e[1] for e in EDGES})
    ix = {v: i for i, v in enumerate(ids)}
    n = len(ids)
    W = np.zeros((n, n))
    for s, d, w in EDGES:
        W[ix[s], ix[d]] += w
    out = W.sum(1)
    P = np.divide(W, out[:, None], out=np.zeros_like(W), where=out[:, None] > 0)
    r = np.full(n, 1 / n)
    for _ in range(2000):
        r = 0.15 / n + 0.85 * (r @ P + r[out == 0].sum() / n)
    for v in ids:
        assert abs(got[v] - r[ix[v]]) <= 1e-9 * r[ix[v]]
    assert abs(sum(got.values()) - 1) < 1e-9


def test_components_take_the_smallest_id(spark):
    nodes = spark.createDataFrame([(i,) for i in [1, 2, 3, 7, 8, 9]], "id int")
    edges = spark.createDataFrame([(2, 3), (3, 9), (7, 8)], "a int, b int")
    got = {r[0]: r[1] for r in connected_components(nodes, edges).collect()}
    assert got == {1: 1, 2: 2, 3: 2, 9: 2, 7: 7, 8: 7}


def test_isolated_node_gets_teleport_and_dangling_share(spark):
    edges = spark.createDataFrame([(1, 2, 1), (2, 1, 1)], "src int, dst int, w long")
    nodes = spark.createDataFrame([(1,), (2,), (3,)], "id int")
    got = {r[0]: r[1] for r in pagerank(edges, nodes=nodes, tol=1e-12).collect()}
    # Node 3 has no trips out, so its rank is spread evenly; solve the 3-node fixed point.
    r3 = 0.05 / (1 - 0.85 / 3)
    assert abs(got[3] - r3) < 1e-9 and abs(sum(got.values()) - 1) < 1e-9


def test_database_jobs_refuse_plain_connections(spark):
    from farebox.sinks.jdbc import incremental_load_to_jdbc, jdbc_high_water_mark

    # Made-up server names for the test; the URL check fails before any connection.
    plain = "jdbc:sqlserver://db.example.test:1433;database=trips"
    with pytest.raises(InsecureConnection):
        jdbc_high_water_mark(spark, plain, "TAXI_TRIP", {})
    listing = spark.createDataFrame([], "file_name string, size_bytes bigint, landed_at timestamp_ntz")
    with pytest.raises(InsecureConnection):
        incremental_load_to_jdbc(spark, plain, "TAXI_TRIP", "TAXI_TRIP_LOG", {}, listing, None)
