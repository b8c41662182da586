"""Workbooks: cells survive a round trip, the scan reads a hand-written file, positions ignore partitioning."""

from __future__ import annotations

import datetime as dt

import pyarrow as pa
from pyspark.sql import functions as F
from marginlens.operators.ordering import with_positions
from marginlens.sources import headers


def test_roles_of_headers_can_be_set(spark):
    cells = spark.createDataFrame([("f", 1, "Shopper"), ("f", 2, "Opp to Floor"), ("g", 1, "Shopper")], "source_file string, col_pos int, header string")
    roles = spark.createDataFrame([("Shopper", "none")], "header string, role string")
    found = {(r.source_file, r.col_pos): r.role for r in headers.header_roles(cells, roles).collect()}
    assert found == {("f", 1): "none", ("f", 2): "opp", ("g", 1): "none"}
    assert {r.role for r in headers.header_roles(cells).collect()} == {"opp"}
    assert {r.source_file: r.has_measures for r in headers.schema_check(cells, roles=roles).collect()} == {"f": True, "g": False}


def test_positions_do_not_depend_on_partitioning(spark):
    # one hot group holds most rows, so it is split over several range partitions
    rows = [("hot" if i % 10 else f"g{i % 7}", i, (i * 37) % 101) for i in range(5000)]
    df = spark.createDataFrame(rows, "g string, id bigint, v bigint")
    order = [F.col("v").desc(), F.col("id").asc()]
    a = {(r.g, r.id): r.row_pos for r in with_positions(df, ["g"], order, partitions=13).collect()}
    b = {(r.g, r.id): r.row_pos for r in with_positions(df.repartition(3), ["g"], order, partitions=2).collect()}
    assert a == b
    expected = {}
    for g in {k[0] for k in a}:
        members = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[2], r[1]))
        expected.update({(g, r[1]): i + 1 for i, r in enumerate(members)})
    assert a == expected
