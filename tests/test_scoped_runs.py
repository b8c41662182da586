"""Scoped runs in one job agree with one-scope runs."""

from __future__ import annotations

from pyspark.sql import functions as F

from conftest import data_dir
from marginlens.plans import batch, reports


def test_scoped_runs_match_single_scope_outbox(spark):
    base = data_dir("sf0.01")
    runs = reports.rvp_scoped_runs(spark, base)
    scope = runs.orderBy(F.desc("managers")).first().rvp_scope
    mine = {r.extract_month: r for r in runs.where(F.col("rvp_scope") == scope).collect()}
    box = reports.manager_outbox(spark, base, rvp_scope=scope)
    counts = box.groupBy("extract_month").agg(
        F.count(F.lit(1)).alias("managers"),
        F.count_if(F.col("status") == "ready").alias("ready"),
        F.count_if(F.col("status") == "ambiguous_name").alias("ambiguous"),
    ).collect()
    assert counts
    for c in counts:
        r = mine[c.extract_month]
        assert (r.managers, r.ready, r.ambiguous) == (c.managers, c.ready, c.ambiguous)
    kept = batch.report(spark, base, scope).groupBy("extract_month").count().collect()
    assert {k.extract_month: k["count"] for k in kept} == {m: r.lines_kept for m, r in mine.items()}
