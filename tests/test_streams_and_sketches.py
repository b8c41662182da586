"""Streaming jobs end where the batch jobs are; approximate reports stay within their bounds."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from compare import multiset
from conftest import data_dir
from marginlens.operators import sketches
from marginlens.plans import batch, reports
from marginlens.streaming import jobs


def _same(a, b):
    cols = a.columns
    return multiset(cols, [tuple(r) for r in a.collect()], cols) == multiset(
        b.columns, [tuple(r) for r in b.select(*cols).collect()], cols
    )


def test_streaming_cleaning_audit_equals_batch(spark):
    base = data_dir("sf0.01")
    work = tempfile.mkdtemp(prefix="stream-audit-")
    streamed = jobs.streaming_cleaning_audit(spark, base, "margin_lines.parquet", work)
    assert _same(streamed, batch.cleaning_audit(spark, base))
    again = jobs.streaming_cleaning_audit(spark, base, "margin_lines.parquet", work)
    assert _same(again, streamed)


def test_streaming_delivery_status_equals_batch(spark):
    base = data_dir("odd")
    work = tempfile.mkdtemp(prefix="stream-delivery-")
    streamed = jobs.streaming_delivery_status(spark, base, "send_attempts.parquet", work)
    assert _same(streamed, reports.latest_delivery_status(spark, base))


def test_streaming_manager_totals_match_trend_without_late_lines(spark):
    base = data_dir("sf0.01")
    work = tempfile.mkdtemp(prefix="stream-totals-")
    streamed = jobs.streaming_manager_totals(spark, base, "margin_lines.parquet", work)
    late = batch.late_lines(spark, base).select("line_id")
    rep = batch.report(spark, base).join(late, "line_id", "left_anti")
    from marginlens.operators.summaries import manager_month_trend

    trend = manager_month_trend(rep).select("manager_email", "extract_month", "basement_opp", "attic_sales")
    assert _same(streamed.drop("dropped_late"), trend)
    dropped = batch.report(spark, base).join(late, "line_id", "left_semi").count()
    assert streamed.agg(F.sum("dropped_late")).first()[0] == dropped


def test_streaming_landing_equals_batch_landing(spark):
    base = data_dir("sf0.01")
    streamed = jobs.streaming_extract_landing(spark, base, "extract_files.parquet", tempfile.mkdtemp(prefix="sl-"))
    landed = batch.extract_landing(spark, base, tempfile.mkdtemp(prefix="bl-"))
    assert _same(streamed, landed)
    scanned = batch.extract_workbook_scan(spark, base).count()
    assert streamed.where(F.col("status") == "landed").agg(F.sum("lines")).first()[0] <= scanned


def test_landing_twice_lands_each_file_once(spark):
    base = data_dir("sf0.01")
    out = tempfile.mkdtemp(prefix="land-")
    first = {(r.path, r.status, r.lines, tuple(r.missing_required)) for r in batch.extract_landing(spark, base, out).collect()}
    second = {(r.path, r.status, r.lines, tuple(r.missing_required)) for r in batch.extract_landing(spark, base, out).collect()}
    assert first == second
    from marginlens.sources import extracts

    lines = extracts.landed_lines(spark, out)
    assert lines.count() == lines.select("line_id").distinct().count()


def test_approx_distinct_within_bounds(spark):
    rep = batch.report(spark, data_dir("sf0.01"))
    approx = {(r.extract_month, r.manager_email): (r.customers, r.items) for r in sketches.approx_distinct_customers(rep).collect()}
    exact = rep.groupBy("extract_month", "manager_email").agg(
        F.count_distinct("bill_to").alias("c"), F.count_distinct("item_no").alias("i")
    )
    for r in exact.collect():
        c, i = approx[(r.extract_month, r.manager_email)]
        for est, true in ((c, r.c), (i, r.i)):
            if true < 100:
                assert est == true
            else:
                assert abs(est - true) <= 0.1 * true


def test_approx_quantiles_within_one_rank(spark):
    rep = batch.report(spark, data_dir("sf0.01")).where(F.col("category").isin("Attic", "Basement"))
    q = sketches.approx_margin_quantiles(rep).collect()
    values = {}
    for r in rep.select("extract_month", "category", "comm_margin_ttm").collect():
        values.setdefault((r.extract_month, r.category), []).append(r.comm_margin_ttm)
    for row in q:
        vs = values[(row.extract_month, row.category)]
        n = len(vs)
        for p, v in ((0.25, row.p25), (0.5, row.p50), (0.75, row.p75), (0.9, row.p90)):
            below = sum(x < v for x in vs)
            at_most = sum(x <= v for x in vs)
            assert below <= (p + 0.01) * n and at_most >= (p - 0.01) * n
