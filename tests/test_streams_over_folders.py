"""Streams over a table stored as a folder of part files, and re-issued extracts that keep no line."""

from __future__ import annotations

from pyspark.sql import functions as F

from marginlens.plans import batch, reports
from marginlens.streaming import jobs
from conftest import data_dir


def test_streams_read_a_folder_and_follow_a_reissue(spark, tmp_path):
    lines = spark.read.parquet(f"{data_dir('sf0.001')}/margin_lines.parquet")
    first = lines.where(F.col("source_file").endswith("_v1.xlsx")).select("source_file").first()[0]
    mine = lines.where(F.col("source_file") == first)
    # Made up for the test: the next version of one file, whose lines are all of category Others.
    newer = mine.withColumns({
        "line_id": F.col("line_id") + 10**15, "category": F.lit("Others"),
        "source_file": F.lit(first.replace("_v1.xlsx", "_v9.xlsx")),
    })
    lines.union(newer).repartition(3).write.parquet(f"{tmp_path}/margin_lines.parquet")
    sort = lambda df: sorted(map(tuple, df.collect()), key=repr)
    audit = jobs.streaming_cleaning_audit(spark, str(tmp_path), "margin_lines.parquet", f"{tmp_path}/audit")
    assert sort(audit) == sort(batch.cleaning_audit(spark, str(tmp_path)))
    totals = jobs.streaming_manager_totals(spark, str(tmp_path), "margin_lines.parquet", f"{tmp_path}/totals", allowed_days=10**4)
    expected = (
        batch.report(spark, str(tmp_path)).groupBy("manager_email", "extract_month")
        .agg(F.sum(F.when(F.col("category") == "Basement", F.col("opp_to_floor")).otherwise(0)).alias("opp"))
    )
    assert sort(totals.select("manager_email", "extract_month", "basement_opp")) == sort(expected)


def test_streams_keep_old_rows_that_come_late(spark, tmp_path):
    """A table of many part files in no order of time, read in several micro-batches, with copies far apart."""
    base = data_dir("sf0.01")
    for table in ("margin_lines", "send_attempts"):
        rows = spark.read.parquet(f"{base}/{table}.parquet")
        for i, order in enumerate((F.rand(1), F.rand(2))):
            part = rows if i == 0 else rows.limit(500)
            part.repartition(12, order).write.mode("append").parquet(f"{tmp_path}/{table}.parquet")
    sort = lambda df: sorted(map(tuple, df.collect()), key=repr)
    audit = jobs.streaming_cleaning_audit(spark, str(tmp_path), "margin_lines.parquet", f"{tmp_path}/audit")
    assert sort(audit) == sort(batch.cleaning_audit(spark, base))
    totals = jobs.streaming_manager_totals(spark, str(tmp_path), "margin_lines.parquet", f"{tmp_path}/totals")
    whole = jobs.streaming_manager_totals(spark, base, "margin_lines.parquet", f"{tmp_path}/whole")
    assert sort(totals) == sort(whole)
    status = jobs.streaming_delivery_status(spark, str(tmp_path), "send_attempts.parquet", f"{tmp_path}/status")
    assert sort(status) == sort(reports.latest_delivery_status(spark, base))
    # A second call finds nothing new and returns the same.
    again = jobs.streaming_cleaning_audit(spark, str(tmp_path), "margin_lines.parquet", f"{tmp_path}/audit")
    assert sort(again) == sort(audit)


def test_known_rows_do_not_pass_through_the_driver(spark):
    rows = spark.createDataFrame([(1,), (2,), (None,)], "line_id long")
    found = jobs._unseen(rows, "line_id", spark.createDataFrame([(2,), (None,)], "_id long"))
    assert [r.line_id for r in found.collect()] == [1]
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
