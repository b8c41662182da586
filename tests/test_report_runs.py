"""Monthly runs: reruns, empty scopes, workbook files and sessions that start anywhere."""

from __future__ import annotations

import io
import os
import subprocess
import sys
import zipfile

import pytest
from pyspark.sql import functions as F
from marginlens.plans import batch, reports
from conftest import data_dir


@pytest.fixture(scope="module")
def small():
    return data_dir("sf0.001")


def test_rerun_replaces_months_and_empty_scope_gives_zeros(spark, small, tmp_path):
    out = str(tmp_path)
    first = reports.manager_report_run(spark, small, out).collect()
    assert sum(r.ready for r in first) > 0
    files = [f for _, _, names in os.walk(out) for f in names if f.endswith(".xlsx")]
    assert len(files) == sum(r.ready for r in first)
    assert spark.read.parquet(f"{out}/manager_outbox").count() == sum(r.messages for r in first)
    reports.manager_report_run(spark, small, out).collect()
    messages = spark.read.parquet(f"{out}/manager_outbox").select("extract_month", "intended_to", "status")
    assert messages.count() == messages.distinct().count() == sum(r.messages for r in first)
    again = reports.manager_report_run(spark, small, out, rvp_scope="nobody of this name").collect()
    assert {r.extract_month for r in again} == {r.extract_month for r in first}
    assert all(r.lines_kept == r.managers == r.messages == r.ready == 0 for r in again)
    assert spark.read.schema("intended_to string").parquet(f"{out}/manager_outbox").count() == 0


def test_rep_run_writes_every_rep_a_message_and_a_workbook(spark, small, tmp_path):
    out = str(tmp_path)
    for _ in range(2):
        counts = {r.extract_month: r for r in reports.rep_report_run(spark, small, out).collect()}
        box = spark.read.parquet(f"{out}/rep_outbox").groupBy("extract_month").agg(F.count_distinct("intended_to").alias("reps"), F.count("*").alias("messages"))
        assert {r.extract_month: (r.reps, r.messages, 0) for r in box.collect()} == {m: (r.reps, r.messages, r.failed) for m, r in counts.items() if r.messages}
    files = [f for _, _, names in os.walk(f"{out}/rep_workbook_files") for f in names if f.endswith(".xlsx")]
    assert len(files) == sum(r.ready for r in counts.values()) > 0


def test_labels_are_learned_well(spark):
    lines = batch.current(spark, data_dir("sf0.01")).select("line_id", "category")
    found = batch.category_label_model(spark, data_dir("sf0.01")).where("extract_month >= '2026-11-01'").join(lines, "line_id")
    right, known = found.where("category in ('Attic', 'Basement', 'Others')").agg(F.count_if(F.expr("predicted_category = category")), F.count("*")).first()
    assert right >= 0.9 * known > 0


def test_workers_get_the_package(small, tmp_path):
    """A session started elsewhere, without the package on the workers' path."""
    root = os.path.dirname(os.path.dirname(os.path.abspath(reports.__file__)))
    script = f"""
import sys
sys.path.insert(0, {os.path.dirname(root)!r})
from pyspark.sql import SparkSession
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").getOrCreate()
from marginlens.plans import batch
print("rows", batch.extract_workbook_scan(spark, {small!r}).count())
"""
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run([sys.executable, "-c", script], cwd=tmp_path, env=env, capture_output=True, text=True, timeout=300)
    assert "rows " in done.stdout and "rows 0" not in done.stdout, done.stderr[-2000:]


@pytest.mark.parametrize("run", [reports.manager_report_run, reports.rep_report_run])
def test_months_come_from_lines_counted_once(spark, small, tmp_path, monkeypatch, run):
    publish, rows = reports._Run.publish, []
    monkeypatch.setattr(reports._Run, "publish", lambda self, lines: rows.append(lines.count()) or publish(self, lines))
    assert run(spark, small, str(tmp_path)).count() == rows[0]
