"""Outboxes, message bodies and workbook files of all recipients, against the rosters and summaries they come from."""

from __future__ import annotations

import html
import os
import re

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from marginlens.plans import batch, reports


@pytest.fixture(scope="module")
def base():
    return data_dir("sf0.001")


def test_rep_workbooks_are_written_as_files_by_month(spark, base, tmp_path):
    books = reports.rep_workbooks(spark, base, str(tmp_path)).collect()
    files = {
        (*os.path.relpath(folder, tmp_path / "rep_workbook_files").split(os.sep), name): open(os.path.join(folder, name), "rb").read()
        for folder, _, names in os.walk(tmp_path / "rep_workbook_files") for name in names if name.endswith(".xlsx")
    }
    assert books and {(f"extract_month={b.extract_month}", b.sales_rep_email, b.file_name) for b in books} == files.keys()
    assert len(files) == len(books)
    assert all(list(b.sheets) == ["Basement", "Attic"] for b in books)
    for b in books:
        assert bytes(b.content)[:2] == b"PK"


def test_summary_tables_show_every_row_in_order(spark, base):
    shown = {(r.extract_month, r.recipient_kind, r.recipient): r.html for r in reports.summary_html(spark, base).collect()}
    money = lambda *values: [f"{v:,}" for v in values if v is not None]
    want = {}
    for r in batch.manager_email_summary(spark, base).orderBy(F.desc("category"), "row_pos").collect():
        cells = [r.sales_rep_name.strip(), *money(r.gross_sales_ttm, r.opp_to_floor, r.opp_to_target)]
        want.setdefault((r.extract_month, "manager", r.manager_email), []).append(cells)
    for r in batch.rep_category_summary(spark, base).orderBy("row_pos").collect():
        cells = [r.category.strip(), *money(r.gross_sales_ttm, r.opp_to_floor, r.opp_to_target)]
        want.setdefault((r.extract_month, "rep", r.sales_rep_email), []).append(cells)
    for key, text in shown.items():
        rows = [re.findall(r"<td[^>]*>(.*?)</td>", row) for row in re.findall(r"<tr>(.*?)</tr>", text)]
        assert [[html.unescape(c) for c in row] for row in rows if row] == want.pop(key, [])
        assert text.count('<table class="summary-table">') == (2 if key[1] == "manager" else 1)
    assert not want


def test_resume_lists_messages_that_were_never_sent(spark, base):
    sent, tried = set(), {}
    for r in spark.read.parquet(f"{base}/send_attempts.parquet").distinct().collect():
        key = (r.period, r.recipient_kind, r.recipient_email.strip().lower())
        tried[key] = tried.get(key, 0) + 1
        if r.status == "sent":
            sent.add(key)
    boxes = [("manager", m) for m in reports.manager_outbox(spark, base).where("status != 'ambiguous_name'").collect()]
    boxes += [("rep", r) for r in reports.rep_outbox(spark, base).collect()]
    keys = [((r.extract_month, kind, r.intended_to.strip().lower()), r.intended_to) for kind, r in boxes]
    want = sorted((key[0], key[1], to, tried.get(key, 0)) for key, to in keys if key not in sent)
    found = reports.outbox_resume(spark, base).collect()
    assert sorted((r.extract_month, r.recipient_kind, r.intended_to, r.attempts) for r in found) == want
    assert all((r.last_status is None) == (r.attempts == 0) for r in found)
