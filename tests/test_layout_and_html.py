"""Sheet widths and layout against the cells themselves; HTML tables of a small hand-made summary."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from conftest import data_dir
from marginlens.plans import batch


def test_widths_and_layout_fit_the_cells(spark):
    base = data_dir("sf0.001")
    cells = (
        batch.manager_sheet_cells(spark, base).withColumnRenamed("manager_email", "recipient").withColumn("kind", F.lit("manager"))
        .unionByName(batch.rep_sheet_cells(spark, base).withColumnRenamed("sales_rep_email", "recipient").withColumn("kind", F.lit("rep")))
    )
    longest, header, last_row = {}, {}, {}
    for c in cells.collect():
        sheet = (c.extract_month, c.kind, c.recipient, c.sheet)
        longest[*sheet, c.col_no] = max(longest.get((*sheet, c.col_no), 0), len(c.text))
        last_row[sheet] = max(last_row.get(sheet, 0), c.row_no)
        if c.row_no == 1:
            header[*sheet, c.col_no] = c.text
    want = {k: min(w + 12, 50) if header[k] == "Item Desc" else min(w + 2, 30) for k, w in longest.items()}
    layout = batch.sheet_layout(spark, base).collect()
    assert {(*r[:4], r.col_no): r.width for r in layout} == want
    for r in layout:
        assert r.header == header[*r[:4], r.col_no]
        assert int(r.filter_range.split(":")[1].lstrip("ABCDEFGHIJKLMNOPQRSTUVWXYZ")) == last_row[*r[:4]]
        assert r.freeze_cell == (None if r.sheet.endswith("Summary") else "G2")
