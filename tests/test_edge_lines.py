"""Hand-computed cases on a small table of edge lines (names and addresses are made up)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from marginlens.operators import cleaning, details, lines, rosters, summaries
from marginlens.sources.headers import CANONICAL_COLUMNS

COLUMNS = ["line_id", "category", "item_no", "gross_sales_ttm", "opp_to_floor", "opp_to_target", "comm_margin_ttm",
           "sales_rep_name", "sales_rep_email", "manager_name", "manager_email", "rvp_name"]
EDGE = [
    (1, "Basement", "1001", "1000.5", "100.5", "200.4", "0.1234", "Ash, Ana B", "ana@example.com", "Moss, Max", "max@example.com", "Vale, Val"),
    (2, "Basement", "1002.0", "2001.5", "301.5", "400.6", "0.5015", "Ash, Ana B", "ana@example.com", "Moss, Max", "max@example.com", "VALE, VAL"),
    (3, "Basement", "00123", "tbd", "402", "500", None, "Birch, Bo", "bo@example.com", "Moss, Max", "max@example.com", "Vale, Val"),
    (4, "Attic", "1004", "1234567.49", "5", "6", "0.45", "Birch, Bo", "bo@example.com", "Moss, Max", "max@example.com", "Vale, Val"),
    (5, "Attic", "1005", "1,234", "0", "0", "-0.0001", "Ash, Ana B", "ana@example.com", "Moss, Max", "max@example.com", "Vale, Val"),
    (6, "Others", "1006", "999", "9", "9", "0.2", "Ash, Ana B", "ana@example.com", "Moss, Max", "max@example.com", "Vale, Val"),
    (7, None, "1007", "700", "70", "77", "0.2", "Ash, Ana B", "ana@example.com", "Moss, Max", "max@example.com", "Vale, Val"),
    (8, "Basement", "1008", "800", "80", "88", "0.2", "Ash, Ana B", "ana@example.com", "Moss, Max", None, "Vale, Val"),
    (9, "Basement", "1009", "900", "90", "99", "0.2", "Ash, Ana B", "ana@example.com", "Moss, Max", "max@example.com", "West, Wyn"),
    (10, "Basement", "1010", "50", "5", "6", "0.2", None, None, "Moss, Max", "max@example.com", "Vale, Val"),
    (11, "Basement", "AB-1", "-2.5", "10", "20", "0.2", "Cy", "cy@example.com", "Nash, Nia", "nia@example.com", "Vale, Val"),
    (12, "Basement", "1012", "10", "1", "2", "0.2", "Dale, Di", "di@example.com", "Oak, Ola", "ola@example.com", None),
]


@pytest.fixture(scope="module")
def edge(spark):
    rows = []
    for r in EDGE:
        d = dict(zip(COLUMNS, r))
        full = {c: d.get(c) for c in CANONICAL_COLUMNS}
        full["last_trans_date"] = dt.date(2026, 1, 5)
        rows.append((d["line_id"], "extracts/2026-01/div000/rvp00/x_v1.xlsx", d["line_id"] + 1,
                     dt.datetime(2026, 2, 3), dt.date(2026, 1, 1), *[full[c] for c in CANONICAL_COLUMNS]))
    cols = ["line_id", "source_file", "sheet_row", "loaded_at", "extract_month"] + CANONICAL_COLUMNS
    schema = ", ".join(
        f"{c} {'bigint' if c == 'line_id' else 'int' if c == 'sheet_row' else 'timestamp_ntz' if c == 'loaded_at' else 'date' if c in ('extract_month', 'last_trans_date') else 'string'}"
        for c in cols
    )
    return spark.createDataFrame(rows, schema)


def test_cleaning_rules(edge):
    kept = cleaning.report_lines(edge, "vale, val")
    assert sorted(r.line_id for r in kept.collect()) == [1, 2, 3, 4, 5, 7, 10, 11]
    sales = {r.line_id: r.gross_sales_ttm for r in kept.collect()}
    assert [sales[i] for i in (1, 2, 3, 4, 5, 7, 10, 11)] == [1000, 2002, 0, 1234567, 0, 700, 50, -2]
    audit = {r.reason: r.lines for r in cleaning.cleaning_audit(edge, "vale, val").collect()}
    assert audit == {"missing_manager_email": 1, "excluded_category": 1, "out_of_scope": 2, "kept": 8}
    contacts = cleaning.drop_missing_contacts(edge)
    assert sorted(set(range(1, 13)) - {r.line_id for r in contacts.collect()}) == [8, 10]


def test_summaries_and_totals(spark, edge):
    rep = cleaning.report_lines(edge, "vale, val")
    roster = rosters.manager_roster(rep)
    excl = spark.createDataFrame([], "exclusion_id bigint, list_kind string, value string, note string, added_on date")
    eligible = rosters.eligible_managers(roster, excl)
    totals = summaries.manager_summary_totals(summaries.manager_summary(rep, eligible))
    moss = [
        (r.category, r.row_pos, r.sales_rep_name, r.gross_sales_ttm, r.opp_to_floor)
        for r in totals.where(F.col("manager_email") == "max@example.com").orderBy("category", "row_pos").collect()
    ]
    assert moss == [
        ("Attic", 1, "Birch, Bo", 1234567, 5),
        ("Attic", 2, "Ash, Ana B", 0, 0),
        ("Attic", 3, "Total", 1234567, 5),
        ("Basement", 1, "Ash, Ana B", 3002, 402),
        ("Basement", 2, "Birch, Bo", 0, 402),
        ("Basement", 3, "Total", 3002, 804),
    ]
    detail = details.manager_detail(rosters.manager_book(rep, eligible))
    order = [r.line_id for r in detail.where((F.col("manager_email") == "max@example.com") & (F.col("category") == "Basement")).orderBy("row_pos").collect()]
    assert order == [2, 1, 3, 10]
    texts = {r.line_id: (r.item_no, r.comm_margin_ttm) for r in detail.collect()}
    assert texts[2] == ("1002", "50.1%") and texts[3] == ("123", "0.0%") and texts[11] == ("AB-1", "20.0%")
    assert texts[5][1] == "-0.0%" and texts[1][1] == "12.3%"


def test_rep_metrics_keep_null_category(spark, edge):
    rep = cleaning.report_lines(edge, "vale, val")
    excl = spark.createDataFrame([], "exclusion_id bigint, list_kind string, value string, note string, added_on date")
    reps = rosters.eligible_reps(rosters.rep_roster(rep), excl)
    m = {r.sales_rep_email: r for r in summaries.rep_metrics(rep, reps).collect()}
    ana = m["ana@example.com"]
    assert (ana.basement_count, ana.basement_sales, ana.attic_count, ana.attic_sales, ana.opp_to_floor) == (2, 3002, 1, 0, 472)


def test_exclusion_by_name(spark, edge):
    rep = cleaning.report_lines(edge, "vale, val")
    excl = spark.createDataFrame([(1, "manager_name", "moss, max", None, dt.date(2026, 1, 1))],
                                 "exclusion_id bigint, list_kind string, value string, note string, added_on date")
    names = [r.manager_name for r in rosters.eligible_managers(rosters.manager_roster(rep), excl).collect()]
    assert names == ["Nash, Nia"]


def test_roster_name_order_and_limits(spark):
    # pairs in sheet order: (a, x), (b, q), (a, y), (a, x)
    rows = [(1, "a", "x"), (2, "b", "q"), (3, "a", "y"), (4, "a", "x")]
    df = spark.createDataFrame(
        [(i, dt.date(2026, 1, 1), e, n, "m@example.com", "M") for i, e, n in rows],
        "line_id bigint, extract_month date, sales_rep_email string, sales_rep_name string, manager_email string, manager_name string",
    )
    full = {r.sales_rep_email: r.sales_rep_name for r in rosters.rep_roster(df).collect()}
    assert full == {"a": "y", "b": "q"}
    two = {r.sales_rep_email: r.sales_rep_name for r in rosters.rep_roster_limit(df, 2).collect()}
    assert two == {"a": "x", "b": "q"}
    assert {r.sales_rep_email: r.sales_rep_name for r in rosters.rep_roster_limit(df, 0).collect()} == full
    mdf = df.select("line_id", "extract_month", F.col("sales_rep_email").alias("manager_email"), F.col("sales_rep_name").alias("manager_name"))
    sl = {r.manager_email: r.manager_name for r in rosters.manager_roster_slice(mdf, 2, 3).collect()}
    assert sl == {"a": "y"}
    # three distinct pairs (a, x), (b, q), (a, y); the last two are kept
    neg = {r.manager_email: r.manager_name for r in rosters.manager_roster_slice(mdf, -2, None).collect()}
    assert neg == {"a": "y", "b": "q"}


def test_current_lines_supersession(spark):
    base = "extracts/2026-01/div000/rvp00/"
    rows = [
        (1, base + "m_v1.xlsx"), (1, base + "m_v1.xlsx"), (2, base + "m_v1.xlsx"),
        (3, base + "m_v2.xlsx"), (4, base + "m_late.xlsx"), (5, "extracts/2026-01/div001/rvp00/m_v1.xlsx"),
    ]
    df = spark.createDataFrame([(i, f, dt.date(2026, 1, 1)) for i, f in rows], "line_id bigint, source_file string, extract_month date")
    assert sorted(r.line_id for r in lines.current_lines(df).collect()) == [3, 4, 5]
    dups = lines.exact_duplicate_lines(df).collect()
    assert [(r.line_id, r.copies) for r in dups] == [(1, 2)]


def test_only_repeated_lines_are_shuffled_whole(edge):
    twice = edge.unionByName(edge.where("line_id <= 3")).withColumn("line_id", F.when(F.col("line_id") != 3, F.col("line_id")))
    found = lines.current_lines(twice)
    assert sorted((r.line_id or 0, r.item_no) for r in found.collect()) == sorted(
        (0 if r.line_id == 3 else r.line_id, r.item_no) for r in edge.collect()
    )
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "LeftAnti" in plan and plan.index("LeftAnti") < plan.index("Aggregate")
