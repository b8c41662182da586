"""DuckDB SQL stating what the main queries return, used to test the Spark jobs.

Each constant is one self-contained statement over views named after the
tables (margin_lines, exclusion_list, send_attempts, sheet_headers). The shared
steps (current lines, report lines, rosters) are written once as CTE text and
composed into the statements.
"""

from __future__ import annotations

NUMBER_REGEX = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"


def _number(col: str) -> str:
    """The finite double value of numeric text, else NULL."""
    v = f"TRY_CAST(trim({col}) AS DOUBLE)"
    return f"(CASE WHEN regexp_full_match(trim({col}), '{NUMBER_REGEX}') AND isfinite({v}) THEN {v} END)"


def _money(col: str) -> str:
    r = f"round_even({_number(col)}, 0)"
    return (
        f"(CASE WHEN {r} >= -9.223372036854775808e18 AND {r} < 9.223372036854775808e18 "
        f"THEN CAST({r} AS BIGINT) ELSE 0 END)"
    )


def _margin(col: str) -> str:
    return f"coalesce(round_even({_number(col)} * 1000, 0) / 1000, 0.0)"


MONEY = ("gross_sales_ttm", "opp_to_floor", "opp_to_target")
MARGINS = (
    "comm_margin_ttm",
    "last_comm_margin",
    "floor_margin",
    "target_margin",
    "start_margin",
    "customer_margin",
)

CURRENT_CTE = r"""
files AS (
  SELECT source_file,
         regexp_extract(source_file, '^(.*)/[^/]*$', 1) AS folder,
         TRY_CAST(NULLIF(regexp_extract(source_file, '_v([0-9]+)\.xlsx$', 1), '') AS INTEGER) AS version
  FROM (SELECT DISTINCT source_file FROM margin_lines)
),
live_files AS (
  SELECT f.source_file FROM files f
  LEFT JOIN (SELECT folder, max(version) AS top FROM files GROUP BY folder) t USING (folder)
  WHERE f.version IS NULL OR f.version >= t.top
),
current_lines AS (
  SELECT DISTINCT ON (line_id) * FROM margin_lines
  WHERE source_file IN (SELECT source_file FROM live_files)
)"""

_REPLACE = ", ".join([f"{_money(c)} AS {c}" for c in MONEY] + [f"{_margin(c)} AS {c}" for c in MARGINS])

REPORT_CTE = (
    CURRENT_CTE
    + f""",
report_lines AS (
  SELECT * REPLACE ({_REPLACE}) FROM current_lines
  WHERE manager_email IS NOT NULL AND category IS DISTINCT FROM 'Others'
)"""
)

ROSTER_CTE = (
    REPORT_CTE
    + """,
manager_pairs AS (
  SELECT extract_month, manager_email, manager_name, min(line_id) AS first_seen
  FROM report_lines GROUP BY extract_month, manager_email, manager_name
),
manager_roster AS (
  SELECT extract_month, manager_email, manager_name, fs AS first_seen FROM (
    SELECT *, row_number() OVER (PARTITION BY extract_month, manager_email ORDER BY first_seen DESC) AS rn,
              min(first_seen) OVER (PARTITION BY extract_month, manager_email) AS fs
    FROM manager_pairs) WHERE rn = 1
),
eligible_managers AS (
  SELECT * FROM manager_roster
  WHERE manager_name IS NOT NULL AND manager_name <> ''
    AND lower(manager_name) NOT IN (SELECT lower(value) FROM exclusion_list WHERE list_kind = 'manager_name')
    AND lower(manager_email) NOT IN (SELECT lower(value) FROM exclusion_list WHERE list_kind = 'manager_email')
),
rep_pairs AS (
  SELECT extract_month, sales_rep_email, sales_rep_name, min(line_id) AS first_seen
  FROM report_lines WHERE sales_rep_email IS NOT NULL
  GROUP BY extract_month, sales_rep_email, sales_rep_name
),
rep_roster AS (
  SELECT extract_month, sales_rep_email, sales_rep_name, fs AS first_seen FROM (
    SELECT *, row_number() OVER (PARTITION BY extract_month, sales_rep_email ORDER BY first_seen DESC) AS rn,
              min(first_seen) OVER (PARTITION BY extract_month, sales_rep_email) AS fs
    FROM rep_pairs) WHERE rn = 1
),
eligible_reps AS (
  SELECT * FROM rep_roster
  WHERE sales_rep_name IS NOT NULL AND sales_rep_name <> ''
    AND lower(sales_rep_name) NOT IN (SELECT lower(value) FROM exclusion_list WHERE list_kind = 'rep_name')
),
book AS (
  SELECT l.* REPLACE (e.manager_email AS manager_email)
  FROM report_lines l JOIN eligible_managers e USING (extract_month, manager_name)
)"""
)

CURRENT_LINES_SQL = f"WITH {CURRENT_CTE} SELECT * FROM current_lines"

EXACT_DUPLICATE_LINES_SQL = """
SELECT line_id, any_value(source_file) AS source_file, any_value(extract_month) AS extract_month,
       count(*) AS copies
FROM margin_lines GROUP BY line_id HAVING count(*) > 1
"""

_HEADER_PAIRS = [
    ("category", "Category"),
    ("customer_name", "Customer Name"),
    ("bill_to", "Bill_to #"),
    ("item_no", "Item #"),
    ("item_desc", "Item Desc"),
    ("channel", "Channel"),
    ("gross_sales_ttm", "Gross Sales (TTM)"),
    ("comm_margin_ttm", "Comm. Margin (TTM)"),
    ("last_comm_margin", "Last Comm. Margin"),
    ("last_trans_date", "Last Trans. Date"),
    ("floor_margin", "Floor Margin"),
    ("target_margin", "Target Margin"),
    ("start_margin", "Start Margin"),
    ("opp_to_floor", "Opp to Floor"),
    ("opp_to_target", "Opp to Target"),
    ("item_visibility", "Item Visibility"),
    ("vendor_name", "Vendor Name"),
    ("cat1", "Cat1"),
    ("customer_margin", "Customer Margin"),
    ("sales_rep_name", "Sales Rep Name"),
    ("sales_rep_email", "Sales Rep Email"),
    ("manager_name", "Manager Name"),
    ("manager_email", "Manager Email"),
    ("rvp_name", "RVP Name"),
    ("rvp_email", "RVP Email"),
    ("vp_name", "VP Name"),
    ("vp_email", "VP Email"),
    ("item_name", "Item Name"),
]
_HEADER_CASES = " ".join(
    f"WHEN header = '{h}' THEN '{n}'" + (f" WHEN header = '$ {h}' THEN '{n}'" if n in MONEY else "")
    for n, h in _HEADER_PAIRS
)

EXTRACT_HEADER_ROLES_SQL = f"""
SELECT source_file, col_pos, header,
       CASE {_HEADER_CASES} END AS canonical_name,
       CASE WHEN lower(header) LIKE '%sales%' AND lower(header) NOT LIKE '%rep%' AND lower(header) NOT LIKE '%margin%'
              THEN 'sales'
            WHEN lower(header) LIKE '%opp%' THEN 'opp'
            WHEN lower(header) LIKE '%margin%' THEN 'margin'
            ELSE 'none' END AS role
FROM sheet_headers
"""

LATE_LINES_SQL = f"""
WITH {CURRENT_CTE}
SELECT line_id, extract_month, source_file, loaded_at,
       CAST(floor(date_diff('second', CAST(extract_month + INTERVAL 1 MONTH AS TIMESTAMP), loaded_at) / 86400.0)
            AS INTEGER) AS days_after_close
FROM current_lines
WHERE loaded_at > CAST(extract_month + INTERVAL 1 MONTH AS TIMESTAMP) + INTERVAL 32 DAY
"""

REPORT_LINES_SQL = f"WITH {REPORT_CTE} SELECT * FROM report_lines"

CLEANING_AUDIT_SQL = f"""
WITH {CURRENT_CTE},
reasons AS (
  SELECT extract_month,
         CASE WHEN manager_email IS NULL THEN 'missing_manager_email'
              WHEN category = 'Others' THEN 'excluded_category'
              ELSE 'kept' END AS reason
  FROM current_lines
),
grid AS (
  SELECT m.extract_month, r.reason
  FROM (SELECT DISTINCT extract_month FROM current_lines) m
  CROSS JOIN (VALUES ('missing_manager_email'), ('excluded_category'), ('out_of_scope'), ('kept')) r(reason)
)
SELECT g.extract_month, g.reason, count(x.reason) AS lines
FROM grid g LEFT JOIN reasons x ON x.extract_month = g.extract_month AND x.reason = g.reason
GROUP BY g.extract_month, g.reason
"""

DROP_MISSING_CONTACTS_SQL = f"""
WITH {CURRENT_CTE}
SELECT line_id, extract_month, sales_rep_email, manager_email FROM current_lines
WHERE sales_rep_email IS NOT NULL AND manager_email IS NOT NULL
"""

CATEGORY_LABEL_AUDIT_SQL = f"""
WITH {CURRENT_CTE}
SELECT extract_month, category, count(*) AS lines,
       category IS DISTINCT FROM 'Others' AS survives_cleaning,
       coalesce(category IN ('Attic', 'Basement'), false) AS reaches_sheet
FROM current_lines GROUP BY extract_month, category
"""

MANAGER_ROSTER_SQL = f"WITH {ROSTER_CTE} SELECT * FROM manager_roster"
REP_ROSTER_SQL = f"WITH {ROSTER_CTE} SELECT * FROM rep_roster"
ELIGIBLE_MANAGERS_SQL = f"WITH {ROSTER_CTE} SELECT * FROM eligible_managers"
ELIGIBLE_REPS_SQL = f"WITH {ROSTER_CTE} SELECT * FROM eligible_reps"
MANAGER_LINES_SQL = f"WITH {ROSTER_CTE} SELECT extract_month, manager_email, line_id FROM book"

_SUMMARY_CTE = (
    ROSTER_CTE
    + """,
manager_summary AS (
  SELECT extract_month, manager_email, category, sales_rep_name,
         CAST(sum(gross_sales_ttm) AS BIGINT) AS gross_sales_ttm,
         CAST(sum(opp_to_floor) AS BIGINT) AS opp_to_floor,
         CAST(sum(opp_to_target) AS BIGINT) AS opp_to_target,
         CAST(row_number() OVER (
           PARTITION BY extract_month, manager_email, category
           ORDER BY CASE WHEN category = 'Attic' THEN sum(gross_sales_ttm) ELSE sum(opp_to_floor) END DESC,
                    sales_rep_name) AS INTEGER) AS row_pos
  FROM book
  WHERE category IN ('Attic', 'Basement') AND sales_rep_name IS NOT NULL
  GROUP BY extract_month, manager_email, category, sales_rep_name
)"""
)

MANAGER_SUMMARY_SQL = f"""
WITH {_SUMMARY_CTE}
SELECT extract_month, manager_email, category, sales_rep_name, gross_sales_ttm, opp_to_floor, row_pos
FROM manager_summary
"""

MANAGER_SUMMARY_TOTALS_SQL = f"""
WITH {_SUMMARY_CTE}
SELECT extract_month, manager_email, category, sales_rep_name, false AS is_total,
       gross_sales_ttm, opp_to_floor, row_pos
FROM manager_summary
UNION ALL
SELECT extract_month, manager_email, category, 'Total', true,
       CAST(sum(gross_sales_ttm) AS BIGINT), CAST(sum(opp_to_floor) AS BIGINT), CAST(max(row_pos) + 1 AS INTEGER)
FROM manager_summary GROUP BY extract_month, manager_email, category
"""

MANAGER_EMAIL_SUMMARY_SQL = f"""
WITH {_SUMMARY_CTE}
SELECT extract_month, manager_email, category, sales_rep_name, gross_sales_ttm,
       CASE WHEN category = 'Basement' THEN opp_to_floor END AS opp_to_floor,
       CASE WHEN category = 'Basement' THEN opp_to_target END AS opp_to_target,
       row_pos
FROM manager_summary
"""

REP_METRICS_SQL = f"""
WITH {ROSTER_CTE},
sums AS (
  SELECT extract_month, sales_rep_email,
         count(*) FILTER (WHERE category = 'Basement') AS basement_count,
         count(*) FILTER (WHERE category = 'Attic') AS attic_count,
         coalesce(sum(gross_sales_ttm) FILTER (WHERE category = 'Basement'), 0) AS basement_sales,
         coalesce(sum(gross_sales_ttm) FILTER (WHERE category = 'Attic'), 0) AS attic_sales,
         coalesce(sum(opp_to_floor), 0) AS opp_to_floor
  FROM report_lines WHERE sales_rep_email IS NOT NULL GROUP BY extract_month, sales_rep_email
)
SELECT e.extract_month, e.sales_rep_email,
       CAST(coalesce(basement_count, 0) AS BIGINT) AS basement_count,
       CAST(coalesce(attic_count, 0) AS BIGINT) AS attic_count,
       CAST(coalesce(basement_sales, 0) AS BIGINT) AS basement_sales,
       CAST(coalesce(attic_sales, 0) AS BIGINT) AS attic_sales,
       CAST(coalesce(opp_to_floor, 0) AS BIGINT) AS opp_to_floor
FROM eligible_reps e LEFT JOIN sums s USING (extract_month, sales_rep_email)
"""

REP_CATEGORY_SUMMARY_SQL = f"""
WITH {ROSTER_CTE}
SELECT extract_month, sales_rep_email, category,
       CAST(sum(gross_sales_ttm) AS BIGINT) AS gross_sales_ttm,
       CAST(sum(opp_to_floor) AS BIGINT) AS opp_to_floor,
       CAST(sum(opp_to_target) AS BIGINT) AS opp_to_target,
       CAST(row_number() OVER (PARTITION BY extract_month, sales_rep_email ORDER BY category) AS INTEGER) AS row_pos
FROM report_lines
WHERE category IS NOT NULL
  AND (extract_month, sales_rep_email) IN (SELECT (extract_month, sales_rep_email) FROM eligible_reps)
GROUP BY extract_month, sales_rep_email, category
"""

ORG_ROLLUP_SQL = f"""
WITH {REPORT_CTE}
SELECT extract_month, category,
       CASE grouping(vp_email, rvp_email, manager_email, sales_rep_email)
         WHEN 0 THEN 'rep' WHEN 1 THEN 'manager' WHEN 3 THEN 'rvp' WHEN 7 THEN 'vp' ELSE 'all' END AS level,
       vp_email, rvp_email, manager_email, sales_rep_email,
       count(*) AS lines, CAST(sum(gross_sales_ttm) AS BIGINT) AS gross_sales_ttm,
       CAST(sum(opp_to_floor) AS BIGINT) AS opp_to_floor
FROM report_lines WHERE category IN ('Attic', 'Basement')
GROUP BY GROUPING SETS (
  (extract_month, category, vp_email, rvp_email, manager_email, sales_rep_email),
  (extract_month, category, vp_email, rvp_email, manager_email),
  (extract_month, category, vp_email, rvp_email),
  (extract_month, category, vp_email),
  (extract_month, category))
"""

MANAGER_MONTH_TREND_SQL = f"""
WITH {REPORT_CTE},
cur AS (
  SELECT manager_email, extract_month,
         CAST(coalesce(sum(opp_to_floor) FILTER (WHERE category = 'Basement'), 0) AS BIGINT) AS basement_opp,
         CAST(coalesce(sum(gross_sales_ttm) FILTER (WHERE category = 'Attic'), 0) AS BIGINT) AS attic_sales
  FROM report_lines GROUP BY manager_email, extract_month
)
SELECT c.manager_email, c.extract_month, c.basement_opp, c.attic_sales,
       p.basement_opp AS prev_basement_opp, p.attic_sales AS prev_attic_sales,
       c.basement_opp - p.basement_opp AS basement_opp_change,
       c.attic_sales - p.attic_sales AS attic_sales_change
FROM cur c LEFT JOIN cur p
  ON p.manager_email = c.manager_email AND p.extract_month = CAST(c.extract_month - INTERVAL 1 MONTH AS DATE)
"""

TOP_REPS_PER_RVP_SQL = f"""
WITH {REPORT_CTE},
sums AS (
  SELECT extract_month, rvp_email, sales_rep_email, CAST(sum(opp_to_floor) AS BIGINT) AS opp_to_floor
  FROM report_lines
  WHERE category = 'Basement' AND rvp_email IS NOT NULL AND sales_rep_email IS NOT NULL
  GROUP BY extract_month, rvp_email, sales_rep_email
)
SELECT * FROM (
  SELECT extract_month, rvp_email,
         CAST(row_number() OVER (PARTITION BY extract_month, rvp_email
                                 ORDER BY opp_to_floor DESC, sales_rep_email) AS INTEGER) AS rank,
         sales_rep_email, opp_to_floor
  FROM sums) WHERE rank <= 10
"""

CUSTOMER_OPPORTUNITY_SQL = f"""
WITH {REPORT_CTE}
SELECT extract_month, bill_to, count(*) AS lines,
       count(*) FILTER (WHERE category = 'Basement') AS basement_lines,
       CAST(sum(gross_sales_ttm) AS BIGINT) AS gross_sales_ttm,
       CAST(coalesce(sum(gross_sales_ttm) FILTER (WHERE category = 'Basement'), 0) AS BIGINT) AS basement_sales,
       CAST(coalesce(sum(opp_to_floor) FILTER (WHERE category = 'Basement'), 0) AS BIGINT) AS opp_to_floor,
       CAST(coalesce(sum(opp_to_target) FILTER (WHERE category = 'Basement'), 0) AS BIGINT) AS opp_to_target,
       CASE WHEN sum(gross_sales_ttm) <> 0
            THEN coalesce(sum(gross_sales_ttm) FILTER (WHERE category = 'Basement'), 0) / sum(gross_sales_ttm)
       END AS basement_share
FROM report_lines WHERE bill_to IS NOT NULL GROUP BY extract_month, bill_to
"""

VENDOR_CATEGORY_SUMMARY_SQL = f"""
WITH {REPORT_CTE}
SELECT extract_month, vendor_name, cat1,
       count(*) FILTER (WHERE category = 'Attic') AS attic_lines,
       count(*) FILTER (WHERE category = 'Basement') AS basement_lines,
       CAST(coalesce(sum(gross_sales_ttm) FILTER (WHERE category = 'Attic'), 0) AS BIGINT) AS attic_sales,
       CAST(coalesce(sum(gross_sales_ttm) FILTER (WHERE category = 'Basement'), 0) AS BIGINT) AS basement_sales,
       CAST(coalesce(sum(opp_to_floor) FILTER (WHERE category = 'Basement'), 0) AS BIGINT) AS opp_to_floor,
       CAST(coalesce(sum(opp_to_target) FILTER (WHERE category = 'Basement'), 0) AS BIGINT) AS opp_to_target
FROM report_lines WHERE category IN ('Attic', 'Basement')
GROUP BY extract_month, vendor_name, cat1
"""

_ATTEMPTS_CTE = """
attempts AS (
  SELECT DISTINCT ON (attempt_id) *, lower(trim(recipient_email)) AS recipient FROM send_attempts
)"""

LATEST_DELIVERY_STATUS_SQL = f"""
WITH {_ATTEMPTS_CTE},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY period, recipient_kind, recipient
                               ORDER BY attempted_at DESC, attempt_id DESC) AS rn,
         count(*) OVER (PARTITION BY period, recipient_kind, recipient) AS n,
         bool_or(status = 'sent') OVER (PARTITION BY period, recipient_kind, recipient) AS sent
  FROM attempts
)
SELECT period, recipient_kind, recipient, n AS attempts, status AS last_status, error AS last_error,
       sent AS ever_sent, attempted_at AS last_attempted_at
FROM ranked WHERE rn = 1
"""

SEND_FAILURE_REPORT_SQL = f"""
WITH {_ATTEMPTS_CTE},
sent AS (SELECT DISTINCT period, recipient_kind, recipient FROM attempts WHERE status = 'sent')
SELECT a.period, a.recipient_kind, a.error, count(*) AS attempts, count(DISTINCT a.recipient) AS recipients,
       count(DISTINCT CASE WHEN s.recipient IS NOT NULL THEN a.recipient END) AS recovered
FROM attempts a LEFT JOIN sent s
  ON s.period = a.period AND s.recipient_kind = a.recipient_kind AND s.recipient = a.recipient
WHERE a.status = 'failed'
GROUP BY a.period, a.recipient_kind, a.error
"""


def _item_display(col: str) -> str:
    v = f"TRY_CAST(trim({col}) AS DOUBLE)"
    return (
        f"(CASE WHEN regexp_full_match(trim({col}), '{NUMBER_REGEX}') AND abs({v}) < 9007199254740992 "
        f"THEN CAST(CAST(trunc({v}) AS BIGINT) AS VARCHAR) ELSE {col} END)"
    )


def _money_text(col: str) -> str:
    return f"format('{{:,d}}', {col})"


def _pct_text(col: str) -> str:
    return f"printf('%.1f%%', {col} * 100.0)"


MANAGER_DETAIL_SQL = f"""
WITH {ROSTER_CTE}
SELECT extract_month, manager_email, category, line_id,
       CAST(row_number() OVER (
         PARTITION BY extract_month, manager_email, category
         ORDER BY sales_rep_name ASC NULLS LAST,
                  CASE WHEN category = 'Attic' THEN gross_sales_ttm ELSE opp_to_floor END DESC,
                  line_id) AS INTEGER) AS row_pos,
       sales_rep_name, customer_name, bill_to,
       coalesce({_item_display("item_no")}, '') AS item_no,
       item_desc, channel,
       {_money_text("gross_sales_ttm")} AS gross_sales_ttm,
       {_pct_text("comm_margin_ttm")} AS comm_margin_ttm,
       {_pct_text("last_comm_margin")} AS last_comm_margin,
       coalesce(strftime(last_trans_date, '%m/%d/%Y'), '') AS last_trans_date,
       {_pct_text("floor_margin")} AS floor_margin,
       {_pct_text("target_margin")} AS target_margin,
       {_pct_text("start_margin")} AS start_margin,
       CASE WHEN category <> 'Attic' THEN {_money_text("opp_to_floor")} END AS opp_to_floor,
       CASE WHEN category <> 'Attic' THEN {_money_text("opp_to_target")} END AS opp_to_target,
       item_visibility, vendor_name, cat1,
       {_pct_text("customer_margin")} AS customer_margin
FROM book WHERE category IN ('Attic', 'Basement')
"""

EXTRACT_VERSION_AUDIT_SQL = f"""
WITH {CURRENT_CTE}
SELECT source_file, folder, version, count(DISTINCT line_id) AS lines,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at,
       source_file NOT IN (SELECT source_file FROM live_files) AS superseded
FROM margin_lines JOIN files USING (source_file) GROUP BY source_file, folder, version
"""

EMAIL_VARIANT_AUDIT_SQL = f"""
WITH {CURRENT_CTE},
typed AS (
  SELECT 'rep' AS role, sales_rep_email AS email FROM current_lines
  UNION ALL SELECT 'manager', manager_email FROM current_lines
)
SELECT role, lower(trim(email)) AS normalized_email, list_sort(list(DISTINCT email)) AS variants, count(*) AS lines
FROM typed WHERE email IS NOT NULL GROUP BY 1, 2 HAVING count(DISTINCT email) > 1
"""

ROSTER_NAME_CONFLICTS_SQL = f"""
WITH {ROSTER_CTE},
named AS (
  SELECT extract_month, 'rep' AS role, sales_rep_email AS email, sales_rep_name AS name FROM report_lines
  UNION ALL SELECT extract_month, 'manager', manager_email, manager_name FROM report_lines
),
roster AS (
  SELECT extract_month, 'rep' AS role, sales_rep_email AS email, sales_rep_name AS roster_name FROM rep_roster
  UNION ALL SELECT extract_month, 'manager', manager_email, manager_name FROM manager_roster
)
SELECT extract_month, role, email, list_sort(list(DISTINCT name)) AS names, any_value(roster_name) AS roster_name
FROM named JOIN roster USING (extract_month, role, email)
WHERE name IS NOT NULL GROUP BY extract_month, role, email HAVING count(DISTINCT name) > 1
"""

BUSINESS_KEY_DUPLICATES_SQL = f"""
WITH {CURRENT_CTE}
SELECT extract_month, bill_to, item_no, count(*) AS lines, count(DISTINCT sales_rep_email) AS reps,
       list_sort(list(line_id)) AS line_ids
FROM current_lines WHERE bill_to IS NOT NULL AND item_no IS NOT NULL
GROUP BY extract_month, bill_to, item_no HAVING count(*) > 1
"""

AMBIGUOUS_MANAGER_NAMES_SQL = f"""
WITH {ROSTER_CTE}
SELECT extract_month, manager_name, list_sort(list(manager_email)) AS emails
FROM eligible_managers GROUP BY extract_month, manager_name HAVING count(*) > 1
"""

REP_MANAGER_CHANGES_SQL = f"""
WITH {REPORT_CTE},
main AS (
  SELECT sales_rep_email, extract_month, manager_email
  FROM report_lines WHERE sales_rep_email IS NOT NULL
  GROUP BY sales_rep_email, extract_month, manager_email
  QUALIFY row_number() OVER (PARTITION BY sales_rep_email, extract_month ORDER BY count(*) DESC, manager_email) = 1
)
SELECT m.sales_rep_email, m.extract_month, p.manager_email AS previous_manager_email, m.manager_email
FROM main m JOIN main p ON p.sales_rep_email = m.sales_rep_email
  AND p.extract_month + INTERVAL 1 MONTH = m.extract_month AND p.manager_email <> m.manager_email
"""

REP_ITEM_SUMMARY_SQL = f"""
WITH {ROSTER_CTE},
items AS (
  SELECT extract_month, e.sales_rep_email, category, item_name, sum(gross_sales_ttm) AS sales,
         sum(opp_to_floor) AS to_floor, sum(opp_to_target) AS to_target
  FROM report_lines l JOIN eligible_reps e USING (extract_month, sales_rep_name)
  WHERE category IN ('Attic', 'Basement') AND item_name IS NOT NULL GROUP BY ALL
),
shown AS (
  SELECT *, false AS is_total FROM items
  UNION ALL
  SELECT e.extract_month, e.sales_rep_email, c.category, 'Total', coalesce(sum(sales), 0),
         coalesce(sum(to_floor), 0), coalesce(sum(to_target), 0), true
  FROM eligible_reps e CROSS JOIN (VALUES ('Attic'), ('Basement')) c(category)
  LEFT JOIN items i ON i.extract_month = e.extract_month AND i.sales_rep_email = e.sales_rep_email
    AND i.category = c.category
  GROUP BY e.extract_month, e.sales_rep_email, c.category
)
SELECT extract_month, sales_rep_email, category, item_name, is_total, CAST(sales AS BIGINT) AS gross_sales_ttm,
       CASE WHEN category = 'Basement' THEN CAST(to_floor AS BIGINT) END AS opp_to_floor,
       CASE WHEN category = 'Basement' THEN CAST(to_target AS BIGINT) END AS opp_to_target,
       CAST(row_number() OVER (PARTITION BY extract_month, sales_rep_email, category
         ORDER BY is_total, CASE WHEN category = 'Attic' THEN sales ELSE to_floor END DESC, item_name) AS INTEGER) AS row_pos
FROM shown
"""

REP_OPPORTUNITY_SHARE_SQL = f"""
WITH {REPORT_CTE},
sums AS (
  SELECT extract_month, manager_email, sales_rep_email, CAST(sum(opp_to_floor) AS BIGINT) AS opp_to_floor
  FROM report_lines WHERE category = 'Basement' AND sales_rep_email IS NOT NULL GROUP BY ALL
),
both_sums AS (
  SELECT *, CAST(sum(opp_to_floor) OVER (PARTITION BY extract_month, manager_email) AS BIGINT) AS manager_opp_to_floor
  FROM sums
)
SELECT *, CAST(opp_to_floor AS DOUBLE) / nullif(manager_opp_to_floor, 0) AS share FROM both_sums
"""

REP_DETAIL_SQL = f"""
WITH {ROSTER_CTE}
SELECT extract_month, sales_rep_email, category, line_id,
       CAST(row_number() OVER (
         PARTITION BY extract_month, sales_rep_email, category
         ORDER BY CASE WHEN category = 'Attic' THEN gross_sales_ttm ELSE opp_to_floor END DESC, line_id) AS INTEGER) AS row_pos,
       customer_name, bill_to, coalesce({_item_display("item_no")}, '') AS item_no, item_desc, channel,
       {_money_text("gross_sales_ttm")} AS gross_sales_ttm,
       {_pct_text("comm_margin_ttm")} AS comm_margin_ttm,
       {_pct_text("last_comm_margin")} AS last_comm_margin,
       coalesce(strftime(last_trans_date, '%m/%d/%Y'), '') AS last_trans_date,
       {_pct_text("floor_margin")} AS floor_margin,
       {_pct_text("target_margin")} AS target_margin,
       {_pct_text("start_margin")} AS start_margin,
       CASE WHEN category <> 'Attic' THEN {_money_text("opp_to_floor")} END AS opp_to_floor,
       CASE WHEN category <> 'Attic' THEN {_money_text("opp_to_target")} END AS opp_to_target,
       item_visibility, vendor_name, cat1,
       {_pct_text("customer_margin")} AS customer_margin
FROM report_lines SEMI JOIN eligible_reps USING (extract_month, sales_rep_email)
WHERE category IN ('Attic', 'Basement')
"""

WORKBOOK_ROW_LIMIT_CHECK_SQL = f"""
WITH {ROSTER_CTE},
recipients AS (
  SELECT extract_month, 'manager' AS recipient_kind, manager_email AS recipient FROM eligible_managers
  UNION ALL SELECT extract_month, 'rep', sales_rep_email FROM eligible_reps
),
shown AS (
  SELECT extract_month, 'manager' AS recipient_kind, manager_email AS recipient, category AS sheet FROM book
  UNION ALL SELECT extract_month, 'rep', sales_rep_email, category FROM report_lines
)
SELECT r.*, s.sheet, count(l.sheet) AS data_rows, count(l.sheet) + 1 > 1048576 AS over_limit
FROM recipients r CROSS JOIN (VALUES ('Attic'), ('Basement')) s(sheet)
LEFT JOIN shown l ON l.extract_month = r.extract_month AND l.recipient_kind = r.recipient_kind
  AND l.recipient = r.recipient AND l.sheet = s.sheet
GROUP BY ALL
"""

TOP_ITEMS_PER_MANAGER_SQL = f"""
WITH {ROSTER_CTE},
sums AS (
  SELECT extract_month, manager_email, {_item_display("item_no")} AS item, count(*) AS lines,
         CAST(sum(opp_to_floor) AS BIGINT) AS opp_to_floor
  FROM book WHERE category = 'Basement' AND item_no IS NOT NULL GROUP BY ALL
)
SELECT extract_month, manager_email,
       CAST(row_number() OVER (PARTITION BY extract_month, manager_email ORDER BY opp_to_floor DESC, item) AS INTEGER) AS rank,
       item, lines, opp_to_floor
FROM sums QUALIFY rank <= 20
"""

LABEL_MARGIN_CONSISTENCY_SQL = f"""
WITH {REPORT_CTE},
judged AS (
  SELECT *, CASE WHEN category = 'Basement' THEN comm_margin_ttm >= floor_margin
                 ELSE comm_margin_ttm <= target_margin END AS bad
  FROM report_lines WHERE category IN ('Attic', 'Basement')
)
SELECT extract_month, manager_email, category, count(*) AS lines, count(*) FILTER (WHERE bad) AS inconsistent,
       CAST(coalesce(sum(gross_sales_ttm) FILTER (WHERE bad), 0) AS BIGINT) AS inconsistent_sales
FROM judged GROUP BY extract_month, manager_email, category
"""

MARGIN_GAP_HISTOGRAM_SQL = f"""
WITH {REPORT_CTE}
SELECT extract_month, category,
       CAST(greatest(-20, least(20, floor(round((comm_margin_ttm - floor_margin) * 100, 9) / 2) * 2)) AS INTEGER) AS bucket,
       count(*) AS lines, CAST(sum(gross_sales_ttm) AS BIGINT) AS gross_sales_ttm
FROM report_lines WHERE category IN ('Attic', 'Basement') GROUP BY 1, 2, 3
"""

STALE_ITEMS_SQL = f"""
WITH {REPORT_CTE}
SELECT line_id, extract_month, manager_email, bill_to, item_no, last_trans_date,
       CAST(date_diff('day', last_trans_date, last_day(extract_month)) AS INTEGER) AS days_since, opp_to_floor
FROM report_lines
WHERE category = 'Basement' AND date_diff('day', last_trans_date, last_day(extract_month)) > 180
"""

ATTIC_VISIBILITY_MIX_SQL = f"""
WITH {REPORT_CTE}
SELECT extract_month, manager_email, item_visibility, count(*) AS lines,
       CAST(sum(gross_sales_ttm) AS BIGINT) AS gross_sales_ttm,
       coalesce(item_visibility IN ('High', 'Medium'), false) AS visible
FROM report_lines WHERE category = 'Attic' GROUP BY extract_month, manager_email, item_visibility
"""

CHANNEL_CATEGORY_MIX_SQL = f"""
WITH {REPORT_CTE}
SELECT extract_month, channel, category, count(*) AS lines, CAST(sum(gross_sales_ttm) AS BIGINT) AS gross_sales_ttm,
       CAST(sum(opp_to_floor) AS BIGINT) AS opp_to_floor, CAST(sum(opp_to_target) AS BIGINT) AS opp_to_target
FROM report_lines GROUP BY extract_month, channel, category
"""

REP_METRICS_CHANGE_SQL = f"""
WITH metrics AS ({REP_METRICS_SQL})
SELECT m.extract_month, m.sales_rep_email, m.basement_count, m.basement_sales, m.attic_sales, m.opp_to_floor,
       p.basement_count AS prev_basement_count, p.basement_sales AS prev_basement_sales,
       p.attic_sales AS prev_attic_sales, p.opp_to_floor AS prev_opp_to_floor,
       m.opp_to_floor - p.opp_to_floor AS opp_to_floor_change
FROM metrics m LEFT JOIN metrics p ON p.sales_rep_email = m.sales_rep_email
  AND p.extract_month + INTERVAL 1 MONTH = m.extract_month
"""

CATEGORY_TRANSITIONS_SQL = f"""
WITH {CURRENT_CTE},
labels AS (
  SELECT extract_month, bill_to, item_no, coalesce(category, '(none)') AS label
  FROM current_lines WHERE bill_to IS NOT NULL AND item_no IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY extract_month, bill_to, item_no
    ORDER BY {_money("gross_sales_ttm")} DESC, line_id DESC) = 1
)
SELECT m.extract_month, p.label AS from_category, m.label AS to_category, count(*) AS pairs
FROM labels m JOIN labels p ON p.bill_to = m.bill_to AND p.item_no = m.item_no
  AND p.extract_month + INTERVAL 1 MONTH = m.extract_month
GROUP BY 1, 2, 3
"""

HOT_MANAGER_SKEW_REPORT_SQL = f"""
WITH {ROSTER_CTE},
counts AS (SELECT extract_month, manager_email, count(*) AS lines FROM book GROUP BY ALL)
SELECT extract_month,
       CAST(row_number() OVER (PARTITION BY extract_month ORDER BY lines DESC, manager_email) AS INTEGER) AS rank,
       manager_email, lines, lines / sum(lines) OVER (PARTITION BY extract_month) AS share
FROM counts QUALIFY rank <= 20
"""

# Exact counts of the items that hold at least a hundredth of their group's lines.
TOP_ITEMS_PER_RVP_SQL = f"""
WITH {REPORT_CTE},
counts AS (
  SELECT extract_month, rvp_email, item_no, count(*) AS lines_estimate
  FROM report_lines WHERE category = 'Basement' AND rvp_email IS NOT NULL AND item_no IS NOT NULL GROUP BY ALL
)
SELECT extract_month, rvp_email,
       CAST(row_number() OVER (PARTITION BY extract_month, rvp_email ORDER BY lines_estimate DESC, item_no) AS INTEGER) AS rank,
       item_no, lines_estimate
FROM counts
QUALIFY rank <= 10 AND lines_estimate >= 0.01 * sum(lines_estimate) OVER (PARTITION BY extract_month, rvp_email)
"""

EXTRACT_SCHEMA_CHECK_SQL = f"""
WITH roles AS ({EXTRACT_HEADER_ROLES_SQL}),
files AS (
  SELECT source_file, list(DISTINCT canonical_name) AS names, bool_or(role <> 'none') AS has_measures,
         coalesce(list(header ORDER BY col_pos) FILTER (WHERE canonical_name IS NULL), []) AS extra_headers
  FROM roles GROUP BY source_file
),
checked AS (
  SELECT *, list_filter(['category', 'gross_sales_ttm', 'item_no', 'manager_email', 'manager_name', 'opp_to_floor',
                         'opp_to_target', 'rvp_name', 'sales_rep_email', 'sales_rep_name'],
                        lambda n: NOT list_contains(names, n)) AS missing_required
  FROM files
)
SELECT source_file, missing_required, has_measures, extra_headers, len(missing_required) = 0 AND has_measures AS valid
FROM checked
"""

_SOLD_CTE = f"""{CURRENT_CTE},
sold AS (
  SELECT extract_month, bill_to, {_item_display("item_no")} AS item, sum({_money("gross_sales_ttm")})::BIGINT AS sales,
         count(*) FILTER (category = 'Attic') AS attic_lines, count(*) FILTER (category = 'Basement') AS basement_lines
  FROM current_lines WHERE bill_to IS NOT NULL AND item_no IS NOT NULL GROUP BY ALL
),
ranked AS (
  SELECT *, row_number() OVER best AS rank, sum(sales) OVER (PARTITION BY extract_month, bill_to) AS total, sum(sales) OVER best - sales AS before
  FROM sold WHERE sales > 0
  WINDOW best AS (PARTITION BY extract_month, bill_to ORDER BY sales DESC, item ROWS UNBOUNDED PRECEDING)
),
key_items AS (SELECT * FROM ranked WHERE before * 100 < total * 80)"""

KEY_VALUE_ITEMS_SQL = f"""
WITH {_SOLD_CTE}
SELECT extract_month, bill_to, item, rank::INTEGER AS rank, sales, sales::DOUBLE / total::DOUBLE AS share, attic_lines, basement_lines
FROM key_items
"""

PEER_PRICE_LABELS_SQL = f"""
WITH {_SOLD_CTE},
lines AS (
  SELECT line_id, extract_month, category, bill_to, channel, {_item_display("item_no")} AS item,
         round_even({_number("comm_margin_ttm")} * 1000, 0)::HUGEINT AS margin
  FROM current_lines
  WHERE bill_to IS NOT NULL AND channel IS NOT NULL AND item_no IS NOT NULL AND {_number("comm_margin_ttm")} IS NOT NULL
),
peers AS (
  SELECT a.line_id, count(b.line_id) AS peers, coalesce(sum(b.margin), 0) AS peer_total
  FROM lines a LEFT JOIN lines b
    ON a.extract_month = b.extract_month AND a.channel = b.channel AND a.item = b.item AND a.bill_to <> b.bill_to
  GROUP BY a.line_id
)
SELECT line_id, l.extract_month, category, margin::DOUBLE / 1000 AS comm_margin_ttm, peers,
       CASE WHEN peers > 0 THEN peer_total::DOUBLE / peers / 1000 END AS peer_margin, k.item IS NOT NULL AS key_item,
       CASE WHEN peers = 0 THEN NULL WHEN margin * peers > peer_total AND k.item IS NOT NULL THEN 'Attic'
            WHEN margin * peers < peer_total THEN 'Basement' ELSE 'Others' END AS derived_category
FROM lines l JOIN peers USING (line_id)
LEFT JOIN key_items k ON k.extract_month = l.extract_month AND k.bill_to = l.bill_to AND k.item = l.item
"""

UNDERPRICED_SPELLS_SQL = f"""
WITH {CURRENT_CTE},
pairs AS (
  SELECT bill_to, {_item_display("item_no")} AS item, extract_month,
         count(*) FILTER (category = 'Basement') AS basement, sum({_money("opp_to_floor")}) FILTER (category = 'Basement')::BIGINT AS opp
  FROM current_lines WHERE bill_to IS NOT NULL AND item_no IS NOT NULL GROUP BY ALL
),
low AS (SELECT * FROM pairs WHERE basement > 0),
starts AS (SELECT * FROM low a WHERE NOT EXISTS (
  FROM low b WHERE b.bill_to = a.bill_to AND b.item = a.item AND b.extract_month = a.extract_month - INTERVAL 1 MONTH)),
ends AS (SELECT * FROM low a WHERE NOT EXISTS (
  FROM low b WHERE b.bill_to = a.bill_to AND b.item = a.item AND b.extract_month = a.extract_month + INTERVAL 1 MONTH)),
spells AS (
  SELECT s.bill_to, s.item, s.extract_month AS first_month, min(e.extract_month) AS last_month, s.opp AS first_opp, arg_min(e.opp, e.extract_month) AS last_opp
  FROM starts s JOIN ends e ON s.bill_to = e.bill_to AND s.item = e.item AND e.extract_month >= s.extract_month GROUP BY ALL
)
SELECT bill_to, item, first_month, last_month, (date_diff('month', first_month, last_month) + 1)::INTEGER AS months, first_opp, last_opp,
       CASE WHEN last_month = (SELECT max(extract_month) FROM current_lines) THEN 'open'
            WHEN EXISTS (FROM pairs p WHERE p.bill_to = s.bill_to AND p.item = s.item AND p.extract_month = s.last_month + INTERVAL 1 MONTH)
            THEN 'relabelled' ELSE 'absent' END AS outcome
FROM spells s
"""

REPORTS_TO_CORRECT_SQL = f"""
WITH sent AS (
  SELECT period, recipient_kind, lower(trim(recipient_email)) AS recipient, max(attempted_at) AS sent_at
  FROM send_attempts WHERE status = 'sent' AND recipient_kind IN ('manager', 'rep') GROUP BY ALL
),
file_names AS (
  SELECT source_file, regexp_extract(source_file, '^(.*)/[^/]*$', 1) AS folder, min(loaded_at) AS landed,
         TRY_CAST(NULLIF(regexp_extract(source_file, '_v([0-9]+)\\.xlsx$', 1), '') AS INTEGER) AS version
  FROM margin_lines GROUP BY source_file
),
replaced AS (
  SELECT a.source_file, min(b.landed) AS replaced_at FROM file_names a LEFT JOIN file_names b ON a.folder = b.folder AND b.version > a.version
  GROUP BY a.source_file
),
landed_lines AS (
  SELECT DISTINCT ON (line_id) extract_month AS period, category, loaded_at, replaced_at, lower(trim(manager_email)) AS manager,
         lower(trim(sales_rep_email)) AS rep, {_money("opp_to_floor")} AS opp, {_money("gross_sales_ttm")} AS sales
  FROM margin_lines JOIN replaced USING (source_file)
  WHERE manager_email IS NOT NULL AND category IN ('Attic', 'Basement')
),
figures AS (
  SELECT period, recipient_kind, recipient, sent_at,
         coalesce(sum(opp) FILTER (category = 'Basement' AND loaded_at <= sent_at AND (replaced_at IS NULL OR replaced_at > sent_at)), 0)::BIGINT AS sent_basement_opp,
         coalesce(sum(opp) FILTER (category = 'Basement' AND replaced_at IS NULL), 0)::BIGINT AS basement_opp,
         coalesce(sum(sales) FILTER (category = 'Attic' AND loaded_at <= sent_at AND (replaced_at IS NULL OR replaced_at > sent_at)), 0)::BIGINT AS sent_attic_sales,
         coalesce(sum(sales) FILTER (category = 'Attic' AND replaced_at IS NULL), 0)::BIGINT AS attic_sales
  FROM sent s JOIN landed_lines l USING (period)
  WHERE s.recipient = CASE recipient_kind WHEN 'manager' THEN l.manager ELSE l.rep END GROUP BY ALL
)
SELECT * FROM figures WHERE sent_basement_opp <> basement_opp OR sent_attic_sales <> attic_sales
"""


def _measure_counts(col: str) -> str:
    in_range = f" AND round_even({_number(col)}, 0) >= -9.223372036854775808e18 AND round_even({_number(col)}, 0) < 9.223372036854775808e18"
    parsed = f"{_number(col)} IS NOT NULL{in_range if col in MONEY else ''}"
    return f"""
SELECT extract_month, '{col}' AS measure, count(*) FILTER ({col} IS NULL) AS nulls, count(*) FILTER (trim({col}) = '') AS blanks,
       count(*) FILTER ({col} IS NOT NULL AND trim({col}) <> '' AND NOT coalesce({parsed}, false)) AS unparseable,
       count(*) FILTER (coalesce({parsed}, false)) AS parsed
FROM current_lines GROUP BY extract_month"""


UNPARSEABLE_MEASURE_AUDIT_SQL = f"WITH {CURRENT_CTE}" + "\nUNION ALL".join(map(_measure_counts, MONEY + MARGINS))
