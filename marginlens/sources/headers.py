"""Spreadsheet headers of the extract sheets and their canonical column names.

Extract sheets name columns with display headers ('Bill_to #', 'Comm. Margin
(TTM)'). Dots and spaces make them awkward column names in Spark, so every
header is mapped to a snake-case name first; the display labels come back only
when sheets are written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginlens.operators.joins import broadcast_if_small

# Canonical column name and its spreadsheet header, in sheet column order.
CANONICAL_HEADERS = [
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

CANONICAL_COLUMNS = [name for name, _ in CANONICAL_HEADERS]

# Money headers are also written with a leading '$ '; report sheets always use that form.
MONEY_PREFIX = "$ "
MONEY_NAMES = ("gross_sales_ttm", "opp_to_floor", "opp_to_target")

# Columns a file must carry to be processed.
REQUIRED_COLUMNS = [
    "category",
    "item_no",
    "gross_sales_ttm",
    "opp_to_floor",
    "opp_to_target",
    "sales_rep_name",
    "sales_rep_email",
    "manager_name",
    "manager_email",
    "rvp_name",
]


def header_to_name() -> dict[str, str]:
    """Exact header text to canonical name, with the '$ ' money variants."""
    mapping = {header: name for name, header in CANONICAL_HEADERS}
    for name, header in CANONICAL_HEADERS:
        if name in MONEY_NAMES:
            mapping[MONEY_PREFIX + header] = name
    return mapping


def report_header(name: str) -> str:
    """The header a report sheet shows for a canonical column."""
    header = dict(CANONICAL_HEADERS)[name]
    return MONEY_PREFIX + header if name in MONEY_NAMES else header


def canonical_name(header: Column) -> Column:
    """Canonical column name of a header cell, matched exactly; null when unknown."""
    pairs = []
    for text, name in header_to_name().items():
        pairs += [F.lit(text), F.lit(name)]
    return F.create_map(*pairs)[header]


def header_role(header: Column) -> Column:
    """Measure role of a header from its lower-cased text: 'sales', 'opp', 'margin' or 'none'."""
    h = F.lower(header)
    return (
        F.when(h.contains("sales") & ~h.contains("rep") & ~h.contains("margin"), F.lit("sales"))
        .when(h.contains("opp"), F.lit("opp"))
        .when(h.contains("margin"), F.lit("margin"))
        .otherwise(F.lit("none"))
    )


def header_roles(sheet_headers: DataFrame, roles: DataFrame | None = None, file_col: str = "source_file") -> DataFrame:
    """Every header cell with its canonical name and measure role.

    Roles follow from the words in a header, which misleads for some: 'Shopper'
    holds 'opp'. `roles`, a small table of (header, role) with one row for each
    header, sets them for a run.
    """
    found = sheet_headers.select(
        file_col,
        "col_pos",
        "header",
        canonical_name(F.col("header")).alias("canonical_name"),
        header_role(F.col("header")).alias("role"),
    )
    if roles is None:
        return found
    given = broadcast_if_small(roles.select("header", F.col("role").alias("_given")))
    return found.join(given, "header", "left").select(
        file_col, "col_pos", "header", "canonical_name", F.coalesce("_given", "role").alias("role")
    )


def schema_check(sheet_headers: DataFrame, file_col: str = "source_file", roles: DataFrame | None = None) -> DataFrame:
    """Per file: required columns missing, whether any header is a measure, extra headers, validity."""
    cells = header_roles(sheet_headers, roles, file_col)
    required = F.array(*[F.lit(c) for c in REQUIRED_COLUMNS])
    per_file = cells.groupBy(file_col).agg(
        F.collect_set("canonical_name").alias("_present"),
        F.max((F.col("role") != "none").cast("int")).alias("_measures"),
        F.array_sort(
            F.collect_list(F.when(F.col("canonical_name").isNull(), F.struct("col_pos", "header")))
        ).alias("_extra"),
    )
    missing = F.array_sort(F.array_except(required, F.col("_present")))
    return per_file.select(
        file_col,
        missing.alias("missing_required"),
        (F.col("_measures") == 1).alias("has_measures"),
        F.transform("_extra", lambda x: x["header"]).alias("extra_headers"),
        ((F.size(missing) == 0) & (F.col("_measures") == 1)).alias("valid"),
    )
