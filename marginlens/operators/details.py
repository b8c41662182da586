"""Detail sheets, sheet cells, column widths, layout and the row-limit check.

Detail sheets list every Basement and Attic line of a recipient, formatted for
display and ordered as the sheet shows them. Positions come from
`with_positions`, which splits a large recipient over many tasks. Cell tables
and widths are derived from those rows with native expressions; widths are one
aggregate per recipient and sheet with a max(length) per column, not a pass over
exploded cells.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginlens.functions.display import blank_if_null, date_text, item_number_text, money_text, percent_text
from marginlens.functions.parsing import MARGIN_COLUMNS, MONEY_COLUMNS
from marginlens.operators.cleaning import is_report_category
from marginlens.operators.ordering import with_positions
from marginlens.operators.rosters import MONTH
from marginlens.sources.headers import header_role, report_header

ATTIC, BASEMENT = "Attic", "Basement"

# Detail columns shown on every sheet, in sheet order.
DETAIL_COLUMNS = [
    "customer_name",
    "bill_to",
    "item_no",
    "item_desc",
    "channel",
    "gross_sales_ttm",
    "comm_margin_ttm",
    "last_comm_margin",
    "last_trans_date",
    "floor_margin",
    "target_margin",
    "start_margin",
    "opp_to_floor",
    "opp_to_target",
    "item_visibility",
    "vendor_name",
    "cat1",
    "customer_margin",
]
OPP_COLUMNS = ("opp_to_floor", "opp_to_target")

SPREADSHEET_ROW_LIMIT = 1_048_576

MANAGER_SHEETS = ("Basement Summary", "Attic Summary", "Basement", "Attic")
REP_SHEETS = ("Basement", "Attic")


def display_columns() -> list[Column]:
    """Display text of every detail column; opportunities are null on Attic rows."""
    attic = F.col("category") == ATTIC
    out = []
    for c in DETAIL_COLUMNS:
        if c == "item_no":
            expr = blank_if_null(item_number_text(c))
        elif c in MONEY_COLUMNS:
            expr = money_text(c)
            if c in OPP_COLUMNS:
                expr = F.when(~attic, expr)
        elif c in MARGIN_COLUMNS:
            expr = percent_text(c)
        elif c == "last_trans_date":
            expr = blank_if_null(date_text(c))
        else:
            expr = F.col(c)
        out.append(expr.alias(c))
    return out


def _rank_number() -> Column:
    return F.when(F.col("category") == ATTIC, F.col("gross_sales_ttm")).otherwise(F.col("opp_to_floor"))


def shown_lines(book: DataFrame, *names: str, month: Sequence[str] = MONTH) -> DataFrame:
    """Every Basement and Attic line as the sheets show it, with `names` and the value that ranks it."""
    return book.where(is_report_category()).select(
        *month, *names, "category", "line_id", _rank_number().alias("rank_value"), *display_columns()
    )


def detail_order(*names: str) -> list[Column]:
    """Order of a detail sheet's lines: by `names`, nulls last, then by rank value."""
    return [F.col(c).asc_nulls_last() for c in names] + [F.col("rank_value").desc(), F.col("line_id").asc()]


def manager_detail(book: DataFrame) -> DataFrame:
    """Every Basement and Attic line of each eligible manager's book, display-formatted and positioned."""
    lines = shown_lines(book, "manager_email", "sales_rep_name")
    positioned = with_positions(lines, ["extract_month", "manager_email", "category"], detail_order("sales_rep_name"))
    return positioned.select(
        "extract_month", "manager_email", "category", "line_id", "row_pos", "sales_rep_name", *DETAIL_COLUMNS
    )


def rep_detail(book: DataFrame) -> DataFrame:
    """Every Basement and Attic line of each eligible rep, display-formatted and positioned."""
    lines = shown_lines(book, "sales_rep_email")
    positioned = with_positions(lines, ["extract_month", "sales_rep_email", "category"], detail_order())
    return positioned.select("extract_month", "sales_rep_email", "category", "line_id", "row_pos", *DETAIL_COLUMNS)


# ------------------------------------------------------------ sheet rows


def detail_sheet_columns(first: str, category: str) -> list[str]:
    """Columns of a detail sheet: the leading column, then the detail columns (Attic without opportunities)."""
    cols = [c for c in DETAIL_COLUMNS if not (category == ATTIC and c in OPP_COLUMNS)]
    return [first] + cols


def detail_sheet_headers(first: str, category: str) -> list[str]:
    return [report_header(c) for c in detail_sheet_columns(first, category)]


def summary_sheet_headers(category: str) -> list[str]:
    heads = ["Sales Rep Name", "$ Gross Sales (TTM)", "$ Opp to Floor"]
    return heads[:2] if category == ATTIC else heads


def _texts(cols: list[str]) -> Column:
    return F.array(*[blank_if_null(F.col(c)) for c in cols])


def sheet_rows(
    recipients: DataFrame,
    recipient_col: str,
    details: DataFrame,
    first_col: str,
    summaries: DataFrame | None = None,
    order_cols: Sequence[str] = (),
    month: Sequence[str] = MONTH,
) -> DataFrame:
    """Rows of every sheet of every recipient's workbook.

    One row per sheet row: (extract_month, recipient, sheet_no, sheet, row_no, texts),
    where texts holds the cell texts in column order and row_no 1 is the header.
    Summary sheets (managers only) come first and have no rows at all when a
    category has no rep rows; detail sheets always have their header row.

    Details without row_pos all get row_no 2; order_cols then names the columns
    to keep beside the texts, so that a later sort can order them. `month` are the
    columns that workbooks are kept apart by, beside the recipient.
    """
    keys = [*month, recipient_col]
    sheets = (
        [("Basement Summary", BASEMENT), ("Attic Summary", ATTIC)] if summaries is not None else []
    ) + [("Basement", BASEMENT), ("Attic", ATTIC)]
    base = recipients.select(*keys)
    parts = []
    for sheet_no, (sheet, category) in enumerate(sheets, start=1):
        if sheet.endswith("Summary"):
            heads = summary_sheet_headers(category)
            rows = summaries.where(F.col("category") == category)
            values = [F.col("sales_rep_name"), money_text("gross_sales_ttm")]
            if category == BASEMENT:
                values.append(money_text("opp_to_floor"))
            data = rows.select(
                *keys,
                (F.col("row_pos") + 1).alias("row_no"),
                F.array(*[blank_if_null(v) for v in values]).alias("texts"),
            )
            header = rows.select(*keys).distinct().select(
                *keys, F.lit(1).alias("row_no"), F.array(*[F.lit(h) for h in heads]).alias("texts")
            )
        else:
            cols = detail_sheet_columns(first_col, category)
            heads = [report_header(c) for c in cols]
            rows = details.where(F.col("category") == category)
            row_no = F.col("row_pos") + 1 if "row_pos" in details.columns else F.lit(2)
            data = rows.select(*keys, row_no.alias("row_no"), _texts(cols).alias("texts"), *order_cols)
            header = base.select(*keys, F.lit(1).alias("row_no"), F.array(*[F.lit(h) for h in heads]).alias("texts"))
        part = header.unionByName(data, allowMissingColumns=True)
        parts.append(part.withColumns({"sheet_no": F.lit(sheet_no), "sheet": F.lit(sheet)}))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out.select(*keys, "sheet_no", "sheet", "row_no", "texts", *order_cols)


def sheet_cells(rows: DataFrame, recipient_col: str) -> DataFrame:
    """One row per cell of sheet rows, as (..., sheet, row_no, col_no, text)."""
    return rows.select(
        "extract_month",
        recipient_col,
        "sheet",
        "row_no",
        F.posexplode("texts").alias("_pos", "text"),
    ).select("extract_month", recipient_col, "sheet", "row_no", (F.col("_pos") + 1).alias("col_no"), "text")


# ------------------------------------------------------------ widths and layout


# Columns of the widest sheet: a rep or category column and all detail columns.
SHEET_COLUMNS = len(DETAIL_COLUMNS) + 1


def column_widths(
    rows: DataFrame, recipient_col: str, kind: str, width_cols: int = SHEET_COLUMNS, month: Sequence[str] = MONTH
) -> DataFrame:
    """Width per recipient, sheet and column: longest text (header included), plus padding, capped.

    Aggregates max(length) of every column position in one pass over the sheet
    rows, then unpivots, instead of exploding every cell. No sheet may have more
    than width_cols columns. The sheet's extent comes along as last_row and last_col.
    """
    keys = [*month, recipient_col, "sheet_no", "sheet"]
    aggs = [F.max(F.length(F.try_element_at("texts", F.lit(i + 1)))).alias(f"w{i + 1}") for i in range(width_cols)]
    heads = [
        F.max(F.when(F.col("row_no") == 1, F.try_element_at("texts", F.lit(i + 1)))).alias(f"h{i + 1}") for i in range(width_cols)
    ]
    extent = [F.count(F.lit(1)).alias("last_row"), F.max(F.size("texts")).alias("last_col")]
    wide = rows.groupBy(*keys).agg(*aggs, *heads, *extent)
    stacked = wide.select(
        *keys,
        "last_row",
        "last_col",
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(i + 1).alias("col_no"), F.col(f"h{i + 1}").alias("header"), F.col(f"w{i + 1}").alias("w"))
                    for i in range(width_cols)
                ]
            )
        ).alias("c"),
    ).where(F.col("c.header").isNotNull())
    w = F.col("c.w")
    width = F.when(F.col("c.header") == "Item Desc", F.least(w + 12, F.lit(50))).otherwise(F.least(w + 2, F.lit(30)))
    return stacked.select(
        *month,
        F.lit(kind).alias("recipient_kind"),
        F.col(recipient_col).alias("recipient"),
        "sheet_no",
        "sheet",
        F.col("c.col_no").alias("col_no"),
        F.col("c.header").alias("header"),
        width.cast("int").alias("width"),
        "last_row",
        "last_col",
    )


def column_letters(n: Column) -> Column:
    """Spreadsheet column letters for a 1-based column number up to 702 ('A' .. 'ZZ')."""
    one = F.char(F.lit(64) + n)
    two = F.concat(F.char(F.lit(64) + F.floor((n - 1) / 26)), F.char(F.lit(65) + (n - 1) % 26))
    return F.when(n <= 26, one).otherwise(two)


def sheet_layout(widths: DataFrame, month: Sequence[str] = MONTH) -> DataFrame:
    """Alignment, number format, width, frozen cell and filter range of every sheet column of `column_widths`."""
    role = header_role(F.col("header"))
    align = F.when(role.isin("sales", "opp", "margin"), F.lit("right")).otherwise(F.lit("left"))
    number_format = F.when(role == "margin", F.lit("0.0%")).when(role.isin("sales", "opp"), F.lit("#,##0"))
    freeze = F.when(~F.col("sheet").endswith("Summary"), F.lit("G2"))
    filter_range = F.concat(F.lit("A1:"), column_letters(F.col("last_col")), F.col("last_row").cast("string"))
    return widths.select(
        *month,
        "recipient_kind",
        "recipient",
        "sheet",
        "col_no",
        "header",
        role.alias("role"),
        align.alias("align"),
        number_format.alias("number_format"),
        "width",
        freeze.alias("freeze_cell"),
        filter_range.alias("filter_range"),
    )


def row_limit_check(
    recipients: DataFrame, recipient_col: str, details: DataFrame, kind: str, month: Sequence[str] = MONTH
) -> DataFrame:
    """Data rows per detail sheet of every recipient (empty sheets included) and whether it is over the limit."""
    counts = details.groupBy(*month, recipient_col, "category").agg(F.count(F.lit(1)).alias("_n"))
    both = recipients.select(
        *month, recipient_col, F.explode(F.array(F.lit(BASEMENT), F.lit(ATTIC))).alias("category")
    )
    joined = both.join(counts, [*month, recipient_col, "category"], "left")
    rows = F.coalesce(F.col("_n"), F.lit(0)).cast("long")
    return joined.select(
        *month,
        F.lit(kind).alias("recipient_kind"),
        F.col(recipient_col).alias("recipient"),
        F.col("category").alias("sheet"),
        rows.alias("data_rows"),
        (rows + 1 > SPREADSHEET_ROW_LIMIT).alias("over_limit"),
    )
