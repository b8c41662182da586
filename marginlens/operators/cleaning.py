"""Cleaning and normalisation of current lines for reporting.

Three rules, in order: a line needs a manager email, its category must not be
exactly 'Others' (a null category survives, as do other spellings), and with a
regional VP scope set its lower-cased RVP name must equal the scope. Kept lines
have their measures parsed into numbers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginlens.functions.parsing import MEASURE_COLUMNS, MONEY_COLUMNS, measure_status, normalize_measures, read_number

EXCLUDED_CATEGORY = "Others"
REPORT_CATEGORIES = ("Attic", "Basement")

REASONS = ("missing_manager_email", "excluded_category", "out_of_scope", "kept")


def in_scope(rvp_scope: str | None) -> Column:
    if rvp_scope is None:
        return F.lit(True)
    return F.coalesce(F.lower(F.col("rvp_name")) == F.lower(F.lit(rvp_scope)), F.lit(False))


def not_excluded_category() -> Column:
    return ~F.col("category").eqNullSafe(F.lit(EXCLUDED_CATEGORY))


def keep_condition(rvp_scope: str | None = None) -> Column:
    return F.col("manager_email").isNotNull() & not_excluded_category() & in_scope(rvp_scope)


def cleaning_reason(rvp_scope: str | None = None) -> Column:
    """The first cleaning rule a line fails, or 'kept'."""
    return (
        F.when(F.col("manager_email").isNull(), F.lit("missing_manager_email"))
        .when(~not_excluded_category(), F.lit("excluded_category"))
        .when(~in_scope(rvp_scope), F.lit("out_of_scope"))
        .otherwise(F.lit("kept"))
    )


def report_lines(current: DataFrame, rvp_scope: str | None = None) -> DataFrame:
    """Kept lines with money as bigint and margins as doubles."""
    return normalize_measures(current.where(keep_condition(rvp_scope)))


def is_report_category() -> Column:
    return F.col("category").isin(*REPORT_CATEGORIES)


def cleaning_audit(current: DataFrame, rvp_scope: str | None = None) -> DataFrame:
    """Per extract month, lines dropped by each rule and lines kept; every reason has a row."""
    reason = cleaning_reason(rvp_scope)
    counts = current.groupBy("extract_month").agg(
        *[F.count_if(reason == F.lit(r)).alias(r) for r in REASONS]
    )
    return counts.unpivot("extract_month", list(REASONS), "reason", "lines").select(
        "extract_month", "reason", F.col("lines").cast("long").alias("lines")
    )


def drop_missing_contacts(current: DataFrame) -> DataFrame:
    """Lines carrying both a rep email and a manager email (blank text counts as present)."""
    return current.where(F.col("sales_rep_email").isNotNull() & F.col("manager_email").isNotNull()).select(
        "line_id", "extract_month", "sales_rep_email", "manager_email"
    )


def unparseable_measure_audit(current: DataFrame) -> DataFrame:
    """Per extract month and measure: nulls, blanks, unparseable values and parsed values.

    Lines are first counted by the statuses of all their measures together, so
    every text is read once; few combinations occur.
    """
    read = current.select("extract_month", *MEASURE_COLUMNS, *[read_number(m).alias(f"{m}__number") for m in MEASURE_COLUMNS])
    statuses = [measure_status(m, m in MONEY_COLUMNS, F.col(f"{m}__number")).alias(f"{m}__status") for m in MEASURE_COLUMNS]
    combined = read.groupBy("extract_month", *statuses).agg(F.count(F.lit(1)).alias("n"))
    each = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(f"{m}__status").alias("status")) for m in MEASURE_COLUMNS])
    stacked = combined.select("extract_month", "n", F.explode(each).alias("m"))
    total = lambda status: F.sum(F.when(F.col("m.status") == status, F.col("n")).otherwise(0)).cast("long")
    return stacked.groupBy("extract_month", F.col("m.measure").alias("measure")).agg(
        total("null").alias("nulls"),
        total("blank").alias("blanks"),
        total("unparseable").alias("unparseable"),
        total("parsed").alias("parsed"),
    )


def category_label_audit(current: DataFrame) -> DataFrame:
    """Lines per raw category label, with whether the label survives cleaning and reaches a sheet."""
    return current.groupBy("extract_month", "category").agg(F.count(F.lit(1)).alias("lines")).select(
        "extract_month",
        "category",
        "lines",
        not_excluded_category().alias("survives_cleaning"),
        F.coalesce(is_report_category(), F.lit(False)).alias("reaches_sheet"),
    )
