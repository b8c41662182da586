"""Batch jobs over a folder of landed tables.

Each job takes a SparkSession and the folder holding the tables
(margin_lines.parquet, exclusion_list.parquet, ...) and returns a lazy
DataFrame. Jobs only compose the operators; building a job runs nothing except
where an operator checkpoints to split large groups.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginlens.functions.parsing import MONEY_COLUMNS
from marginlens.operators import cleaning, corrections, details, lines, pricing, rosters, summaries
from marginlens.operators.ordering import materialize, shared_folder
from marginlens.sources import headers, tables


# Columns of the cleaned lines that outboxes need, and those of the workbooks.
SUMMARY_COLUMNS = ["extract_month", "line_id", "category", *rosters.MANAGER, *rosters.REP, *MONEY_COLUMNS]
SHEET_COLUMNS = list(dict.fromkeys(SUMMARY_COLUMNS + details.DETAIL_COLUMNS))


# ------------------------------------------------------------------ inputs


def current(spark: SparkSession, base: str) -> DataFrame:
    return lines.current_lines(tables.margin_lines(spark, base))


def report(spark: SparkSession, base: str, rvp_scope: str | None = None) -> DataFrame:
    return cleaning.report_lines(current(spark, base), rvp_scope)


def eligible_manager_roster(spark: SparkSession, base: str, rvp_scope: str | None = None) -> DataFrame:
    roster = rosters.manager_roster(report(spark, base, rvp_scope))
    return rosters.eligible_managers(roster, tables.exclusion_list(spark, base))


def eligible_rep_roster(spark: SparkSession, base: str, rvp_scope: str | None = None) -> DataFrame:
    roster = rosters.rep_roster(report(spark, base, rvp_scope))
    return rosters.eligible_reps(roster, tables.exclusion_list(spark, base))


def manager_book(spark: SparkSession, base: str, rvp_scope: str | None = None) -> DataFrame:
    """Report lines fanned out to eligible managers."""
    return rosters.manager_book(report(spark, base, rvp_scope), materialize(eligible_manager_roster(spark, base, rvp_scope)))


def rep_book(spark: SparkSession, base: str, rvp_scope: str | None = None) -> DataFrame:
    """Report lines of eligible reps."""
    return rosters.rep_book(report(spark, base, rvp_scope), materialize(eligible_rep_roster(spark, base, rvp_scope)))


# ------------------------------------------------------------------ files and lines


def extract_header_roles(spark: SparkSession, base: str) -> DataFrame:
    return headers.header_roles(tables.sheet_headers(spark, base))


def extract_schema_check(spark: SparkSession, base: str) -> DataFrame:
    return headers.schema_check(tables.sheet_headers(spark, base))


def current_lines(spark: SparkSession, base: str) -> DataFrame:
    return current(spark, base)


def exact_duplicate_lines(spark: SparkSession, base: str) -> DataFrame:
    return lines.exact_duplicate_lines(tables.margin_lines(spark, base))


def extract_version_audit(spark: SparkSession, base: str) -> DataFrame:
    return lines.extract_version_audit(tables.margin_lines(spark, base))


def late_lines(spark: SparkSession, base: str, allowed_days: int = 32) -> DataFrame:
    return lines.late_lines(current(spark, base), allowed_days)


# ------------------------------------------------------------------ cleaning


def report_lines(spark: SparkSession, base: str, rvp_scope: str | None = None) -> DataFrame:
    return report(spark, base, rvp_scope)


def cleaning_audit(spark: SparkSession, base: str, rvp_scope: str | None = None) -> DataFrame:
    return cleaning.cleaning_audit(current(spark, base), rvp_scope)


def drop_missing_contacts(spark: SparkSession, base: str) -> DataFrame:
    return cleaning.drop_missing_contacts(current(spark, base))


def unparseable_measure_audit(spark: SparkSession, base: str) -> DataFrame:
    return cleaning.unparseable_measure_audit(current(spark, base))


def category_label_audit(spark: SparkSession, base: str) -> DataFrame:
    return cleaning.category_label_audit(current(spark, base))


def email_variant_audit(spark: SparkSession, base: str) -> DataFrame:
    return rosters.email_variant_audit(current(spark, base))


def roster_name_conflicts(spark: SparkSession, base: str) -> DataFrame:
    return rosters.roster_name_conflicts(report(spark, base))


def item_number_display(spark: SparkSession, base: str) -> DataFrame:
    from marginlens.functions.display import item_number_text

    return (
        current(spark, base)
        .where(F.col("item_no").isNotNull())
        .groupBy("item_no")
        .agg(F.count(F.lit(1)).alias("lines"))
        .select("item_no", item_number_text("item_no").alias("display"), "lines")
    )


def business_key_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Customer-item pairs on two or more current lines of one month.

    The line_id list is collected only for pairs that repeat, after a first
    aggregate has counted every pair; a repeated pair holds a handful of lines.
    """
    cur = current(spark, base).where(F.col("bill_to").isNotNull() & F.col("item_no").isNotNull())
    keys = ["extract_month", "bill_to", "item_no"]
    repeated = cur.groupBy(*keys).agg(F.count(F.lit(1)).alias("lines")).where(F.col("lines") >= 2)
    dup = cur.join(repeated.select(*keys), keys, "left_semi")
    return dup.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("sales_rep_email").alias("reps"),
        F.array_sort(F.collect_list("line_id")).alias("line_ids"),
    )


# ------------------------------------------------------------------ rosters


def manager_roster(spark: SparkSession, base: str) -> DataFrame:
    return rosters.manager_roster(report(spark, base))


def rep_roster(spark: SparkSession, base: str) -> DataFrame:
    return rosters.rep_roster(report(spark, base))


def rep_roster_limit(spark: SparkSession, base: str, limit: int | None = 10) -> DataFrame:
    return rosters.rep_roster_limit(report(spark, base), limit)


def manager_roster_slice(spark: SparkSession, base: str, start: int | None = None, end: int | None = None) -> DataFrame:
    return rosters.manager_roster_slice(report(spark, base), start, end)


def eligible_managers(spark: SparkSession, base: str) -> DataFrame:
    return eligible_manager_roster(spark, base)


def eligible_reps(spark: SparkSession, base: str) -> DataFrame:
    return eligible_rep_roster(spark, base)


def ambiguous_manager_names(spark: SparkSession, base: str) -> DataFrame:
    return rosters.ambiguous_manager_names(eligible_manager_roster(spark, base))


def manager_lines(spark: SparkSession, base: str) -> DataFrame:
    return rosters.manager_lines(report(spark, base), eligible_manager_roster(spark, base))


def recipient_first_names(spark: SparkSession, base: str) -> DataFrame:
    return rosters.recipient_first_names(eligible_manager_roster(spark, base), eligible_rep_roster(spark, base))


def rep_manager_changes(spark: SparkSession, base: str) -> DataFrame:
    return rosters.rep_manager_changes(report(spark, base))


# ------------------------------------------------------------------ summaries


def manager_summary(spark: SparkSession, base: str, rvp_scope: str | None = None) -> DataFrame:
    return summaries.manager_summary(report(spark, base, rvp_scope), eligible_manager_roster(spark, base, rvp_scope))


def manager_summary_totals(spark: SparkSession, base: str, rvp_scope: str | None = None) -> DataFrame:
    return summaries.manager_summary_totals(manager_summary(spark, base, rvp_scope))


def manager_email_summary(spark: SparkSession, base: str, rvp_scope: str | None = None) -> DataFrame:
    return summaries.manager_email_summary(
        report(spark, base, rvp_scope), eligible_manager_roster(spark, base, rvp_scope)
    )


def rep_metrics(spark: SparkSession, base: str) -> DataFrame:
    return summaries.rep_metrics(report(spark, base), eligible_rep_roster(spark, base))


def rep_category_summary(spark: SparkSession, base: str, rvp_scope: str | None = None) -> DataFrame:
    return summaries.rep_category_summary(report(spark, base, rvp_scope), eligible_rep_roster(spark, base, rvp_scope))


def rep_item_summary(spark: SparkSession, base: str) -> DataFrame:
    return summaries.rep_item_summary(report(spark, base), eligible_rep_roster(spark, base))


def rep_metrics_change(spark: SparkSession, base: str) -> DataFrame:
    return summaries.rep_metrics_change(rep_metrics(spark, base))


def org_rollup(spark: SparkSession, base: str) -> DataFrame:
    return summaries.org_rollup(report(spark, base))


def manager_month_trend(spark: SparkSession, base: str) -> DataFrame:
    return summaries.manager_month_trend(report(spark, base))


def rep_opportunity_share(spark: SparkSession, base: str) -> DataFrame:
    return summaries.rep_opportunity_share(report(spark, base))


def top_reps_per_rvp(spark: SparkSession, base: str) -> DataFrame:
    return summaries.top_reps_per_rvp(report(spark, base))


def customer_opportunity(spark: SparkSession, base: str) -> DataFrame:
    return summaries.customer_opportunity(report(spark, base))


def vendor_category_summary(spark: SparkSession, base: str) -> DataFrame:
    return summaries.vendor_category_summary(report(spark, base))


def label_margin_consistency(spark: SparkSession, base: str) -> DataFrame:
    return summaries.label_margin_consistency(report(spark, base))


def margin_gap_histogram(spark: SparkSession, base: str) -> DataFrame:
    return summaries.margin_gap_histogram(report(spark, base))


def stale_items(spark: SparkSession, base: str, stale_days: int = 180) -> DataFrame:
    return summaries.stale_items(report(spark, base), stale_days)


def attic_visibility_mix(spark: SparkSession, base: str) -> DataFrame:
    return summaries.attic_visibility_mix(report(spark, base))


def channel_category_mix(spark: SparkSession, base: str) -> DataFrame:
    return summaries.channel_category_mix(report(spark, base))


def top_items_per_manager(spark: SparkSession, base: str) -> DataFrame:
    return summaries.top_items_per_manager(manager_book(spark, base))


def hot_manager_skew_report(spark: SparkSession, base: str) -> DataFrame:
    return summaries.hot_manager_skew_report(manager_lines(spark, base))


def category_transitions(spark: SparkSession, base: str) -> DataFrame:
    return summaries.category_transitions(current(spark, base))


# ------------------------------------------------------------------ prices and corrections


def key_value_items(spark: SparkSession, base: str, share_pct: int = 80) -> DataFrame:
    return pricing.key_value_items(current(spark, base), share_pct)


def peer_price_labels(spark: SparkSession, base: str) -> DataFrame:
    columns = ["line_id", "extract_month", "category", "bill_to", "channel", "item_no", "comm_margin_ttm", "gross_sales_ttm"]
    written = materialize(current(spark, base).select(*columns))
    return pricing.peer_price_labels(written, pricing.key_value_items(written))


def underpriced_spells(spark: SparkSession, base: str) -> DataFrame:
    return pricing.underpriced_spells(current(spark, base))


def reports_to_correct(spark: SparkSession, base: str) -> DataFrame:
    return corrections.reports_to_correct(tables.margin_lines(spark, base), tables.send_attempts(spark, base))


# ------------------------------------------------------------------ details and sheets


def manager_detail(spark: SparkSession, base: str, rvp_scope: str | None = None) -> DataFrame:
    return details.manager_detail(manager_book(spark, base, rvp_scope))


def rep_detail(spark: SparkSession, base: str, rvp_scope: str | None = None) -> DataFrame:
    return details.rep_detail(rep_book(spark, base, rvp_scope))


def manager_sheet_rows(spark: SparkSession, base: str, rvp_scope: str | None = None) -> DataFrame:
    written = materialize(report(spark, base, rvp_scope).select(*SHEET_COLUMNS))
    managers = materialize(rosters.eligible_managers(rosters.manager_roster(written), tables.exclusion_list(spark, base)))
    return details.sheet_rows(
        managers,
        "manager_email",
        details.manager_detail(rosters.manager_book(written, managers)),
        "sales_rep_name",
        summaries.manager_summary_totals(summaries.manager_summary(written, managers)),
    )


def rep_sheet_rows(spark: SparkSession, base: str, rvp_scope: str | None = None) -> DataFrame:
    written = materialize(report(spark, base, rvp_scope).select(*SHEET_COLUMNS))
    reps = materialize(rosters.eligible_reps(rosters.rep_roster(written), tables.exclusion_list(spark, base)))
    return details.sheet_rows(reps, "sales_rep_email", details.rep_detail(rosters.rep_book(written, reps)), "category")


def manager_sheet_cells(spark: SparkSession, base: str) -> DataFrame:
    return details.sheet_cells(manager_sheet_rows(spark, base), "manager_email")


def rep_sheet_cells(spark: SparkSession, base: str) -> DataFrame:
    return details.sheet_cells(rep_sheet_rows(spark, base), "sales_rep_email")


def _written_books(
    spark: SparkSession, base: str, columns: Sequence[str], rvp_scope: str | None = None
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The cleaned lines, written once with the given columns, and the rosters of eligible managers and reps."""
    written, exclusions = materialize(report(spark, base, rvp_scope).select(*columns)), tables.exclusion_list(spark, base)
    managers = rosters.eligible_managers(rosters.manager_roster(written), exclusions)
    return written, materialize(managers), materialize(rosters.eligible_reps(rosters.rep_roster(written), exclusions))


def _widths(spark: SparkSession, base: str) -> DataFrame:
    """Widths of every sheet; they do not depend on the order of the rows, so no positions are worked out."""
    written, managers, reps = _written_books(spark, base, SHEET_COLUMNS)
    manager_rows = details.sheet_rows(
        managers,
        "manager_email",
        details.shown_lines(rosters.manager_book(written, managers), "manager_email", "sales_rep_name"),
        "sales_rep_name",
        summaries.manager_summary_totals(summaries.manager_summary(written, managers)),
    )
    rep_rows = details.sheet_rows(
        reps, "sales_rep_email", details.shown_lines(rosters.rep_book(written, reps), "sales_rep_email"), "category"
    )
    return details.column_widths(manager_rows, "manager_email", "manager").unionByName(
        details.column_widths(rep_rows, "sales_rep_email", "rep")
    )


def column_widths(spark: SparkSession, base: str) -> DataFrame:
    return _widths(spark, base).drop("sheet_no", "last_row", "last_col")


def sheet_layout(spark: SparkSession, base: str) -> DataFrame:
    return details.sheet_layout(_widths(spark, base))


def workbook_row_limit_check(spark: SparkSession, base: str) -> DataFrame:
    return row_limit_flags(spark, base)


def row_limit_flags(spark: SparkSession, base: str, rvp_scope: str | None = None) -> DataFrame:
    """Detail rows per sheet of every eligible recipient, counted from the books without ordering them."""
    written, managers, reps = _written_books(spark, base, SUMMARY_COLUMNS, rvp_scope)
    written = written.where(cleaning.is_report_category())
    m = details.row_limit_check(managers, "manager_email", rosters.manager_book(written, managers), "manager")
    r = details.row_limit_check(reps, "sales_rep_email", rosters.rep_book(written, reps), "rep")
    return m.unionByName(r)


# ------------------------------------------------------------------ incoming workbooks


def extract_workbook_scan(spark: SparkSession, base: str) -> DataFrame:
    from marginlens.sources import extracts

    return extracts.workbook_scan(tables.extract_files(spark, base))


def extract_landing(spark: SparkSession, base: str, out_dir: str | None = None) -> DataFrame:
    """Land the inbox workbooks under out_dir (default: keyed by the input folder) and return file outcomes."""
    import hashlib

    from marginlens.sources import extracts

    out = out_dir or shared_folder(spark, "extract_landing/" + hashlib.sha1(base.encode()).hexdigest()[:16])
    files = tables.extract_files(spark, base)
    extracts.land_files(files, out)
    return extracts.landing_status(spark, out, files)


# ------------------------------------------------------------------ approximate reports and labels


def approx_distinct_customers(spark: SparkSession, base: str) -> DataFrame:
    from marginlens.operators import sketches

    return sketches.approx_distinct_customers(report(spark, base))


def approx_margin_quantiles(spark: SparkSession, base: str) -> DataFrame:
    from marginlens.operators import sketches

    return sketches.approx_margin_quantiles(report(spark, base))


def approx_top_items(spark: SparkSession, base: str) -> DataFrame:
    from marginlens.operators import sketches

    return sketches.approx_top_items(report(spark, base))


def category_label_model(spark: SparkSession, base: str) -> DataFrame:
    from marginlens.operators import labels

    return labels.category_label_model(current(spark, base))
