"""Spark jobs against DuckDB reference SQL over the same tables, order-insensitive."""

from __future__ import annotations

import pytest

from compare import diff
from conftest import data_dir
from marginlens.operators import reference_sql as sql
from marginlens.plans import batch, reports

CASES = {
    "current_lines": (batch.current_lines, sql.CURRENT_LINES_SQL),
    "exact_duplicate_lines": (batch.exact_duplicate_lines, sql.EXACT_DUPLICATE_LINES_SQL),
    "extract_header_roles": (batch.extract_header_roles, sql.EXTRACT_HEADER_ROLES_SQL),
    "late_lines": (batch.late_lines, sql.LATE_LINES_SQL),
    "report_lines": (batch.report_lines, sql.REPORT_LINES_SQL),
    "cleaning_audit": (batch.cleaning_audit, sql.CLEANING_AUDIT_SQL),
    "drop_missing_contacts": (batch.drop_missing_contacts, sql.DROP_MISSING_CONTACTS_SQL),
    "category_label_audit": (batch.category_label_audit, sql.CATEGORY_LABEL_AUDIT_SQL),
    "manager_roster": (batch.manager_roster, sql.MANAGER_ROSTER_SQL),
    "rep_roster": (batch.rep_roster, sql.REP_ROSTER_SQL),
    "eligible_managers": (batch.eligible_managers, sql.ELIGIBLE_MANAGERS_SQL),
    "eligible_reps": (batch.eligible_reps, sql.ELIGIBLE_REPS_SQL),
    "manager_lines": (batch.manager_lines, sql.MANAGER_LINES_SQL),
    "manager_summary": (batch.manager_summary, sql.MANAGER_SUMMARY_SQL),
    "manager_summary_totals": (batch.manager_summary_totals, sql.MANAGER_SUMMARY_TOTALS_SQL),
    "manager_email_summary": (batch.manager_email_summary, sql.MANAGER_EMAIL_SUMMARY_SQL),
    "rep_metrics": (batch.rep_metrics, sql.REP_METRICS_SQL),
    "rep_category_summary": (batch.rep_category_summary, sql.REP_CATEGORY_SUMMARY_SQL),
    "org_rollup": (batch.org_rollup, sql.ORG_ROLLUP_SQL),
    "manager_month_trend": (batch.manager_month_trend, sql.MANAGER_MONTH_TREND_SQL),
    "top_reps_per_rvp": (batch.top_reps_per_rvp, sql.TOP_REPS_PER_RVP_SQL),
    "customer_opportunity": (batch.customer_opportunity, sql.CUSTOMER_OPPORTUNITY_SQL),
    "vendor_category_summary": (batch.vendor_category_summary, sql.VENDOR_CATEGORY_SUMMARY_SQL),
    "latest_delivery_status": (reports.latest_delivery_status, sql.LATEST_DELIVERY_STATUS_SQL),
    "send_failure_report": (reports.send_failure_report, sql.SEND_FAILURE_REPORT_SQL),
    "manager_detail": (batch.manager_detail, sql.MANAGER_DETAIL_SQL),
    "extract_version_audit": (batch.extract_version_audit, sql.EXTRACT_VERSION_AUDIT_SQL),
    "email_variant_audit": (batch.email_variant_audit, sql.EMAIL_VARIANT_AUDIT_SQL),
    "roster_name_conflicts": (batch.roster_name_conflicts, sql.ROSTER_NAME_CONFLICTS_SQL),
    "business_key_duplicates": (batch.business_key_duplicates, sql.BUSINESS_KEY_DUPLICATES_SQL),
    "ambiguous_manager_names": (batch.ambiguous_manager_names, sql.AMBIGUOUS_MANAGER_NAMES_SQL),
    "rep_manager_changes": (batch.rep_manager_changes, sql.REP_MANAGER_CHANGES_SQL),
    "rep_item_summary": (batch.rep_item_summary, sql.REP_ITEM_SUMMARY_SQL),
    "rep_opportunity_share": (batch.rep_opportunity_share, sql.REP_OPPORTUNITY_SHARE_SQL),
    "rep_detail": (batch.rep_detail, sql.REP_DETAIL_SQL),
    "workbook_row_limit_check": (batch.workbook_row_limit_check, sql.WORKBOOK_ROW_LIMIT_CHECK_SQL),
    "top_items_per_manager": (batch.top_items_per_manager, sql.TOP_ITEMS_PER_MANAGER_SQL),
    "label_margin_consistency": (batch.label_margin_consistency, sql.LABEL_MARGIN_CONSISTENCY_SQL),
    "margin_gap_histogram": (batch.margin_gap_histogram, sql.MARGIN_GAP_HISTOGRAM_SQL),
    "stale_items": (batch.stale_items, sql.STALE_ITEMS_SQL),
    "attic_visibility_mix": (batch.attic_visibility_mix, sql.ATTIC_VISIBILITY_MIX_SQL),
    "channel_category_mix": (batch.channel_category_mix, sql.CHANNEL_CATEGORY_MIX_SQL),
    "rep_metrics_change": (batch.rep_metrics_change, sql.REP_METRICS_CHANGE_SQL),
    "category_transitions": (batch.category_transitions, sql.CATEGORY_TRANSITIONS_SQL),
    "hot_manager_skew_report": (batch.hot_manager_skew_report, sql.HOT_MANAGER_SKEW_REPORT_SQL),
    "approx_top_items": (batch.approx_top_items, sql.TOP_ITEMS_PER_RVP_SQL),
    "unparseable_measure_audit": (batch.unparseable_measure_audit, sql.UNPARSEABLE_MEASURE_AUDIT_SQL),
    "extract_schema_check": (batch.extract_schema_check, sql.EXTRACT_SCHEMA_CHECK_SQL),
    "key_value_items": (batch.key_value_items, sql.KEY_VALUE_ITEMS_SQL),
    "peer_price_labels": (batch.peer_price_labels, sql.PEER_PRICE_LABELS_SQL),
    "underpriced_spells": (batch.underpriced_spells, sql.UNDERPRICED_SPELLS_SQL),
    "reports_to_correct": (batch.reports_to_correct, sql.REPORTS_TO_CORRECT_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, scale):
    job, statement = CASES[name]
    base = data_dir(scale)
    assert diff(job(spark, base), base, statement) == ""
