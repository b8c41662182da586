"""Report assembly jobs: HTML tables, message bodies, workbooks, outboxes and delivery.

Each job takes a SparkSession and the folder of landed tables. Outboxes,
workbooks and the monthly runs also write what they return under an output
folder, month by month; a rerun replaces the months it covers.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from marginlens.operators import cleaning, details, messages, outbox, rosters, scoped, summaries, workbooks
from marginlens.operators.joins import broadcast_if_small
from marginlens.operators.ordering import materialize, shared_folder
from marginlens.plans import batch
from marginlens.plans.batch import SHEET_COLUMNS, SUMMARY_COLUMNS
from marginlens.sources import extracts, files, headers, tables, xlsx


class _Parts:
    """The shared inputs of a report job: cleaned lines and eligible rosters.

    `month` are the columns that reports are kept apart by. `by` is the column
    that tells which lines are a manager's: their name or their email.
    """

    def __init__(self, report: DataFrame, exclusions: DataFrame, month: Sequence[str] = rosters.MONTH, by: str = "manager_name"):
        self.spark = report.sparkSession
        self.report, self.month, self.by = report, list(month), by
        self.managers = rosters.eligible_managers(rosters.manager_roster(self.report, month), exclusions)
        self.reps = rosters.eligible_reps(rosters.rep_roster(self.report), exclusions)

    def manager_book(self) -> DataFrame:
        return rosters.manager_book(self.report, self.managers, self.month, self.by)

    def rep_book(self) -> DataFrame:
        return rosters.rep_book(self.report, self.reps)

    def manager_bodies(self, template: messages.MessageTemplate) -> DataFrame:
        summary = summaries.manager_email_summary(self.report, self.managers, self.month, self.by)
        tables_html = messages.manager_summary_html(self.managers, summary, self.month)
        return messages.message_bodies(
            self.managers, "manager_email", "manager_name", tables_html, "manager", template, self.month
        )

    def rep_bodies(self, template: messages.MessageTemplate) -> DataFrame:
        tables_html = messages.rep_summary_html(self.reps, summaries.rep_category_summary(self.report, self.reps))
        return messages.message_bodies(self.reps, "sales_rep_email", "sales_rep_name", tables_html, "rep", template)

    def _no_bodies(self) -> DataFrame:
        return self.spark.createDataFrame([], StructType(
            [self.report.schema[c] for c in self.month] + [StructField(c, StringType()) for c in ("recipient_kind", "recipient", "body_html")]
        ))

    def manager_outbox(self, redirect_to: str | None = None, with_bodies: bool = True, template=None) -> DataFrame:
        """The manager outbox; without bodies it still carries status and attachment names."""
        template = template or messages.MessageTemplate()
        limits = details.row_limit_check(
            self.managers, "manager_email", self.manager_book().where(cleaning.is_report_category()), "manager", self.month
        )
        bodies = self.manager_bodies(template) if with_bodies else self._no_bodies()
        ambiguous = rosters.ambiguous_manager_names(self.managers, self.month)
        if self.by != "manager_name":
            ambiguous = ambiguous.limit(0)
        return outbox.manager_outbox(self.managers, ambiguous, limits, bodies, redirect_to, template.title, self.month)

    def rep_outbox(self, redirect_to: str | None = None, with_bodies: bool = True, template=None) -> DataFrame:
        template = template or messages.MessageTemplate()
        limits = details.row_limit_check(
            self.reps, "sales_rep_email", self.rep_book().where(cleaning.is_report_category()), "rep"
        )
        bodies = self.rep_bodies(template) if with_bodies else self._no_bodies()
        return outbox.rep_outbox(self.reps, limits, bodies, redirect_to, template.title)

    def manager_workbooks(self, box: DataFrame) -> DataFrame:
        summary = summaries.manager_summary(self.report, self.managers, self.month, self.by)
        return self._workbooks(
            box, "manager", "manager_email", self.manager_book(), ["sales_rep_name"], details.MANAGER_SHEETS,
            summaries.manager_summary_totals(summary, self.month),
        )

    def rep_workbooks(self, box: DataFrame) -> DataFrame:
        return self._workbooks(box, "rep", "sales_rep_email", self.rep_book(), [], details.REP_SHEETS)

    def _workbooks(
        self,
        box: DataFrame,
        kind: str,
        recipient_col: str,
        book: DataFrame,
        order_names: list[str],
        sheets: Sequence[str],
        summary: DataFrame | None = None,
    ) -> DataFrame:
        """Workbooks of the messages in `box` that are ready.

        Widths come from one aggregate over the rows. The rows themselves are
        shuffled once, to the task that writes their workbook, and ordered there.
        """
        month, keys = self.month, [*self.month, recipient_col]
        ready = broadcast_if_small(materialize(box.where(F.col("status") == "ready").select(*keys, "file_name")))
        lines = details.shown_lines(book.join(ready, keys, "left_semi"), recipient_col, *order_names, month=month)
        first_col = order_names[0] if order_names else "category"
        order_cols = [*order_names, "rank_value", "line_id"]
        rows = details.sheet_rows(ready, recipient_col, lines, first_col, summary, order_cols, month)
        layout = details.sheet_layout(details.column_widths(rows, recipient_col, kind, month=month), month)
        is_date = F.col("header") == headers.report_header("last_trans_date")
        layout = layout.withColumn("number_format", F.when(is_date, xlsx.DATE_FORMAT).otherwise(F.col("number_format")))
        order = details.detail_order(*order_names)
        books = workbooks.build_workbooks(rows, layout, ready, recipient_col, sheets, order, month)
        names = F.array(*[F.lit(s) for s in sheets]).alias("sheets")
        return ready.join(books, keys).select(*keys, "file_name", names, "content", "error")


def _parts(spark: SparkSession, base: str, rvp_scope: str | None, columns: Sequence[str]) -> _Parts:
    """The given columns of the cleaned lines are written once, and all outputs read them from there."""
    return _Parts(materialize(batch.report(spark, base, rvp_scope).select(*columns)), tables.exclusion_list(spark, base))


def summary_html(spark: SparkSession, base: str) -> DataFrame:
    p = _parts(spark, base, None, SUMMARY_COLUMNS)
    return messages.summary_html(
        p.managers,
        summaries.manager_email_summary(p.report, p.managers),
        p.reps,
        summaries.rep_category_summary(p.report, p.reps),
    )


def item_summary_html(spark: SparkSession, base: str) -> DataFrame:
    p = _parts(spark, base, None, [*SUMMARY_COLUMNS, "item_name"])
    return messages.item_summary_html(p.reps, summaries.rep_item_summary(p.report, p.reps))


def message_bodies(spark: SparkSession, base: str, template: messages.MessageTemplate | None = None) -> DataFrame:
    """Every eligible manager's and rep's message body for every month."""
    p = _parts(spark, base, None, SUMMARY_COLUMNS)
    template = template or messages.MessageTemplate()
    return p.manager_bodies(template).unionByName(p.rep_bodies(template))


def manager_outbox(
    spark: SparkSession,
    base: str,
    out_dir: str | None = None,
    rvp_scope: str | None = None,
    redirect_to: str | None = None,
    template: messages.MessageTemplate | None = None,
) -> DataFrame:
    """One message per eligible manager and month, also written by month to the table manager_outbox of out_dir."""
    run = _Run(spark, out_dir or _default_out(spark, "manager_outbox", base, rvp_scope))
    box = materialize(_parts(spark, base, rvp_scope, SUMMARY_COLUMNS).manager_outbox(redirect_to, template=template))
    run.save(box, "manager_outbox")
    run.publish(tables.margin_lines(spark, base))
    return box


def rep_outbox(
    spark: SparkSession,
    base: str,
    out_dir: str | None = None,
    rvp_scope: str | None = None,
    redirect_to: str | None = None,
    template: messages.MessageTemplate | None = None,
) -> DataFrame:
    """One message per eligible rep and month, also written by month to the table rep_outbox of out_dir."""
    run = _Run(spark, out_dir or _default_out(spark, "rep_outbox", base, rvp_scope))
    box = materialize(_parts(spark, base, rvp_scope, SUMMARY_COLUMNS).rep_outbox(redirect_to, template=template))
    run.save(box, "rep_outbox")
    run.publish(tables.margin_lines(spark, base))
    return box


def manager_workbooks(
    spark: SparkSession, base: str, out_dir: str | None = None, rvp_scope: str | None = None
) -> DataFrame:
    """One workbook per manager whose outbox status is 'ready', also written as files by month under out_dir."""
    run = _Run(spark, out_dir or _default_out(spark, "manager_workbooks", base, rvp_scope))
    p = _parts(spark, base, rvp_scope, SHEET_COLUMNS)
    books = run.save_workbooks(p.manager_workbooks(p.manager_outbox(with_bodies=False)), "manager")
    run.publish(tables.margin_lines(spark, base))
    return books.where("content is not null").drop("error")


def rep_workbooks(spark: SparkSession, base: str, out_dir: str | None = None, rvp_scope: str | None = None) -> DataFrame:
    """One workbook per rep whose outbox status is 'ready', also written as files by month under out_dir."""
    run = _Run(spark, out_dir or _default_out(spark, "rep_workbooks", base, rvp_scope))
    p = _parts(spark, base, rvp_scope, SHEET_COLUMNS)
    books = run.save_workbooks(p.rep_workbooks(p.rep_outbox(with_bodies=False)), "rep")
    run.publish(tables.margin_lines(spark, base))
    return books.where("content is not null").drop("error")


# ------------------------------------------------------------------ delivery log


def latest_delivery_status(spark: SparkSession, base: str) -> DataFrame:
    return outbox.latest_delivery_status(tables.send_attempts(spark, base))


def send_failure_report(spark: SparkSession, base: str) -> DataFrame:
    return outbox.send_failure_report(tables.send_attempts(spark, base))


def outbox_resume(spark: SparkSession, base: str) -> DataFrame:
    p = _parts(spark, base, None, SUMMARY_COLUMNS)
    return outbox.outbox_resume(
        p.manager_outbox(with_bodies=False), p.rep_outbox(with_bodies=False), tables.send_attempts(spark, base)
    )


# ------------------------------------------------------------------ monthly runs


class _Run:
    """The output of one run, written aside and then put in the place of the same months of earlier runs.

    Any reader of a table under `out` finds every message once, whatever was run
    before. What a run replaces is kept under `out`/_replaced.
    """

    def __init__(self, spark: SparkSession, out: str, month: Sequence[str] = rosters.MONTH):
        self.spark, self.out, self.month = spark, out, month
        self.id = f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
        self.saved: list[str] = []

    def _aside(self, table: str) -> str:
        self.saved.append(table)
        return f"{self.out}/_runs/{self.id}/{table}"

    def save(self, df: DataFrame, table: str, month: Sequence[str] | None = None) -> None:
        df.write.partitionBy(*(month or self.month)).parquet(self._aside(table))

    def save_workbooks(self, books: DataFrame, kind: str) -> DataFrame:
        """Write workbooks as files in a folder for each month, and a table of their paths there."""
        books = materialize(books)
        recipient_col = {"manager": "manager_email", "rep": "sales_rep_email"}[kind]
        files = workbooks.write_workbook_files(books, self._aside(f"{kind}_workbook_files"), recipient_col, self.month)
        self.save(files, f"{kind}_workbook_list")
        return books

    def publish(self, lines: DataFrame) -> None:
        """Replace all months of `lines`, also those for which this run has nothing."""
        months = [f"extract_month={r[0]}" for r in lines.select("extract_month").distinct().collect()]
        for table in self.saved:
            files.replace_parts(
                self.spark, f"{self.out}/_runs/{self.id}/{table}", f"{self.out}/{table}", months, f"{self.out}/_replaced/{self.id}/{table}"
            )


def _default_out(spark: SparkSession, name: str, base: str, rvp_scope: str | None) -> str:
    return shared_folder(spark, f"{name}/{hashlib.sha1(f'{base} {rvp_scope}'.encode()).hexdigest()[:16]}")


def _manager_run(run: _Run, p: _Parts, redirect_to: str | None, template: messages.MessageTemplate | None) -> DataFrame:
    """Write the workbooks and then the outbox of all managers; returns the outbox with the errors of failed workbooks."""
    box = materialize(p.manager_outbox(redirect_to, template=template))
    books = run.save_workbooks(p.manager_workbooks(box), "manager")
    box = materialize(outbox.with_failed_workbooks(box, books, "manager_email", p.month))
    run.save(box, "manager_outbox")
    return box


def _months(current: DataFrame, rvp_scope: str | None) -> DataFrame:
    """The months of a run and their lines, counted once."""
    return materialize(current.groupBy("extract_month").agg(
        F.count(F.lit(1)).alias("lines_read"),
        F.count_if(cleaning.keep_condition(rvp_scope)).alias("lines_kept"),
    ))


def _month_counts(months: DataFrame, counts: DataFrame, columns: list[str]) -> DataFrame:
    joined = months.join(counts, "extract_month", "left")
    return joined.select("extract_month", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in columns])


def manager_report_run(
    spark: SparkSession,
    base: str,
    out_dir: str | None = None,
    rvp_scope: str | None = None,
    redirect_to: str | None = None,
    template: messages.MessageTemplate | None = None,
) -> DataFrame:
    """The monthly manager run: audit, workbooks and outbox written per month, plus per-month counts.

    Outputs go under out_dir (default: a shared folder of this input and
    scope): the tables cleaning_audit, manager_workbook_list and manager_outbox,
    and the files in manager_workbook_files. A rerun replaces the months it
    covers. Where a manager's workbook fails, the message goes out without an
    attachment and keeps the error.
    """
    run = _Run(spark, out_dir or _default_out(spark, "manager_report_run", base, rvp_scope))
    current = batch.current(spark, base)
    run.save(cleaning.cleaning_audit(current, rvp_scope), "cleaning_audit")
    box = _manager_run(run, _parts(spark, base, rvp_scope, SHEET_COLUMNS), redirect_to, template)
    months = _months(current, rvp_scope)
    run.publish(months)
    counts = box.groupBy("extract_month").agg(
        F.count(F.lit(1)).alias("managers"),
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("status") == "ready").alias("ready"),
        F.count_if(F.col("status") == "no_attachment").alias("without_attachment"),
        F.count_if(F.col("status") == "ambiguous_name").alias("ambiguous"),
    )
    columns = ["lines_read", "lines_kept", "managers", "messages", "ready", "without_attachment", "ambiguous"]
    return _month_counts(months, counts, columns)


def rep_report_run(
    spark: SparkSession,
    base: str,
    out_dir: str | None = None,
    rvp_scope: str | None = None,
    redirect_to: str | None = None,
    template: messages.MessageTemplate | None = None,
) -> DataFrame:
    """The monthly rep run: workbooks and outbox written per month, plus per-month counts. See manager_report_run."""
    run = _Run(spark, out_dir or _default_out(spark, "rep_report_run", base, rvp_scope))
    current = batch.current(spark, base)
    p = _parts(spark, base, rvp_scope, SHEET_COLUMNS)
    box = materialize(p.rep_outbox(redirect_to, template=template))
    books = run.save_workbooks(p.rep_workbooks(box), "rep")
    box = materialize(outbox.with_failed_workbooks(box, books, "sales_rep_email"))
    run.save(box, "rep_outbox")
    months = _months(current, rvp_scope)
    run.publish(months)
    counts = box.groupBy("extract_month").agg(
        F.count(F.lit(1)).alias("reps"),
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("status") == "ready").alias("ready"),
        F.count_if(F.col("status") != "ready").alias("failed"),
    )
    return _month_counts(months, counts, ["lines_kept", "reps", "messages", "ready", "failed"])


def rvp_scoped_runs(
    spark: SparkSession,
    base: str,
    out_dir: str | None = None,
    redirect_to: str | None = None,
    template: messages.MessageTemplate | None = None,
) -> DataFrame:
    """The monthly manager run of every regional VP at once: each scope's workbooks and outbox, plus counts.

    A run for one region keeps the lines of that RVP, and every line has one RVP.
    So all runs together are one run with the scope as one more key. Outputs are
    written as by manager_report_run, by month and scope. Returns per scope and
    month the lines, their sums, and the managers and messages by status.
    """
    month = ["extract_month", "rvp_scope"]
    run = _Run(spark, out_dir or _default_out(spark, "rvp_scoped_runs", base, None), month)
    current = batch.current(spark, base)
    lines = materialize(scoped.scoped_lines(current).select("rvp_scope", *SHEET_COLUMNS))
    box = _manager_run(run, _Parts(lines, tables.exclusion_list(spark, base), month), redirect_to, template)
    run.publish(current)
    return scoped.scope_counts(lines, box)


def inbox_report_run(
    spark: SparkSession,
    inbox: str,
    exclusions: DataFrame,
    out_dir: str,
    rvp_scope: str | None = None,
    redirect_to: str | None = None,
    template: messages.MessageTemplate | None = None,
    match_by: str = "name",
) -> DataFrame:
    """From a folder of extract workbooks straight to the managers' workbooks and messages.

    Files below `inbox` lie in a folder inbox/YYYY-MM, which names their month.
    Those that can't be read or lack required columns are rejected alone and
    listed with the reason in the table files of out_dir/landing. All other
    outputs are as in manager_report_run. match_by is 'name' or 'email': what tells which
    lines are a manager's. Returns one row per message with the lines and sums behind it.
    """
    found = files.read_files(spark, inbox)
    landing = f"{out_dir}/landing"
    extracts.land_files(found, landing)
    landed = extracts.landed_lines(spark, landing).join(found.select(F.col("path").alias("source_file")), "source_file", "left_semi")
    current = extracts.in_sheet_order(landed)
    lines = materialize(cleaning.report_lines(current, rvp_scope).select(*SHEET_COLUMNS))
    run = _Run(spark, out_dir)
    p = _Parts(lines, exclusions, by=f"manager_{match_by}")
    box = _manager_run(run, p, redirect_to, template)
    run.publish(landed)
    keys = ["extract_month", "manager_email"]
    total = lambda c, category: F.coalesce(F.sum(F.when(F.col("category") == category, F.col(c))), F.lit(0)).cast("long")
    sums = p.manager_book().where(cleaning.is_report_category()).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("lines"), total("opp_to_floor", "Basement").alias("basement_opp"), total("gross_sales_ttm", "Attic").alias("attic_sales")
    )
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("lines", "basement_opp", "attic_sales")]
    return box.join(sums, keys, "left").select(*keys, "manager_name", "subject", "status", *counts)
