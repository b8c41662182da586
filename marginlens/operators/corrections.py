"""Reports that were sent before their figures changed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marginlens.functions.names import normalized_email
from marginlens.operators.cleaning import is_report_category, report_lines
from marginlens.operators.joins import broadcast_if_small
from marginlens.operators.lines import file_folder, file_version


def _superseded_at(lines: DataFrame) -> DataFrame:
    """Every file with the moment when the first row of a higher version landed, if any did."""
    files = lines.groupBy("source_file").agg(F.min("loaded_at").alias("_landed")).select(
        "source_file", "_landed", file_folder().alias("_folder"), file_version().alias("_version")
    )
    higher = Window.partitionBy("_folder").orderBy(F.desc("_version")).rangeBetween(Window.unboundedPreceding, -1)
    since = F.when(F.col("_version").isNotNull(), F.min(F.when(F.col("_version").isNotNull(), F.col("_landed"))).over(higher))
    return files.select("source_file", since.alias("_superseded_at"))


def reports_to_correct(lines: DataFrame, attempts: DataFrame) -> DataFrame:
    """Recipients whose Basement opportunity or Attic sales differ from those when their report was last sent.

    `lines` are all landed lines, those of superseded files included: a line
    counted at a moment if it had landed by then and no higher version of its
    file had. Both figures come from one pass over the lines.
    """
    sent = attempts.where((F.col("status") == "sent") & F.col("recipient_kind").isin("manager", "rep")).groupBy(
        "period", "recipient_kind", normalized_email("recipient_email").alias("recipient")
    ).agg(F.max("attempted_at").alias("sent_at"))
    files = broadcast_if_small(_superseded_at(lines))
    kept = report_lines(lines.dropDuplicates(["line_id"]).join(files, "source_file")).where(is_report_category())
    recipients = F.array(*[
        F.struct(F.lit(kind).alias("recipient_kind"), normalized_email(c).alias("recipient"))
        for kind, c in (("manager", "manager_email"), ("rep", "sales_rep_email"))
    ])
    theirs = kept.select(
        F.col("extract_month").alias("period"), "category", "opp_to_floor", "gross_sales_ttm", "loaded_at", "_superseded_at", F.inline(recipients)
    ).join(broadcast_if_small(sent), ["period", "recipient_kind", "recipient"])
    now = F.col("_superseded_at").isNull()
    then = (F.col("loaded_at") <= F.col("sent_at")) & (now | (F.col("_superseded_at") > F.col("sent_at")))

    def total(counts: Column, category: str, measure: str) -> Column:
        return F.coalesce(F.sum(F.when(counts & (F.col("category") == category), F.col(measure))), F.lit(0)).cast("long")

    figures = theirs.groupBy("period", "recipient_kind", "recipient", "sent_at").agg(
        total(then, "Basement", "opp_to_floor").alias("sent_basement_opp"),
        total(now, "Basement", "opp_to_floor").alias("basement_opp"),
        total(then, "Attic", "gross_sales_ttm").alias("sent_attic_sales"),
        total(now, "Attic", "gross_sales_ttm").alias("attic_sales"),
    )
    return figures.where("sent_basement_opp != basement_opp or sent_attic_sales != attic_sales")
