"""Summaries of report lines per manager, rep, item and hierarchy level.

Every summary aggregates lines first (a partial hash aggregate on the map side,
so a manager holding a large share of the lines costs one pre-aggregated row per
task rather than a hot shuffle partition), and only then joins the small roster
tables. Ranking windows run over the aggregated rows, whose groups are bounded
by the number of reps or items of one recipient.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marginlens.operators.cleaning import REPORT_CATEGORIES, is_report_category
from marginlens.operators.rosters import MONTH

ATTIC, BASEMENT = "Attic", "Basement"


def _sum_long(c: Column | str, name: str) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.sum(col), F.lit(0)).cast("long").alias(name)


def rank_value(category: Column | None = None) -> Column:
    """Attic ranks by gross sales, Basement by opportunity to floor."""
    cat = F.col("category") if category is None else category
    return F.when(cat == ATTIC, F.col("gross_sales_ttm")).otherwise(F.col("opp_to_floor"))


# ---------------------------------------------------------------- managers


def _manager_rep_sums(report: DataFrame, eligible: DataFrame, with_target: bool, keys: Sequence[str], by: str) -> DataFrame:
    """Per keys, roster manager, category and rep name: summed measures of the manager's lines, matched on `by`."""
    lines = report.where(is_report_category() & F.col("sales_rep_name").isNotNull())
    measures = [_sum_long("gross_sales_ttm", "gross_sales_ttm"), _sum_long("opp_to_floor", "opp_to_floor")]
    if with_target:
        measures.append(_sum_long("opp_to_target", "opp_to_target"))
    sums = lines.groupBy(*keys, by, "category", "sales_rep_name").agg(*measures)
    roster = eligible.select(*keys, *dict.fromkeys([by, "manager_email"]))
    return sums.join(roster, [*keys, by])


def _rank_reps(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    w = Window.partitionBy(*keys, "manager_email", "category").orderBy(
        F.desc(rank_value()), F.asc("sales_rep_name")
    )
    return df.withColumn("row_pos", F.row_number().over(w))


def manager_summary(
    report: DataFrame, eligible: DataFrame, keys: Sequence[str] = MONTH, by: str = "manager_name"
) -> DataFrame:
    sums = _manager_rep_sums(report, eligible, with_target=False, keys=keys, by=by)
    return _rank_reps(sums, keys).select(
        *keys, "manager_email", "category", "sales_rep_name", "gross_sales_ttm", "opp_to_floor", "row_pos"
    )


def manager_summary_totals(summary: DataFrame, keys: Sequence[str] = MONTH) -> DataFrame:
    """Summary rows plus one Total row per manager, month and category that has rep rows."""
    keys = [*keys, "manager_email", "category"]
    totals = summary.groupBy(*keys).agg(
        F.sum("gross_sales_ttm").cast("long").alias("gross_sales_ttm"),
        F.sum("opp_to_floor").cast("long").alias("opp_to_floor"),
        (F.max("row_pos") + 1).alias("row_pos"),
    )
    cols = keys + ["sales_rep_name", "is_total", "gross_sales_ttm", "opp_to_floor", "row_pos"]
    reps = summary.withColumn("is_total", F.lit(False)).select(*cols)
    total_rows = totals.withColumn("sales_rep_name", F.lit("Total")).withColumn("is_total", F.lit(True)).select(*cols)
    return reps.unionByName(total_rows)


def manager_email_summary(
    report: DataFrame, eligible: DataFrame, keys: Sequence[str] = MONTH, by: str = "manager_name"
) -> DataFrame:
    sums = _manager_rep_sums(report, eligible, with_target=True, keys=keys, by=by)
    basement = F.col("category") == BASEMENT
    ranked = _rank_reps(sums, keys)
    return ranked.select(
        *keys,
        "manager_email",
        "category",
        "sales_rep_name",
        "gross_sales_ttm",
        F.when(basement, F.col("opp_to_floor")).alias("opp_to_floor"),
        F.when(basement, F.col("opp_to_target")).alias("opp_to_target"),
        "row_pos",
    )


# -------------------------------------------------------------------- reps


def rep_metrics(report: DataFrame, eligible_reps: DataFrame) -> DataFrame:
    cat = F.col("category")
    sums = (
        report.where(F.col("sales_rep_email").isNotNull())
        .groupBy("extract_month", "sales_rep_email")
        .agg(
            F.count_if(cat == BASEMENT).alias("basement_count"),
            F.count_if(cat == ATTIC).alias("attic_count"),
            _sum_long(F.when(cat == BASEMENT, F.col("gross_sales_ttm")), "basement_sales"),
            _sum_long(F.when(cat == ATTIC, F.col("gross_sales_ttm")), "attic_sales"),
            _sum_long("opp_to_floor", "opp_to_floor"),
        )
    )
    measures = ["basement_count", "attic_count", "basement_sales", "attic_sales", "opp_to_floor"]
    joined = eligible_reps.select("extract_month", "sales_rep_email").join(
        sums, ["extract_month", "sales_rep_email"], "left"
    )
    return joined.select(
        "extract_month",
        "sales_rep_email",
        *[F.coalesce(F.col(m), F.lit(0)).cast("long").alias(m) for m in measures],
    )


def rep_category_summary(report: DataFrame, eligible_reps: DataFrame) -> DataFrame:
    sums = (
        report.where(F.col("category").isNotNull() & F.col("sales_rep_email").isNotNull())
        .groupBy("extract_month", "sales_rep_email", "category")
        .agg(
            _sum_long("gross_sales_ttm", "gross_sales_ttm"),
            _sum_long("opp_to_floor", "opp_to_floor"),
            _sum_long("opp_to_target", "opp_to_target"),
        )
    )
    mine = sums.join(eligible_reps.select("extract_month", "sales_rep_email"), ["extract_month", "sales_rep_email"], "left_semi")
    w = Window.partitionBy("extract_month", "sales_rep_email").orderBy("category")
    return mine.withColumn("row_pos", F.row_number().over(w))


def rep_item_summary(report: DataFrame, eligible_reps: DataFrame) -> DataFrame:
    """Per eligible rep, Basement and Attic item rows by item name, plus a Total row for each category.

    A rep's lines are matched on the rep name, as the item tables of the rep
    message are. Every eligible rep gets both Total rows, zero when a category
    has no items; the two categories come from exploding a literal array, not
    from a cross join.
    """
    lines = report.where(is_report_category() & F.col("item_name").isNotNull())
    sums = lines.groupBy("extract_month", "sales_rep_name", "category", "item_name").agg(
        _sum_long("gross_sales_ttm", "gross_sales_ttm"),
        _sum_long("opp_to_floor", "opp_to_floor"),
        _sum_long("opp_to_target", "opp_to_target"),
    )
    roster = eligible_reps.select("extract_month", "sales_rep_email", "sales_rep_name")
    items = sums.join(roster, ["extract_month", "sales_rep_name"])
    w = Window.partitionBy("extract_month", "sales_rep_email", "category").orderBy(
        F.desc(rank_value()), F.asc("item_name")
    )
    items = items.withColumn("row_pos", F.row_number().over(w)).withColumn("is_total", F.lit(False))

    keys = ["extract_month", "sales_rep_email", "category"]
    group_totals = items.groupBy(*keys).agg(
        F.sum("gross_sales_ttm").alias("t_sales"),
        F.sum("opp_to_floor").alias("t_floor"),
        F.sum("opp_to_target").alias("t_target"),
        F.max("row_pos").alias("t_last"),
    )
    both = roster.select("extract_month", "sales_rep_email", F.explode(F.array(*[F.lit(c) for c in (BASEMENT, ATTIC)])).alias("category"))
    totals = both.join(group_totals, keys, "left").select(
        *keys,
        F.lit("Total").alias("item_name"),
        F.lit(True).alias("is_total"),
        F.coalesce("t_sales", F.lit(0)).cast("long").alias("gross_sales_ttm"),
        F.coalesce("t_floor", F.lit(0)).cast("long").alias("opp_to_floor"),
        F.coalesce("t_target", F.lit(0)).cast("long").alias("opp_to_target"),
        (F.coalesce("t_last", F.lit(0)) + 1).cast("int").alias("row_pos"),
    )
    cols = keys + ["item_name", "is_total", "gross_sales_ttm", "opp_to_floor", "opp_to_target", "row_pos"]
    out = items.select(*cols).unionByName(totals.select(*cols))
    basement = F.col("category") == BASEMENT
    return out.select(
        *keys,
        "item_name",
        "is_total",
        "gross_sales_ttm",
        F.when(basement, F.col("opp_to_floor")).alias("opp_to_floor"),
        F.when(basement, F.col("opp_to_target")).alias("opp_to_target"),
        "row_pos",
    )


def rep_metrics_change(metrics: DataFrame) -> DataFrame:
    prev = metrics.select(
        "sales_rep_email",
        F.add_months("extract_month", 1).alias("extract_month"),
        F.col("basement_count").alias("prev_basement_count"),
        F.col("basement_sales").alias("prev_basement_sales"),
        F.col("attic_sales").alias("prev_attic_sales"),
        F.col("opp_to_floor").alias("prev_opp_to_floor"),
    )
    joined = metrics.join(prev, ["extract_month", "sales_rep_email"], "left")
    return joined.select(
        "extract_month",
        "sales_rep_email",
        "basement_count",
        "basement_sales",
        "attic_sales",
        "opp_to_floor",
        "prev_basement_count",
        "prev_basement_sales",
        "prev_attic_sales",
        "prev_opp_to_floor",
        (F.col("opp_to_floor") - F.col("prev_opp_to_floor")).alias("opp_to_floor_change"),
    )


# ------------------------------------------------------- hierarchy and mixes

LEVELS = ("vp_email", "rvp_email", "manager_email", "sales_rep_email")


def org_rollup(report: DataFrame) -> DataFrame:
    """Attic sales and Basement opportunity at rep, manager, RVP, VP and company level.

    One grouping-sets aggregate: Spark expands each line once per level inside
    the partial aggregate, so the shuffle carries pre-aggregated rows only.
    """
    lines = report.where(is_report_category())
    keys = ["extract_month", "category"]
    sets = [keys + list(LEVELS[:n]) for n in range(len(LEVELS), -1, -1)]
    agg = lines.groupingSets(sets, *keys, *LEVELS).agg(
        F.count(F.lit(1)).alias("lines"),
        _sum_long("gross_sales_ttm", "gross_sales_ttm"),
        _sum_long("opp_to_floor", "opp_to_floor"),
        F.grouping_id().alias("_gid"),
    )
    level = (
        F.when(F.col("_gid") == 0, F.lit("rep"))
        .when(F.col("_gid") == 1, F.lit("manager"))
        .when(F.col("_gid") == 3, F.lit("rvp"))
        .when(F.col("_gid") == 7, F.lit("vp"))
        .otherwise(F.lit("all"))
    )
    return agg.select(
        "extract_month", "category", level.alias("level"), *LEVELS, "lines", "gross_sales_ttm", "opp_to_floor"
    )


def manager_month_trend(report: DataFrame) -> DataFrame:
    cat = F.col("category")
    cur = report.groupBy("manager_email", "extract_month").agg(
        _sum_long(F.when(cat == BASEMENT, F.col("opp_to_floor")), "basement_opp"),
        _sum_long(F.when(cat == ATTIC, F.col("gross_sales_ttm")), "attic_sales"),
    )
    prev = cur.select(
        "manager_email",
        F.add_months("extract_month", 1).alias("extract_month"),
        F.col("basement_opp").alias("prev_basement_opp"),
        F.col("attic_sales").alias("prev_attic_sales"),
    )
    joined = cur.join(prev, ["manager_email", "extract_month"], "left")
    return joined.select(
        "manager_email",
        "extract_month",
        "basement_opp",
        "attic_sales",
        "prev_basement_opp",
        "prev_attic_sales",
        (F.col("basement_opp") - F.col("prev_basement_opp")).alias("basement_opp_change"),
        (F.col("attic_sales") - F.col("prev_attic_sales")).alias("attic_sales_change"),
    )


def rep_opportunity_share(report: DataFrame) -> DataFrame:
    sums = (
        report.where((F.col("category") == BASEMENT) & F.col("sales_rep_email").isNotNull())
        .groupBy("extract_month", "manager_email", "sales_rep_email")
        .agg(_sum_long("opp_to_floor", "opp_to_floor"))
    )
    total = F.sum("opp_to_floor").over(Window.partitionBy("extract_month", "manager_email")).cast("long")
    out = sums.withColumn("manager_opp_to_floor", total)
    return out.withColumn(
        "share",
        F.when(F.col("manager_opp_to_floor") != 0, F.col("opp_to_floor") / F.col("manager_opp_to_floor")),
    )


def top_reps_per_rvp(report: DataFrame, k: int = 10) -> DataFrame:
    sums = (
        report.where(
            (F.col("category") == BASEMENT) & F.col("rvp_email").isNotNull() & F.col("sales_rep_email").isNotNull()
        )
        .groupBy("extract_month", "rvp_email", "sales_rep_email")
        .agg(_sum_long("opp_to_floor", "opp_to_floor"))
    )
    w = Window.partitionBy("extract_month", "rvp_email").orderBy(F.desc("opp_to_floor"), F.asc("sales_rep_email"))
    ranked = sums.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("extract_month", "rvp_email", "rank", "sales_rep_email", "opp_to_floor")


def customer_opportunity(report: DataFrame) -> DataFrame:
    basement = F.col("category") == BASEMENT
    agg = report.where(F.col("bill_to").isNotNull()).groupBy("extract_month", "bill_to").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(basement).alias("basement_lines"),
        _sum_long("gross_sales_ttm", "gross_sales_ttm"),
        _sum_long(F.when(basement, F.col("gross_sales_ttm")), "basement_sales"),
        _sum_long(F.when(basement, F.col("opp_to_floor")), "opp_to_floor"),
        _sum_long(F.when(basement, F.col("opp_to_target")), "opp_to_target"),
    )
    return agg.withColumn(
        "basement_share",
        F.when(F.col("gross_sales_ttm") != 0, F.col("basement_sales") / F.col("gross_sales_ttm")),
    )


def vendor_category_summary(report: DataFrame) -> DataFrame:
    attic = F.col("category") == ATTIC
    basement = F.col("category") == BASEMENT
    return report.where(is_report_category()).groupBy("extract_month", "vendor_name", "cat1").agg(
        F.count_if(attic).alias("attic_lines"),
        F.count_if(basement).alias("basement_lines"),
        _sum_long(F.when(attic, F.col("gross_sales_ttm")), "attic_sales"),
        _sum_long(F.when(basement, F.col("gross_sales_ttm")), "basement_sales"),
        _sum_long(F.when(basement, F.col("opp_to_floor")), "opp_to_floor"),
        _sum_long(F.when(basement, F.col("opp_to_target")), "opp_to_target"),
    )


def label_margin_consistency(report: DataFrame) -> DataFrame:
    cm, fm, tm = F.col("comm_margin_ttm"), F.col("floor_margin"), F.col("target_margin")
    bad = F.when(F.col("category") == BASEMENT, cm >= fm).otherwise(cm <= tm)
    return report.where(is_report_category()).groupBy("extract_month", "manager_email", "category").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(bad).alias("inconsistent"),
        _sum_long(F.when(bad, F.col("gross_sales_ttm")), "inconsistent_sales"),
    )


def margin_gap_histogram(report: DataFrame) -> DataFrame:
    gap = F.round((F.col("comm_margin_ttm") - F.col("floor_margin")) * F.lit(100.0), 9)
    bucket = F.least(F.greatest(F.floor(gap / F.lit(2.0)) * 2, F.lit(-20)), F.lit(20)).cast("int")
    return (
        report.where(is_report_category())
        .withColumn("bucket", bucket)
        .groupBy("extract_month", "category", "bucket")
        .agg(F.count(F.lit(1)).alias("lines"), _sum_long("gross_sales_ttm", "gross_sales_ttm"))
    )


def stale_items(report: DataFrame, stale_days: int = 180) -> DataFrame:
    days = F.datediff(F.last_day("extract_month"), F.col("last_trans_date"))
    return (
        report.where((F.col("category") == BASEMENT) & F.col("last_trans_date").isNotNull())
        .withColumn("days_since", days)
        .where(F.col("days_since") > stale_days)
        .select(
            "line_id",
            "extract_month",
            "manager_email",
            "bill_to",
            "item_no",
            "last_trans_date",
            F.col("days_since").cast("int").alias("days_since"),
            "opp_to_floor",
        )
    )


def attic_visibility_mix(report: DataFrame) -> DataFrame:
    return (
        report.where(F.col("category") == ATTIC)
        .groupBy("extract_month", "manager_email", "item_visibility")
        .agg(F.count(F.lit(1)).alias("lines"), _sum_long("gross_sales_ttm", "gross_sales_ttm"))
        .withColumn("visible", F.coalesce(F.col("item_visibility").isin("High", "Medium"), F.lit(False)))
    )


def channel_category_mix(report: DataFrame) -> DataFrame:
    return report.groupBy("extract_month", "channel", "category").agg(
        F.count(F.lit(1)).alias("lines"),
        _sum_long("gross_sales_ttm", "gross_sales_ttm"),
        _sum_long("opp_to_floor", "opp_to_floor"),
        _sum_long("opp_to_target", "opp_to_target"),
    )


def top_items_per_manager(book: DataFrame, k: int = 20) -> DataFrame:
    """Per manager and month, the k items with the most Basement opportunity, by item display form."""
    from marginlens.functions.display import item_number_text

    sums = (
        book.where((F.col("category") == BASEMENT) & F.col("item_no").isNotNull())
        .groupBy("extract_month", "manager_email", item_number_text("item_no").alias("item"))
        .agg(F.count(F.lit(1)).alias("lines"), _sum_long("opp_to_floor", "opp_to_floor"))
    )
    w = Window.partitionBy("extract_month", "manager_email").orderBy(F.desc("opp_to_floor"), F.asc("item"))
    ranked = sums.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("extract_month", "manager_email", "rank", "item", "lines", "opp_to_floor")


def hot_manager_skew_report(book_lines: DataFrame, k: int = 20) -> DataFrame:
    counts = book_lines.groupBy("extract_month", "manager_email").agg(F.count(F.lit(1)).alias("lines"))
    month_total = F.sum("lines").over(Window.partitionBy("extract_month"))
    w = Window.partitionBy("extract_month").orderBy(F.desc("lines"), F.asc("manager_email"))
    ranked = counts.withColumn("share", F.col("lines") / month_total).withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select("extract_month", "rank", "manager_email", "lines", "share")


def category_transitions(current: DataFrame) -> DataFrame:
    """Customer-item pairs whose label moved from one month to the next."""
    from marginlens.functions.parsing import normalize_money

    lines = current.where(F.col("bill_to").isNotNull() & F.col("item_no").isNotNull())
    label = F.coalesce(F.col("category"), F.lit("(none)"))
    per_pair = lines.groupBy("extract_month", "bill_to", "item_no").agg(
        F.max_by(label, F.struct(normalize_money("gross_sales_ttm"), F.col("line_id"))).alias("label")
    )
    prev = per_pair.select(
        F.add_months("extract_month", 1).alias("extract_month"),
        "bill_to",
        "item_no",
        F.col("label").alias("from_category"),
    )
    return (
        per_pair.join(prev, ["extract_month", "bill_to", "item_no"])
        .groupBy("extract_month", "from_category", F.col("label").alias("to_category"))
        .agg(F.count(F.lit(1)).alias("pairs"))
    )
