"""Cheap approximate reports: distinct counts, margin quantiles and heavy hitters.

Distinct counts merge HyperLogLog sketches (hll_sketch_agg), which stay exact
for small groups; quantiles use percentile_approx with a fixed accuracy; heavy
hitters count lines per (group, item) with a map-side combined aggregate and
keep items above a share threshold. All three are single partial-aggregate
passes whose shuffles carry sketches or per-item counts, never lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marginlens.operators.cleaning import is_report_category

# log2 of HLL buckets: 2^12 buckets give about 1.6% relative standard error.
HLL_LG_K = 12
QUANTILES = (0.25, 0.5, 0.75, 0.9)
QUANTILE_ACCURACY = 10000


def approx_distinct_customers(report: DataFrame) -> DataFrame:
    agg = report.groupBy("extract_month", "manager_email").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("bill_to", HLL_LG_K)).alias("customers"),
        F.hll_sketch_estimate(F.hll_sketch_agg("item_no", HLL_LG_K)).alias("items"),
    )
    return agg.select(
        "extract_month",
        "manager_email",
        F.coalesce("customers", F.lit(0)).cast("long").alias("customers"),
        F.coalesce("items", F.lit(0)).cast("long").alias("items"),
    )


def approx_margin_quantiles(report: DataFrame) -> DataFrame:
    q = F.percentile_approx("comm_margin_ttm", list(QUANTILES), QUANTILE_ACCURACY)
    agg = report.where(is_report_category()).groupBy("extract_month", "category").agg(
        F.count(F.lit(1)).alias("lines"), q.alias("_q")
    )
    return agg.select(
        "extract_month",
        "category",
        "lines",
        *[F.col("_q")[i].alias(name) for i, name in enumerate(("p25", "p50", "p75", "p90"))],
    )


def approx_top_items(report: DataFrame, k: int = 10, min_share: float = 0.01) -> DataFrame:
    """Most frequent Basement items per RVP and month whose line share reaches min_share.

    Per-item counts are exact (the item catalogue bounds the number of counters
    per group), so every estimate equals the true count.
    """
    lines = report.where(
        (F.col("category") == "Basement") & F.col("rvp_email").isNotNull() & F.col("item_no").isNotNull()
    )
    counts = lines.groupBy("extract_month", "rvp_email", "item_no").agg(F.count(F.lit(1)).alias("lines_estimate"))
    group = Window.partitionBy("extract_month", "rvp_email")
    ranked = counts.withColumn("_total", F.sum("lines_estimate").over(group)).withColumn(
        "rank", F.row_number().over(group.orderBy(F.desc("lines_estimate"), F.asc("item_no")))
    )
    return ranked.where((F.col("rank") <= k) & (F.col("lines_estimate") >= F.col("_total") * min_share)).select(
        "extract_month", "rvp_email", "rank", "item_no", "lines_estimate"
    )
