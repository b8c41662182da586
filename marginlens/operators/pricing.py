"""What customers pay and buy most: key value items, price labels from peers, and how long items stay underpriced."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marginlens.functions.display import item_number_text
from marginlens.functions.parsing import normalize_money, parse_number

ATTIC, BASEMENT = "Attic", "Basement"


def _exact(c: Column) -> Column:
    """A whole number that sums and products can't overflow."""
    return c.cast("decimal(38,0)")


def key_value_items(current: DataFrame, share_pct: int = 80) -> DataFrame:
    """The items that make up the first share_pct percent of each customer's spend in a month, best-selling first.

    An item counts under its display number, whatever its lines' category. Items without
    positive sales are left out. The item with which the share is reached still counts.
    Lines are aggregated to one row per customer and item first, so a customer's
    items that are ranked in one task are at most those of the catalogue.
    """
    lines = current.where(F.col("bill_to").isNotNull() & F.col("item_no").isNotNull())
    sold = lines.groupBy("extract_month", "bill_to", item_number_text("item_no").alias("item")).agg(
        F.sum(normalize_money("gross_sales_ttm")).cast("long").alias("sales"),
        F.count_if(F.col("category") == ATTIC).alias("attic_lines"),
        F.count_if(F.col("category") == BASEMENT).alias("basement_lines"),
    )
    customer = Window.partitionBy("extract_month", "bill_to")
    best_first = customer.orderBy(F.desc("sales"), "item")
    ranked = sold.where(F.col("sales") > 0).select(
        "*",
        F.row_number().over(best_first).alias("rank"),
        F.sum(_exact(F.col("sales"))).over(customer).alias("_total"),
        F.coalesce(F.sum(_exact(F.col("sales"))).over(best_first.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"),
    )
    return ranked.where(F.col("_before") * 100 < F.col("_total") * share_pct).select(
        "extract_month", "bill_to", "item", "rank", "sales",
        (F.col("sales").cast("double") / F.col("_total").cast("double")).alias("share"), "attic_lines", "basement_lines",
    )


def peer_price_labels(current: DataFrame, key_items: DataFrame) -> DataFrame:
    """Label every line by what other customers of its channel pay for the item that month, beside the delivered label.

    Above the peers' average margin on one of the customer's key items is Attic, below the
    average is Basement, and anything else Others; without peers there is no label.
    Margins are compared as whole thousandths. Peers' sums are those of the item less
    the customer's own, so no line meets another one.
    """
    thousandths = F.rint(parse_number("comm_margin_ttm") * 1000)
    lines = current.select(
        "line_id", "extract_month", "category", "bill_to", "channel", item_number_text("item_no").alias("item"),
        thousandths.try_cast("decimal(38,0)").alias("margin"),
    ).dropna(subset=["bill_to", "channel", "item", "margin"])
    item = ["extract_month", "channel", "item"]
    own = lines.groupBy(*item, "bill_to").agg(F.count(F.lit(1)).alias("_own"), F.sum("margin").alias("_own_sum"))
    every = own.groupBy(*item).agg(F.sum("_own").alias("_all"), F.sum("_own_sum").alias("_all_sum"))
    peers = own.join(every, item).select(
        *item, "bill_to", (F.col("_all") - F.col("_own")).alias("peers"), (F.col("_all_sum") - F.col("_own_sum")).alias("_sum")
    )
    key = key_items.select("extract_month", "bill_to", "item", F.lit(True).alias("_key"))
    joined = lines.join(peers, [*item, "bill_to"]).join(key, ["extract_month", "bill_to", "item"], "left")
    key_item, above = F.coalesce("_key", F.lit(False)), F.col("margin") * F.col("peers")
    label = (
        F.when(F.col("peers") == 0, None)
        .when((above > F.col("_sum")) & key_item, ATTIC)
        .when(above < F.col("_sum"), BASEMENT)
        .otherwise("Others")
    )
    average = F.when(F.col("peers") > 0, F.col("_sum").cast("double") / F.col("peers").cast("double") / 1000)
    return joined.select(
        "line_id", "extract_month", "category", (F.col("margin").cast("double") / 1000).alias("comm_margin_ttm"), "peers",
        average.alias("peer_margin"), key_item.alias("key_item"), label.alias("derived_category"),
    )


def underpriced_spells(current: DataFrame) -> DataFrame:
    """Runs of months in which a customer's item is labelled Basement: their ends, what they leave open, and how they end."""
    lines = current.where(F.col("bill_to").isNotNull() & F.col("item_no").isNotNull())
    is_basement = F.col("category") == BASEMENT
    months = lines.groupBy("bill_to", item_number_text("item_no").alias("item"), "extract_month").agg(
        F.count_if(is_basement).alias("_basement"), F.sum(F.when(is_basement, normalize_money("opp_to_floor"))).cast("long").alias("_opp")
    )
    pair = Window.partitionBy("bill_to", "item").orderBy("extract_month")
    months = months.withColumn("_next", F.lead("extract_month").over(pair)).where(F.col("_basement") > 0)
    number = F.year("extract_month") * 12 + F.month("extract_month")
    spells = months.withColumn("_spell", number - F.row_number().over(pair)).groupBy("bill_to", "item", "_spell").agg(
        F.min("extract_month").alias("first_month"),
        F.max("extract_month").alias("last_month"),
        F.count(F.lit(1)).cast("int").alias("months"),
        F.min_by("_opp", "extract_month").alias("first_opp"),
        F.max_by("_opp", "extract_month").alias("last_opp"),
        F.max_by("_next", "extract_month").alias("_next"),
    )
    latest = current.agg(F.max("extract_month").alias("_latest"))
    outcome = (
        F.when(F.col("last_month") == F.col("_latest"), "open")
        .when(F.col("_next") == F.add_months("last_month", 1), "relabelled")
        .otherwise("absent")
    )
    return spells.join(F.broadcast(latest)).select(
        "bill_to", "item", "first_month", "last_month", "months", "first_opp", "last_opp", outcome.alias("outcome")
    )
