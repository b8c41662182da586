"""Recipient rosters and eligibility.

A roster has one name per email. Sheet order decides which name wins: among the
distinct (email, name) pairs, the one that first appears latest is used, so a
run of names x, y, x gives y. line_id stands for sheet order. Rosters are built
by aggregation (pairs, then emails), so the work is two partial aggregates over
the lines, never a per-recipient pass. `keys` are the columns that a roster is
kept apart by: the month, and for runs of one region also the region.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marginlens.functions.names import first_name
from marginlens.operators.joins import broadcast_if_small

MANAGER = ("manager_email", "manager_name")
REP = ("sales_rep_email", "sales_rep_name")
MONTH = ("extract_month",)


def distinct_pairs(report: DataFrame, email: str, name: str, keys: Sequence[str] = MONTH) -> DataFrame:
    """Distinct (keys, email, name) with the least line_id of each."""
    return report.groupBy(*keys, email, name).agg(F.min("line_id").alias("first_seen"))


def collapse_pairs(pairs: DataFrame, email: str, name: str, keys: Sequence[str] = MONTH) -> DataFrame:
    """One row per keys and email: the name whose pair first appears latest, and the least first_seen."""
    return pairs.groupBy(*keys, email).agg(
        F.max_by(F.col(name), F.col("first_seen")).alias(name),
        F.min("first_seen").alias("first_seen"),
    )


def manager_roster(report: DataFrame, keys: Sequence[str] = MONTH) -> DataFrame:
    email, name = MANAGER
    return collapse_pairs(distinct_pairs(report, email, name, keys), email, name, keys)


def rep_roster(report: DataFrame) -> DataFrame:
    email, name = REP
    pairs = distinct_pairs(report.where(F.col(email).isNotNull()), email, name)
    return collapse_pairs(pairs, email, name)


def _numbered_pairs(report: DataFrame, email: str, name: str) -> DataFrame:
    """Pairs numbered from 0 by first_seen within each month, with the month's pair count.

    The window runs over the distinct pairs (one row per person and name), not
    over lines, so a month partition holds at most the month's roster.
    """
    pairs = distinct_pairs(report, email, name)
    month = Window.partitionBy("extract_month")
    ordered = month.orderBy("first_seen", email, name)
    return pairs.withColumn("pair_no", F.row_number().over(ordered) - 1).withColumn(
        "pair_count", F.count(F.lit(1)).over(month)
    )


def rep_roster_limit(report: DataFrame, limit: int | None = 10) -> DataFrame:
    """Rep roster from the first `limit` distinct pairs per month (negative: drop the last |limit|)."""
    email, name = REP
    pairs = _numbered_pairs(report, email, name)
    if limit is None or limit == 0:
        kept = pairs
    elif limit > 0:
        kept = pairs.where(F.col("pair_no") < limit)
    else:
        kept = pairs.where(F.col("pair_no") < F.col("pair_count") + F.lit(limit))
    kept = kept.where(F.col(email).isNotNull()).select("extract_month", email, name, "first_seen")
    return collapse_pairs(kept, email, name)


def _slice_bound(bound: int | None, default, count):
    if bound is None:
        return default
    value = F.lit(bound) + count if bound < 0 else F.lit(bound)
    return F.least(F.greatest(value, F.lit(0)), count)


def manager_roster_slice(report: DataFrame, start: int | None = None, end: int | None = None) -> DataFrame:
    """Manager roster from the pairs [start:end] of each month, with Python slice semantics."""
    email, name = MANAGER
    pairs = _numbered_pairs(report, email, name)
    count = F.col("pair_count")
    lo = _slice_bound(start, F.lit(0), count)
    hi = _slice_bound(end, count, count)
    kept = pairs.where((F.col("pair_no") >= lo) & (F.col("pair_no") < hi))
    return collapse_pairs(kept.select("extract_month", email, name, "first_seen"), email, name)


def _excluded_values(exclusions: DataFrame, kind: str) -> DataFrame:
    return broadcast_if_small(
        exclusions.where(F.col("list_kind") == kind).select(F.lower(F.col("value")).alias("_excluded")).distinct()
    )


def eligible_managers(roster: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Managers with a non-empty name and neither name nor email on the exclusion list."""
    named = roster.where(F.col("manager_name").isNotNull() & (F.col("manager_name") != ""))
    by_name = named.join(
        _excluded_values(exclusions, "manager_name"),
        F.lower(F.col("manager_name")) == F.col("_excluded"),
        "left_anti",
    )
    return by_name.join(
        _excluded_values(exclusions, "manager_email"),
        F.lower(F.col("manager_email")) == F.col("_excluded"),
        "left_anti",
    )


def eligible_reps(roster: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Reps with a non-empty name that is not on the rep exclusion list."""
    named = roster.where(F.col("sales_rep_name").isNotNull() & (F.col("sales_rep_name") != ""))
    return named.join(
        _excluded_values(exclusions, "rep_name"),
        F.lower(F.col("sales_rep_name")) == F.col("_excluded"),
        "left_anti",
    ).select("extract_month", "sales_rep_email", "sales_rep_name", "first_seen")


def ambiguous_manager_names(eligible: DataFrame, keys: Sequence[str] = MONTH) -> DataFrame:
    """Manager names carried by two or more eligible manager emails in a month."""
    return (
        eligible.groupBy(*keys, "manager_name")
        .agg(F.array_sort(F.collect_set("manager_email")).alias("emails"))
        .where(F.size("emails") >= 2)
    )


def manager_book(
    report: DataFrame, eligible: DataFrame, keys: Sequence[str] = MONTH, by: str = "manager_name"
) -> DataFrame:
    """Report lines fanned out to every eligible manager whose name they carry, or whose email with by="manager_email".

    By name, two emails sharing a name each get both sets of lines. The roster side is one row per manager and month and
    is broadcast after a size check, which keeps a manager with a large share
    of the lines from skewing a shuffled join.
    """
    roster = broadcast_if_small(
        eligible.select(*keys, by, F.col("manager_email").alias("_roster_email"))
    )
    return (
        report.join(roster, [*keys, by])
        .withColumn("line_manager_email", F.col("manager_email"))
        .withColumn("manager_email", F.col("_roster_email"))
        .drop("_roster_email")
    )


def manager_lines(report: DataFrame, eligible: DataFrame) -> DataFrame:
    return manager_book(report.select("extract_month", "manager_name", "manager_email", "line_id"), eligible).select(
        "extract_month", "manager_email", "line_id"
    )


def rep_book(report: DataFrame, eligible: DataFrame) -> DataFrame:
    """Report lines of eligible reps, matched on the roster email exactly."""
    roster = broadcast_if_small(eligible.select("extract_month", "sales_rep_email"))
    return report.join(roster, ["extract_month", "sales_rep_email"], "left_semi")


def recipient_first_names(managers: DataFrame, reps: DataFrame) -> DataFrame:
    m = managers.select(
        "extract_month",
        F.lit("manager").alias("role"),
        F.col("manager_email").alias("email"),
        F.col("manager_name").alias("name"),
    )
    r = reps.select(
        "extract_month",
        F.lit("rep").alias("role"),
        F.col("sales_rep_email").alias("email"),
        F.col("sales_rep_name").alias("name"),
    )
    return m.unionByName(r).withColumn("first_name", first_name("name"))


def roster_name_conflicts(report: DataFrame) -> DataFrame:
    """Emails carrying two or more distinct names in a month, with the name the roster picks."""
    parts = []
    for role, (email, name), roster in (
        ("rep", REP, rep_roster(report)),
        ("manager", MANAGER, manager_roster(report)),
    ):
        names = (
            report.where(F.col(email).isNotNull() & F.col(name).isNotNull())
            .groupBy("extract_month", email)
            .agg(F.array_sort(F.collect_set(name)).alias("names"))
            .where(F.size("names") >= 2)
        )
        joined = names.join(roster.select("extract_month", email, F.col(name).alias("roster_name")), ["extract_month", email], "left")
        parts.append(
            joined.select(
                "extract_month", F.lit(role).alias("role"), F.col(email).alias("email"), "names", "roster_name"
            )
        )
    return parts[0].unionByName(parts[1])


def email_variant_audit(current: DataFrame) -> DataFrame:
    """Emails typed in several ways that differ only in case or surrounding spaces."""
    parts = []
    for role, email in (("rep", "sales_rep_email"), ("manager", "manager_email")):
        typed = (
            current.where(F.col(email).isNotNull())
            .groupBy(F.col(email).alias("typed"))
            .agg(F.count(F.lit(1)).alias("lines"))
            .withColumn("normalized_email", F.lower(F.trim(F.col("typed"))))
        )
        parts.append(
            typed.groupBy("normalized_email")
            .agg(F.array_sort(F.collect_list("typed")).alias("variants"), F.sum("lines").alias("lines"))
            .where(F.size("variants") > 1)
            .select(F.lit(role).alias("role"), "normalized_email", "variants", "lines")
        )
    return parts[0].unionByName(parts[1])


def rep_manager_changes(report: DataFrame) -> DataFrame:
    """Reps whose main manager differs from the calendar month before."""
    counts = (
        report.where(F.col("sales_rep_email").isNotNull())
        .groupBy("sales_rep_email", "extract_month", "manager_email")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    main = counts.groupBy("sales_rep_email", "extract_month").agg(
        F.min_by(F.col("manager_email"), F.struct(-F.col("n"), F.col("manager_email"))).alias("manager_email")
    )
    prev = main.select(
        "sales_rep_email",
        F.add_months("extract_month", 1).alias("extract_month"),
        F.col("manager_email").alias("previous_manager_email"),
    )
    return (
        main.join(prev, ["sales_rep_email", "extract_month"])
        .where(F.col("manager_email") != F.col("previous_manager_email"))
        .select("sales_rep_email", "extract_month", "previous_manager_email", "manager_email")
    )
