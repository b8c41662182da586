"""The current set of landed extract lines.

Lines land once per extract file. Some are landed twice as exact copies (same
line_id); some extracts are re-issued as a higher '_vN' version in the same
folder, which supersedes the older file; lines sent after the extract arrive in
a '_late.xlsx' file and are always kept.

Supersession is decided on the file list (one row per file, a tiny fraction of
the lines), then applied to the lines with a semi-join; the file list is
broadcast after a bounded size check, so the lines are not shuffled by file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marginlens.operators.joins import broadcast_if_small

VERSION_PATTERN = r"_v([0-9]+)\.xlsx$"
LATE_PATTERN = r"_late\.xlsx$"


def file_folder(c="source_file"):
    """A file's folder: its path up to the last '/'."""
    return F.regexp_extract(F.col(c), r"^(.*)/[^/]*$", 1)


def file_version(c="source_file"):
    """N for a name ending '_vN.xlsx', else null."""
    v = F.regexp_extract(F.col(c), VERSION_PATTERN, 1)
    return F.when(v != "", v.cast("int"))


def extract_files_status(lines: DataFrame) -> DataFrame:
    """One row per landed file: folder, version, late flag and whether a higher version supersedes it."""
    files = lines.select("source_file").distinct()
    files = files.select(
        "source_file",
        file_folder().alias("folder"),
        file_version().alias("version"),
        F.col("source_file").rlike(LATE_PATTERN).alias("is_late"),
    )
    top = F.max("version").over(Window.partitionBy("folder"))
    return files.withColumn(
        "superseded",
        F.coalesce(F.col("version").isNotNull() & (F.col("version") < top), F.lit(False)),
    )


def current_lines(lines: DataFrame) -> DataFrame:
    """Lines of files that are not superseded, one row per line_id."""
    live = broadcast_if_small(extract_files_status(lines).where(~F.col("superseded")).select("source_file"))
    return _one_of_each(lines.join(live, "source_file", "left_semi").select(*lines.columns))


def _one_of_each(lines: DataFrame) -> DataFrame:
    """One row per line_id. Only lines whose line_id repeats are shuffled; of the others only the line_id is."""
    repeated = lines.groupBy("line_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    repeated = broadcast_if_small(repeated.select(F.col("line_id").alias("_repeated")))
    same = F.col("line_id").eqNullSafe(F.col("_repeated"))
    single = lines.join(repeated, same, "left_anti")
    return single.unionByName(lines.join(repeated, same, "left_semi").dropDuplicates(["line_id"]))


def exact_duplicate_lines(lines: DataFrame) -> DataFrame:
    """line_ids landed more than once, with their copy count."""
    return (
        lines.groupBy("line_id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.first("source_file").alias("source_file"),
            F.first("extract_month").alias("extract_month"),
        )
        .where(F.col("copies") > 1)
        .select("line_id", "source_file", "extract_month", "copies")
    )


def extract_version_audit(lines: DataFrame) -> DataFrame:
    """Per landed file: folder, version, distinct lines, load time range and supersession."""
    per_file = lines.groupBy("source_file").agg(
        F.count_distinct("line_id").alias("lines"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.max("loaded_at").alias("last_loaded_at"),
    )
    status = extract_files_status(lines)
    return per_file.join(status, "source_file").select(
        "source_file",
        "folder",
        "version",
        "lines",
        "first_loaded_at",
        "last_loaded_at",
        "superseded",
    )


def month_close(month_col="extract_month"):
    """Midnight at the start of the month after the extract month, as timestamp_ntz."""
    return F.to_timestamp_ntz(F.date_format(F.add_months(F.col(month_col), 1), "yyyy-MM-dd"))


def late_flag(allowed_days: int = 32):
    """True when a line landed more than allowed_days after its extract month closed."""
    deadline = month_close() + F.expr(f"INTERVAL {int(allowed_days)} DAYS")
    return F.col("loaded_at") > deadline


def late_lines(current: DataFrame, allowed_days: int = 32) -> DataFrame:
    """Current lines that landed too long after their month closed, with whole days after close."""
    seconds = F.expr(
        "timestampdiff(SECOND, to_timestamp_ntz(date_format(add_months(extract_month, 1), 'yyyy-MM-dd')), loaded_at)"
    )
    return current.where(late_flag(allowed_days)).select(
        "line_id",
        "extract_month",
        "source_file",
        "loaded_at",
        F.floor(seconds / F.lit(86400)).cast("int").alias("days_after_close"),
    )
