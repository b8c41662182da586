"""Scanning and landing incoming extract workbooks.

A workbook is not splittable, so the scan parallelises by file: each task
parses its files' first sheets with mapInArrow and emits one text row per data
row. Landing parses every new file once, checks its header row, and appends the
lines of valid files to a table partitioned by extract month. The outcome of every file
is written last. Lines count only once their file's outcome is there, and files
with an outcome are skipped, so a rerun or a restart after a stop lands every
file exactly once. A file that can't be read is rejected alone.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marginlens.operators.ordering import materialize
from marginlens.sources.files import exists
from marginlens.sources.headers import CANONICAL_COLUMNS, REQUIRED_COLUMNS, header_to_name, schema_check
from marginlens.sources.runtime import ship_package

# Cell texts read as missing, as a spreadsheet reader's default missing-value markers.
NULL_MARKERS = [
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
]

# Spreadsheet dates count days from this day.
SERIAL_EPOCH = dt.date(1899, 12, 30)

SCAN_SCHEMA = "path string, sheet_row int, " + ", ".join(
    f"{c} {'date' if c == 'last_trans_date' else 'string'}" for c in CANONICAL_COLUMNS
)
# A file's header row, or why it can't be read, comes as a row of its own without a sheet_row.
PARSED_SCHEMA = f"{SCAN_SCHEMA}, headers array<struct<col_pos: int, header: string>>, error string"


def _serial_date(text: str | None) -> dt.date | None:
    if text is None:
        return None
    try:
        return SERIAL_EPOCH + dt.timedelta(days=int(float(text)))
    except (ValueError, OverflowError):
        try:
            return dt.date.fromisoformat(text[:10])
        except ValueError:
            return None


def _parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    from marginlens.sources.xlsx import read_first_sheet

    mapping = header_to_name()
    for batch in batches:
        for path, content in zip(batch.column("path").to_pylist(), batch.column("content").to_pylist()):
            try:
                rows, error = list(read_first_sheet(content)), None
            except Exception as e:  # whatever is wrong with a file, the others are read
                rows, error = [], f"{type(e).__name__}: {e}"
            head = dict(rows[0][1]) if rows and rows[0][0] == 1 else {}
            positions: dict[str, int] = {}
            for col, text in sorted(head.items()):
                if text in mapping:
                    positions.setdefault(mapping[text], col)
            headers = [{"col_pos": col, "header": text} for col, text in sorted(head.items())]
            out = [{"path": path, "headers": headers, "error": error}]
            for row_no, cells in rows:
                if row_no > 1 and any(cells.values()):
                    out.append({"path": path, "sheet_row": row_no, **{name: _value(name, cells.get(col)) for name, col in positions.items()}})
                if len(out) >= 4096:
                    yield pa.RecordBatch.from_pylist(out, _PARSED)
                    out = []
            if out:
                yield pa.RecordBatch.from_pylist(out, _PARSED)


_PARSED = pa.schema([
    ("path", pa.string()),
    ("sheet_row", pa.int32()),
    *((c, pa.date32() if c == "last_trans_date" else pa.string()) for c in CANONICAL_COLUMNS),
    ("headers", pa.list_(pa.struct([("col_pos", pa.int32()), ("header", pa.string())]))),
    ("error", pa.string()),
])


def _value(name: str, text: str | None) -> dt.date | str | None:
    if text is None or text in _MARKERS:
        return None
    return _serial_date(text) if name == "last_trans_date" else text


_MARKERS = frozenset(NULL_MARKERS)


def parsed_workbooks(files: DataFrame) -> DataFrame:
    """Rows of every file's first sheet, headers mapped to canonical names, and one row per file with its header row or error."""
    ship_package(files.sparkSession)
    return files.select("path", "content").mapInArrow(_parse_batches, PARSED_SCHEMA)


def workbook_scan(files: DataFrame) -> DataFrame:
    """One text row per non-blank data row of every file's first sheet, headers mapped to canonical names."""
    return parsed_workbooks(files).where(F.col("sheet_row").isNotNull()).drop("headers", "error")


def inbox_month(path_col: str = "path"):
    """First day of the month named by the YYYY-MM folder after 'inbox/'."""
    ym = F.regexp_extract(F.col(path_col), r"(?:^|/)inbox/([0-9]{4}-[0-9]{2})/", 1)
    return F.when(ym != "", F.to_date(F.concat(ym, F.lit("-01"))))


def stable_line_id(path_col: str = "path", row_col: str = "sheet_row"):
    """A line identity stable across reruns, from the file path and the sheet row."""
    return F.xxhash64(F.col(path_col), F.col(row_col))


def in_sheet_order(lines: DataFrame) -> DataFrame:
    """lines with a line_id that follows the files' paths, then the rows of the sheet."""
    # One task orders the files: one short row for each.
    files = lines.select("source_file").distinct().withColumn("_file", F.row_number().over(Window.orderBy("source_file")).cast("long"))
    # A sheet has at most 2^20 rows.
    return lines.join(files, "source_file").withColumn("line_id", F.shiftleft("_file", 21) + F.col("sheet_row")).select(lines.columns)


STATUS_COLUMNS = ["path", "extract_month", "status", "lines", "missing_required"]
_STATUS_SCHEMA = "path string, status string, lines long, missing_required array<string>, error string, landing string, extract_month date"
_LINES_SCHEMA = (
    "line_id long, source_file string, loaded_at timestamp_ntz, landing string, extract_month date, "
    + SCAN_SCHEMA.removeprefix("path string, ")
)


def land_files(files: DataFrame, out_dir: str) -> None:
    """Land the files of `files` not yet recorded under out_dir: the tables lines and files there."""
    spark, landing = files.sparkSession, uuid.uuid4().hex
    new_files = files.select("path", "content")
    if exists(spark, f"{out_dir}/files"):
        new_files = new_files.join(_status(spark, out_dir).select("path"), "path", "left_anti")
    parsed = materialize(parsed_workbooks(new_files))
    heads = parsed.where(F.col("sheet_row").isNull()).select("path", "headers", "error")
    check = schema_check(heads.select("path", F.inline("headers")), file_col="path")
    counts = parsed.groupBy("path").agg(F.count("sheet_row").alias("_n"))
    valid = F.coalesce(F.col("valid"), F.lit(False))
    status = materialize(
        heads.join(check, "path", "left").join(counts, "path").select(
            "path",
            F.when(valid, "landed").otherwise("rejected").alias("status"),
            F.when(valid, F.col("_n")).otherwise(0).alias("lines"),
            F.when(valid, F.array().cast("array<string>"))
            .otherwise(F.coalesce(F.col("missing_required"), F.array(*map(F.lit, sorted(REQUIRED_COLUMNS)))))
            .alias("missing_required"),
            "error",
            F.lit(landing).alias("landing"),
            inbox_month().alias("extract_month"),
        )
    )
    rows = parsed.where(F.col("sheet_row").isNotNull()).join(status.where("status = 'landed'").select("path"), "path", "left_semi")
    lines = rows.select(
        stable_line_id().alias("line_id"),
        F.col("path").alias("source_file"),
        "sheet_row",
        F.localtimestamp().alias("loaded_at"),
        *CANONICAL_COLUMNS,
        F.lit(landing).alias("landing"),
        inbox_month().alias("extract_month"),
    )
    lines.write.mode("append").partitionBy("extract_month").parquet(f"{out_dir}/lines")
    # The outcomes come last: only now do the lines count.
    status.coalesce(1).write.mode("append").partitionBy("extract_month").parquet(f"{out_dir}/files")


def _status(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.schema(_STATUS_SCHEMA).parquet(f"{out_dir}/files")


def landing_status(spark: SparkSession, out_dir: str, files: DataFrame) -> DataFrame:
    """The recorded outcome of every file in `files`."""
    return _status(spark, out_dir).join(files.select("path"), "path", "left_semi").select(*STATUS_COLUMNS)


def landed_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    """Lines of all landed files; those that a stopped run left without an outcome don't count."""
    landed = _status(spark, out_dir).where("status = 'landed'").select(F.col("path").alias("source_file"), "landing")
    lines = spark.read.schema(_LINES_SCHEMA).parquet(f"{out_dir}/lines")
    return lines.join(landed, ["source_file", "landing"], "left_semi").select(
        "line_id", "source_file", "sheet_row", "loaded_at", *CANONICAL_COLUMNS, "extract_month"
    )
