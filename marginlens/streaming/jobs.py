"""Structured Streaming versions of landing, cleaning audit, manager totals and delivery status.

Each job reads its input with readStream, a few files per micro-batch. Files may
come in any order and hold copies of rows that came long before, so every
micro-batch is compared with a written table of the identities seen so far,
partitioned by month: a row counts when it is first seen, however old it is.
The counts of each micro-batch are written next to it and summed at the end.
Supersession of a re-issued extract needs to take back counts of the older file,
so counts are kept per source file; the final answer sums the files that are not
superseded. Every job runs with trigger(availableNow=True) and resumes from its
checkpoint: a restarted run continues after the last committed batch.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marginlens.functions.parsing import normalize_money
from marginlens.operators import cleaning
from marginlens.operators.lines import file_folder, file_version, late_flag
from marginlens.sources import extracts


# Files that one micro-batch reads.
FILES_PER_BATCH = 8


def _located(spark: SparkSession, folder: str, name: str) -> tuple[str, str]:
    """Folder and file pattern of a table that is a folder of part files, or files matching `name` in `folder`."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/{name}")
    system = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    is_folder = "*" not in name and system.exists(path) and system.getFileStatus(path).isDirectory()
    return (f"{folder}/{name}", "*.parquet") if is_folder else (folder, name)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    at, pattern = _located(spark, folder, name)
    return spark.read.option("pathGlobFilter", pattern).parquet(at)


def _stream(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Parquet files of a table as they arrive, a few per micro-batch."""
    at, pattern = _located(spark, folder, name)
    return (
        spark.readStream.schema(_table(spark, folder, name).schema)
        .option("pathGlobFilter", pattern)
        .option("maxFilesPerTrigger", FILES_PER_BATCH)
        .parquet(at)
    )


def _complete_parts(spark: SparkSession, table: str) -> dict[int, str]:
    """Folder of each micro-batch that was written to the end; parts that a stopped run left unfinished don't count."""
    done = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{table}/batch=*/part=*/_SUCCESS")
    found = done.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(done) or []
    parts = sorted(f.getPath().getParent().toString() for f in found)
    return {int(part.split("/")[-2].removeprefix("batch=")): part for part in parts}


def _write_part(rows: DataFrame, table: str, batch_id: int, by: list[str]) -> None:
    rows.write.partitionBy(*by).parquet(f"{table}/batch={batch_id}/part={uuid.uuid4().hex}")


def _unseen(rows: DataFrame, identity: str, known: DataFrame) -> DataFrame:
    """rows whose identity is not among `known` (_id), which grows with the history and so is never sent through the driver."""
    return rows.join(known.hint("merge"), F.col(identity).eqNullSafe(F.col("_id")), "left_anti")


def _counted_once(
    stream: DataFrame, identity: str, month: str, count: Callable[[DataFrame], DataFrame], work_dir: str
) -> DataFrame:
    """count() of each micro-batch's rows whose identity was not seen before, all micro-batches together.

    Copies of a row have the same month.
    """
    spark = stream.sparkSession
    seen, counts = os.path.join(work_dir, "seen"), os.path.join(work_dir, "counts")
    types = {f.name: f.dataType.simpleString() for f in stream.schema}

    def write(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        seen_parts, count_parts = _complete_parts(session, seen), _complete_parts(session, counts)
        if batch_id in seen_parts and batch_id in count_parts:
            return
        new = batch.dropDuplicates([identity])
        earlier = [part for i, part in seen_parts.items() if i < batch_id]
        if earlier:
            months = [r[0] for r in batch.select(month).distinct().collect()]
            known = session.read.schema(f"_id {types[identity]}, _month {types[month]}").option("basePath", seen).parquet(*earlier)
            is_among = F.col("_month").isin([m for m in months if m is not None])
            known = known.where(is_among | F.col("_month").isNull() if None in months else is_among)
            new = _unseen(new, identity, known)
        new = new.persist()
        if batch_id not in count_parts:
            _write_part(count(new), counts, batch_id, [])
        if batch_id not in seen_parts:
            ids = new.select(F.col(identity).alias("_id"), F.col(month).alias("_month"))
            _write_part(ids.hint("rebalance", "_month"), seen, batch_id, ["_month"])
        new.unpersist()

    _run(stream, write, os.path.join(work_dir, "read"), "append")
    return spark.read.parquet(*_complete_parts(spark, counts).values())


def _run(query_df: DataFrame, sink, checkpoint: str, output_mode: str) -> None:
    q = (
        query_df.writeStream.outputMode(output_mode)
        .foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def _superseded_files(per_file: DataFrame) -> DataFrame:
    files = per_file.select("source_file").distinct().select(
        "source_file", file_folder().alias("folder"), file_version().alias("version")
    )
    top = F.max("version").over(Window.partitionBy("folder"))
    files = files.withColumn("_top", top)
    return files.where(F.col("version").isNotNull() & (F.col("version") < F.col("_top"))).select("source_file")


# ------------------------------------------------------------------ cleaning audit


def streaming_cleaning_audit(
    spark: SparkSession, folder: str, pattern: str, work_dir: str, rvp_scope: str | None = None
) -> DataFrame:
    """Cleaning audit counts kept current as lines land; the result equals the batch audit."""

    def count(lines: DataFrame) -> DataFrame:
        reasons = lines.withColumn("reason", cleaning.cleaning_reason(rvp_scope))
        return reasons.groupBy("extract_month", "source_file", "reason").agg(F.count(F.lit(1)).alias("lines"))

    per_file = _counted_once(_stream(spark, folder, pattern), "line_id", "extract_month", count, work_dir)
    live = per_file.join(_superseded_files(per_file), "source_file", "left_anti")
    counts = live.groupBy("extract_month").agg(
        *[F.sum(F.when(F.col("reason") == r, F.col("lines")).otherwise(0)).alias(r) for r in cleaning.REASONS]
    )
    return counts.unpivot("extract_month", list(cleaning.REASONS), "reason", "lines").select(
        "extract_month", "reason", F.col("lines").cast("long").alias("lines")
    )


# ------------------------------------------------------------------ manager totals


def streaming_manager_totals(
    spark: SparkSession,
    folder: str,
    pattern: str,
    work_dir: str,
    allowed_days: int = 32,
    rvp_scope: str | None = None,
) -> DataFrame:
    """Running Basement opportunity and Attic sales per manager and month; late lines are dropped and counted."""
    # Lines that are not kept count for nothing, but their file may supersede another.
    kept = F.coalesce(cleaning.keep_condition(rvp_scope), F.lit(False))
    late = late_flag(allowed_days)
    cat = F.col("category")

    def count(lines: DataFrame) -> DataFrame:
        return lines.groupBy("manager_email", "extract_month", "source_file").agg(
            F.sum(F.when(kept & ~late & (cat == "Basement"), normalize_money("opp_to_floor")).otherwise(0)).alias("basement_opp"),
            F.sum(F.when(kept & ~late & (cat == "Attic"), normalize_money("gross_sales_ttm")).otherwise(0)).alias("attic_sales"),
            F.count_if(kept & late).alias("dropped_late"),
            F.count_if(kept & ~late).alias("on_time"),
        )

    per_file = _counted_once(_stream(spark, folder, pattern), "line_id", "extract_month", count, work_dir)
    live = per_file.join(_superseded_files(per_file), "source_file", "left_anti")
    totals = live.groupBy("manager_email", "extract_month").agg(
        F.sum("basement_opp").cast("long").alias("basement_opp"),
        F.sum("attic_sales").cast("long").alias("attic_sales"),
        F.sum("dropped_late").cast("long").alias("dropped_late"),
        F.sum("on_time").alias("_on_time"),
    )
    return totals.where(F.col("_on_time") > 0).drop("_on_time")


# ------------------------------------------------------------------ delivery status


def streaming_delivery_status(spark: SparkSession, folder: str, pattern: str, work_dir: str) -> DataFrame:
    """Latest delivery status per recipient, kept current as attempts arrive."""
    keys = ["period", "recipient_kind", "recipient"]

    def count(attempts: DataFrame) -> DataFrame:
        order = F.struct("attempted_at", "attempt_id")
        return attempts.withColumn("recipient", F.lower(F.trim("recipient_email"))).groupBy(*keys).agg(
            F.count(F.lit(1)).alias("attempts"),
            F.max(order).alias("_order"),
            F.max_by(F.struct("status", "error", "attempted_at"), order).alias("_last"),
            F.max((F.col("status") == "sent").cast("int")).alias("_sent"),
        )

    counted = _counted_once(_stream(spark, folder, pattern), "attempt_id", "period", count, work_dir)
    status = counted.groupBy(*keys).agg(
        F.sum("attempts").alias("attempts"), F.max_by("_last", "_order").alias("_last"), F.max("_sent").alias("_sent")
    )
    return status.select(
        "period",
        "recipient_kind",
        "recipient",
        "attempts",
        F.col("_last.status").alias("last_status"),
        F.col("_last.error").alias("last_error"),
        (F.col("_sent") == 1).alias("ever_sent"),
        F.col("_last.attempted_at").alias("last_attempted_at"),
    )


# ------------------------------------------------------------------ extract landing


def streaming_extract_landing(spark: SparkSession, folder: str, pattern: str, work_dir: str) -> DataFrame:
    """Land workbooks as they arrive; each micro-batch is landed with the idempotent batch landing."""
    stream = _stream(spark, folder, pattern)
    land_dir = os.path.join(work_dir, "landing")

    def land(batch: DataFrame, batch_id: int) -> None:
        extracts.land_files(batch, land_dir)

    _run(stream, land, os.path.join(work_dir, "checkpoint"), "append")
    files = _table(spark, folder, pattern)
    return extracts.landing_status(spark, land_dir, files)


def streaming_landed_lines(spark: SparkSession, work_dir: str) -> DataFrame:
    return extracts.landed_lines(spark, os.path.join(work_dir, "landing"))
