"""Streaming jobs over a folder of landed tables.

Each job streams one table of the folder to the end of its current contents
(trigger availableNow) and returns the job's result table. Checkpoints and
results live under the session's shared checkpoint folder, keyed by the input
folder, so running a job again resumes from its checkpoint.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from marginlens.operators.ordering import shared_folder
from marginlens.streaming import jobs


def _work_dir(spark: SparkSession, base: str, name: str) -> str:
    return shared_folder(spark, f"streams/{name}/{hashlib.sha1(base.encode()).hexdigest()[:16]}")


def streaming_cleaning_audit(spark: SparkSession, base: str) -> DataFrame:
    return jobs.streaming_cleaning_audit(
        spark, base, "margin_lines.parquet", _work_dir(spark, base, "cleaning_audit")
    )


def streaming_manager_totals(spark: SparkSession, base: str) -> DataFrame:
    return jobs.streaming_manager_totals(
        spark, base, "margin_lines.parquet", _work_dir(spark, base, "manager_totals")
    )


def streaming_delivery_status(spark: SparkSession, base: str) -> DataFrame:
    return jobs.streaming_delivery_status(
        spark, base, "send_attempts.parquet", _work_dir(spark, base, "delivery_status")
    )


def streaming_extract_landing(spark: SparkSession, base: str) -> DataFrame:
    return jobs.streaming_extract_landing(
        spark, base, "extract_files.parquet", _work_dir(spark, base, "extract_landing")
    )
