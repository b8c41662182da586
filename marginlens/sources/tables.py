"""Readers for the landed tables.

Every table is a Parquet dataset named after the table inside a base folder.
Reading goes through spark.read.parquet so filters and projections reach the
scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

TABLES = ("margin_lines", "sheet_headers", "extract_files", "send_attempts", "exclusion_list")


def table_path(base: str, name: str) -> str:
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base, name))


def margin_lines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "margin_lines")


def sheet_headers(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "sheet_headers")


def extract_files(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "extract_files")


def send_attempts(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "send_attempts")


def exclusion_list(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "exclusion_list")
