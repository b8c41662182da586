"""Folders of workbooks: scanning, landing of damaged files, safe writing, and reports straight from an inbox."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from marginlens.plans import batch, reports
from marginlens.sources import extracts


@pytest.fixture(scope="module")
def base():
    return data_dir("sf0.001")


def test_lines_without_an_outcome_do_not_count(spark, base, tmp_path):
    out = str(tmp_path)
    batch.extract_landing(spark, base, out).collect()
    lines = extracts.landed_lines(spark, out).count()
    stopped = spark.read.parquet(f"{out}/lines").withColumn("landing", F.lit("stopped"))
    stopped.write.mode("append").partitionBy("extract_month").parquet(f"{out}/lines")
    assert extracts.landed_lines(spark, out).count() == lines > 0
