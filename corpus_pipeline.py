"""Preparing a training corpus: keep known languages, one of each group of near-equal
documents and nothing from the benchmark, mask personal data, then mix the sources."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marginlens.llm.decontamination import leaked_passages
from marginlens.llm.languages import UNDETERMINED, identify_languages, learn_languages
from marginlens.llm.mixing import mix_sources
from marginlens.llm.personal_data import masked, personal_data
from marginlens.llm.similar import similar_documents
from marginlens.operators.joins import broadcast_if_small
from marginlens.operators.ordering import materialize, shared_folder

# Share of a text's n-grams that its language must contain.
MIN_LANGUAGE_SCORE = 0.25
# Benchmark items of fewer words are no reason to drop a document: any text may hold them.
MIN_ITEM_WORDS = 8


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """docs but for those whose doc_id is in `dropped`; a null doc_id stays."""
    return docs.join(broadcast_if_small(materialize(dropped.select("doc_id").distinct())), "doc_id", "left_anti").select(docs.columns)


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no language that the labelled ones have."""
    found = identify_languages(docs, learn_languages(docs.select("doc_id", "text", "lang")))
    return _without(docs, found.where((F.col("lang_pred") == UNDETERMINED) | (F.col("score") < MIN_LANGUAGE_SCORE)))


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of every group of near-equal ones, and one row of each doc_id; rows with a null doc_id stay."""
    found = materialize(similar_documents(docs))
    kept = _without(docs, found.where("doc_id != group_id"))
    repeated = materialize(found.groupBy("doc_id").count().where("count > 1").select("doc_id"))
    if repeated.isEmpty():
        return kept
    one = kept.join(broadcast_if_small(repeated), "doc_id", "left_semi").groupBy("doc_id").agg(F.min(F.struct(*docs.columns)).alias("row"))
    return _without(kept, repeated).unionByName(one.select("row.*"))


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a passage of the benchmark's items of MIN_ITEM_WORDS words or more."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return _without(docs, leaked_passages(docs, benchmark, min_words=MIN_ITEM_WORDS))


def masked_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    found = personal_data(docs).withColumn("text", masked(F.col("text"), F.col("pii_spans")))
    return found.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """How often the training mix takes each document."""
    return mix_sources(docs)


STAGES = [
    ("known languages", known_languages),
    ("one of each group", one_of_each_group),
    ("without benchmark", without_benchmark),
    ("masked personal data", masked_personal_data),
    ("mixed sources", mixed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each stage's result is written to the shared folder and read by the next."""
    folder = shared_folder(spark, os.path.join("corpus", uuid.uuid4().hex))
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
