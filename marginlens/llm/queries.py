"""Queries of (spark, folder) that run the corpus operators over whole tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marginlens.llm.copied_bytes import without_copied_bytes
from marginlens.llm.decontamination import leaked_passages
from marginlens.llm.languages import identify_languages, learn_languages
from marginlens.llm.mixing import mix_sources
from marginlens.llm.pages import extract_pages
from marginlens.llm.personal_data import KINDS, personal_data, span_list
from marginlens.llm.repeats import without_repeats
from marginlens.llm.search import ranked_documents
from marginlens.llm.secret_scan import find_secrets, secret_list
from marginlens.llm.similar import similar_documents
from marginlens.llm.toxicity import learn_toxicity, score_toxicity
from marginlens.llm.vectors import linked_vectors


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def _fold(folds: int) -> Column:
    """The fold of a document, by its id's checksum."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(folds))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How often a mix of all sources by weight takes each document."""
    return mix_sources(_read(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in the documents, one row per document and item."""
    return leaked_passages(_read(spark, folder, "documents"), _read(spark, folder, "benchmark"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from three of four folds of the documents."""
    documents = _read(spark, folder, "documents")
    held_out = _fold(4) == 2
    filters = learn_languages(documents.where(~held_out).select("doc_id", "text", "lang"))
    return identify_languages(documents, filters).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score of every document, learned from four of five folds of the labels."""
    documents = _read(spark, folder, "documents")
    held_out = _fold(5) == 0
    learn_from = documents.where(~held_out)
    languages = learn_languages(learn_from.select("doc_id", "text", "lang"))
    model = learn_toxicity(learn_from, _read(spark, folder, "labels").where(~held_out), languages)
    scored = score_toxicity(documents, model)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and spans of personal data in every document."""
    found = personal_data(_read(spark, folder, "documents"), keep=["doc_id"])
    count = lambda kind: F.size(F.filter("pii_base", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *map(count, KINDS), F.sha2(span_list(F.col("pii_base")), 256).alias("base_sha256"),
        span_list(F.col("pii_spans")).alias("spans"),
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-equal texts that every document belongs to, and its number of links."""
    return similar_documents(_read(spark, folder, "documents"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's words that are left when passages of 50 words that an earlier document has are removed."""
    found = without_repeats(_read(spark, folder, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and spans of secrets in every document."""
    found = find_secrets(_read(spark, folder, "documents"))
    count = lambda place, kind: F.size(F.filter("base", lambda x: x["place"] == place)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", count(0, "assign"), count(1, "access"), count(2, "hex"),
        F.sha2(secret_list(F.col("base")), 256).alias("base_sha256"), secret_list(F.col("spans")).alias("spans"),
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    found = extract_pages(_read(spark, folder, "pages"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links between near-equal embeddings, and the first vector of each component."""
    found = linked_vectors(_read(spark, folder, "embeddings"))
    return found.select("vec_id", "n_links", "component_id", (F.col("vec_id") == F.col("component_id")).alias("kept"))


def documents_without_copied_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's bytes that are left when strings of 50 bytes that an earlier document has are removed."""
    found = without_copied_bytes(_read(spark, folder, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return ranked_documents(_read(spark, folder, "documents"), _read(spark, folder, "benchmark"))
