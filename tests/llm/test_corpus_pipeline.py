"""Each stage of the corpus pipeline on a small made-up corpus."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def words(seed: int, n: int, letters: str) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(letters, k=draw.randint(3, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Clean documents 0 to 59; 100 in an unknown script, 101 near 3, 102 with a benchmark item, 103 with an address, and odd rows."""
    item = words(500, 30, "abcdefgh")
    rows = [(i, words(i, 60, "abcdefgh" if i % 2 else "nopqrstu"), "aa" if i % 2 else "bb", f"s{i % 3}", 1) for i in range(60)]
    rows += [
        (100, words(100, 60, "жшщюяфц"), None, "s0", 1), (101, rows[3][1] + " more", "aa", "s1", 1),
        (102, f"{words(102, 20, 'abcdefgh')} {item} {words(103, 20, 'abcdefgh')}", "aa", "s2", 1),
        (103, f"{words(104, 40, 'abcdefgh')} someone@example.com", "aa", None, 1), (104, None, None, None, None), (105, "", "aa", "s1", 0),
    ]
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


DECIDES = {
    "known languages": {100, 104, 105}, "one of each group": {101}, "without benchmark": {102}, "masked personal data": set(), "mixed sources": set(),
}


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_drops_what_it_should_and_keeps_the_rest(spark, folder, name, stage):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = stage(spark, docs, folder)
    before, after = {r.doc_id for r in docs.collect()}, {r.doc_id: r for r in found.collect()}
    assert before - after.keys() == DECIDES[name] and found.count() == len(after)
    if name != "mixed sources":
        assert found.columns == docs.columns
    if name == "masked personal data":
        assert after[103].text.endswith(" [email]") and after[1].text == words(1, 60, "abcdefgh")
    assert stage(spark, docs.where("false"), folder).count() == 0


def test_run_chains_all_stages(spark, folder):
    kept = {r.doc_id for r in corpus_pipeline.run(spark, folder).collect()}
    assert kept == {*range(60), 103}


def test_one_row_of_each_document_stays(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    more = docs.where("doc_id in (3, 4, 101, 104)")
    nameless = docs.where("doc_id = 5").selectExpr("cast(null as long) as doc_id", "text", "lang", "source", "n_chars")
    found = corpus_pipeline.one_of_each_group(spark, docs.union(more).union(more).union(nameless), folder).collect()
    assert sorted(r.doc_id for r in found if r.doc_id is not None) == sorted({r.doc_id for r in docs.collect()} - {101})
    assert len([r for r in found if r.doc_id is None]) == 1


def test_items_of_few_words_drop_nothing(spark, folder, tmp_path):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    common = docs.where("doc_id = 1").first().text.split()
    items = [(1, common[0]), (2, " ".join(common[:7])), (3, " ".join(common[10:18]))]
    spark.createDataFrame(items[:2], "item_id long, text string").write.parquet(f"{tmp_path}/few/benchmark.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{tmp_path}/more/benchmark.parquet")
    assert corpus_pipeline.without_benchmark(spark, docs, f"{tmp_path}/few").count() == docs.count()
    assert corpus_pipeline.without_benchmark(spark, docs, f"{tmp_path}/more").count() == docs.count() - 1


def test_a_passage_of_many_items_drops_its_documents(spark, folder, tmp_path):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    passage = " ".join(docs.where("doc_id = 1").first().text.split()[5:21])
    items = [(i, " ".join([passage, *(f"own{i}x{j}" for j in range(9))])) for i in range(25)]
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.without_benchmark(spark, docs, str(tmp_path)).count() == docs.count() - 1
