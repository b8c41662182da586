"""Ranked lexical search, term at a time, with a limited number of accumulators.

Every task scores its own documents. An item's terms are taken rarest first, and
each adds to the partial scores (accumulators) of the documents that hold it.
Once the remaining terms together can't lift a new document to the k-th best
partial score, no accumulators are added; those that can still get there are
brought up to date exactly. So frequent terms, which most documents hold, are
only looked up for few of them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marginlens.llm.words import chunks, code_points, hashed_words
from marginlens.operators.ordering import materialize
from marginlens.sources.runtime import ship_package

# Characters of items that are searched for at a time; more items take more passes over the documents.
ITEM_CHARS = 2_000_000
# Documents that a task scores at a time.
_SCORED = 16_384
_FOUND = "item long, doc_id long, score long"


def _terms(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all terms (runs of ASCII letters, digits and anything beyond ASCII), and the place of each text's first one."""
    codes, starts, _ = code_points(texts)
    small = np.array([chr(i).isalnum() for i in range(128)])
    inside = (codes >= 128) | small[np.minimum(codes, 127)]
    codes = np.where((codes >= 65) & (codes <= 90), codes + 32, codes)
    terms, begins, _ = hashed_words(codes, inside)
    return terms, np.append(np.searchsorted(begins, starts), len(terms))


def _counted(vocabulary):
    """For every document its number of terms, and which terms of the vocabulary it holds how often."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = vocabulary.value
        for batch in batches:
            ids, texts = batch["doc_id"].to_numpy(), batch["text"].tolist()
            for low, high in chunks(texts):
                terms, edges = _terms(texts[low:high])
                place = np.minimum(np.searchsorted(known, terms), len(known) - 1)
                held = np.flatnonzero(known[place] == terms)
                document = np.searchsorted(edges, held, "right") - 1
                pairs, times = np.unique(document * len(known) + place[held], return_counts=True)
                cuts = np.searchsorted(pairs, np.arange(1, high - low) * len(known))
                yield pd.DataFrame({
                    "doc_id": ids[low:high], "size": np.diff(edges),
                    "terms": np.split((pairs % len(known)).astype(np.int32), cuts), "times": np.split(times.astype(np.int32), cuts),
                })

    return count


def _best(doc_ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((doc_ids, -scores))[:k]
    return doc_ids[order], scores[order]


def _item_scores(terms: np.ndarray, weights: np.ndarray, edges: np.ndarray, held_by: np.ndarray, impact: np.ndarray, most: np.ndarray, scores: np.ndarray, k: int, least: int) -> np.ndarray:
    """Add one item's scores to `scores`, all 0 before; returns the documents that may be among the best k.

    `terms` come rarest first. Term t stands in documents held_by[edges[t]:edges[t + 1]],
    in ascending order, with these impacts, at most most[t]. Documents below a score of `least` aren't wanted.
    """
    rest = np.append(np.cumsum((weights * most[terms])[::-1])[::-1], 0)
    found, i = np.empty(0, np.int64), 0
    while i < len(terms) and rest[i] >= least:
        own = slice(edges[terms[i]], edges[terms[i] + 1])
        documents, gain = held_by[own], weights[i] * impact[own]
        found = np.concatenate([found, documents[(scores[documents] == 0) & (gain > 0)]])
        scores[documents] += gain
        i += 1
        if len(found) >= k:
            least = max(least, int(np.partition(scores[found], len(found) - k)[-k]))
    for i in range(i, len(terms)):
        found = found[scores[found] + rest[i] >= least]
        if not len(found):
            break
        own = slice(edges[terms[i]], edges[terms[i] + 1])
        documents = held_by[own]
        if len(documents):
            place = np.minimum(np.searchsorted(documents, found), len(documents) - 1)
            scores[found] += np.where(documents[place] == found, weights[i] * impact[own][place], 0)
    return found


def _search(items, weights, documents: int, words: int, k: int):
    """The best k documents of every partition for every item."""

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        wanted, weight = items.value, weights.value
        best = [(np.empty(0, np.int64), np.empty(0, np.int64))] * len(wanted)

        def score(part: pd.DataFrame) -> None:
            lengths = part["terms"].map(len).to_numpy()
            document, term = np.repeat(np.arange(len(part)), lengths), np.concatenate(part["terms"].to_numpy()).astype(np.int64)
            times = np.concatenate(part["times"].to_numpy()).astype(np.int64)
            length = 50 + 50 * part["size"].to_numpy() * documents // words
            order = np.argsort(term, kind="stable")
            document, term, times = document[order], term[order], times[order]
            impact = 1_000_000_000 * times // (1000 * times + 20 * length[document])
            edges = np.searchsorted(term, np.arange(len(weight) + 1))
            most = np.zeros(len(weight), np.int64)
            np.maximum.at(most, term, impact)
            ids, scores = part["doc_id"].to_numpy(), np.zeros(len(part), np.int64)
            for i, terms in enumerate(wanted):
                least = int(best[i][1][-1]) if len(best[i][1]) == k else 1
                scores[:] = 0
                found = _item_scores(terms, weight[terms], edges, document, impact, most, scores, k, least)
                best[i] = _best(np.append(best[i][0], ids[found]), np.append(best[i][1], scores[found]), k)

        waiting: list[pd.DataFrame] = []
        for batch in batches:
            waiting.append(batch)
            if sum(map(len, waiting)) >= _SCORED:
                score(pd.concat(waiting, ignore_index=True))
                waiting = []
        if waiting and sum(map(len, waiting)):
            score(pd.concat(waiting, ignore_index=True))
        item = np.repeat(np.arange(len(wanted)), [len(b[0]) for b in best])
        yield pd.DataFrame({"item": item, "doc_id": np.concatenate([b[0] for b in best]), "score": np.concatenate([b[1] for b in best])})

    return search


def _ranked_block(documents: DataFrame, ids: list, texts: list[str], k: int) -> DataFrame | None:
    spark = documents.sparkSession
    terms, edges = _terms(texts)
    known = np.unique(terms)
    if not len(known):
        return None
    vocabulary = spark.sparkContext.broadcast(known)
    counted = materialize(documents.mapInPandas(_counted(vocabulary), "doc_id long, size long, terms array<int>, times array<int>"))
    n, words = counted.agg(F.count_if(F.col("size") > 0), F.sum("size")).first()
    if not n:
        return None
    held = np.zeros(len(known), np.int64)
    # At most one row for each term of this block of items.
    for term, count in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        held[term] = count
    weight = np.array([math.floor(1000 * math.log((2 * n + 2) / (2 * int(df) + 1))) for df in held], np.int64)
    wanted = []
    for low, high in zip(edges, edges[1:], strict=False):
        own = np.searchsorted(known, np.unique(terms[low:high]))
        own = own[(weight[own] > 0) & (held[own] > 0)]
        wanted.append(own[np.argsort(-weight[own], kind="stable")])
    broadcast = spark.sparkContext.broadcast
    found = counted.mapInPandas(_search(broadcast(wanted), broadcast(weight), n, words, k), _FOUND)
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id"))).where(F.col("rank") <= k)
    names = spark.createDataFrame(list(enumerate(ids)), "item long, item_id long")
    return ranked.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")


def ranked_documents(documents: DataFrame, items: DataFrame, k: int = 50) -> DataFrame:
    """The k documents of (doc_id, text) that match each item of (item_id, text) best: item_id, rank, doc_id, score.

    A term weighs more the fewer documents hold it; its further occurrences in a
    document count less and less, and less in long documents than in short ones.
    Only scores above 0 are returned; equal ones rank by doc_id. Null texts have no terms.
    Documents without an id are ignored. Items that share an id are searched for as one.
    Other columns are ignored.
    """
    spark = documents.sparkSession
    ship_package(spark)
    documents = documents.where("doc_id is not null").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    items = items.where("text is not null").select("item_id", "text")
    blocks = 1 + (items.agg(F.sum(F.length("text"))).first()[0] or 0) // ITEM_CHARS
    result = spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block)
        rows = own.groupBy("item_id").agg(F.array_join(F.array_sort(F.collect_set("text")), " ").alias("text")).collect()
        found = _ranked_block(documents, [r.item_id for r in rows], [r.text for r in rows], k) if rows else None
        result = result if found is None else result.unionByName(found)
    return result
