"""Language identification with bit-sliced Bloom filters of character n-grams.

One table holds the filters of all languages: each slot is a bitmask with a bit
per language. The bits set in every slot that an n-gram hashes to are the
languages that contain it, so one look-up answers for all languages. A text's
language is the one that contains most of its n-grams, after the hits expected
from false positives are taken off.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginlens.llm.words import chunks, code_points, letter_table, mixed
from marginlens.sources.runtime import ship_package

UNDETERMINED = "und"
SLOTS = 1 << 20
# A language contains an n-gram when this share of its documents has it, and no other
# language surely has it over four times as often.
_MIN_SHARE, _MIN_OF_MOST = 0.002, 0.25
_GRAM = 4


def _grams(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all texts' letter n-grams (word edges as spaces), and the bounds of each text's own."""
    codes, starts, ends = code_points(["", *(t.lower() for t in texts)], gap=_GRAM - 1)
    letter = letter_table()[codes]
    x = np.where(letter, codes, 32).astype(np.uint64)
    n = len(x) - _GRAM + 1
    at = np.flatnonzero(letter[1 : n + 1] & letter[2 : n + 2])
    total = np.zeros(len(at), np.uint64)
    for i in range(_GRAM):
        total = (total << np.uint64(16)) ^ (total >> np.uint64(43)) ^ x[at + i]
    # An n-gram may begin with the white space before its text.
    return mixed(total), np.searchsorted(at, np.stack([starts - 1, ends])[:, 1:])


def _slots(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    last = np.uint64(SLOTS - 1)
    return (grams & last).astype(np.int64), ((grams >> np.uint64(32)) & last).astype(np.int64)


@dataclass
class LanguageFilters:
    """languages, most frequent first; table: SLOTS rows of one 64-bit mask for every 64 languages."""

    languages: list[str]
    table: np.ndarray

    def predict(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Position in `languages` (-1: no letter) and score of each text."""
        best, score = np.full(len(texts), -1), np.zeros(len(texts))
        if not self.languages:
            return best, score
        full = [np.mean((self.table[:, i >> 6] >> np.uint64(i & 63)) & np.uint64(1)) ** 2 for i in range(len(self.languages))]
        for low, high in chunks(texts):
            grams, (starts, ends) = _grams(texts[low:high])
            first, second = _slots(grams)
            masks = self.table[first] & self.table[second]
            n = np.maximum(ends - starts, 1)
            hits = np.empty((len(self.languages), high - low))
            for i, by_chance in enumerate(full):
                bits = (masks[:, i >> 6] >> np.uint64(i & 63)) & np.uint64(1)
                upto = np.concatenate([[0], np.cumsum(bits, dtype=np.int64)])
                hits[i] = ((upto[ends] - upto[starts]) / n - by_chance) / max(1 - by_chance, 1e-9)
            hits = np.clip(hits, 0, 1)
            best[low:high], score[low:high] = hits.argmax(0), hits.max(0)
            for i in np.flatnonzero(starts == ends):  # no two letters in a row
                if not any(map(str.isalpha, texts[low + i])):
                    best[low + i] = -1
        return best, score


def learn_languages(labelled: DataFrame, about: int | None = None) -> LanguageFilters:
    """Learn filters from (doc_id, text, lang); rows without text or lang are left out.

    Uses all documents, or with `about` that many of each language at most, chosen
    by a hash of doc_id, and all documents of rarer languages. A handful of documents with a
    wrong label changes almost nothing for the others.
    """
    ship_package(labelled.sparkSession)
    rows = labelled.where("text is not null and lang is not null").select("doc_id", "text", "lang")
    documents = dict(rows.groupBy("lang").count().orderBy(F.desc("count"), "lang").collect())
    order = {lang: i for i, lang in enumerate(documents)}
    common = {lang: int(1e6 * about / n) for lang, n in documents.items() if about and n > about}
    if common:
        taken = F.create_map(*[F.lit(x) for pair in common.items() for x in pair])
        place = F.pmod(F.xxhash64(F.lit("sample"), F.col("doc_id")), F.lit(1_000_000))
        rows = rows.where(place < F.coalesce(F.try_element_at(taken, F.col("lang")), F.lit(1_000_000)))
        documents |= dict(rows.groupBy("lang").count().collect())
    rows = rows.select("text", "lang")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts, langs = batch["text"].tolist(), batch["lang"].map(order).to_numpy()
            for low, high in chunks(texts):
                grams, (starts, ends) = _grams(texts[low:high])
                once = pd.DataFrame({"doc": np.repeat(np.arange(high - low), ends - starts), "gram": grams.view(np.int64)})
                once = once.drop_duplicates()
                once["lang"] = langs[low:high][once["doc"].to_numpy()]
                yield once.groupby(["lang", "gram"]).size().rename("n").reset_index()

    counted = rows.mapInPandas(count, "lang int, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    size = np.array(list(documents.values()), float)
    least = F.element_at(F.array(*[F.lit(float(x * _MIN_SHARE)) for x in size]), F.col("lang") + 1) if documents else F.lit(0.0)
    found = counted.where(F.col("n") >= least).toPandas()
    found["share"] = found["n"].to_numpy(float) / size[found["lang"].to_numpy(int)] if len(found) else 0.0
    # Two standard deviations off the count: the few documents of a rare label, which may be a wrong one, take nothing away.
    found["surely"] = found["share"] * np.maximum(0, 1 - 2 / np.sqrt(found["n"].to_numpy(float)))
    found = found[found["share"] >= _MIN_OF_MOST * found.groupby("gram")["surely"].transform("max")]
    table = np.zeros((SLOTS, (len(documents) + 63) // 64), np.uint64)
    for lang, rows_of in found.groupby("lang"):
        for slots in _slots(rows_of["gram"].to_numpy(np.int64).view(np.uint64)):
            table[slots, lang >> 6] |= np.uint64(1) << np.uint64(lang & 63)
    return LanguageFilters(list(documents), table)


def identify_languages(documents: DataFrame, filters: LanguageFilters) -> DataFrame:
    """doc_id, lang_pred and score (0 to 1: share of n-grams that the language contains) of (doc_id, text).

    lang_pred is "und" with score 0 where text is null or has no letter, or
    nothing was learned. Every row is judged on its own whole text.
    """
    ship_package(documents.sparkSession)
    shared = documents.sparkSession.sparkContext.broadcast(filters)

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = np.array([*shared.value.languages, UNDETERMINED], object)
        for batch in batches:
            best, score = shared.value.predict(batch["text"].fillna("").tolist())
            yield pd.DataFrame({"doc_id": batch["doc_id"], "lang_pred": names[best], "score": np.where(best < 0, 0, score)})

    return documents.select("doc_id", "text").mapInPandas(predict, "doc_id long, lang_pred string, score double")
