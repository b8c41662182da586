"""Scoring documents for toxicity with a convolutional text classifier.

Words are hashed to embeddings; filters over one to three words look for telling
phrases, and the strongest match anywhere in the text counts. The threshold is
calibrated for every language, as told from the text alone.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marginlens.llm.convolution import RESERVED, ConvolutionalClassifier, packed, train_in_parts
from marginlens.llm.languages import LanguageFilters
from marginlens.llm.words import chunks, code_points, hashed_words, letter_table
from marginlens.sources.runtime import ship_package

# Documents that one task trains on (about).
PART_DOCUMENTS = 8_000
# Times that each document is trained on: when one task trains on all, and at least.
_EPOCHS, _MIN_PASSES = 8, 3
_SYMBOLS = 1 << 15
# Rarer words than this, counted in training documents, all look the same to the classifier.
_MIN_DOCUMENTS = 3
_KNOWN_BITS = 22
# Positives that a language needs among the calibration documents for a threshold of its own.
_OWN_THRESHOLD = 10
# Size of the filter that drops documents without a label. Of 5 million labels it lets 7% of the others through.
_FILTER_BITS = 1 << 26


def _word_hashes(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """32-bit hashes of all texts' lower-case words, and where each text's own begin and the last ones end."""
    codes, starts, _ = code_points([t.lower() for t in texts])
    hashes, words, _ = hashed_words(codes, letter_table()[codes])
    return (hashes >> np.uint64(32)).astype(np.int64), np.append(np.searchsorted(words, starts), len(words))


def _known(hashes: np.ndarray) -> np.ndarray:
    return hashes >> (32 - _KNOWN_BITS)


def _unpacked(hashes: pd.Series) -> list[np.ndarray]:
    return [np.frombuffer(h, np.uint32).astype(np.int64) for h in hashes]


def _symbols(hashes: np.ndarray, known: np.ndarray) -> np.ndarray:
    return np.where(known[_known(hashes)], RESERVED + hashes % (_SYMBOLS - RESERVED), 1)


def _hashed(purpose: str, below: int) -> Column:
    """A number from 0 for every doc_id, drawn anew for each purpose."""
    return F.pmod(F.xxhash64(F.lit(purpose), F.col("doc_id")), F.lit(below))


def _label_filter(known: DataFrame) -> np.ndarray:
    """64-bit words in which the bit at every labelled doc_id's place is set."""
    words = known.select(_hashed("label", _FILTER_BITS).alias("place")).groupBy(F.expr("place div 64").alias("word"))
    found = words.agg(F.expr("bit_or(shiftleft(1L, cast(place % 64 as int)))").alias("bits")).toPandas()
    bits = np.zeros(_FILTER_BITS // 64, np.int64)
    bits[found["word"].to_numpy(np.int64)] = found["bits"].to_numpy(np.int64)
    return bits


def _labelled_words(documents: DataFrame, known: DataFrame, languages: LanguageFilters, parts: int) -> DataFrame:
    """doc_id, toxic, language, part and word hashes of every document with a label in `known`, dealt by part.

    Texts are hashed where they are read. Only the hashes of documents that the filter
    lets through move, once, to their part, where they meet their labels.
    """
    shared = documents.sparkSession.sparkContext.broadcast(_label_filter(known))

    def prepare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            place = batch.pop("place").to_numpy(np.int64)
            batch = batch[(shared.value[place >> 6] >> (place & 63) & 1).astype(bool)]
            texts, hashed = batch.pop("text").fillna("").tolist(), []
            for low, high in chunks(texts):
                hashes, edges = _word_hashes(texts[low:high])
                hashed += [h.astype(np.uint32).tobytes() for h in np.split(hashes, edges[1:-1])]
            yield batch.assign(language=languages.predict(texts)[0], hashes=hashed)

    texts = documents.where("doc_id is not null").select("doc_id", _hashed("label", _FILTER_BITS).alias("place"), "text")
    rows = texts.mapInPandas(prepare, "doc_id long, language int, hashes binary")
    rows = rows.unionByName(known, allowMissingColumns=True).withColumn("part", _hashed("part", parts)).repartition(2 * parts, "part")
    label = F.max("toxic").over(Window.partitionBy("part", "doc_id"))
    return rows.withColumn("toxic", label).where("hashes is not null and toxic is not null")


@dataclass
class ToxicityModel:
    network: ConvolutionalClassifier
    languages: LanguageFilters
    #: For the first bits of a word's hash, whether the word was learned.
    known: np.ndarray
    #: Logit from which a text counts as toxic: by language, and last for unknown ones.
    thresholds: np.ndarray

    def symbols(self, hashes: np.ndarray) -> np.ndarray:
        return _symbols(hashes, self.known)

    def scores(self, texts: Sequence[str]) -> np.ndarray:
        out = np.empty(len(texts))
        for low, high in chunks(texts):
            hashes, edges = _word_hashes(texts[low:high])
            symbols = self.symbols(hashes)
            logits = self.network.logits(*packed(np.split(symbols, edges[1:-1]), self.network.gap))
            language, _ = self.languages.predict(texts[low:high])
            out[low:high] = 1 / (1 + np.exp(-np.clip(logits - self.thresholds[language], -30, 30)))
        return out


def _best_threshold(found: pd.DataFrame) -> float:
    """The cut with the best F1, halfway between the logits beside it; found: logit, toxic and n, the number of such documents."""
    toxic = (found["n"] * found["toxic"]).groupby(found["logit"]).sum().sort_index(ascending=False)
    taken, hit = found.groupby("logit")["n"].sum().sort_index(ascending=False).cumsum().to_numpy(), toxic.cumsum().to_numpy()
    best = int((2 * hit / (taken + hit[-1])).argmax())
    return float((toxic.index[best] + toxic.index[min(best + 1, len(toxic) - 1)]) / 2)


def learn_toxicity(documents: DataFrame, labels: DataFrame, languages: LanguageFilters, part: int = PART_DOCUMENTS) -> ToxicityModel:
    """Train on (doc_id, text) with labels (doc_id, toxic: 0 or 1); other labels are left out.

    Uses every labelled document, a fifth of them for the thresholds. More than `part`
    documents are trained on in several parts at once. Without both classes every text
    scores below 0.5.
    """
    ship_package(documents.sparkSession)
    known = labels.where("toxic in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    aside = _hashed("threshold", 5) == 0
    sizes = documents.select("doc_id").join(known, "doc_id").groupBy("toxic", aside.alias("aside")).count().toPandas()
    thresholds = np.full(len(languages.languages) + 1, 31.0)
    model = ToxicityModel(ConvolutionalClassifier(_SYMBOLS), languages, np.zeros(1 << _KNOWN_BITS, bool), thresholds)
    if sizes["toxic"].nunique() < 2:
        return model
    fitted = {k: int(sizes["count"][~sizes["aside"] & (sizes["toxic"] == k)].sum()) for k in (0, 1)}
    parts = max(1, round(sum(fitted.values()) / part))
    # Documents of the rarer class are repeated, so that both classes weigh about the same.
    times = np.array([max(1, round(fitted[1 - k] / max(1, fitted[k]))) for k in (0, 1)])

    rows = _labelled_words(documents, known, languages, parts).withColumn("aside", aside).persist()

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            words = [np.unique(_known(h)) for h in _unpacked(batch["hashes"])]
            word, n = np.unique(np.concatenate(words), return_counts=True) if words else ([], [])
            yield pd.DataFrame({"word": word, "n": n})

    counted = rows.select("hashes").mapInPandas(count, "word int, n long").groupBy("word").agg(F.sum("n").alias("n"))
    model.known[counted.where(F.col("n") >= _MIN_DOCUMENTS).select("word").toPandas()["word"].to_numpy(int)] = True
    words = documents.sparkSession.sparkContext.broadcast(model.known)

    def read(batch: pd.DataFrame) -> tuple[list[np.ndarray], np.ndarray]:
        batch = batch.sort_values(["doc_id", "hashes"])
        sequences, again = [_symbols(h, words.value) for h in _unpacked(batch["hashes"])], times[batch["toxic"]]
        return [sequences[i] for i in np.repeat(np.arange(len(batch)), again)], np.repeat(batch["toxic"].to_numpy(np.float32), again)

    # The more documents, the fewer times each has to be seen.
    passes, epochs = (1, _EPOCHS) if parts == 1 else (max(_MIN_PASSES, -(-_EPOCHS // parts)), 1)
    train_in_parts(model.network, rows.where("not aside"), read, passes, epochs)
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def logits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        network = shared.value.network
        for batch in batches:
            for low in range(0, len(batch), 64):
                some = batch[low : low + 64]
                found = network.logits(*packed([shared.value.symbols(h) for h in _unpacked(some["hashes"])], network.gap))
                yield pd.DataFrame({"language": some["language"], "toxic": some["toxic"], "logit": found.astype(float).round(3)})

    held = rows.where("aside") if sizes["toxic"][sizes["aside"]].nunique() == 2 else rows
    found = held.select("language", "toxic", "hashes").mapInPandas(logits, "language int, toxic int, logit double")
    found = found.groupBy("language", "toxic", "logit").agg(F.count("*").alias("n")).toPandas()
    rows.unpersist()
    thresholds[:] = _best_threshold(found)
    for language, own in found.groupby("language"):
        if language >= 0 and own["n"][own["toxic"] == 1].sum() >= _OWN_THRESHOLD:
            thresholds[language] = _best_threshold(own)
    return model


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id and score (0 to 1; from 0.5 on: toxic) of (doc_id, text), whole texts; null counts as empty."""
    ship_package(documents.sparkSession)
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": shared.value.scores(batch["text"].fillna("").tolist())})

    return documents.select("doc_id", "text").mapInPandas(score, "doc_id long, score double")
