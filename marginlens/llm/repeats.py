"""Removing long passages that another document already has, by super-k-mer partitioning.

Every window of consecutive words has a minimiser: the smallest hash among its
short word sequences. Consecutive windows that share it form one packed string,
which travels to the bucket of the minimiser; equal windows always meet there.
Each bucket sorts its windows and finds the first document of each.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginlens.llm.words import bounded_sample, chunks, code_points, hashed_words, mixed, shingle_hashes
from marginlens.operators.joins import broadcast_if_small
from marginlens.operators.ordering import materialize
from marginlens.sources.runtime import ship_package

# Words of the sequences that a minimiser is chosen from.
_SEED = 6
# Characters of text that are packed together; more of them compress better.
_PACK_CHARS = 8_000_000
# Packed characters that one task sorts, about.
_BUCKET_CHARS = 12_000_000
# Documents looked at to learn which word sequences are common. This only balances the buckets.
_BALANCE_DOCUMENTS = 4_000
_BASES = (0x9E3779B97F4A7C15, 0xD1342543DE82EF95)
_WORD = re.compile(r"[^ \t-\r]+")
_FIELDS = ["low", "high", "first", "last"]


@lru_cache(4)
def _powers(base: int, n: int) -> np.ndarray:
    return np.concatenate([np.ones(1, np.uint64), np.cumprod(np.full(n, base, np.uint64), dtype=np.uint64)])


def _prints(words: np.ndarray, begin: np.ndarray, end: np.ndarray) -> list[np.ndarray]:
    """128-bit fingerprints (as two arrays) of the word hashes in each [begin, end)."""
    size, out = 1 << len(words).bit_length(), []
    for base in _BASES:
        terms = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * _powers(base, size)[: len(words)], dtype=np.uint64)])
        back = _powers(pow(base, -1, 1 << 64), size)
        out.append(mixed((terms[end] - terms[begin]) * back[begin] + (end - begin).astype(np.uint64)))
    return out


def _hashed(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes, first and last characters of all words, and the position of each text's first word."""
    codes, starts, _ = code_points(texts)
    words, begin, end = hashed_words(codes, ~((codes == 32) | ((codes >= 9) & (codes <= 13))))
    return words, begin, end, np.append(np.searchsorted(begin, starts), len(words))


@dataclass
class _Packed:
    """Runs of windows that share a minimiser."""

    text: np.ndarray  # which text
    at: np.ndarray  # first word within the text
    begin: np.ndarray  # first and last character among all texts
    end: np.ndarray
    minimiser: np.ndarray
    prints: list[np.ndarray]


def _pack(texts: Sequence[str], window: int, common: np.ndarray) -> _Packed:
    words, begin, end, edges = _hashed(texts)
    seeds = shingle_hashes(words, _SEED) >> np.uint64(1)
    if len(common) and len(seeds):
        # Common sequences come last, so that only windows wholly inside a common passage meet in its bucket.
        place = np.minimum(np.searchsorted(common, seeds), len(common) - 1)
        seeds = seeds | ((common[place] == seeds).astype(np.uint64) << np.uint64(63))
    width, least, reach = window - _SEED + 1, seeds, 1
    while reach < width:
        step = min(reach, width - reach)
        least = np.minimum(least[:-step], least[step:]) if len(least) > step else least[:0]
        reach += step
    counts = np.maximum(np.diff(edges) - window + 1, 0)
    text = np.repeat(np.arange(len(texts)), counts)
    at = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    word = edges[text] + at
    least = least[word]
    new = np.ones(len(word), bool)
    new[1:] = (least[1:] != least[:-1]) | (text[1:] != text[:-1])
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(word))[: len(first)] - 1
    stop = word[last] + window
    return _Packed(text[first], at[first], begin[word[first]], end[stop - 1], least[first], _prints(words, word[first], stop))


def _common_seeds(documents: DataFrame) -> np.ndarray:
    """Hashes of word sequences that over one in 400 documents of a sample has."""
    sample = bounded_sample(documents, "doc_id", _BALANCE_DOCUMENTS)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].tolist()
            for low, high in chunks(texts):
                words, _, _, edges = _hashed(texts[low:high])
                own = [np.unique(shingle_hashes(w, _SEED) >> np.uint64(1)) for w in np.split(words, edges[1:-1])]
                seeds, n = np.unique(np.concatenate(own), return_counts=True)
                yield pd.DataFrame({"seed": seeds[n > 1].view(np.int64), "n": n[n > 1]})

    counted = sample.mapInPandas(count, "seed long, n long").groupBy("seed").agg(F.sum("n").alias("n"))
    found = counted.where(F.col("n") > _BALANCE_DOCUMENTS // 400).select("seed").toPandas()["seed"]
    return np.sort(found.to_numpy(np.int64).view(np.uint64))


def _packed_strings(window: int, common, buckets: int):
    """For every bucket, the distinct packed strings of many documents, with the first and last document of each."""

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts, size = [], 0
        for batch in batches:
            ids, texts = batch["doc_id"].to_numpy(), batch["text"].tolist()
            for low, high in chunks(texts):
                packed = _pack(texts[low:high], window, common.value)
                frame = pd.DataFrame({
                    "bucket": (mixed(packed.minimiser) % np.uint64(buckets)).astype(np.int32),
                    "low": packed.prints[0], "high": packed.prints[1], "first": ids[low:high][packed.text],
                    "begin": packed.begin, "end": packed.end,
                })
                frame["last"] = frame["first"]
                joined = "\n".join(texts[low:high])
                frame = _merged(frame, ["bucket", "begin", "end"])
                frame["string"] = [joined[b:e] for b, e in zip(frame.pop("begin"), frame.pop("end"), strict=True)]
                parts.append(frame)
                size += len(joined)
                if size >= _PACK_CHARS:
                    yield _squeezed(parts)
                    parts, size = [], 0
        if parts:
            yield _squeezed(parts)

    return pack


def _squeezed(parts: list[pd.DataFrame]) -> pd.DataFrame:
    """One row per bucket with all its strings and their numbers, compressed."""
    squeeze, rows = zstandard.ZstdCompressor(level=3).compress, []
    for bucket, own in _merged(pd.concat(parts, ignore_index=True), ["bucket", "string"]).groupby("bucket"):
        text = own["string"].tolist()
        numbers = np.stack([own[c].to_numpy().view(np.int64) for c in _FIELDS] + [np.fromiter(map(len, text), np.int64)])
        rows.append((bucket, squeeze("".join(text).encode()), squeeze(numbers.tobytes())))
    return pd.DataFrame(rows, columns=["bucket", "text", "numbers"])


def _merged(frame: pd.DataFrame, keep: list[str]) -> pd.DataFrame:
    """One row per fingerprint, with its first and last document."""
    how = dict.fromkeys(keep, "first") | {"first": "min", "last": "max"}
    return frame.groupby(["low", "high"], as_index=False, sort=False).agg(how)


def _first_documents(window: int):
    """Of each packed string, the runs of windows that some document before its last one has: the run and that document."""

    def sort(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        expand, parts = zstandard.ZstdDecompressor().decompress, []
        for batch in batches:
            for text, numbers in zip(batch["text"], batch["numbers"], strict=True):
                numbers = np.frombuffer(expand(numbers), np.int64).reshape(5, -1)
                frame = pd.DataFrame({c: numbers[i] for i, c in enumerate(_FIELDS)})
                text, ends = expand(text).decode(), np.cumsum(numbers[4])
                frame["string"] = [text[e - n : e] for e, n in zip(ends, numbers[4], strict=True)]
                parts.append(frame)
        if not parts:
            return
        frame = _merged(pd.concat(parts, ignore_index=True), ["string"])
        texts, prints, strings, places = frame["string"].tolist(), ([], []), [], []
        for low, high in chunks(texts):
            words, _, _, edges = _hashed(texts[low:high])
            counts = np.diff(edges) - window + 1
            string = np.repeat(np.arange(high - low), counts)
            place = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
            begin = edges[string] + place
            for out, found in zip(prints, _prints(words, begin, begin + window), strict=True):
                out.append(found)
            strings.append(string + low)
            places.append(place)
        a, b, string, place = *map(np.concatenate, prints), np.concatenate(strings), np.concatenate(places)
        order = np.lexsort((b, a))
        new = np.ones(len(order), bool)
        new[1:] = (np.diff(a[order]) != 0) | (np.diff(b[order]) != 0)
        first = frame["first"].to_numpy()[string]
        owner = np.empty(len(order), np.int64)
        owner[order] = np.minimum.reduceat(first[order], np.flatnonzero(new))[np.cumsum(new) - 1]
        begins = np.ones(len(string), bool)
        begins[1:] = (np.diff(string) != 0) | (np.diff(owner) != 0)
        run = np.flatnonzero(begins)
        length = np.diff(np.append(run, len(string)))
        own = string[run]
        useful = owner[run] < frame["last"].to_numpy()[own]
        run, own = run[useful], own[useful]
        yield pd.DataFrame({
            "low": frame["low"].to_numpy()[own], "high": frame["high"].to_numpy()[own],
            "offset": place[run], "windows": length[useful], "owner": owner[run],
        })

    return sort


def without_repeats(documents: DataFrame, window: int = 50) -> DataFrame:
    """Remove words covered by a window of `window` words that also starts in a document with a smaller doc_id.

    Takes (doc_id, text) and returns doc_id, n_words, n_removed and kept (the
    kept words joined by one space). Words are runs of anything but ASCII white
    space and are compared unchanged. Windows are judged on the input. A null
    text has no words; texts shorter than a window and rows with a null doc_id
    are kept whole.
    """
    spark = documents.sparkSession
    ship_package(spark)
    texts = documents.where("doc_id is not null and text is not null").select("doc_id", "text")
    chars = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 3 * chars // _BUCKET_CHARS)
    common = spark.sparkContext.broadcast(_common_seeds(texts))

    strings = texts.mapInPandas(_packed_strings(window, common, 4 * tasks), "bucket int, text binary, numbers binary")
    owners = strings.repartition(tasks, "bucket").select("text", "numbers").mapInPandas(
        _first_documents(window), "low long, high long, offset int, windows int, owner long"
    )

    def places(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids, own = batch["doc_id"].to_numpy(), batch["text"].tolist()
            for low, high in chunks(own):
                packed = _pack(own[low:high], window, common.value)
                a, b = (p.view(np.int64) for p in packed.prints)
                yield pd.DataFrame({"doc_id": ids[low:high][packed.text], "at": packed.at, "low": a, "high": b})

    placed = texts.mapInPandas(places, "doc_id long, at int, low long, high long")
    begin = F.col("at") + F.col("offset")
    repeated = (
        placed.join(broadcast_if_small(materialize(owners)), ["low", "high"]).where("owner < doc_id")
        .groupBy("doc_id").agg(F.collect_list(F.struct(begin.alias("begin"), (begin + F.col("windows") + window - 1).alias("end"))).alias("r"))
        .select("doc_id", F.col("r.begin").alias("begins"), F.col("r.end").alias("ends"))
    )

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text, begins, ends in zip(batch["text"], batch["begins"], batch["ends"], strict=True):
                words = _WORD.findall(text or "")
                kept = words
                if begins is not None:
                    change = np.zeros(len(words) + 1, np.int64)
                    np.add.at(change, begins, 1)
                    np.add.at(change, ends, -1)
                    kept = [words[i] for i in np.flatnonzero(np.cumsum(change)[:-1] == 0)]
                rows.append((len(words), len(words) - len(kept), " ".join(kept)))
            yield pd.concat([batch[["doc_id"]], pd.DataFrame(rows, batch.index, ["n_words", "n_removed", "kept"])], axis=1)

    joined = documents.select("doc_id", "text").join(broadcast_if_small(materialize(repeated)), "doc_id", "left")
    return joined.mapInPandas(cut, "doc_id long, n_words long, n_removed long, kept string")
