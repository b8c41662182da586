"""Joining near-equal documents: MinHash banding, then full comparison of word n-grams.

Documents with the same set of word n-grams form a class, of which one
representative is compared. MinHash signatures are cut into bands; equal bands
make representatives candidates of each other. Candidates that hang together are
compared as a whole, or band by band where that means fewer pairs: texts with
half of their words in common can form long chains without being near-equal.
Either way, exactly the pairs with an equal band count.
They meet in blocks of bounded size, where every pair is verified on its full
n-gram sets. A block returns counts and one link per document, not its pairs, so
large groups of copies stay small.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginlens.llm.components import components
from marginlens.llm.words import alphanumeric_table, chunks, code_points, hashed_words, mixed, shingle_hashes
from marginlens.operators.joins import broadcast_if_small
from marginlens.operators.ordering import materialize
from marginlens.sources.runtime import ship_package

# Documents of one half of a block.
BLOCK = 256
# Stands for all bands where candidates are compared as a whole.
WHOLE = -1
_HASHES = 192
_COLUMNS = 4096


def band_shape(similarity: float, recall: float, hashes: int = _HASHES) -> tuple[int, int]:
    """Bands and rows per band: the longest bands that find pairs of this similarity with the wanted recall."""
    shape = (hashes, 1)
    for rows in range(1, 33):
        bands = math.ceil(math.log(1 - recall) / math.log(1 - similarity**rows))
        if bands * rows <= hashes:
            shape = (bands, rows)
    return shape


def _shingle_sets(texts: Sequence[str], width: int) -> list[np.ndarray]:
    """Each text's sorted distinct hashes of `width` lower-case words; of all its words when it has fewer."""
    codes, starts, _ = code_points([t.lower() for t in texts])
    words, at, _ = hashed_words(codes, alphanumeric_table()[codes])
    own = np.split(words, np.searchsorted(at, starts[1:]))
    return [np.unique(shingle_hashes(w, min(width, max(len(w), 1)))) for w in own]


def _signatures(sets: list[np.ndarray], bands: int, rows: int) -> np.ndarray:
    """A hash of every band of every non-empty set's MinHash signature."""
    flat = np.concatenate(sets)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    seeds = np.random.default_rng(5).integers(1, 1 << 63, (bands * rows, 2), np.uint64) | np.uint64(1)
    out = np.zeros((len(sets), bands), np.uint64)
    for i, (factor, shift) in enumerate(seeds):
        least = np.minimum.reduceat((flat ^ shift) * factor, starts)
        out[:, i // rows] = mixed(out[:, i // rows] + least)
    return out


def _fingerprints(documents: DataFrame, width: int, bands: int, rows: int) -> DataFrame:
    """doc_id, a 128-bit fingerprint of its n-gram set, and its band hashes; both null without a word."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids, texts = batch["doc_id"].to_numpy(), batch["text"].fillna("").tolist()
            for low, high in chunks(texts):
                sets = _shingle_sets(texts[low:high], width)
                out = pd.DataFrame({"doc_id": ids[low:high], "set_a": None, "set_b": None, "bands": None}, dtype=object)
                full = np.flatnonzero([len(s) > 0 for s in sets])
                if len(full):
                    sets = [sets[i] for i in full]
                    flat, starts = np.concatenate(sets), np.cumsum([0, *map(len, sets[:-1])])
                    out.loc[full, "set_a"] = np.add.reduceat(flat, starts).view(np.int64)
                    out.loc[full, "set_b"] = np.add.reduceat(mixed(flat ^ np.uint64(99)), starts).view(np.int64)
                    out.loc[full, "bands"] = pd.Series(list(_signatures(sets, bands, rows).view(np.int64)), full)
                yield out

    return documents.where("doc_id is not null").select("doc_id", "text").mapInPandas(read, "doc_id long, set_a long, set_b long, bands array<long>")


def _verified(similarity: float, width: int):
    """Of one pair of blocks: how many documents each is linked with, and the smallest one it reaches in here."""

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        # A repeated row of a representative is already among its copies.
        rows = rows.drop_duplicates("doc_id").sort_values("doc_id", ignore_index=True)
        sets = []
        for low, high in chunks(texts := rows["text"].tolist()):
            sets += _shingle_sets(texts[low:high], width)
        sizes = np.array([len(s) for s in sets])
        shingles, column, common = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        row = np.repeat(np.arange(len(sets)), sizes)
        keep = common[column] > 1
        place = np.cumsum(common > 1) - 1
        row, column = row[keep], place[column[keep]]
        order = np.argsort(column, kind="stable")
        row, column = row[order], column[order]
        shared = np.zeros((len(sets), len(sets)), np.float32)
        for first in range(0, int((common > 1).sum()), _COLUMNS):
            part = slice(*np.searchsorted(column, [first, first + _COLUMNS]))
            has = np.zeros((len(sets), _COLUMNS), np.float32)
            has[row[part], column[part] - first] = 1
            shared += has @ has.T
        linked = shared >= similarity * (sizes[:, None] + sizes - shared) - 1e-6
        hashes, band = np.stack(rows["bands"].to_list(), 1), rows["band"].iloc[0]
        if band == WHOLE:
            linked &= np.any([h[:, None] == h for h in hashes], 0)
        np.fill_diagonal(linked, True)
        # Two blocks count only the pairs between them; pairs within a block are counted where it meets itself.
        home, copies = rows["home"].to_numpy(), rows["copies"].to_numpy()
        counted = linked if home.min() == home.max() else linked & (home[:, None] != home)
        # Pairs with several equal bands count in the first of them.
        for h in hashes[: max(band, 0)]:
            counted = counted & (h[:, None] != h)
        links = (counted * copies).sum(1) - np.where(counted.diagonal(), copies, 0)
        label = np.arange(len(sets))
        while True:
            lower = np.where(linked, label, len(sets)).min(1)
            lower = lower[lower]
            if (lower == label).all():
                break
            label = lower
        ids = rows["doc_id"].to_numpy()
        return pd.DataFrame({"doc_id": ids, "reached": ids[label], "links": links})

    return compare


def similar_documents(
    documents: DataFrame, similarity: float = 0.8, recall: float = 0.995, width: int = 5
) -> DataFrame:
    """Groups of documents whose sets of `width`-word n-grams have a Jaccard similarity of `similarity` or more.

    Returns, for every row of `documents` with a doc_id: doc_id, group_id (the
    smallest doc_id that links lead to, its own included) and n_links (other
    documents it is directly linked with, equal ones included). Case and
    punctuation don't count. Texts shorter than `width` words are compared as
    one n-gram; texts that are null or without a word link with nothing. Repeated
    rows count as documents. Pairs at the threshold are found with the given recall, closer ones more surely.
    """
    ship_package(documents.sparkSession)
    bands, rows = band_shape(similarity, recall)
    prints = materialize(_fingerprints(documents, width, bands, rows))
    classes = prints.where("set_a is not null").groupBy("set_a", "set_b").agg(
        F.min("doc_id").alias("first"), F.count("*").alias("copies"), F.first("bands").alias("bands")
    )
    classes = materialize(classes)
    banded = classes.select("first", F.posexplode("bands").alias("band", "hash"))
    buckets = banded.groupBy("band", "hash").agg(F.min("first").alias("least"), F.count("*").alias("n")).where("n > 1")
    banded = materialize(banded.join(buckets, ["band", "hash"]))
    # A star per band bucket: as many candidate links as documents, however large the bucket.
    candidates = components(banded.select("first", "least"))
    candidates = candidates.withColumnsRenamed({"node": "first", "component": "candidate"})
    # A document of a bucket of n documents stands for n pairs.
    pairs = banded.groupBy("first").agg(F.sum("n").alias("pairs"))
    groups = candidates.join(pairs, "first").groupBy("candidate").agg(
        F.count("*").alias("n"), (F.sum("pairs") < F.count("*").cast("double") * F.count("*")).alias("by_band")
    )
    members = classes.select("first", "copies", "bands").join(candidates, "first").join(groups, "candidate")
    whole = members.where("not by_band").withColumns({"band": F.lit(WHOLE), "hash": F.lit(0).cast("long")})
    split = members.where("by_band").drop("n").join(banded.select("first", "band", "hash", "n"), "first")
    members = whole.unionByName(split).withColumn("blocks", F.ceil(F.col("n") / BLOCK).cast("int"))
    home = F.pmod(F.xxhash64("first"), F.col("blocks")).cast("int")
    members = materialize(members.withColumn("home", home).drop("n", "by_band"))
    members = broadcast_if_small(members.withColumnRenamed("first", "doc_id"))
    texts = documents.select("doc_id", "text").join(members, "doc_id")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    columns = ["doc_id", "text", "copies", "candidate", "band", "hash", "bands", "home"]
    met = texts.select(*columns, other).select(*columns, F.least("home", "other").alias("x"), F.greatest("home", "other").alias("y"))
    linked = materialize(met.groupBy("candidate", "band", "hash", "x", "y").applyInPandas(
        _verified(similarity, width), "doc_id long, reached long, links long"
    ))
    groups = components(linked.select("doc_id", "reached"))
    links = linked.groupBy("doc_id").agg(F.sum("links").alias("links"))
    found = classes.select("set_a", "set_b", F.col("first").alias("node"), "copies").join(groups, "node", "left").join(
        links.withColumnRenamed("doc_id", "node"), "node", "left"
    )
    found = prints.select("doc_id", "set_a", "set_b").join(found, ["set_a", "set_b"], "left")
    links = F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1
    return found.select("doc_id", F.coalesce("component", "node", "doc_id").alias("group_id"), links.alias("n_links"))
