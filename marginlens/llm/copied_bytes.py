"""Removing byte strings that another document already has, with suffix arrays of shards.

Equal strings of `window` bytes have the same minimiser: the smallest hash among
their short substrings. First only minimisers travel, to find those that several
documents have. Then, for these alone, consecutive strings with the same minimiser
travel as one piece to its shard. There, pieces that agree in more bytes around the
minimiser are grouped, and each group gets a suffix array by induced sorting;
neighbours in it with a common prefix of `window` bytes or more are copies, and the
first document that has them keeps them. Of equal texts only the first is looked at:
all strings of the others are copies.

Some passages stand in a great many documents. Their minimisers are learned from
a sample, and for them only the first and last document travel; the findings,
which are few, go to all tasks. The sample changes how the work is dealt, not the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginlens.llm.suffix_arrays import common_prefixes, suffix_arrays
from marginlens.llm.words import bounded_sample, mixed
from marginlens.operators.joins import broadcast_if_small
from marginlens.operators.ordering import materialize
from marginlens.sources.runtime import ship_package

# Bytes of the substrings that a minimiser is chosen from.
_SEED = 20
# Bytes of text that are hashed together, packed together, and sorted together.
_CHUNK, _PACK, _SORTED = 250_000, 8_000_000, 1_000_000
# Bytes of documents for each shard task.
_TASK = 8_000_000
_SAMPLED_DOCUMENTS = 4_000
# Stretches around a minimiser that pieces are compared by, about.
_STRETCHES = 4
_COMMON = np.uint64(1 << 63)
_BASE = 0x9E3779B97F4A7C15
_FILTER = np.uint64((1 << 19) - 1)
_NO_ID = -(1 << 63)
_PACKS = "pack long, ids binary, lengths binary, texts binary"
_FOUND = "shared boolean, pack long, owner long, low long, high long, begin int, end int"


@lru_cache(4)
def _powers(base: int, size: int) -> np.ndarray:
    return np.concatenate([np.ones(1, np.uint64), np.cumprod(np.full(size, base, np.uint64), dtype=np.uint64)])


@lru_cache(1)
def _byte_hashes() -> np.ndarray:
    return mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


def _seeds(values: np.ndarray) -> np.ndarray:
    """63-bit hashes of every _SEED consecutive bytes, from hashes of single ones."""
    total, width, out, done = values, 1, None, 0
    while done < _SEED:
        if _SEED & width:
            part = total[done:]
            out = part if out is None else out[: len(part)] * np.uint64(_BASE) + part
            done += width
        if done < _SEED:
            total = total[:-width] * np.uint64(_BASE ^ (width << 8)) + total[width:]
            width *= 2
    return mixed(out[: max(len(values) - _SEED + 1, 0)]) >> np.uint64(1)


class Common:
    """Minimisers of passages that very many documents share."""

    def __init__(self, seeds: np.ndarray):
        self.seeds = np.unique(seeds)
        self.filter = np.zeros(int(_FILTER) + 1, bool)
        self.filter[self.seeds & _FILTER] = True

    def last(self, seeds: np.ndarray) -> np.ndarray:
        """The seeds, with common ones behind all others."""
        maybe = np.flatnonzero(self.filter[seeds & _FILTER])
        if len(maybe):
            place = np.minimum(np.searchsorted(self.seeds, seeds[maybe]), len(self.seeds) - 1)
            seeds[maybe[self.seeds[place] == seeds[maybe]]] |= _COMMON
        return seeds


def _chunks(edges: np.ndarray) -> Iterator[tuple[int, int]]:
    """Slices of texts with at least _CHUNK bytes, but for the last one."""
    start = 0
    while start < len(edges) - 1:
        end = min(int(np.searchsorted(edges, edges[start] + _CHUNK)), len(edges) - 1)
        yield start, end
        start = end


class _Pack:
    """Many documents as one array of bytes."""

    def __init__(self, row) -> None:
        self.number = row.pack
        self.ids = np.frombuffer(row.ids, np.int64)
        self.edges = np.append(0, np.cumsum(np.frombuffer(row.lengths, np.int64)))
        self.joined = zstandard.ZstdDecompressor().decompress(row.texts)

    def pieces(self, window: int, common: Common, fingerprints: bool = True) -> dict[str, np.ndarray]:
        """Pieces: minimiser (low), text, begin and end (the last window's), and a fingerprint (high)."""
        parts = []
        for a, b in _chunks(self.edges):
            edges = self.edges[a : b + 1] - self.edges[a]
            values = _byte_hashes()[np.frombuffer(self.joined, np.uint8, edges[-1], self.edges[a])]
            least, width, reach = common.last(_seeds(values)), window - _SEED + 1, 1
            while reach < width:
                step = min(reach, width - reach)
                least = np.minimum(least[:-step], least[step:])
                reach += step
            if not len(least):
                continue
            new = np.append(True, least[1:] != least[:-1])
            new[edges[edges < len(least)]] = True
            begin = np.flatnonzero(new)
            text = np.searchsorted(edges, begin, "right") - 1
            end = np.minimum(np.append(begin[1:], len(least)), edges[text + 1] - window + 1) + window - 1
            own = (end - begin >= window) & (self.ids[a + text] != _NO_ID)
            begin, end, text = begin[own], end[own], text[own]
            piece = {"low": least[begin], "text": a + text, "begin": self.edges[a] + begin, "end": self.edges[a] + end}
            if fingerprints:
                size = 1 << len(values).bit_length()
                total = np.append(np.uint64(0), np.cumsum(values * _powers(_BASE, size)[: len(values)], dtype=np.uint64))
                back = _powers(pow(_BASE, -1, 1 << 64), size)
                piece["high"] = mixed((total[end] - total[begin]) * back[begin] + (end - begin).astype(np.uint64))
            parts.append(piece)
        names = ["low", "text", "begin", "end", *["high"] * fingerprints]
        return {c: np.concatenate([np.empty(0, np.uint64 if c in ("low", "high") else np.int64), *(p[c] for p in parts)]) for c in names}


def _packed_texts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    ids, texts, size, number = [], [], 0, TaskContext.get().partitionId() << 32

    def pack() -> pd.DataFrame:
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        squeezed = zstandard.ZstdCompressor(level=3).compress(b"".join(texts))
        return pd.DataFrame([(number, np.array(ids, np.int64).tobytes(), lengths.tobytes(), squeezed)], columns=["pack", "ids", "lengths", "texts"])

    for batch in batches:
        for doc_id, text in zip(batch["doc_id"].tolist(), batch["bytes"].tolist(), strict=True):
            ids.append(doc_id)
            texts.append(text)
            size += len(text)
            if size >= _PACK:
                yield pack()
                ids, texts, size, number = [], [], 0, number + 1
    if texts:
        yield pack()


def _common_seeds(texts: DataFrame) -> np.ndarray:
    """Seeds that over one in 400 documents of a sample has."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            each = [np.unique(_seeds(_byte_hashes()[np.frombuffer(t, np.uint8)])) for t in batch["bytes"] if len(t) >= _SEED]
            seeds, n = np.unique(np.concatenate([np.empty(0, np.uint64), *each]), return_counts=True)
            yield pd.DataFrame({"seed": seeds[n > 1].view(np.int64), "n": n[n > 1]})

    counted = bounded_sample(texts, "doc_id", _SAMPLED_DOCUMENTS).mapInPandas(count, "seed long, n long")
    often = counted.groupBy("seed").agg(F.sum("n").alias("n")).where(F.col("n") > _SAMPLED_DOCUMENTS // 400)
    return often.select("seed").toPandas()["seed"].to_numpy(np.int64).view(np.uint64)


def _keys(low: np.ndarray, shards: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted hashes of the minimisers, which of them each piece has, and where each shard's begin."""
    keys, which = np.unique(mixed(low), return_inverse=True)
    return keys, which, np.append(np.searchsorted(_shard(keys, shards), np.arange(shards)), len(keys))


def _shard(keys: np.ndarray, shards: int) -> np.ndarray:
    return ((keys >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)).astype(np.int64)


def _steps(keys: np.ndarray) -> bytes:
    """Differences of sorted keys, byte by byte. 48 bits of a key do: two that agree in them only cost some work."""
    return np.diff(keys >> np.uint64(16), prepend=np.uint64(0)).view(np.uint8).reshape(-1, 8).T.tobytes()


def _minimisers(window: int, common, shards: int):
    """The minimisers of every pack, by shard, and whether several of its documents have them."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        squeeze = zstandard.ZstdCompressor(level=1).compress
        for row in (row for batch in batches for row in batch.itertuples()):
            pack = _Pack(row)
            pieces = pack.pieces(window, common.value, fingerprints=False)
            keys, which, edges = _keys(pieces["low"], shards)
            first, last = np.full(len(keys), len(pack.ids)), np.zeros(len(keys), np.int64)
            np.minimum.at(first, which, pieces["text"])
            np.maximum.at(last, which, pieces["text"])
            several = first < last
            rows = [
                (pack.number, i, b - a, squeeze(_steps(keys[a:b])), np.packbits(several[a:b]).tobytes())
                for i, (a, b) in enumerate(zip(edges, edges[1:], strict=False)) if a < b
            ]
            yield pd.DataFrame(rows, columns=["pack", "shard", "n", "minimisers", "several"])

    return read


def _repeated(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For every pack and shard, which minimisers are not of a single document alone."""
    expand, rows, keys, several = zstandard.ZstdDecompressor().decompress, [], [], []
    for row in (row for batch in batches for row in batch.itertuples()):
        rows.append((row.pack, row.shard, row.n))
        steps = np.frombuffer(expand(row.minimisers), np.uint8).reshape(8, -1).T.copy()
        keys.append(np.cumsum(steps.view(np.uint64).ravel(), dtype=np.uint64))
        several.append(np.unpackbits(np.frombuffer(row.several, np.uint8), count=row.n).astype(bool))
    if not rows:
        return
    keys, several = np.concatenate(keys), np.concatenate(several)
    order = np.argsort(keys)
    same = np.diff(keys[order]) == 0
    several[order[1:][same]] = True
    several[order[:-1][same]] = True
    edges = np.cumsum([0, *(n for _, _, n in rows)])
    bits = [np.packbits(several[a:b]).tobytes() for a, b in zip(edges, edges[1:], strict=False)]
    yield pd.DataFrame({"pack": [r[0] for r in rows], "shard": [r[1] for r in rows], "several": bits})


def _shared_pieces(window: int, common, shards: int):
    """For every shard, the distinct pieces of a pack whose minimiser several documents have, and where they stand."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for row in (row for batch in batches for row in batch.itertuples()):
            pack = _Pack(row)
            pieces = pack.pieces(window, common.value)
            keys, which, edges = _keys(pieces["low"], shards)
            several = np.zeros(len(keys), bool)
            for found in row.found:
                a, b = edges[found["shard"]], edges[found["shard"] + 1]
                several[a:b] = np.unpackbits(np.frombuffer(found["several"], np.uint8), count=b - a)
            own = np.flatnonzero(several[which])
            yield _squeezed(pack, {c: v[own] for c, v in pieces.items()}, shards)

    return read


def _squeezed(pack: _Pack, pieces: dict[str, np.ndarray], shards: int) -> pd.DataFrame:
    shard, ids = _shard(mixed(pieces["low"]), shards), pack.ids[pieces["text"]]
    order = np.lexsort((ids, pieces["high"], pieces["low"], shard))
    shard, ids, low, high, begin, end = (x[order] for x in (shard, ids, *(pieces[c] for c in ("low", "high", "begin", "end"))))
    new = np.ones(len(order), bool)
    new[1:] = (low[1:] != low[:-1]) | (high[1:] != high[:-1])
    # Of common pieces only the first and last document matter.
    kept = (low < _COMMON) | new | np.append(new[1:], True)[: len(new)]
    copies = np.bincount((np.cumsum(new) - 1)[kept])
    squeeze, rows = zstandard.ZstdCompressor(level=1).compress, []
    texts = [pack.joined[a:b] for a, b in zip(begin[new].tolist(), end[new].tolist(), strict=True)]
    shard, low, high, length = shard[new], low[new], high[new], (end - begin)[new].astype(np.int32)
    at_copy, ids, begin = np.append(0, np.cumsum(copies)), ids[kept], begin[kept].astype(np.int32)
    edges = np.flatnonzero(np.diff(shard, prepend=-1, append=-1)) if len(shard) else []
    for a, b in zip(edges, edges[1:], strict=False):
        c, d = at_copy[a], at_copy[b]
        numbers = [low[a:b], high[a:b], length[a:b], copies[a:b].astype(np.int32), ids[c:d], begin[c:d]]
        rows.append((pack.number, shard[a], b - a, squeeze(b"".join(texts[a:b])), squeeze(b"".join(n.tobytes() for n in numbers))))
    return pd.DataFrame(rows, columns=["pack", "shard", "pieces", "texts", "numbers"])


def _slices(shard: np.ndarray, length: np.ndarray) -> Iterator[tuple[int, int]]:
    """Slices of pieces with about _SORTED bytes or more that divide no shard."""
    total, ends, a = np.append(0, np.cumsum(length)), np.flatnonzero(np.append(shard[1:] != shard[:-1], True)) + 1, 0
    while a < len(shard):
        b = int(ends[min(np.searchsorted(ends, max(np.searchsorted(total, total[a] + _SORTED), a + 1)), len(ends) - 1)])
        yield a, b
        a = b


def _owners(texts: list[bytes], shard: np.ndarray, first: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """The first document of every string of `window` bytes in the pieces: runs of (piece, offset, strings, document)."""
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    data = np.frombuffer(b"".join(texts), np.uint8)
    piece = np.repeat(np.arange(len(texts)), lengths)
    begins = np.cumsum(lengths + 1) - lengths - 1
    is_last = np.append(shard[1:] != shard[:-1], True)
    number = np.cumsum(np.append(0, is_last[:-1]))
    key = np.empty(len(data) + len(texts), np.int64)
    key[np.arange(len(data)) + piece] = number[piece] * 258 + data + 2
    key[begins + lengths] = number * 258 + ~is_last  # a piece ends with a 1, a shard with a 0
    present = np.zeros((number[-1] + 1) * 258, bool)
    present[key] = True
    symbols = (np.cumsum(present) - 1)[key]
    entries = suffix_arrays(symbols, np.bincount(number, lengths + 1).astype(np.int64))
    new = common_prefixes(symbols, entries) < window
    holder = first[np.repeat(np.arange(len(texts)), lengths + 1)]
    owner = np.empty(len(key), np.int64)
    owner[entries] = np.minimum.reduceat(holder[entries], np.flatnonzero(new))[np.cumsum(new) - 1]
    counts = lengths - window + 1
    piece = np.repeat(np.arange(len(texts)), counts)
    offset = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    owner = owner[begins[piece] + offset]
    run = np.ones(len(piece), bool)
    run[1:] = (piece[1:] != piece[:-1]) | (owner[1:] != owner[:-1])
    run = np.flatnonzero(run)
    return piece[run], offset[run], np.diff(np.append(run, len(piece))), owner[run]


def _anchors(joined: np.ndarray, seed: np.ndarray, edges: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the bytes around every minimiser in the pieces, and the piece of each.

    Two pieces with a common string of `window` bytes have the minimiser at the same
    place in it, and so one of these stretches around it.
    """
    values, slack = _byte_hashes()[joined], window - _SEED
    piece = np.repeat(np.arange(len(seed)), np.diff(edges))[: max(len(values) - _SEED + 1, 0)]
    at = np.flatnonzero(_seeds(values) == seed[piece])
    piece = piece[at]
    size = 1 << len(values).bit_length()
    total = np.append(np.uint64(0), np.cumsum(values * _powers(_BASE, size)[: len(values)], dtype=np.uint64))
    back = _powers(pow(_BASE, -1, 1 << 64), size)
    keys, pieces = [], []
    step = slack // _STRETCHES + 1
    for before in range(0, slack + 1, step):
        begin, end = at - before, at + _SEED + max(slack - before - step + 1, 0)
        own = (begin >= edges[piece]) & (end <= edges[piece + 1])
        begin, end = begin[own], end[own]
        keys.append(mixed((total[end] - total[begin]) * back[begin] + np.uint64(before)))
        pieces.append(piece[own])
    return np.concatenate(keys), np.concatenate(pieces)


def _related(texts: list[bytes], seed: np.ndarray, window: int) -> np.ndarray:
    """The first piece that each is linked with, directly or through others, by strings of `window` bytes that they may share."""
    edges = np.append(0, np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts))))
    keys, piece = _anchors(np.frombuffer(b"".join(texts), np.uint8), seed, edges, window)
    order = np.argsort(keys, kind="stable")
    keys, piece = keys[order], piece[order]
    pair = np.flatnonzero((keys[1:] == keys[:-1]) & (piece[1:] != piece[:-1]))
    a, b, root = piece[pair], piece[pair + 1], np.arange(len(texts))
    while len(a):
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        np.minimum.at(root, high, low)
        while (root[root] != root).any():
            root = root[root]
        apart = root[a] != root[b]
        a, b = a[apart], b[apart]
    return root


def _copies(window: int):
    """Where packs have strings of an earlier document; for common pieces, where a piece has them and since which document."""

    def sort(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        expand, texts, columns = zstandard.ZstdDecompressor().decompress, [], []
        for row in (row for batch in batches for row in batch.itertuples()):
            text, numbers, n = expand(row.texts), expand(row.numbers), row.pieces
            low, high = np.frombuffer(numbers, np.uint64, 2 * n).reshape(2, n)
            length, copies = np.frombuffer(numbers, np.int32, 2 * n, 16 * n).reshape(2, n)
            total = int(copies.sum())
            ids = np.frombuffer(numbers, np.int64, total, 24 * n)
            begin = np.frombuffer(numbers, np.int32, total, 24 * n + 8 * total)
            ends = np.cumsum(length)
            texts += [text[e - m : e] for e, m in zip(ends.tolist(), length.tolist(), strict=True)]
            columns.append((low, high, length, copies, ids, begin, np.full(total, row.pack)))
        if not columns:
            return
        low, high, length, copies, ids, begin, pack = map(np.concatenate, zip(*columns, strict=True))
        order = np.lexsort((high, low))
        new = np.ones(len(order), bool)
        new[1:] = (np.diff(low[order]) != 0) | (np.diff(high[order]) != 0)
        one = order[new]
        number = np.empty(len(order), np.int64)
        number[order] = np.cumsum(new) - 1
        piece = np.repeat(number, copies)
        by_piece = np.argsort(piece, kind="stable")
        piece, ids, begin, pack = piece[by_piece], ids[by_piece], begin[by_piece], pack[by_piece]
        starts = np.searchsorted(piece, np.arange(len(one)))
        first, last = np.minimum.reduceat(ids, starts), np.maximum.reduceat(ids, starts)
        low, high, length = low[one], high[one], length[one].astype(np.int64)
        starts = np.flatnonzero(np.append(True, low[1:] != low[:-1]))
        sizes = np.diff(np.append(starts, len(one)))
        useful = np.minimum.reduceat(first, starts) < np.maximum.reduceat(last, starts)
        shard = np.repeat(np.arange(len(starts)), sizes)
        chosen, root = np.flatnonzero((useful & (sizes > 1))[shard]), np.arange(len(one))
        for a, b in _slices(shard[chosen], length[chosen]):
            part = chosen[a:b]
            root[part] = part[_related([texts[i] for i in one[part].tolist()], low[part] & ~_COMMON, window)]
        several = np.bincount(root, minlength=len(one)) > 1
        # A piece that has nothing in common with others needs no sorting.
        alone = np.flatnonzero(~several[root] & (first < last))
        runs = [(alone, np.zeros(len(alone), np.int64), length[alone] - window + 1, first[alone])]
        # Related pieces are sorted together, and with groups of about their size, which take as many steps.
        chosen = np.flatnonzero(several[root])
        size = np.bincount(root, length, len(one))
        chosen = chosen[np.lexsort((root[chosen], size[root[chosen]]))]
        for a, b in _slices(root[chosen], length[chosen]):
            part = chosen[a:b]
            found = _owners([texts[i] for i in one[part].tolist()], root[part], first[part], window)
            runs.append((part[found[0]], *found[1:]))
        run_piece, offset, strings, owner = map(np.concatenate, zip(*runs, strict=True))
        end = offset + strings - 1 + window
        common = low[run_piece] >= _COMMON
        for_all = common & (owner < last[run_piece])
        yield pd.DataFrame({
            "shared": True, "pack": 0, "owner": owner[for_all], "low": low[run_piece[for_all]].view(np.int64),
            "high": high[run_piece[for_all]].view(np.int64), "begin": offset[for_all], "end": end[for_all],
        })
        run = np.flatnonzero(~common)
        low_copy, high_copy = np.searchsorted(piece, run_piece[run]), np.searchsorted(piece, run_piece[run], "right")
        times = high_copy - low_copy
        copy = np.repeat(low_copy - np.cumsum(times) + times, times) + np.arange(times.sum())
        run = np.repeat(run, times)
        later = owner[run] < ids[copy]
        run, copy = run[later], copy[later]
        yield pd.DataFrame({
            "shared": False, "pack": pack[copy], "owner": 0, "low": 0, "high": 0, "begin": begin[copy] + offset[run], "end": begin[copy] + end[run],
        })

    return sort


def _cut(window: int, common, shared):
    """Every text of a pack without the bytes that earlier documents have."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for row in (row for batch in batches for row in batch.itertuples()):
            pack = _Pack(row)
            edges, size = pack.edges, int(pack.edges[-1])
            begin, end = (np.empty(0, np.int64) if x is None else x.astype(np.int64) for x in (row.begins, row.ends))
            if len(shared.value):
                pieces = pack.pieces(window, common.value)
                own = pieces["low"] >= _COMMON
                found = pd.DataFrame({
                    "low": pieces["low"][own].view(np.int64), "high": pieces["high"][own].view(np.int64),
                    "at": pieces["begin"][own], "id": pack.ids[pieces["text"][own]],
                }).merge(shared.value, on=["low", "high"])
                found = found[found["owner"] < found["id"]]
                begin, end = np.append(begin, found["at"] + found["begin"]), np.append(end, found["at"] + found["end"])
            gone = np.cumsum(np.bincount(begin, minlength=size + 1) - np.bincount(end, minlength=size + 1))[:size] > 0
            starts = gone.copy()
            starts[1:] &= ~gone[:-1]
            filled = edges[:-1][np.diff(edges) > 0]
            starts[filled] = gone[filled]
            removed, spans = (np.append(0, np.cumsum(x))[edges] for x in (gone, starts))
            data, kept = np.frombuffer(pack.joined, np.uint8)[~gone].tobytes(), edges - removed
            yield pd.DataFrame({
                "doc_id": pack.ids, "n_bytes": np.diff(edges), "n_removed": np.diff(removed), "n_spans": np.diff(spans),
                "kept": [data[a:b] for a, b in zip(kept.tolist(), kept[1:].tolist(), strict=False)],
            })

    return cut


def _first_of_equal(texts: DataFrame, window: int) -> tuple[DataFrame, DataFrame]:
    """The texts that no document with a smaller doc_id has as a whole, and the result for all others."""
    hashes = {"_a": F.xxhash64("bytes"), "_b": F.xxhash64(F.lit(1), "bytes")}
    hashed = texts.withColumns(hashes)
    several = hashed.where((F.col("doc_id") != _NO_ID) & (F.octet_length("bytes") >= window)).groupBy(*hashes).agg(
        F.min("doc_id").alias("_first"), F.max("doc_id").alias("_last")
    )
    several = broadcast_if_small(materialize(several.where("_first < _last").drop("_last")))
    marked = hashed.join(several, [*hashes], "left")
    is_copy = F.coalesce(F.col("doc_id") > F.col("_first"), F.lit(False))
    size = F.octet_length("bytes").cast("long")
    copies = marked.where(is_copy).select(
        "doc_id", size.alias("n_bytes"), size.alias("n_removed"), F.lit(1).cast("long").alias("n_spans"), F.lit(b"").alias("kept")
    )
    return marked.where(~is_copy).select("doc_id", "bytes"), copies


def without_copied_bytes(documents: DataFrame, window: int = 50) -> DataFrame:
    """Remove bytes covered by a string of `window` bytes that also starts in a document with a smaller doc_id.

    Takes (doc_id, text), as UTF-8, and returns doc_id, n_bytes, n_removed,
    n_spans (runs of removed bytes) and kept (the remaining bytes, which may cut
    through a character). Strings are judged on the input and never cross
    documents. A null text is empty. Texts with a null doc_id are kept whole and
    no other text is compared with them. Rows that share a doc_id don't count as
    each other's copies. Other columns are ignored.
    """
    spark = documents.sparkSession
    ship_package(spark)
    texts = documents.select(F.coalesce("doc_id", F.lit(_NO_ID)).alias("doc_id"), F.encode(F.coalesce("text", F.lit("")), "UTF-8").alias("bytes"))
    texts, copies = _first_of_equal(texts, window)
    packs = materialize(texts.mapInPandas(_packed_texts, _PACKS))
    size = texts.agg(F.sum(F.octet_length("bytes"))).first()[0] or 0
    shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), size // _TASK)
    broadcast = spark.sparkContext.broadcast
    common = broadcast(Common(_common_seeds(texts)))

    minimisers = packs.mapInPandas(_minimisers(window, common, shards), "pack long, shard int, n int, minimisers binary, several binary")
    repeated = minimisers.repartitionById(shards, F.col("shard")).mapInPandas(_repeated, "pack long, shard int, several binary")
    repeated = repeated.groupBy("pack").agg(F.collect_list(F.struct("shard", "several")).alias("found"))
    pieces = packs.join(repeated, "pack").mapInPandas(
        _shared_pieces(window, common, shards), "pack long, shard int, pieces int, texts binary, numbers binary"
    )
    found = materialize(pieces.repartitionById(shards, F.col("shard")).mapInPandas(_copies(window), _FOUND))
    # Bounded by the number of common minimisers, which come from a bounded sample.
    shared = found.where("shared").select("low", "high", "begin", "end", "owner").toPandas()
    places = found.where("not shared").groupBy("pack").agg(F.collect_list(F.struct("begin", "end")).alias("found"))
    places = places.select("pack", F.col("found.begin").alias("begins"), F.col("found.end").alias("ends"))
    kept = packs.join(places, "pack", "left").mapInPandas(
        _cut(window, common, broadcast(shared)), "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    )
    kept = kept.unionByName(copies)
    return kept.withColumn("doc_id", F.when(F.col("doc_id") != _NO_ID, F.col("doc_id")))
