"""Words, samples and flat text arrays that several corpus operators share.

Text functions for Python workers take many texts at once and return flat numpy
arrays, so that no Python code runs per character or per word.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\x0c\r"
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_CHUNK_CHARS = 1_000_000


def word_count(text: Column) -> Column:
    """Number of runs of anything but ASCII white space; 0 for null."""
    trimmed = F.btrim(text, F.lit(WHITE_SPACE))
    return F.when(F.length(trimmed) > 0, F.size(F.split(trimmed, "[ \t-\r]+"))).otherwise(0).cast("long")


def bounded_sample(rows: DataFrame, key: str, about: int) -> DataFrame:
    """All rows when there are at most `about`, else about that many, chosen by a hash of `key`."""
    total = rows.count()
    if total <= about:
        return rows
    return rows.where(F.pmod(F.xxhash64(F.lit("sample"), F.col(key)), F.lit(1_000_000)) < int(1e6 * about / total))


def chunks(texts: Sequence[str]) -> Iterator[tuple[int, int]]:
    """Bounds of slices of about a million characters; a longer text is a slice of its own."""
    start = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > _CHUNK_CHARS:
            yield start, i
            start, size = i, 0
        size += len(text)
    if start < len(texts):
        yield start, len(texts)


def code_points(texts: Sequence[str], gap: int = 1) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All texts as one array of code points with `gap` newlines after each, and each text's start and end."""
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    starts = np.concatenate([[0], np.cumsum(lengths + gap)[:-1]]).astype(np.int64)
    joined = ("\n" * gap).join(texts) + "\n" * gap
    codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
    return codes, starts, starts + lengths


@lru_cache(1)
def letter_table() -> np.ndarray:
    """For every code point, whether it is a letter."""
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


@lru_cache(1)
def alphanumeric_table() -> np.ndarray:
    """For every code point, whether it is a letter or a digit."""
    return np.fromiter((chr(i).isalnum() for i in range(0x110000)), bool, 0x110000)


def mixed(x: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit hashes of 64-bit values."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(8)
def _powers(n: int) -> np.ndarray:
    return np.cumprod(np.full(n, _MULTIPLIER, np.uint64), dtype=np.uint64)


def hashed_words(codes: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A 64-bit hash, start and end of every run of `inside`; texts must be divided by a code outside."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], inside, [False]])))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.empty(0, np.uint64), starts, ends
    lengths = ends - starts
    at = np.flatnonzero(inside)
    place = np.arange(len(at)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    powers = _powers(1 << int(lengths.max()).bit_length())
    terms = (codes[at].astype(np.uint64) + np.uint64(1)) * powers[place]
    return mixed(np.add.reduceat(terms, np.cumsum(lengths) - lengths)), starts, ends


def shingle_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """A hash of every `width` consecutive word hashes."""
    n = len(words) - width + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for i in range(width):
        total = total * _MULTIPLIER + words[i : i + n]
    return mixed(total)
