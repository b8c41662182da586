"""Finding benchmark passages in training text by spaced-seed hashing.

A seed hashes the words that a fixed mask keeps and skips the others, so it
still matches when a skipped word was replaced. Seeds of the benchmark and of
the documents are joined; every hit is extended to the longest passage that item
and document share there, but for a share of replaced words.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginlens.operators.joins import broadcast_if_small
from marginlens.operators.ordering import materialize

# Items of fewer words are only found whole and unchanged.
SHORT = 8
# So many words of an item are a leak, also without the rest of it.
ENOUGH = 13
# Word positions that each mask keeps. Wherever up to a fifth of the words of a passage
# of SHORT words or more were replaced, one of these masks still fits between them. This holds for
# 8 to 15 words, and a longer passage has a part of such a length with no greater share replaced.
MASKS = ((0, 1, 2, 3, 4), (0, 1, 2, 4, 5), (0, 1, 4, 6, 7))


def plain_words(text: Column) -> Column:
    """Lower-case runs of letters and digits."""
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def _seeds(words: str, masks: Sequence[Sequence[int]]) -> Column:
    """Array of (at, seed) over an array column, for every mask at every word where it fits."""
    each = [
        f"transform(slice(sequence(0, size({words})), 1, greatest(size({words}) - {mask[-1]}, 0)), "
        f"i -> struct(i as at, xxhash64({sum(1 << p for p in mask)}L, {', '.join(f'{words}[i + {p}]' for p in mask)}) as seed))"
        for mask in masks
    ]
    return F.expr(f"flatten(array({', '.join(each)}))")


def _one_word_off(item: str) -> Column:
    """The item with a gap at every inner place, and without each of its inner words."""
    return F.expr(
        f"concat(transform(sequence(1, size({item}) - 1), j -> concat(slice({item}, 1, j), array(''), slice({item}, j + 1, size({item})))), "
        f"transform(sequence(1, size({item}) - 2), j -> filter({item}, (w, i) -> i != j)))"
    )


def _most_in_a_passage(places: str, min_share: float) -> Column:
    """How many of the ascending places lie in one range of which they fill min_share or more, at most.

    A range from the a-th to the b-th place is filled enough when a's start value
    is no greater than b's end value, so one pass in order of these values does.
    """
    value = lambda t, q: f"round({t} - {float(min_share)!r}D * {q}, 6)"
    return F.expr(
        f"aggregate(array_sort(concat("
        f"transform({places}, (q, t) -> struct({value('t', 'q')} as value, 0 as is_end, t as t)), "
        f"transform({places}, (q, t) -> struct({value('(t + 1)', '(q + 1)')} as value, 1 as is_end, t as t)))), "
        f"struct(size({places}) as first, 0 as most), "
        f"(s, x) -> struct(if(x.is_end = 0, least(s.first, x.t), s.first) as first, "
        f"if(x.is_end = 1, greatest(s.most, x.t - s.first + 1), s.most) as most), s -> s.most)"
    )


def leaked_passages(
    documents: DataFrame, benchmark: DataFrame, min_share: float = 0.8, masks: Sequence[Sequence[int]] = MASKS,
    min_words: int = 1,
) -> DataFrame:
    """Benchmark items found in documents: doc_id, item_id, item_words, matched_words, at_word.

    An item is found where it shares a passage with the document in which at
    least min_share of the words are equal: 13 equal words, or min_share of the
    item if that is less. Words may stand one place off, so that a word put in or
    left out doesn't end a passage; case and punctuation don't count.
    matched_words are the equal words of the passage. at_word is where the item's
    first word would stand (0-based, may be negative when the document starts
    inside the item). The best place of each item in each document is given
    once. Null or empty texts have no passages.
    Items under eight words are found only where all their words stand in a row;
    those under min_words are not looked for.
    Where several items share a passage, each of them is found.
    The default masks miss nothing at a min_share of 0.8 or more; a lower
    one needs masks of its own. Rows with a null doc_id or item_id are left out;
    repeated rows change nothing, and other columns are ignored.
    """
    items = benchmark.where("item_id is not null").select("item_id", plain_words(F.col("text")).alias("item"))
    items = materialize(items.where(F.size("item") >= max(min_words, 1)).distinct())
    long = items.where(F.size("item") >= SHORT)
    # Longer items have five words in a row on one side of a word put in or left out.
    off = long.where(F.size("item") <= 9).select("item_id", F.explode(_one_word_off("item")).alias("item"))
    item_seeds = long.union(off).select("item_id", F.explode(_seeds("item", masks)).alias("s"))
    item_seeds = item_seeds.select("item_id", F.col("s.at").alias("item_at"), "s.seed").distinct()
    short = items.where(F.size("item") < SHORT)
    # Fewer than SHORT different lengths.
    whole = {n: tuple(range(n)) for n in sorted(r[0] for r in short.select(F.size("item")).distinct().collect())}
    for n, mask in whole.items():
        runs = short.where(F.size("item") == n).select("item_id", F.explode(_seeds("item", [mask])).alias("s"))
        item_seeds = item_seeds.union(runs.select("item_id", "s.at", "s.seed"))
    item_seeds = materialize(item_seeds)
    texts = documents.where("doc_id is not null").select("doc_id", "text")
    seeds = (
        texts.select("doc_id", plain_words(F.col("text")).alias("words"))
        .select("doc_id", F.explode(_seeds("words", list(dict.fromkeys([*masks, *whole.values()])))).alias("s"))
        .select("doc_id", F.col("s.at").alias("doc_at"), "s.seed")
    )
    hits = materialize(
        seeds.join(broadcast_if_small(item_seeds), "seed")
        .select("doc_id", "item_id", (F.col("doc_at") - F.col("item_at")).alias("at_word")).distinct()
    )
    places = lambda equal: F.expr(f"filter(sequence(0, size(item) - 1), i -> {equal})")
    here, before, after = (f"get(words, at_word + i + {d}) <=> item[i]" for d in (0, -1, 1))
    hit_texts = texts.join(broadcast_if_small(hits.select("doc_id").distinct()), "doc_id", "left_semi")
    n = F.col("item_words")
    needed = F.when(n < SHORT, n).otherwise(F.least(F.lit(ENOUGH), min_share * n))
    near = F.when(n < SHORT, places(here)).otherwise(places(f"{here} or {before} or {after}"))
    compared = (
        hit_texts.select("doc_id", plain_words(F.col("text")).alias("words")).join(broadcast_if_small(hits), "doc_id")
        .join(broadcast_if_small(items.withColumn("item_words", F.size("item"))), "item_id")
        # Most items that have only a common phrase with the document end here.
        .where(F.size(near) >= needed)
        .select("doc_id", "item_id", "item_words", "at_word", places(here).alias("here"), near.alias("near"))
        .withColumn("matched_words", _most_in_a_passage("near", min_share)).where(F.col("matched_words") >= needed)
    )
    best = F.max(F.struct("matched_words", F.size("here").alias("here"), (-F.col("at_word")).alias("before"), "item_words")).alias("best")
    return compared.groupBy("doc_id", "item_id").agg(best).select(
        "doc_id", "item_id", "best.item_words", "best.matched_words", (-F.col("best.before")).alias("at_word")
    )
