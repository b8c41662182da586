"""Mixing sources to target weights by entropy balancing.

Sources get word targets by weight. Within a source, each document gets the
rate at which the mix takes it. The rates stay as close to one (in relative
entropy) as the source's word target allows; the solution is an exponential
tilt in the order of magnitude of a document's length, whose one unknown per
source solves a convex dual. Newton's method finds it for all sources at once,
each on a histogram of at most 64 entries. Rates then become whole copies.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marginlens.llm.words import word_count
from marginlens.operators.joins import broadcast_if_small
from marginlens.operators.ordering import materialize, with_positions

NEWTON_STEPS = 60
# Documents of one source and size that one task numbers.
_PIECE = 2000


def source_targets(sources: DataFrame, weights: Sequence[int], max_repeats: int) -> DataFrame:
    """Add `target` to one row per source (source_key, source, source_size).

    Sources in code point order, null last, take the weights in turn and share
    all words by weight. No target exceeds max_repeats times its source; what
    is cut off is shared by weight among the others until none exceeds it.
    """
    ranked = with_positions(sources, [], [F.col("source").asc_nulls_last()], "place")
    weight = F.element_at(F.array(*map(F.lit, weights)), F.pmod(F.col("place") - 1, F.lit(len(weights))) + 1)
    ranked = materialize(ranked.withColumns({"weight": weight, "most": F.col("source_size") * max_repeats}))
    total, share = ranked.agg(F.sum("source_size"), F.sum("weight")).first()
    per_weight, last_full = (total or 0) / (share or 1), -1
    while True:
        full = F.col("most") <= F.col("weight") * F.lit(per_weight)
        n, taken, left = ranked.agg(
            F.count_if(full), F.sum(F.when(full, F.col("most"))), F.sum(F.when(~full, F.col("weight")))
        ).first()
        if n == last_full or not left:
            break
        per_weight, last_full = (total - (taken or 0)) / left, n
    target = F.least(F.col("most").cast("double"), F.col("weight") * F.lit(float(per_weight)))
    return ranked.select("source_key", "source_size", target.alias("target"))


def _tilts(classes: DataFrame, targets: DataFrame, max_repeats: int) -> DataFrame:
    """The tilt of every source: sum(words * min(max_repeats, exp(tilt * level))) = target."""
    levels = classes.groupBy("source_key", "level").agg(F.sum(F.col("size") * F.col("n")).cast("double").alias("words"))
    histogram = levels.groupBy("source_key").agg(F.sort_array(F.collect_list(F.struct("level", "words"))).alias("h"))
    rate = f"least({max_repeats}D, exp(s.tilt * x.level))"
    # The root lies in [low, high]; a step that leaves the bracket becomes a bisection.
    step = f"""aggregate(sequence(1, {NEWTON_STEPS}),
        named_struct('tilt', 0D, 'low', least(0D, ln(target / source_size)), 'high', {math.log(max_repeats)}D),
        (s, i) -> transform(array(aggregate(h, named_struct('gap', -target, 'slope', 0D), (g, x) -> named_struct(
                'gap', g.gap + x.words * {rate},
                'slope', g.slope + if({rate} < {max_repeats}D, x.words * x.level * {rate}, 0D)))),
            g -> transform(array(named_struct(
                    'low', if(g.gap <= 0, s.tilt, s.low), 'high', if(g.gap > 0, s.tilt, s.high),
                    'next', if(g.slope > 0, s.tilt - g.gap / g.slope, s.high))),
                b -> named_struct('tilt', if(b.next between b.low and b.high, b.next, (b.low + b.high) / 2),
                    'low', b.low, 'high', b.high))[0])[0]).tilt"""
    return histogram.join(targets, "source_key").select("source_key", "source_size", "target", F.expr(step).alias("tilt"))


def _class_copies(classes: DataFrame, max_repeats: int) -> DataFrame:
    """Whole copies for all documents of one source and size, so that each source comes near its target.

    Rounding errors are carried from larger to smaller documents; what is then
    left of the target is made up with the smallest documents.
    """
    source = Window.partitionBy("source_key")
    falling, rising = source.orderBy(F.desc("size")), source.orderBy("size")
    due = F.least(F.lit(float(max_repeats)), F.exp(F.col("tilt") * F.col("level"))) * F.col("n")
    most = F.col("n") * max_repeats
    out = classes.withColumn("due", F.sum(due).over(falling))
    rounded = F.round("due") - F.round(F.coalesce(F.lag("due").over(falling), F.lit(0.0)))
    out = out.withColumn("copies", F.greatest(F.lit(0), F.least(most, rounded.cast("long"))))
    for last in (False, False, True):
        out = out.withColumn("left", F.col("target") - F.sum(F.col("size") * F.col("copies")).over(source))
        out = out.withColumn("room", F.when(F.col("left") > 0, most - F.col("copies")).otherwise(F.col("copies")))
        before = F.sum(F.col("room") * F.col("size")).over(rising) - F.col("room") * F.col("size")
        wanted = (F.abs("left") - before) / F.col("size")
        wanted = F.round(wanted) if last else F.ceil(wanted)
        step = F.greatest(F.lit(0), F.least(F.col("room"), wanted.cast("long")))
        out = out.withColumn("copies", F.col("copies") + F.signum("left").cast("long") * step)
    return out.select("source_key", "size", "n", "copies", "source_size", "target")


def mix_sources(documents: DataFrame, weights: Sequence[int] = (5, 2, 1), max_repeats: int = 3) -> DataFrame:
    """How often the mix takes each document of (doc_id, text, source).

    Returns doc_id, size (words), source_size, target (of its source), taken
    (words, repeats counted) and copies. Reruns agree. Null or empty texts have
    size 0 and no copies; a null source is a source of its own; repeated rows
    count as documents; no documents give no rows.
    """
    key = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit(""))
    sized = materialize(documents.select("doc_id", "source", key.alias("source_key"), word_count(F.col("text")).alias("size")))
    targets = materialize(source_targets(
        sized.groupBy("source_key", "source").agg(F.sum("size").alias("source_size")), weights, max_repeats
    ))
    level = (F.floor(F.log2("size")) + 1).cast("int")
    classes = sized.where("size > 0").groupBy("source_key", "size").agg(F.count("*").alias("n")).withColumn("level", level)
    tilts = _tilts(classes, targets, max_repeats)
    copies = _class_copies(classes.join(broadcast_if_small(tilts), "source_key"), max_repeats)
    # A class may hold a third of all rows, so it is numbered in pieces.
    piece = F.pmod(F.xxhash64("doc_id"), F.ceil(F.col("n") / _PIECE))
    numbered = sized.where("size > 0").select("doc_id", "source_key", "size").join(copies, ["source_key", "size"])
    numbered = numbered.withColumn("piece", piece).withColumn(
        "k", F.row_number().over(Window.partitionBy("source_key", "size", "piece").orderBy("doc_id"))
    ).withColumn("phase", F.when(F.col("n") > _PIECE, F.pmod(F.xxhash64("piece"), F.col("n"))).otherwise(0))
    taken = numbered.withColumn("copies", F.expr("(phase + copies * k) div n - (phase + copies * (k - 1)) div n"))
    empty = sized.where("size = 0").join(broadcast_if_small(targets), "source_key").withColumn("copies", F.lit(0).cast("long"))
    columns = ["doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies"]
    return taken.select(*columns).union(empty.select(*columns))
