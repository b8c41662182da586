"""Linking near-equal embeddings by an exact metric range join.

Vectors are scaled to length one, where a cosine is a distance. Pivots divide
the space into cells; every vector has a home cell and, by the triangle
inequality, is also sent to each cell where a vector within reach of it may
live. Cells then join independently, in parts: some of a cell's home vectors
with some of the vectors sent there.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginlens.llm.components import components
from marginlens.llm.words import bounded_sample
from marginlens.operators.joins import broadcast_if_small
from marginlens.operators.ordering import materialize
from marginlens.sources.runtime import ship_package

# Home vectors that one task holds; more pivots are drawn from larger tables, up to a limit.
PART = 32_768
MAX_PIVOTS = 256
# Vectors that are worth a task of their own to be compared with, and cosines worked out at a time.
_SLICE, _TILE = 4096, 1 << 22


def _unit(vectors: pd.Series) -> np.ndarray:
    matrix = np.stack(vectors.to_numpy()).astype(np.float64)
    matrix /= np.abs(matrix).max(1, keepdims=True)  # very large or small components don't overflow
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _home_cells(pivots: dict[int, np.ndarray]):
    """How many vectors of each batch have their home in each cell."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, rows in batch.groupby(batch["vector"].map(len)):
                homes = np.bincount((_unit(rows["vector"]) @ pivots[size].T).argmax(1))
                yield pd.DataFrame({"size": size, "cell": np.arange(len(homes)), "n": homes})

    return count


def _cells(pivots: dict[int, np.ndarray], reach: float):
    """Rows for the home cell of every vector, and for each cell it must be compared in."""

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, rows in batch.groupby(batch["vector"].map(len)):
                cosines = _unit(rows["vector"]) @ pivots[size].T
                away, home = np.sqrt(np.maximum(0, 2 - 2 * cosines)), cosines.argmax(1)
                near = away <= away.min(1, keepdims=True) + 2 * reach + 1e-9
                yield rows.assign(size=size, cell=home, home=True)
                # One cell at a time, so that no more than the batch itself is copied at once.
                for cell in np.flatnonzero(near.any(0)):
                    yield rows[near[:, cell]].assign(size=size, cell=cell, home=False)

    return assign


def _join(cosine: float):
    """Join home vectors with all vectors of their cell, which follow them in the input."""

    def finish(ids: np.ndarray, label: np.ndarray, links: np.ndarray) -> pd.DataFrame:
        own = links > 0
        return pd.DataFrame({"vec_id": ids[own], "reached": ids[label[own]], "links": links[own]})

    def join(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, homes = None, None
        for batch in batches:
            for own, rows in batch.groupby(["size", "cell", "part", "slice"], sort=True):
                if own != key:
                    if homes is not None:
                        yield finish(ids, label, links)
                    key, homes = own, np.empty((0, own[0]))
                    ids, label, links = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)
                first, rest = rows[rows["home"]], rows[~rows["home"]]
                if len(first):
                    homes = np.concatenate([homes, _unit(first["vector"])])
                    ids = np.concatenate([ids, first["vec_id"].to_numpy()])
                    label, links = np.arange(len(ids)), np.zeros(len(ids), np.int64)
                step = max(1, _TILE // max(1, len(ids)))
                for low in range(0, len(rest), step):
                    some = rest.iloc[low : low + step]
                    others, copies = some["vec_id"].to_numpy(), some["copies"].to_numpy()
                    row, column = np.nonzero(homes @ _unit(some["vector"]).T >= cosine)
                    apart = ids[row] != others[column]
                    row, column = row[apart], column[apart]
                    np.add.at(links, row, copies[column])
                    # Homes with a common neighbour get a common label, so one link per neighbour is enough.
                    while len(row):
                        least = np.full(len(some), len(ids))
                        np.minimum.at(least, column, label[row])
                        lower = label.copy()
                        np.minimum.at(lower, row, least[column])
                        np.minimum.at(lower, label, lower)
                        lower = lower[lower]
                        if (lower == label).all():
                            break
                        label = lower
                    linked = np.unique(column)
                    if len(linked):
                        yield pd.DataFrame({"vec_id": others[linked], "reached": ids[least[linked]], "links": 0})
        if homes is not None:
            yield finish(ids, label, links)

    return join


def linked_vectors(embeddings: DataFrame, cosine: float = 0.9) -> DataFrame:
    """Links between vectors of (vec_id, embedding) with at least this cosine, in double precision.

    Returns, for every row: vec_id, n_links (other vectors linked directly) and
    component_id (the smallest vec_id that links lead to, its own included).
    Vectors that are null, empty, zero or hold a null or non-finite component
    link with nothing, nor do vectors of different lengths. Equal vectors are
    compared once. Rows with a null vec_id are left out.
    """
    spark = embeddings.sparkSession
    ship_package(spark)
    rows = embeddings.where("vec_id is not null").select("vec_id", F.col("embedding").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = rows.where(finite & F.exists("vector", lambda x: x != 0))
    distinct = materialize(usable.groupBy("vector").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies")))
    pivots, total = {}, 0
    for size, n in distinct.groupBy(F.size("vector")).count().collect():
        wanted = min(MAX_PIVOTS, math.ceil(n / PART))
        sample = bounded_sample(distinct.where(F.size("vector") == size), "vec_id", 4 * wanted).orderBy("vec_id").limit(wanted).toPandas()
        pivots[size] = _unit(sample["vector"]) if len(sample) else np.eye(1, size)
        total += n
    reach = math.sqrt(2 - 2 * cosine)
    kind = distinct.schema["vector"].dataType.simpleString()
    celled = distinct.mapInPandas(
        _cells(pivots, reach), f"vector {kind}, vec_id long, copies long, size int, cell int, home boolean"
    )
    # A cell's home vectors are joined in parts and those sent there in slices, every part with every slice.
    homes = distinct.select("vector").mapInPandas(_home_cells(pivots), "size int, cell int, n long")
    homes = homes.groupBy("size", "cell").agg(F.greatest(F.lit(1), F.ceil(F.sum("n") / PART)).cast("int").alias("parts"))
    celled = celled.join(F.broadcast(homes), ["size", "cell"])  # at most MAX_PIVOTS rows for each size of vector
    tasks, cells = int(spark.conf.get("spark.sql.shuffle.partitions")), max(1, sum(map(len, pivots.values())))
    slices = max(1, math.ceil(total / PART), min(math.ceil(tasks / cells), total // _SLICE))
    one_of = lambda n: F.array(F.pmod(F.xxhash64("vec_id"), n).cast("int"))
    each_of = lambda n: F.sequence(F.lit(0), n - 1)
    celled = celled.withColumn("part", F.explode(F.when(F.col("home"), one_of(F.col("parts"))).otherwise(each_of(F.col("parts")))))
    celled = celled.withColumn("slice", F.explode(F.when(F.col("home"), each_of(F.lit(slices))).otherwise(one_of(F.lit(slices)))))
    keys = ["size", "cell", "part", "slice"]
    tasks = max(tasks, cells * slices)
    linked = materialize(
        celled.repartition(tasks, *keys).sortWithinPartitions(*keys, F.desc("home"))
        .select("vec_id", "vector", "copies", *keys, "home")
        .mapInPandas(_join(cosine), "vec_id long, reached long, links long")
    )
    groups = components(linked.select("vec_id", "reached"))
    counted = linked.groupBy("vec_id").agg(F.sum("links").alias("links"))
    found = distinct.withColumnRenamed("vec_id", "node").join(counted.withColumnRenamed("vec_id", "node"), "node", "left")
    found = broadcast_if_small(materialize(found.join(groups, "node", "left").select("vector", "node", "links", "copies", "component")), 100_000)
    links = F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1
    return rows.join(found, "vector", "left").select(
        "vec_id", links.alias("n_links"), F.coalesce("component", "node", "vec_id").alias("component_id")
    )
