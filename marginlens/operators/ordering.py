"""Row positions within groups that may be very large.

A window row_number partitioned by recipient puts a whole recipient's lines into
one task; a manager holding a third of all lines would then sort terabytes in a
single task. Here the rows are range-partitioned on (group keys, order keys),
so a hot group is spread over many partitions by its own order keys. Each
partition numbers its rows in sort order; a small table of per-partition piece
sizes gives every piece its offset within the group.

The range-partitioned, numbered rows are written once as a reliable checkpoint
before the offsets are computed, so the row numbers and the piece sizes come
from the same materialised data even when executors are lost and tasks rerun.
"""

from __future__ import annotations

import os
import tempfile
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marginlens.operators.joins import broadcast_if_small

_SEQ = "_seq"
_PIECE = "_piece"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder.

    Uses the folder the session already has, else the one named by
    spark.checkpoint.dir. Only a local-mode session without either gets a
    fresh private folder, since a machine-local folder would be wrong on a
    cluster.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="marginlens-checkpoint-")
        sc.setCheckpointDir(folder)
        return sc.getCheckpointDir()
    raise RuntimeError("set spark.checkpoint.dir to a shared folder before ordering large groups")


def shared_folder(spark: SparkSession, name: str) -> str:
    """A folder for job output in the shared folder that holds the session's checkpoints.

    Every session with the same spark.checkpoint.dir gets the same folder, so
    jobs resume after a restart.
    """
    # The session's own checkpoint folder is a new one in the shared folder each time.
    base = os.path.dirname(ensure_checkpoint_dir(spark).rstrip("/"))
    return os.path.join(base, "marginlens", name)


def with_positions(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    out_col: str = "row_pos",
    partitions: int | None = None,
) -> DataFrame:
    """Add a 1-based position of each row within its group, by the given total order.

    `order` must make the order total (end it with a unique key), so that
    positions do not depend on partitioning.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(c).asc() for c in group_cols] + list(order)
    numbered = (
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn(_SEQ, F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    piece = F.shiftright(F.col(_SEQ), 33)
    pieces = numbered.groupBy(*group_cols, piece.alias(_PIECE)).agg(
        F.count(F.lit(1)).alias("_n"), F.min(_SEQ).alias("_first")
    )
    before = Window.partitionBy(*group_cols).orderBy(_PIECE).rowsBetween(Window.unboundedPreceding, -1)
    pieces = pieces.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    pieces = broadcast_if_small(pieces.select(*group_cols, _PIECE, "_offset", "_first"))
    joined = numbered.withColumn(_PIECE, piece).join(pieces, [*group_cols, _PIECE])
    position = (F.col("_offset") + F.col(_SEQ) - F.col("_first") + 1).cast("int")
    return joined.withColumn(out_col, position).drop(_SEQ, _PIECE, "_offset", "_first")


def materialize(df: DataFrame) -> DataFrame:
    """Write df once as a reliable checkpoint and read it back, cutting its lineage.

    Used where one table feeds many outputs of a job (the cleaned lines of a
    monthly run), so it is computed once instead of once per output, and lost
    executors do not force its recomputation.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
