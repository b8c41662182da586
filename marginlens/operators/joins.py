"""Size-checked broadcast joins.

Small sides here are derived tables: the list of landed files, or a roster with
one row per recipient and month. Their size is not known when the plan is
built, so it is checked first with a bounded count (a limit, so the check never
counts more than the bound); under the bound the side is broadcast, which
keeps the large side from being shuffled on a skewed key such as a manager
holding a third of all lines. Over the bound the plain join is left to adaptive
execution, which picks a sort-merge join and splits skewed partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows a broadcast side may hold: at a few hundred bytes per row this stays far
# below executor memory.
MAX_BROADCAST_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """df with a broadcast hint when it has at most max_rows rows, else df unchanged."""
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
