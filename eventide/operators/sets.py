"""Set operations on streams of rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_all(*dfs: DataFrame) -> DataFrame:
    """Merge inputs of one schema, keeping duplicates (works on streams)."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d)
    return out


def connect(left: DataFrame, right: DataFrame, side: str = "side", map_left=None, map_right=None) -> DataFrame:
    """Pair two inputs of different shape: map each side, then union them.

    The ``side`` column (which must already be set by the maps, or is added
    as 'left' / 'right') keeps the two apart, so a later aggregation keyed by
    side never mixes them.
    """
    lft = map_left(left) if map_left else left
    rgt = map_right(right) if map_right else right
    if side not in lft.columns:
        lft = lft.withColumn(side, F.lit("left"))
    if side not in rgt.columns:
        rgt = rgt.withColumn(side, F.lit("right"))
    return lft.unionByName(rgt, allowMissingColumns=True)
