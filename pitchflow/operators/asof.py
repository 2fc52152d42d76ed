"""Backward as-of join: each row takes the latest row of another table at or before its own time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchflow.operators.sequence import with_last_seen

SLICE_MS = 60_000


def asof_join(left: DataFrame, right: DataFrame, keys: Sequence[str], time: str, other: Sequence[str], slice_ms: int = SLICE_MS) -> DataFrame:
    """``left`` with a column ``match``: the struct of all columns of the latest row of ``right``.

    Of the rows with the same ``keys`` and ``other[0] <= time``, both whole numbers of ms, the one that
    is last by the columns ``other`` is taken, and null if there is none. A key that is null matches
    nothing, and all rows of ``left`` stay. A key's rows are cut into slices of time that are scanned
    apart, so one key may hold a large share of all rows.
    """
    known = F.lit(True)
    for key in keys:
        known = known & F.col(key).isNotNull()
    order = [f"_o{i}" for i in range(len(other))]
    found = right.where(known).select(*keys, *[F.col(c).alias(o) for c, o in zip(other, order)], F.struct(*right.columns).alias("_right"))
    asking = left.where(known).select(*keys, F.col(time).alias("_o0"), F.struct(*left.columns).alias("_left"))
    both = found.unionByName(asking, allowMissingColumns=True).withColumn("_asks", F.col("_left").isNotNull())
    slices = F.floor(F.col("_o0") / slice_ms)
    filled = with_last_seen(both, keys, ["_o0", "_asks", *order[1:]], F.col("_right"), slices, "match").where("_asks")
    others = left.where(~known).withColumn("match", F.lit(None).cast(filled.schema["match"].dataType))
    return filled.select("_left.*", "match").unionByName(others)
