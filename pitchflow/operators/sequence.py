"""Ordered per-key scans that stay parallel when one key holds a large share of the rows.

Possession, passes and speeds depend on the previous row of a match or player. A plain
``Window.partitionBy(match)`` would put a whole match in one task, so a long-running feed
would become one straggler. These helpers cut each key's rows into slices (by a bucket of the
ordering column, e.g. a minute of frame time), scan each slice in its own window partition,
and hand the tail of every slice on to the next non-empty slice through a small per-slice
table. The result equals the unsliced scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_SLICE = "_slice"


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where null matches null; the right side's key columns are dropped."""
    renamed = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(renamed[f"_r_{k}"])
        cond = c if cond is None else cond & c
    return left.join(renamed, cond, how).drop(*[f"_r_{k}" for k in keys])


def evaluate_once(df: DataFrame, keep: Sequence[str], **exprs: Column) -> DataFrame:
    """Project ``keep`` plus ``exprs`` so that each expression is computed once per row.

    The optimizer would otherwise inline an expensive expression (a JSON parse, an arg-min
    over an array) into every place that reads one of its fields. Passing the values through
    a one-element ``inline`` keeps them computed once.
    """
    packed = F.struct(*[e.alias(n) for n, e in exprs.items()])
    return df.select(*keep, F.inline(F.array(packed)))


def _order_struct(order: Sequence[str]) -> Column:
    return F.struct(*[F.col(c) for c in order])


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    values: Sequence[str],
    slice_by: Column,
    name: str = "prev",
    skip_ties: bool = False,
) -> DataFrame:
    """Add ``name``: the struct of ``values`` from the previous row of the same key in ``order``.

    ``slice_by`` must not decrease along ``order`` within a key. Null on a key's first row.
    With ``skip_ties``, the previous row is the last one with a smaller value in the first column
    of ``order``, a whole number that ``slice_by`` must depend on alone.
    """
    vals = F.struct(*[F.col(c) for c in values])
    d = df.withColumn(_SLICE, slice_by)
    w = Window.partitionBy(*keys, _SLICE).orderBy(*order)
    previous = F.lag(vals).over(w)
    if skip_ties:
        below = Window.partitionBy(*keys, _SLICE).orderBy(order[0]).rangeBetween(Window.unboundedPreceding, -1)
        previous = F.max_by(vals, _order_struct(order)).over(below)
    d = d.withColumn("_prev_in", previous)
    tails = d.groupBy(*keys, _SLICE).agg(F.max_by(vals, _order_struct(order)).alias("_tail"))
    carry = tails.select(
        *keys, _SLICE, F.lag("_tail").over(Window.partitionBy(*keys).orderBy(_SLICE)).alias("_carry")
    )
    out = null_safe_join(d, carry, [*keys, _SLICE], "left")
    return out.withColumn(name, F.coalesce("_prev_in", "_carry")).drop("_prev_in", "_carry", _SLICE)


def with_last_seen(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: Column,
    slice_by: Column,
    name: str = "last_seen",
) -> DataFrame:
    """Add ``name``: the latest non-null ``value`` at or before each row of its key (a forward fill)."""
    d = df.withColumn("_v", value).withColumn(_SLICE, slice_by)
    w = Window.partitionBy(*keys, _SLICE).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    d = d.withColumn("_fill_in", F.last("_v", ignorenulls=True).over(w))
    tails = (
        d.where(F.col("_v").isNotNull())
        .groupBy(*keys, _SLICE)
        .agg(F.max_by("_v", _order_struct(order)).alias("_tail"))
    )
    # Slices with no value of their own still need the carry from earlier slices.
    slices = d.select(*keys, _SLICE).distinct()
    every = null_safe_join(slices, tails, [*keys, _SLICE], "left")
    wb = Window.partitionBy(*keys).orderBy(_SLICE).rowsBetween(Window.unboundedPreceding, -1)
    carry = every.select(*keys, _SLICE, F.last("_tail", ignorenulls=True).over(wb).alias("_carry"))
    out = null_safe_join(d, carry, [*keys, _SLICE], "left")
    return out.withColumn(name, F.coalesce("_fill_in", "_carry")).drop("_v", "_fill_in", "_carry", _SLICE)


def with_running_max_before(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: Column,
    slice_by: Column,
    name: str = "max_before",
) -> DataFrame:
    """Add ``name``: the largest ``value`` over the rows of the same key strictly before each row."""
    d = df.withColumn("_v", value).withColumn(_SLICE, slice_by)
    w = Window.partitionBy(*keys, _SLICE).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    d = d.withColumn("_max_in", F.max("_v").over(w))
    tails = d.groupBy(*keys, _SLICE).agg(F.max("_v").alias("_tail"))
    wb = Window.partitionBy(*keys).orderBy(_SLICE).rowsBetween(Window.unboundedPreceding, -1)
    carry = tails.select(*keys, _SLICE, F.max("_tail").over(wb).alias("_carry"))
    out = null_safe_join(d, carry, [*keys, _SLICE], "left")
    best = F.when(F.col("_max_in").isNull(), F.col("_carry")).when(
        F.col("_carry").isNull(), F.col("_max_in")
    ).otherwise(F.greatest("_max_in", "_carry"))
    return out.withColumn(name, best).drop("_v", "_max_in", "_carry", _SLICE)


def with_running_sum(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: Column,
    slice_by: Column,
    name: str = "running_sum",
) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows of the same key up to and including each row."""
    d = df.withColumn("_v", value).withColumn(_SLICE, slice_by)
    w = Window.partitionBy(*keys, _SLICE).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    d = d.withColumn("_sum_in", F.sum("_v").over(w))
    tails = d.groupBy(*keys, _SLICE).agg(F.sum("_v").alias("_tail"))
    wb = Window.partitionBy(*keys).orderBy(_SLICE).rowsBetween(Window.unboundedPreceding, -1)
    carry = tails.select(*keys, _SLICE, F.coalesce(F.sum("_tail").over(wb), F.lit(0)).alias("_carry"))
    out = null_safe_join(d, carry, [*keys, _SLICE], "left")
    return out.withColumn(name, F.col("_sum_in") + F.col("_carry")).drop("_v", "_sum_in", "_carry", _SLICE)
