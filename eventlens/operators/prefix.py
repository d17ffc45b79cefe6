"""Running (prefix) aggregates in a given order, safe against hot keys.

A plain ``Window.partitionBy(key).orderBy(seq)`` frame sends every row of a key to one task,
so a key holding a third of the data holds a third of the job. Here the order column is cut
into fixed-width buckets. Each (key, bucket) is aggregated on its own (at most ``width`` rows),
the bucket totals are combined in bucket order (one small row per bucket), and each row adds
its bucket's prior total to a running frame inside its bucket. Every window partition is then
bounded by ``width`` rows per key, whatever the key distribution.

The order column must be an integer that is unique within a key (arrival ids, sequence numbers).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Order-column values per bucket; bounds the rows of one key in one window partition.
DEFAULT_WIDTH = 1 << 16

_BUCKET = "_pfx_bucket"
_PART = "_pfx_part"
_PRIOR = "_pfx_prior"
_GROUP = "_pfx_group"
_CUR = "_pfx_cur"
_TOTAL = "_pfx_total"

_AGGS = {"sum": F.sum, "max": F.max, "min": F.min}


def _combine(kind: str, prior: Column, current: Column) -> Column:
    if kind == "sum":
        return F.when(prior.isNull() & current.isNull(), F.lit(None)).otherwise(
            F.coalesce(prior, F.lit(0)) + F.coalesce(current, F.lit(0))
        )
    if kind == "max":
        return F.greatest(prior, current)
    return F.least(prior, current)


def with_bucket(df: DataFrame, order_col: str, width: int = DEFAULT_WIDTH) -> DataFrame:
    return df.withColumn(_BUCKET, F.floor(F.col(order_col) / F.lit(width)).cast("bigint"))


def running_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    value: Column,
    out: str,
    kind: str = "sum",
    inclusive: bool = True,
    width: int = DEFAULT_WIDTH,
    then: Sequence[str] = (),
) -> DataFrame:
    """Add ``out``: the ``kind`` (sum, max or min) of ``value`` over the rows of the same keys
    up to this one in ``order_col`` order (``inclusive``) or strictly before it.

    Nulls are skipped as in SQL aggregates; ``out`` is null when nothing was aggregated.
    Keys compare null-safely, so a null key is a group of its own. ``max`` and ``min``
    accept structs, which makes "latest row with a property" and "coldest whole row" prefix
    maxima and minima.

    Where ``order_col`` repeats within a key, ``then`` names the columns that order its rows.

    The rows are shuffled once, by (keys, bucket), for the running value inside each bucket. The
    buckets' totals are aggregated from the input before any shuffle, so they move as one small
    row per key, bucket and task; they are combined in bucket order and joined back on (keys, bucket),
    which the rows are already partitioned and sorted by.
    """
    keys = list(keys)
    agg = _AGGS[kind]
    # A struct of the keys compares null-safely under plain equality, so the join back can use
    # the same column the rows are partitioned by.
    group = F.struct(*[F.col(k) for k in keys]) if keys else F.lit(0)
    b = with_bucket(df.withColumn(_PART, value), order_col, width).withColumn(_GROUP, group)
    frame_end = Window.currentRow if inclusive else -1
    ordered = Window.partitionBy(_GROUP, _BUCKET).orderBy(order_col, *then)
    totals = b.groupBy(_GROUP, _BUCKET).agg(agg(_PART).alias(_TOTAL))
    b = b.withColumn(_CUR, agg(_PART).over(ordered.rowsBetween(Window.unboundedPreceding, frame_end)))
    before = Window.partitionBy(_GROUP).orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    prior = totals.select(_GROUP, _BUCKET, agg(_TOTAL).over(before).alias(_PRIOR))
    joined = b.join(prior, [_GROUP, _BUCKET], "inner")
    return joined.withColumn(out, _combine(kind, F.col(_PRIOR), F.col(_CUR))).drop(
        _GROUP, _BUCKET, _PART, _PRIOR, _CUR)


def row_number_by(df: DataFrame, keys: Sequence[str], order_col: str, out: str = "rn", width: int = DEFAULT_WIDTH) -> DataFrame:
    """1-based position of each row within its keys in ``order_col`` order (skew-safe)."""
    return running_aggregate(df, keys, order_col, F.lit(1).cast("bigint"), out, "sum", True, width)
