"""Running sums and ordinals within groups that may be heavily skewed.

A window partitioned by a group key sends each group to one task. When one
key holds a large share of the rows (a corporate customer, one class of a
label) that task holds the whole group. ``sum_before`` splits each group
further by an order-preserving ``bucket`` (a prefix of the ordering value),
totals each ``(group, bucket)`` - a table whose size is bounded by the
number of buckets per group - turns those totals into starting offsets, and
runs the window within each bucket only. Group and bucket values must not
be null.

Ordinals over rows with repeats are built from it: identical rows are
counted first (one row per distinct value with its number of copies), the
running sum of copies gives each distinct value its first position, and
``expand_copies`` emits the copies back in bounded pieces. So neither a
hot group nor a large group of identical rows is held by one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BUCKET = "__bucket"
_OFFSET = "__offset"
_COUNT = "__count"


def bucket_offsets(df: DataFrame, group_cols: list[str], bucket: Column,
                   weight: Column | None = None) -> tuple[DataFrame, DataFrame]:
    """Attach ``bucket`` to ``df`` and compute, per ``(group, bucket)``, the
    total weight (row count by default) of all earlier buckets of the group.

    Returns ``(df_with_bucket, offsets)``; ``offsets`` has the group columns,
    the bucket and the offset.
    """
    with_bucket = df.withColumn(_BUCKET, bucket)
    amount = F.count(F.lit(1)) if weight is None else F.sum(weight)
    counts = with_bucket.groupBy(*group_cols, _BUCKET).agg(amount.alias(_COUNT))
    earlier = (Window.partitionBy(*group_cols).orderBy(_BUCKET)
               .rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.select(*group_cols, _BUCKET,
                            F.coalesce(F.sum(_COUNT).over(earlier), F.lit(0)).alias(_OFFSET))
    return with_bucket, offsets


def _attach_offsets(with_bucket: DataFrame, offsets: DataFrame, group_cols: list[str]) -> DataFrame:
    # A plain equi-join on (group, bucket): its output is already hash
    # partitioned the way the following window needs it.
    return with_bucket.join(offsets, on=[*group_cols, _BUCKET], how="inner")


def sum_before(df: DataFrame, group_cols: list[str], order_col: str, value: str,
               bucket: Column, name: str) -> DataFrame:
    """Sum of ``value`` over the group's rows with a smaller ``order_col``.

    ``df`` must hold at most one row per ``(group, order_col)``; ``bucket``
    must be monotone in ``order_col``.
    """
    with_bucket, offsets = bucket_offsets(df, group_cols, bucket, weight=F.col(value))
    joined = _attach_offsets(with_bucket, offsets, group_cols)
    w = (Window.partitionBy(*group_cols, _BUCKET).orderBy(order_col)
         .rowsBetween(Window.unboundedPreceding, -1))
    return (joined.withColumn(name, F.coalesce(F.sum(value).over(w), F.lit(0)) + F.col(_OFFSET))
            .drop(_BUCKET, _OFFSET))


# Copies that one task expands from a group of identical rows.
COPIES_PER_PIECE = 100_000


def expand_copies(df: DataFrame, copies: str, before: str, name: str, keys: list[str],
                  piece: int = COPIES_PER_PIECE) -> DataFrame:
    """One row per copy, numbered ``before + 1`` .. ``before + copies``.

    Every row is cut into pieces of at most ``piece`` copies, which are dealt
    to tasks by ``keys`` and piece before they expand, so a huge group of
    copies is generated by many tasks.
    """
    last_piece = F.ceil(F.col(copies) / F.lit(piece)).cast("long") - 1
    pieces = df.where(F.col(copies) > 0).withColumn(
        "__piece", F.explode(F.sequence(F.lit(0).cast("long"), last_piece)))
    spread = pieces.repartition(*[F.col(k) for k in keys], F.col("__piece"))
    first = F.col(before) + F.col("__piece") * piece + 1
    last = F.least(F.col(before) + (F.col("__piece") + 1) * piece, F.col(before) + F.col(copies))
    return spread.withColumn(name, F.explode(F.sequence(first, last))).drop("__piece", copies, before)
