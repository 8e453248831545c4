"""Running values along ordered rows, without one task per group.

A window over a group sends the whole group to one task. Here the rows are
dealt to tasks by ranges of group and order (*pieces*) and written; a running
value is that of the row's own piece combined with what the group's earlier
pieces add up to. A piece can continue only one group of the piece before it,
so the table of carried values has at most one row per piece: it is always
small enough to broadcast, and groups that fit into a piece need none.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recaudo.session import materialize

PIECE = "__piece"


def in_pieces(rows: DataFrame, group: list[str], order: list[Column | str], name: str) -> DataFrame:
    """``rows`` written in pieces of ``group`` and ``order``, with the piece's number.

    ``group`` columns must not be null, and no two rows of a group may be equal
    in ``order``.
    """
    return materialize(rows.repartitionByRange(*group, *order).withColumn(PIECE, F.spark_partition_id()), name)


def _running(pieces: DataFrame, group: list[str], order: list[Column | str], values: dict[str, Column | str],
             total: Callable[[Column], Column], combine: Callable[[Column, Column], Column]) -> DataFrame:
    held = {f"__carried_{name}": value for name, value in values.items()}
    earlier = Window.partitionBy(*group).orderBy(PIECE).rowsBetween(Window.unboundedPreceding, -1)
    ends = pieces.groupBy(*group, PIECE).agg(
        F.count("*").alias("__rows"), *[total(value).alias(name) for name, value in held.items()])
    carried = materialize(
        ends.select(*group, PIECE, F.sum("__rows").over(earlier).alias("__rows"),
                    *[total(F.col(name)).over(earlier).alias(name) for name in held])
        .where(F.col("__rows").isNotNull()).drop("__rows"), "carried-values")
    so_far = Window.partitionBy(PIECE, *group).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    inside = pieces.withColumns({name: total(value).over(so_far) for name, value in values.items()})
    joined = inside.join(F.broadcast(carried), [*group, PIECE], "left")
    return joined.withColumns({name: combine(F.col(name), F.col(f"__carried_{name}")) for name in values}).select(
        *[c for c in pieces.columns if c != PIECE and c not in values], *values)


def running_sum(pieces: DataFrame, group: list[str], order: list[Column | str], value: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the group's rows up to this one."""
    zero = F.lit(0)
    return _running(pieces, group, order, {name: F.col(value)}, F.sum,
                    lambda inside, carried: F.coalesce(inside, zero) + F.coalesce(carried, zero))


def running_max(pieces: DataFrame, group: list[str], order: list[Column | str],
                values: dict[str, Column | str]) -> DataFrame:
    """Add, for each of ``values``, its largest non-null value up to this row.

    For values that grow along the order, such as a struct led by the
    ordering column, this is the last one known.
    """
    return _running(pieces, group, order, values, F.max, F.greatest)
