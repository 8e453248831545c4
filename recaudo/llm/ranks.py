"""Positions of rows in a total order, without one task per group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recaudo.session import materialize


def ranked(df: DataFrame, group: list[str], order: list[Column], name: str = "rank",
           weight: Column | None = None) -> DataFrame:
    """Add ``name``: the row's position, from 1, in ``order`` within ``group``.

    With ``weight``, which stands for so many rows, it is the last position
    that the row takes.

    Rows are dealt to tasks by ranges of group and order and written, each
    with its range; a row's position is its position in the range plus the
    group's rows in earlier ranges. The table of counts has one row per group
    and range, so neither a large group nor the whole order meets in one task.
    """
    order = [F.col(c).asc_nulls_last() for c in group] + order
    ranges = materialize(
        df.repartitionByRange(*order).withColumn("__range", F.spark_partition_id()), "ranked-ranges")
    rows = F.count("*") if weight is None else F.sum(weight)
    counts = ranges.groupBy(*group, "__range").agg(rows.alias("__rows"))
    earlier = (Window.partitionBy(*group).orderBy("__range").rowsBetween(Window.unboundedPreceding, -1))
    counts = counts.select(*[F.col(c).alias(f"__{c}") for c in group], F.col("__range").alias("__at"),
                           F.coalesce(F.sum("__rows").over(earlier), F.lit(0)).alias("__before"))
    same = F.col("__range") == F.col("__at")
    for c in group:
        same &= F.col(c).eqNullSafe(F.col(f"__{c}"))
    in_range = Window.partitionBy("__range", *group).orderBy(*order)
    inside = (F.row_number().over(in_range) if weight is None
              else F.sum(weight).over(in_range.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return (ranges.withColumn(name, inside).join(materialize(counts, "ranked-offsets"), same)
            .withColumn(name, F.col(name) + F.col("__before"))
            .drop("__range", "__at", "__before", *[f"__{c}" for c in group]))
