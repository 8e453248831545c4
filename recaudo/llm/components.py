"""Connected components of a link table.

``components`` alternates two steps until nothing changes. The first ties
every neighbour above a node to the smallest node the node knows; the second
does the same for the neighbours below it. Each round is a few group-bys and
joins over the link table, so no component is ever held by one task or by
the driver, and long chains of links shrink by halves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recaudo.session import materialize


def _tie_to_smallest(pairs: DataFrame) -> DataFrame:
    """Each ``(u, v)`` with the smallest of ``u`` and its neighbours as ``low``.

    The minima are written before the join, so both sides of the join are
    plain shuffles and adaptive execution can split a node with many links.
    """
    low = pairs.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("low"))
    return pairs.join(materialize(low, "component-minima"), "u")


def components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every linked node; ``root`` is the smallest node
    that links lead to.

    ``links`` has two columns ``a`` and ``b`` of one orderable type. Links of
    a node to itself, repeated links and links with a null end add nothing.
    An empty table gives an empty result.
    """
    edges = materialize(
        links.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(),
        "component-links")
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen or state[0] == 0:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(
                edges.select(F.col("v").alias("node"), F.col("v").alias("root"))).distinct()
        seen = state
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        up = (_tie_to_smallest(both).where(F.col("v") > F.col("u"))
              .select(F.col("v").alias("u"), F.col("low").alias("v")).distinct())
        down = _tie_to_smallest(materialize(up, "component-links"))
        edges = materialize(
            down.select(F.explode(F.array(F.struct("u", F.col("low").alias("v")),
                                          F.struct(F.col("v").alias("u"), F.col("low").alias("v")))))
            .select("col.*").where(F.col("u") != F.col("v")).distinct(),
            "component-links")
