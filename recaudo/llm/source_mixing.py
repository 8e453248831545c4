"""Mixing sources to target weights by systematic sampling.

Every source gets a target size. Each of its documents is then expected
``target / source size`` times; the expected copies are summed up along the
source's documents, shifted by one offset drawn for the source, and a document
is emitted once for each whole number its stretch crosses. Documents are
summed in order of size, so copies are spread evenly over short and long ones
and the words taken stay within about one document of the target.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recaudo.llm.ranks import ranked
from recaudo.session import materialize

WEIGHTS = (5, 2, 1)
MAX_COPIES = 3
SEED = 17
_OFFSETS = 1 << 20


def source_targets(sources: DataFrame, weights: tuple[int, ...] = WEIGHTS,
                   max_copies: int = MAX_COPIES) -> DataFrame:
    """Add ``target`` to ``(source, source_size)``, one row per source.

    Sources in code point order, null last, take the weights in turn and
    share the sum of all sizes by them. A target stops at ``max_copies``
    times its source's size and the others share the excess by weight, until
    none is above. Only sums travel to the driver.
    """
    turn = F.get(F.array(*map(F.lit, weights)), F.pmod(F.col("turn") - 1, F.lit(len(weights))).cast("int"))
    weighed = materialize(
        ranked(sources, [], [F.col("source").asc_nulls_last()], "turn").withColumn("weight", turn)
        .withColumn("most", max_copies * F.col("source_size")).drop("turn"), "source-weights")
    unit, full = 0.0, -1
    while True:
        # A source is full once its share at this unit reaches its limit.
        above = F.col("weight") * unit > F.col("most")
        state = weighed.agg(F.sum("source_size").alias("total"), F.count_if(above).alias("full"),
                            F.sum(F.when(above, F.col("most"))).alias("taken"),
                            F.sum(F.when(~above, F.col("weight"))).alias("weight")).first()
        if state.full == full or not state.weight:
            return weighed.withColumn("target", F.least(F.col("weight") * F.lit(unit),
                                                        F.col("most").cast("double"))).drop("weight", "most")
        full = state.full
        unit = (state.total - (state.taken or 0)) / state.weight


def mixed_copies(docs: DataFrame, source_col: str = "source", text_col: str = "text",
                 id_col: str = "doc_id") -> DataFrame:
    """``(doc_id, text_hash, source, size, source_size, target, copies, n_rows)``.

    One row for each distinct id, text and source in ``docs``; the ``n_rows``
    rows that share them are taken ``copies`` times together. ``size`` counts
    runs of characters other than ASCII white space, zero for a null text. A
    source without words has target zero and its documents no copies. Null
    sources form one source. The same table always gives the same copies.
    """
    size = F.regexp_count(F.coalesce(text_col, F.lit("")), F.lit(r"[^ \t-\r]+")).cast("long")
    sized = materialize(
        docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("text_hash"),
                    F.col(source_col).alias("source"), size.alias("size"))
        .groupBy("doc_id", "text_hash", "source", "size").agg(F.count("*").alias("n_rows")), "document-sizes")
    targets = materialize(source_targets(
        sized.groupBy("source").agg(F.sum(F.col("size") * F.col("n_rows")).alias("source_size")))
        .withColumnRenamed("source", "__source"), "source-targets")
    placed = ranked(sized, ["source"], [F.col("size"), F.xxhash64("doc_id", "text_hash", F.lit(SEED)),
                                        F.col("doc_id"), F.col("text_hash")], weight=F.col("n_rows"))
    joined = placed.join(targets, F.col("source").eqNullSafe(F.col("__source")))
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = F.pmod(F.xxhash64("source", F.lit(SEED)), F.lit(_OFFSETS)) / _OFFSETS
    crossed = (F.floor(F.col("rank") * expected + offset)
               - F.floor((F.col("rank") - F.col("n_rows")) * expected + offset))
    return joined.select("doc_id", "text_hash", "source", "size", "source_size", "target",
                         crossed.alias("copies"), "n_rows")


def shares_of_equal_rows(rows: DataFrame, keys: list[str], copies: str, n_rows: str) -> DataFrame:
    """Set ``copies``, which the ``n_rows`` rows with equal ``keys`` take
    together, to what each takes alone: the first ones take one more where it
    doesn't divide."""
    content = F.xxhash64(F.to_json(F.struct(*[c for c in rows.columns if c not in (*keys, copies, n_rows)])))
    numbered = rows.withColumn("__content", content).withColumn("__row", F.monotonically_increasing_id())
    more = F.col("__turn") <= F.col(copies) % F.col(n_rows)
    return ranked(numbered, keys, [F.col("__content"), F.col("__row")], "__turn").withColumn(
        copies, F.floor(F.col(copies) / F.col(n_rows)) + more.cast("long")).select(*rows.columns)


def mix_sources(docs: DataFrame, source_col: str = "source", text_col: str = "text",
                id_col: str = "doc_id") -> DataFrame:
    """The mixed corpus: every row of ``docs`` as often as the mix takes it.

    The columns are those of ``docs``. Rows with equal id, text and source
    share their copies as evenly as they can. A null text or source and an
    empty table behave as in ``mixed_copies``.
    """
    taken = materialize(mixed_copies(docs, source_col, text_col, id_col).where("copies > 0").select(
        F.col("doc_id").alias("__id"), F.col("text_hash").alias("__hash"), F.col("source").alias("__source"),
        F.col("copies").alias("__copies"), F.col("n_rows").alias("__rows")), "mixed-copies")
    # The text hash is never null, so it alone can deal the rows to tasks.
    same = ((F.xxhash64(text_col) == F.col("__hash")) & F.col(id_col).eqNullSafe(F.col("__id"))
            & F.col(source_col).eqNullSafe(F.col("__source")))
    mixed = docs.join(taken.where("__rows = 1"), same)
    repeated = materialize(taken.where("__rows > 1"), "mixed-repeated")
    if not repeated.isEmpty():
        mixed = mixed.union(shares_of_equal_rows(
            docs.join(repeated, same), ["__id", "__hash", "__source"], "__copies", "__rows"))
    return (mixed.where("__copies > 0")
            .withColumn("__copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("__copies")))).select(*docs.columns))
