"""Snapshots compared as sets: rows that differ, customers seen in two bands."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recaudo.operators.portfolio import clean_obligations, customer_portfolio
from recaudo.plans.snapshots import date_steps, snapshot_dates
from recaudo.session import materialize
from recaudo.sources import tables

#: Parts of a snapshot that are compared by checksum before their rows are.
BLOCKS = 1 << 14
#: Customers of a set are counted exactly up to 2 to this power, and within
#: about 1% beyond.
SKETCH_SIZE_LOG2 = 14


def snapshot_changes(cuts: DataFrame, blocks: int = BLOCKS) -> DataFrame:
    """Rows whose number of copies differs from one snapshot to the next.

    ``copias`` is the difference, so that adding it to the older snapshot's
    copies gives the newer snapshot. ``cambio`` is ``ALTA`` where the older one
    has no row of the same ``obligacion``, ``BAJA`` where the newer one has
    none, else ``CAMBIO``. All columns but the date are compared as they are,
    null equal to null.

    Each snapshot is cut into blocks by the hash of ``obligacion``. Blocks with
    equal checksums in both snapshots hold the same rows and are left where
    they are; only the rows of the others are shuffled.
    """
    content = [c for c in cuts.columns if c != "fecha_corte"]
    steps = date_steps(snapshot_dates(cuts))
    cut = F.col("fecha_corte")
    sides = cuts.withColumn("bloque", F.pmod(F.xxhash64("obligacion"), F.lit(blocks))).select(
        "*", F.inline(F.filter(steps, lambda s: (s["desde"] == cut) | (s["hasta"] == cut)))).withColumn(
        "signo", F.when(F.col("hasta") == cut, 1).otherwise(-1))
    # Two hashes of every row: equal sums of both mean equal rows. Nulls leave a
    # hash as it is, so whether a column is null is hashed too.
    fields = [field for c in content for field in (F.col(c), F.col(c).isNull())]
    sums = [F.sum(F.col("signo") * F.xxhash64(F.lit(seed), *fields).cast("decimal(20,0)")) for seed in (1, 2)]
    changed = materialize(sides.groupBy("desde", "hasta", "bloque").agg(
        F.sum("signo").alias("filas"), sums[0].alias("a"), sums[1].alias("b"),
    ).where("filas != 0 or a != 0 or b != 0").select("desde", "hasta", "bloque"), "changed-blocks")
    step = ["desde", "hasta"]
    counts = materialize(sides.join(changed, [*step, "bloque"]).groupBy(*step, *content).agg(
        F.count_if(F.col("signo") == 1).alias("ahora"), F.count_if(F.col("signo") == -1).alias("antes")),
        "changed-rows")
    # A struct compares null texts as equal, in joins too.
    key = F.struct("obligacion").alias("clave")
    present = materialize(counts.groupBy(*step, key).agg(
        (F.sum("ahora") > 0).alias("esta"), (F.sum("antes") > 0).alias("estaba")), "changed-obligations")
    kind = F.when(~F.col("estaba"), "ALTA").when(~F.col("esta"), "BAJA").otherwise("CAMBIO")
    return counts.where("ahora != antes").withColumn("clave", key).join(present, [*step, "clave"]).select(
        F.col("desde").alias("fecha_anterior"), F.col("hasta").alias("fecha_corte"), kind.alias("cambio"), *content,
        (F.col("ahora") - F.col("antes")).alias("copias"))


def band_flows(cuts: DataFrame, size_log2: int = SKETCH_SIZE_LOG2) -> DataFrame:
    """For every span of snapshots and two bands, how many customers were in
    the first, also in the second, and never in the second.

    A customer's band is that of the worst days past due in each snapshot. The
    customers of a snapshot's band become a sketch of bounded size, once;
    spans unite sketches, and pairs of bands intersect and subtract them.
    Counts are exact up to ``2 ** size_log2`` customers in either band.
    """
    customers = customer_portfolio(clean_obligations(cuts), ["fecha_corte"])
    bands = materialize(customers.groupBy("fecha_corte", F.col("rango_mora_cliente").alias("rango")).agg(
        F.theta_sketch_agg("identificacion", size_log2).alias("clientes")), "band-sketches")
    dates = F.array(*map(F.lit, snapshot_dates(cuts))).cast("array<date>")
    cut = F.col("fecha_corte")
    spans = bands.withColumn("desde", F.explode(F.filter(dates, lambda d: d <= cut))).withColumn(
        "hasta", F.explode(F.filter(dates, lambda d: d >= cut)))
    united = materialize(spans.groupBy("desde", "hasta", "rango").agg(
        F.theta_union_agg("clientes", size_log2).alias("clientes")), "span-sketches")
    first = united.withColumnsRenamed({"rango": "rango_a", "clientes": "a"})
    second = united.withColumnsRenamed({"rango": "rango_b", "clientes": "b"})
    return first.join(second, ["desde", "hasta"]).where("rango_a != rango_b").select(
        "desde", "hasta", "rango_a", "rango_b", F.theta_sketch_estimate("a").alias("clientes_a"),
        F.theta_sketch_estimate(F.theta_intersection("a", "b")).alias("en_ambos"),
        F.theta_sketch_estimate(F.theta_difference("a", "b")).alias("solo_a"))


def snapshot_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows added, removed and changed from each snapshot to the next."""
    return snapshot_changes(tables.snapshots(spark, tables_dir))


def band_flow_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers in one days-past-due band and also, or never, in another."""
    return band_flows(tables.snapshots(spark, tables_dir))
