"""How much of the balance that fell past due is recovered, month by month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recaudo.functions.amounts import amount_column
from recaudo.operators.payments import with_obligation_key
from recaudo.plans.snapshots import dated_payments, date_steps, snapshot_dates
from recaudo.session import materialize
from recaudo.sources import tables


def first_arrears(cuts: DataFrame) -> DataFrame:
    """``(obligacion_num, cohorte, saldo)``: the first snapshot at which each
    account key is past due on any of its rows, and its balance there."""
    rows = with_obligation_key(cuts.select(
        "fecha_corte", "obligacion", amount_column(cuts, "saldo_capital_mes").alias("saldo"),
        amount_column(cuts, "dias_mora").alias("dias_mora"))).where(F.col("obligacion_num").isNotNull())
    states = rows.groupBy("obligacion_num", "fecha_corte").agg(
        F.coalesce(F.sum("saldo"), F.lit(0)).cast("decimal(38,2)").alias("saldo"),
        F.max("dias_mora").alias("dias_mora"))
    return states.where("dias_mora > 0").groupBy("obligacion_num").agg(
        F.min(F.struct("fecha_corte", "saldo")).alias("inicio")).select(
        "obligacion_num", F.col("inicio.fecha_corte").alias("cohorte"), "inicio.saldo")


def recovery_by_cohort(cuts: DataFrame, payments: DataFrame) -> DataFrame:
    """Per month in which obligations fell past due and each later snapshot,
    the share of their balance that was paid by then.

    ``saldo_inicial`` is their balance in that month and ``recuperado`` what
    was paid from the day after it; obligations that leave the portfolio stay
    in their cohort. Payments are summed per account and step between
    snapshots before they meet the accounts, and the running sum is taken over
    cohorts and snapshots only.
    """
    dates = snapshot_dates(cuts)
    starts = materialize(first_arrears(cuts), "first-arrears")
    day = F.col("dia")
    # All days between two snapshots lie on the same side of any cohort's date.
    paid = dated_payments(payments).select("obligacion_num", "importe", F.inline(F.filter(
        date_steps(dates), lambda s: (day > s["desde"]) & (day <= s["hasta"])))).groupBy(
        "obligacion_num", "desde", "hasta").agg(F.sum("importe").alias("importe"))
    steps = starts.join(materialize(paid, "paid-by-step"), "obligacion_num").where(
        F.col("desde") >= F.col("cohorte")).groupBy("cohorte", F.col("hasta").alias("fecha_corte")).agg(
        F.sum("importe").alias("importe"))
    later = F.filter(F.array(*map(F.lit, dates)).cast("array<date>"), lambda d: d > F.col("cohorte"))
    cohorts = starts.groupBy("cohorte").agg(
        F.count("*").alias("obligaciones"), F.sum("saldo").cast("decimal(38,2)").alias("saldo_inicial")).select(
        "*", F.posexplode(later).alias("cortes", "fecha_corte"))
    until = Window.partitionBy("cohorte").orderBy("fecha_corte")
    recovered = F.coalesce(F.sum("importe").over(until), F.lit(0)).cast("decimal(38,2)")
    return cohorts.join(steps, ["cohorte", "fecha_corte"], "left").withColumn("recuperado", recovered).select(
        "cohorte", "fecha_corte", (F.col("cortes") + 1).alias("cortes"), "obligaciones", "saldo_inicial",
        "recuperado", F.when(F.col("saldo_inicial") != 0, F.col("recuperado").cast("double")
                             / F.col("saldo_inicial").cast("double")).alias("tasa"))


def recovery_curves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of past-due balances recovered by each later snapshot."""
    return recovery_by_cohort(tables.snapshots(spark, tables_dir), tables.payments(spark, tables_dir))
