"""Payments set against time: what was known before them, how they repeat."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recaudo.functions.amounts import amount_column
from recaudo.functions.dates import utc_day
from recaudo.functions.keys import canonical_digits
from recaudo.functions.rules import delinquency_band
from recaudo.operators.payments import TOTAL_TYPE, approved_attempts, filter_approved, with_obligation_key
from recaudo.session import materialize
from recaudo.sources import tables

#: Longest pause between two payments of one run of repeated charges.
REPEAT_HOURS = 24


def obligation_history(cuts: DataFrame) -> DataFrame:
    """``(obligacion_num, historia)``: per account key, an array with its
    balance and worst days past due at every snapshot that has it."""
    rows = with_obligation_key(cuts.select(
        "fecha_corte", "obligacion", amount_column(cuts, "saldo_capital_mes").alias("saldo"),
        amount_column(cuts, "dias_mora").alias("dias_mora"))).where(F.col("obligacion_num").isNotNull())
    states = rows.groupBy("obligacion_num", "fecha_corte").agg(
        F.coalesce(F.sum("saldo"), F.lit(0)).cast(TOTAL_TYPE).alias("saldo"), F.max("dias_mora").alias("dias_mora"))
    return states.groupBy("obligacion_num").agg(
        F.collect_list(F.struct("fecha_corte", "saldo", "dias_mora")).alias("historia"))


def payments_as_of_snapshot(cuts: DataFrame, payments: DataFrame) -> DataFrame:
    """Each current approved attempt with its obligation's balance and band at
    the latest snapshot dated before the payment's day.

    An account missing from a snapshot keeps its values from the one before.
    Payments without an account, a date or an earlier snapshot have null
    values. The history of an account has one entry per snapshot, so it fits
    into one row: payments meet it in an ordinary join, which is split for an
    account with many payments, and are never sorted.
    """
    history = materialize(obligation_history(cuts), "obligation-history")
    paid = approved_attempts(payments)
    joined = paid.join(history, F.col("cuenta") == F.col("obligacion_num"), "left")
    day = utc_day("fecha_pago")
    # Entries compare by date first, and an account has one for each date.
    last = F.array_max(F.filter("historia", lambda state: state["fecha_corte"] < day))
    return joined.withColumn("ultimo", last).select(
        "id_pago", "cuenta", "monto", "fecha_pago", "ultimo.fecha_corte",
        F.when(F.col("ultimo").isNotNull(), delinquency_band("ultimo.dias_mora")).alias("rango_dias_mora"),
        "ultimo.saldo")


def repeated_charge_runs(payments: DataFrame, pause_hours: int = REPEAT_HOURS) -> DataFrame:
    """Runs of payments of one amount on one account, each at most
    ``pause_hours`` after the one before: money that was probably taken twice.

    Current approved attempts above zero count, with an account and a date.
    Payments of one day always belong to one run, so days are summed up before
    they are put in order: an account has at most one row for each day then,
    however many payments it has.
    """
    if not pause_hours >= 24:
        raise ValueError("payments of one day form one run only with a pause of a day or more")
    paid = approved_attempts(payments).where(
        F.col("cuenta").isNotNull() & F.col("fecha_pago").isNotNull() & (F.col("monto") > 0))
    days = paid.groupBy("cuenta", "monto", utc_day("fecha_pago").alias("dia")).agg(
        F.min("fecha_pago").alias("desde"), F.max("fecha_pago").alias("hasta"), F.count("*").alias("cargos"))
    in_order = Window.partitionBy("cuenta", "monto").orderBy("dia")
    pause = F.unix_micros("desde") - F.unix_micros(F.lag("hasta").over(in_order))
    starts = F.coalesce((pause > pause_hours * 3_600_000_000).cast("int"), F.lit(1))
    runs = days.withColumn("empieza", starts).withColumn("serie", F.sum("empieza").over(in_order))
    return runs.groupBy("cuenta", "monto", "serie").agg(
        F.min("desde").alias("desde"), F.max("hasta").alias("hasta"), F.sum("cargos").alias("cargos"),
    ).where("cargos > 1").select(
        "cuenta", "monto", "desde", "hasta", "cargos",
        (F.col("monto") * (F.col("cargos") - 1)).cast("decimal(38,2)").alias("exceso"))


def _first_day(month: Column) -> Column:
    return F.make_date(F.floor(month / 12).cast("int"), (month % 12 + 1).cast("int"), F.lit(1))


def payment_streaks_of(obligations: DataFrame, payments: DataFrame) -> DataFrame:
    """Per account key of the obligations: months with a payment, the longest
    run of such months in a row (the latest of equally long ones) and the run
    that lasts until the newest month in which anybody paid.

    Every approved row with an amount and a date counts. Payments shrink to
    one row per account and month before any run is looked for.
    """
    day = utc_day("fecha_pago")
    rows = filter_approved(payments).where(
        F.col("cuenta").isNotNull() & F.col("fecha_pago").isNotNull() & amount_column(payments, "pagos").isNotNull())
    months = materialize(rows.select(
        canonical_digits("cuenta").alias("obligacion_num"),
        (F.year(day) * 12 + F.month(day) - 1).alias("mes")).distinct(), "paid-months")
    newest = months.agg(F.max("mes")).first()[0]
    # Consecutive months keep the same distance to their position.
    position = F.row_number().over(Window.partitionBy("obligacion_num").orderBy("mes"))
    runs = months.withColumn("serie", F.col("mes") - position).groupBy("obligacion_num", "serie").agg(
        F.count("*").cast("int").alias("meses"), F.min("mes").alias("inicio"), F.max("mes").alias("fin"))
    streaks = runs.groupBy("obligacion_num").agg(
        F.sum("meses").cast("int").alias("meses_con_pago"), F.max(F.struct("meses", "inicio")).alias("maxima"),
        F.max(F.when(F.col("fin") == F.lit(newest), F.col("meses"))).alias("actual"))
    keys = with_obligation_key(obligations.select("obligacion")).select("obligacion_num").where(
        F.col("obligacion_num").isNotNull()).distinct()
    none = F.lit(0)
    return keys.join(streaks, "obligacion_num", "left").select(
        "obligacion_num", F.coalesce("meses_con_pago", none).alias("meses_con_pago"),
        F.coalesce("maxima.meses", none).alias("racha_maxima"),
        _first_day(F.col("maxima.inicio")).alias("inicio_racha_maxima"),
        F.coalesce("actual", none).alias("racha_actual"))


def payment_asof_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approved payments with the state of their obligation just before them."""
    return payments_as_of_snapshot(tables.snapshots(spark, tables_dir), tables.payments(spark, tables_dir))


def repeated_charges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments probably charged more than once."""
    return repeated_charge_runs(tables.payments(spark, tables_dir))


def payment_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Longest and current run of months in which each obligation was paid."""
    return payment_streaks_of(tables.obligations(spark, tables_dir), tables.payments(spark, tables_dir))
