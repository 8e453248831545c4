"""Which payment paid which debt.

A customer's payments, in order of time, and debts, most overdue first, are
laid out along the customer's money: each takes the stretch between the running
sum before it and the one after it. A payment and a debt share the money where
their stretches overlap. Since the stretches of each kind follow each other
without a gap, every point where one begins has a single payment and a single
debt, the last ones that began: overlaps come from one pass over the sorted
beginnings, never from pairing a customer's payments with all their debts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recaudo.functions.amounts import amount_column
from recaudo.functions.keys import canonical_digits
from recaudo.operators.ordered import in_pieces, running_max, running_sum
from recaudo.operators.payments import TOTAL_TYPE, approved_attempts, with_obligation_key
from recaudo.session import materialize
from recaudo.sources import tables

_CUSTOMER = ["identificacion"]


def debts(obligations: DataFrame) -> DataFrame:
    """``(identificacion, obligacion_num, debe, dias_mora)`` per customer and
    account key: what is owed over all its rows, and the worst days past due.

    Rows without a customer or an account key are no debt.
    """
    rows = with_obligation_key(obligations).select(
        canonical_digits("identificacion").alias("identificacion"), "obligacion_num",
        amount_column(obligations, "saldo_capital_mes").alias("saldo"),
        amount_column(obligations, "dias_mora").alias("dias_mora"))
    return rows.where(F.col("identificacion").isNotNull() & F.col("obligacion_num").isNotNull()).groupBy(
        "identificacion", "obligacion_num").agg(
        F.coalesce(F.sum("saldo"), F.lit(0)).cast(TOTAL_TYPE).alias("debe"), F.max("dias_mora").alias("dias_mora"))


def allocate_payments(obligations: DataFrame, payments: DataFrame) -> DataFrame:
    """``(id_pago, identificacion, obligacion_num, asignado)`` for every payment
    and debt that share money.

    Payments are current approved attempts above zero. One belongs to the
    customer who owes on its account, the first in text order where several
    do, and is left out where nobody does. A debt of zero or less takes
    nothing. So a customer's ``asignado`` add up to the smaller of payments and
    debts, and no payment or debt is exceeded.
    """
    owed = materialize(debts(obligations), "debts")
    owners = materialize(owed.groupBy(F.col("obligacion_num").alias("cuenta")).agg(
        F.min("identificacion").alias("identificacion")), "account-owners")
    paid = approved_attempts(payments).where("monto > 0").join(owners, "cuenta")
    items = paid.select(
        "identificacion", F.lit("pago").alias("clase"), F.unix_micros("fecha_pago").alias("turno"), "id_pago",
        F.lit(None).cast("string").alias("obligacion_num"), F.col("monto").cast(TOTAL_TYPE).alias("importe"),
    ).unionByName(owed.where("debe > 0").select(
        "identificacion", F.lit("deuda").alias("clase"), (-100 * F.col("dias_mora")).cast("long").alias("turno"),
        F.lit(None).cast("long").alias("id_pago"), "obligacion_num", F.col("debe").alias("importe")))
    group, order = [*_CUSTOMER, "clase"], [F.col("turno").asc_nulls_last(), "id_pago", "obligacion_num"]
    until = running_sum(in_pieces(items, group, order, "money-items"), group, order, "importe", "hasta")
    stretch = F.struct((F.col("hasta") - F.col("importe")).alias("desde"), "hasta", "id_pago", "obligacion_num")
    starts = until.select("identificacion", "clase", stretch.alias("tramo"), stretch["desde"].alias("desde"))
    along = ["desde", "clase"]
    shared = running_max(in_pieces(starts, _CUSTOMER, along, "money-stretches"), _CUSTOMER, along, {
        "pago": F.when(F.col("clase") == "pago", F.col("tramo")),
        "deuda": F.when(F.col("clase") == "deuda", F.col("tramo"))})
    money = F.least("pago.hasta", "deuda.hasta") - F.col("desde")
    return shared.where(F.col("pago").isNotNull() & F.col("deuda").isNotNull() & (money > 0)).select(
        "pago.id_pago", "identificacion", "deuda.obligacion_num", money.cast(TOTAL_TYPE).alias("asignado"))


def payment_allocation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer's payments spread over their debts, most overdue first."""
    return allocate_payments(tables.obligations(spark, tables_dir), tables.payments(spark, tables_dir))
