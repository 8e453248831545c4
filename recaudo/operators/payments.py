"""Approved payments per account and their attachment to obligations.

The payment table is the largest input and one payroll account can carry a
large share of it. Payments are therefore aggregated per account before any
join: Spark's partial (map-side) aggregation collapses a hot account to one
row per input partition before the shuffle, and the join that follows sees
at most one row per account.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from recaudo.functions.amounts import amount_column
from recaudo.functions.keys import canonical_digits, extract_key
from recaudo.functions.rules import minimum_payment_status
from recaudo.session import materialize

APPROVED = "APROBADO"
TOTAL_TYPE = DecimalType(28, 2)


def filter_approved(payments: DataFrame, status_col: str = "estado_pago",
                    approved: str = APPROVED) -> DataFrame:
    """Rows whose status is exactly ``APROBADO`` (case and spaces matter)."""
    return payments.where(F.col(status_col) == approved)


def canonical_keys(payments: DataFrame, account_col: str = "cuenta") -> DataFrame:
    """Canonical account text: leading zeros of all-digit accounts dropped."""
    return payments.withColumn(account_col, canonical_digits(account_col))


def aggregate_payments(payments: DataFrame, scope: list[str] | None = None,
                       account_col: str = "cuenta", amount_col: str = "pagos",
                       status_col: str = "estado_pago") -> DataFrame:
    """One row per canonical account with an approved row.

    ``total_pagos`` is the sum of non-null parsed amounts (0 if none) and
    ``num_pagos`` their count; rows with a null account are dropped and
    repeated rows count every time. ``scope`` columns (for example a
    delivery id) are added to the grouping so scopes never mix.
    """
    scope = list(scope or [])
    amount = amount_column(payments, amount_col)
    approved = (filter_approved(payments, status_col)
                .where(F.col(account_col).isNotNull())
                .select(*scope, canonical_digits(account_col).alias("cuenta"), amount.alias("__amount")))
    return approved.groupBy(*scope, "cuenta").agg(
        F.coalesce(F.sum("__amount"), F.lit(0)).cast(TOTAL_TYPE).alias("total_pagos"),
        F.count("__amount").alias("num_pagos"),
    )


def latest_per_attempt(payments: DataFrame) -> DataFrame:
    """The latest loaded row of each payment attempt; rows that share the
    attempt's id and load time are copies."""
    others = [c for c in payments.columns if c != "id_pago"]
    latest = payments.groupBy("id_pago").agg(F.max_by(F.struct(*others), "cargado_en").alias("__v"))
    return latest.select("id_pago", *[F.col(f"__v.{c}").alias(c) for c in others])


def approved_attempts(payments: DataFrame) -> DataFrame:
    """``(id_pago, cuenta, monto, fecha_pago)`` of the attempts whose latest
    row is approved, with canonical account and parsed amount."""
    rows = payments.select("id_pago", "cuenta", "pagos", "estado_pago", "fecha_pago", "cargado_en")
    return filter_approved(latest_per_attempt(rows)).select(
        "id_pago", canonical_digits("cuenta").alias("cuenta"), amount_column(payments, "pagos").alias("monto"),
        "fecha_pago")


def with_obligation_key(obligations: DataFrame, obligation_col: str = "obligacion",
                        strip_zeros: bool = False) -> DataFrame:
    """Add ``obligacion_num``: the first digit run of the obligation text.

    Leading zeros are kept by default, so ``TC-0500`` (key ``0500``) does not
    match the canonical account ``500``; ``strip_zeros=True`` canonicalises
    the key like the accounts, for sources whose texts pad account numbers.
    """
    key = extract_key(obligation_col)
    return obligations.withColumn("obligacion_num", canonical_digits(key) if strip_zeros else key)


def join_payments(obligations: DataFrame, totals: DataFrame,
                  scope: list[str] | None = None) -> DataFrame:
    """Left-join account totals onto obligation rows by ``obligacion_num``.

    The key match is exact text, so ``TC-0500`` (key ``0500``) misses the
    canonical account ``500``. Unmatched rows get 0 and 0; rows sharing a key
    each receive the account's full totals. The row count never changes
    because ``totals`` holds one row per key.

    The totals are written once to the shared folder before the join. The
    join then reads two plain shuffles, which lets adaptive execution split
    the partition of a hot key (many obligation rows, or rows with no key)
    into several tasks, and lets the planner broadcast the totals when their
    written size is small. Nothing is broadcast by hint: the totals grow
    with the data.
    """
    scope = list(scope or [])
    right = materialize(totals.select(*scope, F.col("cuenta").alias("obligacion_num"),
                                      F.col("total_pagos").alias("__total"),
                                      F.col("num_pagos").alias("__count")), "account-totals")
    joined = obligations.join(right, on=[*scope, "obligacion_num"], how="left")
    return (joined.select(*obligations.columns, "__total", "__count")
            .withColumn("total_pagos", F.coalesce("__total", F.lit(0).cast(TOTAL_TYPE)))
            .withColumn("num_pagos", F.coalesce("__count", F.lit(0).cast("long")))
            .drop("__total", "__count"))


def obligation_payments(obligations: DataFrame, payments: DataFrame,
                        scope: list[str] | None = None) -> DataFrame:
    """Obligation rows with canonical customer id, key and payment totals."""
    totals = aggregate_payments(payments, scope)
    keyed = with_obligation_key(obligations.withColumn(
        "identificacion", canonical_digits("identificacion")))
    return join_payments(keyed, totals, scope)


def minimum_payment_compliance(obligation_rows: DataFrame) -> DataFrame:
    """Add parsed ``pago_minimo`` and ``cumple_pago_minimo`` to joined rows."""
    parsed = obligation_rows.withColumn("pago_minimo", amount_column(obligation_rows, "pago_minimo"))
    return parsed.withColumn("cumple_pago_minimo",
                             minimum_payment_status("total_pagos", "pago_minimo"))
