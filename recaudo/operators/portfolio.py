"""Customer-level figures and their attachment to obligation rows.

All per-customer values come from one ``groupBy`` over the obligation rows
(partial aggregation before the shuffle, so a customer holding a large share
of the rows is folded map-side) and are joined back to the rows by customer.
This replaces per-customer windows, which would buffer a whole customer in
one task; the join itself lets adaptive execution split a hot customer. Rows with a null customer form no customer; they receive the
documented defaults (``MULTIPRODUCTO``, null balance, worst band).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from recaudo.functions.amounts import amount_column
from recaudo.functions.keys import canonical_digits
from recaudo.functions.rules import BAND_WORST, delinquency_band
from recaudo.session import materialize

SINGLE_PRODUCT = "MONOPRODUCTO"
MULTI_PRODUCT = "MULTIPRODUCTO"
BALANCE_TYPE = DecimalType(28, 2)


def parse_obligation_amounts(obligations: DataFrame,
                             columns=("saldo_capital_mes", "pago_minimo", "dias_mora")) -> DataFrame:
    """Parse the numeric text columns in place (see ``parse_amount``)."""
    return obligations.withColumns({c: amount_column(obligations, c) for c in columns})


def customer_type(products: str = "productos"):
    return F.when(F.col(products) == 1, F.lit(SINGLE_PRODUCT)).otherwise(F.lit(MULTI_PRODUCT))


def customer_portfolio(obligations: DataFrame, scope: list[str] | None = None) -> DataFrame:
    """One row per customer from cleaned obligation rows.

    ``filas`` rows; ``productos`` distinct raw obligation texts (a null text
    counts as one value); ``tipo_cliente``; ``saldo_total_cliente`` sum of
    balances (0 if all null); ``max_dias_mora`` and its band
    ``rango_mora_cliente``. Expects parsed amounts and a canonical
    ``identificacion``.
    """
    scope = list(scope or [])
    rows = obligations.where(F.col("identificacion").isNotNull())
    agg = rows.groupBy(*scope, "identificacion").agg(
        F.count(F.lit(1)).alias("filas"),
        (F.count_distinct("obligacion")
         + F.max(F.col("obligacion").isNull().cast("int"))).alias("productos"),
        F.coalesce(F.sum("saldo_capital_mes"), F.lit(0)).cast(BALANCE_TYPE).alias("saldo_total_cliente"),
        F.max("dias_mora").alias("max_dias_mora"),
    )
    return agg.select(
        *scope, "identificacion", "filas", F.col("productos").cast("long").alias("productos"),
        customer_type().alias("tipo_cliente"), "saldo_total_cliente", "max_dias_mora",
        delinquency_band("max_dias_mora").alias("rango_mora_cliente"))


def attach_customer_figures(rows: DataFrame, portfolio: DataFrame,
                            scope: list[str] | None = None,
                            extra: DataFrame | None = None) -> DataFrame:
    """Left-join ``tipo_cliente``, ``saldo_total_cliente`` and
    ``rango_mora_cliente`` (and the columns of ``extra``, another table with
    one row per customer, such as contact numbers) onto obligation rows; null
    customers get the defaults. The portfolio holds one row per customer, so
    the row count is unchanged.

    The per-customer table is written once before the join, so the join
    reads two plain shuffles: adaptive execution can then split the
    partition of a customer holding many rows (or of the rows with no
    customer) across tasks, and broadcast the table when it is small.
    """
    scope = list(scope or [])
    keys = [*scope, "identificacion"]
    right = portfolio.select(*keys,
                             F.col("tipo_cliente").alias("__tipo"),
                             F.col("saldo_total_cliente").alias("__saldo"),
                             F.col("rango_mora_cliente").alias("__rango"))
    if extra is not None:
        right = right.join(extra, keys, "left")
    right = materialize(right, "customer-figures")
    joined = rows.join(right, on=keys, how="left")
    extra_columns = [c for c in right.columns if c not in keys]
    return (joined.select(*rows.columns, *extra_columns)
            .withColumn("tipo_cliente", F.coalesce("__tipo", F.lit(MULTI_PRODUCT)))
            .withColumn("saldo_total_cliente", F.col("__saldo"))
            .withColumn("rango_mora_cliente", F.coalesce("__rango", F.lit(BAND_WORST)))
            .drop("__tipo", "__saldo", "__rango"))


def clean_obligations(obligations: DataFrame) -> DataFrame:
    """Canonical customer id and parsed amounts; other columns unchanged."""
    return parse_obligation_amounts(
        obligations.withColumn("identificacion", canonical_digits("identificacion")))
