"""The enrichment job: three raw extracts to one enriched obligation table.

Steps, all lazy and planned by Catalyst as one job per output:

1. Obligations: canonical customer id, amounts parsed to exact decimals and
   the account key ``obligacion_num`` taken from the obligation text.
2. Payments: approved rows aggregated per canonical account, then
   left-joined on the key (``total_pagos``, ``num_pagos``).
3. Phones: cleaned and validated, ranked within customer and type, the first
   two of each type left-joined per customer.
4. Customer figures from one aggregate over the obligation rows, joined
   back per customer (``tipo_cliente``, ``saldo_total_cliente``,
   ``rango_mora_cliente``).
5. Row rules: ``estado_origen``, ``rango_dias_mora``, ``cumple_pago_minimo``.

Every join is many-to-one against a table aggregated to its key first, so
the output has exactly one row per input obligation row. The big side is
shuffled twice: by account key, then by customer, where customer figures
and contact numbers arrive as one table. Both per-key tables are written
before their join, so each join reads two plain shuffles and adaptive
execution can split the partition of a hot key (a corporate customer, rows
with no key) over several tasks. Optional ``scope`` columns (a delivery id)
are added to every key so rows of different scopes never meet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recaudo.functions.rules import agreement_status, delinquency_band, minimum_payment_status
from recaudo.operators.payments import aggregate_payments, join_payments, with_obligation_key
from recaudo.operators.phones import first_phones, valid_phones
from recaudo.operators.portfolio import (
    attach_customer_figures,
    clean_obligations,
    customer_portfolio,
)

PHONE_COLUMNS = ["celular_1", "celular_2", "fijo_1", "fijo_2"]
DERIVED_COLUMNS = ["obligacion_num", "total_pagos", "num_pagos", *PHONE_COLUMNS,
                   "tipo_cliente", "estado_origen", "saldo_total_cliente",
                   "rango_dias_mora", "rango_mora_cliente", "cumple_pago_minimo"]


def phones_for_customers(phones: DataFrame, scope: list[str] | None = None,
                         phone_col: str = "telefono_1", per_type: int = 2) -> DataFrame:
    """Customer id with the first ``per_type`` mobiles and landlines."""
    return first_phones(valid_phones(phones, phone_col), per_type, scope)


def enrich_obligations(obligations: DataFrame, payments: DataFrame, phones: DataFrame | None,
                       scope: list[str] | None = None, phone_col: str = "telefono_1") -> DataFrame:
    """One enriched row per obligation row.

    Output columns: the obligation columns in their order (identifier made
    canonical, amounts parsed), then ``obligacion_num``, ``total_pagos``,
    ``num_pagos``, ``celular_1``, ``celular_2``, ``fijo_1``, ``fijo_2``,
    ``tipo_cliente``, ``estado_origen``, ``saldo_total_cliente``,
    ``rango_dias_mora``, ``rango_mora_cliente``, ``cumple_pago_minimo``.
    Without ``phones`` the phone columns are absent.
    """
    scope = list(scope or [])
    source_columns = [c for c in obligations.columns if c not in DERIVED_COLUMNS]
    rows = with_obligation_key(clean_obligations(obligations.select(*source_columns)))
    with_payments = join_payments(rows, aggregate_payments(payments, scope), scope)

    contact = None if phones is None else phones_for_customers(phones, scope, phone_col)
    portfolio = customer_portfolio(rows, scope)
    with_customer = attach_customer_figures(with_payments, portfolio, scope, extra=contact)

    result = with_customer.withColumns({
        "estado_origen": agreement_status("estado_cliente"),
        "rango_dias_mora": delinquency_band("dias_mora"),
        "cumple_pago_minimo": minimum_payment_status("total_pagos", "pago_minimo"),
    })
    derived = [c for c in DERIVED_COLUMNS if phones is not None or c not in PHONE_COLUMNS]
    return result.select(*source_columns, *derived)


def paid_rows(enriched: DataFrame) -> DataFrame:
    """Rows that received at least one approved payment amount."""
    return enriched.where(F.col("num_pagos") > 0)


def count_paid(enriched: DataFrame) -> int:
    """Number of rows with ``num_pagos > 0`` (one small aggregate job)."""
    return paid_rows(enriched).count()


def preview_paid(enriched: DataFrame, n: int = 5,
                 order_by=("identificacion", "obligacion", "obligacion_num")) -> DataFrame:
    """First ``n`` paid rows by key: customer, obligation, count and total.

    ``orderBy(...).limit(n)`` plans as a top-k, so no full sort happens.
    """
    return (paid_rows(enriched).orderBy(*order_by).limit(n)
            .select("identificacion", "obligacion", "num_pagos", "total_pagos"))


def preview_enriched(enriched: DataFrame, n: int = 5, columns: list[str] | None = None,
                     order_by=("identificacion", "obligacion", "obligacion_num")) -> DataFrame:
    """First ``n`` enriched rows by key, of ``columns`` or of every column."""
    top = enriched.orderBy(*order_by).limit(n)
    return top.select(*columns) if columns else top
