"""Reporting jobs over a folder of project tables.

Every function takes a ``SparkSession`` and the folder holding the tables
(``obligaciones``, ``pagos``, ``telefonos``) and returns a lazy DataFrame.
Summaries that are defined over enriched rows but use only row-level and
payment columns are computed from the lighter obligation-plus-payments
frame: enrichment never adds or drops rows, so the figures are identical and
the phone and customer joins are skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recaudo.functions.amounts import amount_column
from recaudo.functions.keys import extract_key
from recaudo.functions.rules import (
    agreement_status,
    delinquency_band,
    payment_label,
)
from recaudo.functions.text import normalize_text as fold_text
from recaudo.functions.text import standardize_product as product_family
from recaudo.operators import audit
from recaudo.operators.payments import (
    aggregate_payments,
    minimum_payment_compliance as attach_compliance,
    obligation_payments as join_obligation_payments,
)
from recaudo.operators.phones import (
    classify_phones,
    phone_slots as rank_phone_slots,
    first_phones,
    phones_wide as pivot_phones,
    valid_phones as keep_valid_phones,
)
from recaudo.operators.portfolio import clean_obligations, customer_portfolio as portfolio_of
from recaudo.plans.enrichment import enrich_obligations as enrich
from recaudo.session import materialize
from recaudo.sources import tables

SUM_TYPE = audit.SUM_TYPE


# ---------------------------------------------------------------- payments

def payment_totals_per_account(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approved payment total and count of amounts per canonical account."""
    return aggregate_payments(tables.payments(spark, tables_dir))


def obligation_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each obligation row with its account key and the account's totals."""
    rows = join_obligation_payments(tables.obligations(spark, tables_dir),
                                    tables.payments(spark, tables_dir))
    return rows.select("identificacion", "obligacion", "obligacion_num", "total_pagos", "num_pagos")


def _compliance_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = join_obligation_payments(tables.obligations(spark, tables_dir),
                                    tables.payments(spark, tables_dir))
    return attach_compliance(rows)


def minimum_payment_compliance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per obligation row: amount paid and compliance with the minimum payment."""
    return _compliance_rows(spark, tables_dir).select(
        "identificacion", "obligacion", "obligacion_num", "pago_minimo", "total_pagos",
        "cumple_pago_minimo")


def _row_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Obligation rows with payments, compliance, bands and agreement status."""
    rows = _compliance_rows(spark, tables_dir)
    return rows.withColumns({
        "dias_mora": amount_column(rows, "dias_mora"),
        "estado_origen": agreement_status("estado_cliente"),
    }).withColumn("rango_dias_mora", delinquency_band("dias_mora"))


def compliance_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and amount paid per minimum-payment class."""
    return _compliance_rows(spark, tables_dir).groupBy("cumple_pago_minimo").agg(
        F.count(F.lit(1)).alias("filas"),
        F.sum("total_pagos").cast(SUM_TYPE).alias("total_pagos"))


def agreement_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, rows with a payment and amount paid, with and without agreement."""
    return _row_level(spark, tables_dir).groupBy("estado_origen").agg(
        F.count(F.lit(1)).alias("filas"),
        F.count_if(F.col("num_pagos") > 0).alias("con_pago"),
        F.sum("total_pagos").cast(SUM_TYPE).alias("total_pagos"))


def compliance_by_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per (days-past-due band, minimum-payment class) pair."""
    return _row_level(spark, tables_dir).groupBy("rango_dias_mora", "cumple_pago_minimo").agg(
        F.count(F.lit(1)).alias("filas"))


def paid_share_by_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of rows with at least one approved payment, per band."""
    agg = _row_level(spark, tables_dir).groupBy("rango_dias_mora").agg(
        F.count(F.lit(1)).alias("filas"), F.count_if(F.col("num_pagos") > 0).alias("con_pago"))
    return agg.withColumn("proporcion", (F.col("con_pago") / F.col("filas")).cast("double"))


def label_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and share of rows with and without a payment (the model label)."""
    rows = _compliance_rows(spark, tables_dir).withColumn("target_pago", payment_label("num_pagos"))
    return audit.class_share(rows, "target_pago")


def key_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matched, unmatched and orphan counts between obligation keys and accounts."""
    rows = tables.obligations(spark, tables_dir).select(
        extract_key("obligacion").alias("obligacion_num"))
    totals = aggregate_payments(tables.payments(spark, tables_dir))
    return audit.key_coverage(rows, totals)


def orphan_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approved account totals that match no obligation key."""
    rows = tables.obligations(spark, tables_dir).select(
        extract_key("obligacion").alias("obligacion_num"))
    totals = aggregate_payments(tables.payments(spark, tables_dir))
    return audit.orphan_accounts(totals, rows)


def payment_status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per raw payment status text, null included."""
    return audit.status_counts(tables.payments(spark, tables_dir))


def unparsed_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing and unparseable values of the numeric text columns."""
    ob = audit.unparsed_amounts(tables.obligations(spark, tables_dir), tables.OBLIGATIONS,
                                ["saldo_capital_mes", "pago_minimo", "dias_mora"])
    pay = audit.unparsed_amounts(tables.payments(spark, tables_dir), tables.PAYMENTS, ["pagos"])
    return ob.unionByName(pay)


# --------------------------------------------------------------- customers

def _portfolio(spark: SparkSession, tables_dir: str) -> DataFrame:
    return portfolio_of(clean_obligations(tables.obligations(spark, tables_dir)))


def customer_portfolio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer: products, type, total balance, worst days past due and band."""
    return _portfolio(spark, tables_dir)


def customer_type_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of single-product and multi-product customers."""
    return _portfolio(spark, tables_dir).groupBy("tipo_cliente").agg(
        F.count(F.lit(1)).alias("clientes"))


def customer_band_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers and their balance per band of worst days past due."""
    return _portfolio(spark, tables_dir).groupBy("rango_mora_cliente").agg(
        F.count(F.lit(1)).alias("clientes"),
        F.coalesce(F.sum("saldo_total_cliente"), F.lit(0)).cast(SUM_TYPE).alias("saldo"))


def _banded_obligations(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = clean_obligations(tables.obligations(spark, tables_dir))
    return rows.withColumn("rango_dias_mora", delinquency_band("dias_mora"))


def delinquency_band_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, balance and distinct customers per days-past-due band."""
    return audit.band_summary(_banded_obligations(spark, tables_dir), "rango_dias_mora",
                              "saldo_capital_mes")


def approx_customers_per_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct customers per band from mergeable sketches."""
    return audit.approx_distinct_customers(_banded_obligations(spark, tables_dir),
                                           "rango_dias_mora")


def customer_payment_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer-level label: did the customer pay on any obligation?"""
    rows = join_obligation_payments(tables.obligations(spark, tables_dir),
                                    tables.payments(spark, tables_dir))
    agg = rows.where(F.col("identificacion").isNotNull()).groupBy("identificacion").agg(
        F.count(F.lit(1)).alias("filas"), F.sum("num_pagos").cast("long").alias("num_pagos"))
    return agg.withColumn("target_cliente", payment_label("num_pagos"))


def customers_without_phone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers with obligations and no valid phone to reach them."""
    # Distinct ids first: a customer with very many phones becomes one row.
    reachable = keep_valid_phones(tables.phones(spark, tables_dir)).select("identificacion").distinct()
    return (_portfolio(spark, tables_dir).join(reachable, "identificacion", "left_anti")
            .select("identificacion", "filas", "saldo_total_cliente"))


# ------------------------------------------------------------------ phones

def valid_phones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Phone rows with a customer and a valid mobile or landline number."""
    return keep_valid_phones(tables.phones(spark, tables_dir)).select(
        "identificacion", "telefono_1", "fuente", "telefono_limpio", "tipo_telefono")


def phone_slots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid phone numbered within customer and type, with its slot name."""
    return rank_phone_slots(keep_valid_phones(tables.phones(spark, tables_dir)))


def phones_two_slots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer: the first two mobile and first two landline numbers."""
    return first_phones(keep_valid_phones(tables.phones(spark, tables_dir)))


def phones_wide(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer: one column per phone slot present in the data."""
    return pivot_phones(keep_valid_phones(tables.phones(spark, tables_dir)))


def phone_type_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw phone rows that are valid mobiles, valid landlines or invalid."""
    return audit.phone_type_counts(classify_phones(tables.phones(spark, tables_dir)))


# ---------------------------------------------------------------- products

def _products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.obligations(spark, tables_dir).select("producto").distinct()


def normalize_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct product description folded to lowercase ASCII words."""
    return _products(spark, tables_dir).select("producto", fold_text("producto").alias("texto"))


def standardize_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct product description mapped to its product family."""
    return _products(spark, tables_dir).select("producto", product_family("producto").alias("familia"))


def product_family_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, balance and distinct customers per product family.

    The family is a native expression evaluated on each row where it is
    read, so no join against a table of descriptions is needed.
    """
    rows = clean_obligations(tables.obligations(spark, tables_dir))
    return rows.groupBy(product_family("producto").alias("familia")).agg(
        F.count(F.lit(1)).alias("filas"),
        F.coalesce(F.sum("saldo_capital_mes"), F.lit(0)).cast(SUM_TYPE).alias("saldo"),
        F.count_distinct("identificacion").alias("clientes"))


# -------------------------------------------------------------- enrichment

def enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The enriched obligation table (lazy; see ``plans.enrichment``)."""
    return enrich(tables.obligations(spark, tables_dir), tables.payments(spark, tables_dir),
                  tables.phones(spark, tables_dir))


def with_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The enriched table without contact numbers; phones are not read."""
    return enrich(tables.obligations(spark, tables_dir), tables.payments(spark, tables_dir), None)


# ---------------------------------------------------------- contact work

def _customer_contact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per customer with a valid phone: whether it has a mobile, a landline."""
    valid = keep_valid_phones(tables.phones(spark, tables_dir))
    return valid.groupBy("identificacion").agg(
        F.max((F.col("tipo_telefono") == "CELULAR").cast("int")).alias("__mobile"),
        F.max((F.col("tipo_telefono") == "FIJO").cast("int")).alias("__landline"))


def contactability_by_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per band of worst days past due: customers reachable by mobile, only
    by landline, or not at all, and the balance of the unreachable ones."""
    joined = _portfolio(spark, tables_dir).join(_customer_contact(spark, tables_dir),
                                                "identificacion", "left")
    mobile = F.coalesce(F.col("__mobile"), F.lit(0)) == 1
    landline = F.coalesce(F.col("__landline"), F.lit(0)) == 1
    return joined.groupBy("rango_mora_cliente").agg(
        F.count(F.lit(1)).alias("clientes"),
        F.count_if(mobile).alias("con_celular"),
        F.count_if(~mobile & landline).alias("solo_fijo"),
        F.count_if(~mobile & ~landline).alias("sin_telefono"),
        F.coalesce(F.sum(F.when(~mobile & ~landline, F.col("saldo_total_cliente"))), F.lit(0))
        .cast(SUM_TYPE).alias("saldo_sin_telefono"))


def collection_worklist(spark: SparkSession, tables_dir: str, per_band: int = 50,
                        salts: int = 64) -> DataFrame:
    """The ``per_band`` customers with the largest balance in each band of
    worst days past due, with their first mobile and landline.

    A top-k report in two stages so no band is ranked in one task: the top
    ``per_band`` of each (band, hash salt) share first, then the top of the
    at most ``per_band * salts`` survivors per band. Ties on balance are
    broken by customer id.
    """
    rows = _portfolio(spark, tables_dir).withColumn(
        "__salt", F.pmod(F.xxhash64("identificacion"), F.lit(salts)))
    order = [F.desc("saldo_total_cliente"), F.asc("identificacion")]
    first = rows.withColumn("__r", F.row_number().over(
        Window.partitionBy("rango_mora_cliente", "__salt").orderBy(*order))).where(
        F.col("__r") <= per_band)
    top = first.withColumn("posicion", F.row_number().over(
        Window.partitionBy("rango_mora_cliente").orderBy(*order))).where(F.col("posicion") <= per_band)
    # Only the chosen customers' phones are ranked.
    top = materialize(top, "worklist")
    theirs = keep_valid_phones(tables.phones(spark, tables_dir)).join(top, "identificacion", "left_semi")
    return (top.join(first_phones(theirs), "identificacion", "left")
            .select("rango_mora_cliente", F.col("posicion").cast("int"), "identificacion",
                    "saldo_total_cliente", "max_dias_mora", "productos", "celular_1", "fijo_1"))


# ---------------------------------------------------------- load delays

LATE_LOAD_HOURS = 36


def payment_delay_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per payment channel: how long after payment the rows were loaded.

    Over payment rows with a payment time: rows, mean delay in hours,
    approximate median and 95th percentile (mergeable quantile sketches),
    rows loaded more than 36 hours late, and the longest delay in days.
    Sizes the lateness a payment stream must accept and flags late loads.
    """
    pay = tables.payments(spark, tables_dir).where(F.col("fecha_pago").isNotNull())
    hours = (F.unix_micros("cargado_en") - F.unix_micros("fecha_pago")) / F.lit(3_600_000_000.0)
    agg = pay.groupBy("canal").agg(
        F.count(F.lit(1)).alias("filas"),
        F.avg(hours).alias("retraso_medio_horas"),
        F.percentile_approx(hours, [0.5, 0.95], 10000).alias("__q"),
        F.count_if(hours > LATE_LOAD_HOURS).alias("tardios"),
        (F.max(hours) / 24).alias("retraso_max_dias"))
    return agg.select("canal", "filas", "retraso_medio_horas",
                      F.col("__q")[0].alias("retraso_p50_horas"), F.col("__q")[1].alias("retraso_p95_horas"),
                      "tardios", "retraso_max_dias")
