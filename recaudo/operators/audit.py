"""Data-quality checks and summary tables over the cleaned extracts.

Each function returns a small DataFrame; none collects rows to the driver.
Summaries are grouped aggregates (partial aggregation before the shuffle);
key checks aggregate each side to its key before joining, so hot keys are
folded early.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from recaudo.functions.amounts import parse_amount
from recaudo.functions.phones import LANDLINE, MOBILE

SUM_TYPE = DecimalType(38, 2)
INVALID_PHONE = "INVALIDO"


def status_counts(payments: DataFrame, status_col: str = "estado_pago") -> DataFrame:
    """Rows per raw status text, null included, compared exactly."""
    return payments.groupBy(status_col).agg(F.count(F.lit(1)).alias("filas"))


def unparsed_amounts(table: DataFrame, table_name: str, columns: list[str]) -> DataFrame:
    """Per text column: rows, null values and non-null values that do not parse.

    One aggregate pass over the table for all columns, then an unpivot.
    """
    aggs = []
    for c in columns:
        parsed = parse_amount(F.col(c))
        aggs += [F.count_if(F.col(c).isNull()).alias(f"{c}__nulos"),
                 F.count_if(F.col(c).isNotNull() & parsed.isNull()).alias(f"{c}__no")]
    wide = table.agg(F.count(F.lit(1)).alias("filas"), *aggs)
    stack = ", ".join(f"'{c}', `{c}__nulos`, `{c}__no`" for c in columns)
    return wide.selectExpr(
        f"'{table_name}' AS tabla",
        f"stack({len(columns)}, {stack}) AS (columna, nulos, no_numericos)",
        "filas",
    ).select("tabla", "columna", "filas", "nulos", "no_numericos")


def phone_type_counts(classified: DataFrame) -> DataFrame:
    """Exactly three rows: valid mobiles, valid landlines and invalid rows."""
    kind = F.coalesce(F.col("tipo_telefono"), F.lit(INVALID_PHONE))
    counts = classified.groupBy(kind.alias("tipo")).agg(F.count(F.lit(1)).alias("filas"))
    kinds = classified.sparkSession.createDataFrame(
        [(MOBILE,), (LANDLINE,), (INVALID_PHONE,)], "tipo string")
    return (F.broadcast(kinds).join(counts, "tipo", "left")
            .select("tipo", F.coalesce("filas", F.lit(0)).cast("long").alias("filas")))


def key_coverage(obligation_rows: DataFrame, totals: DataFrame) -> DataFrame:
    """Matched, unmatched and orphan counts between obligation keys and accounts.

    Obligation rows are first counted per key, so the full outer join sees
    one row per key on each side; one aggregate then yields every figure.
    """
    keys = obligation_rows.groupBy("obligacion_num").agg(F.count(F.lit(1)).alias("__rows"))
    acc = totals.select(F.col("cuenta").alias("obligacion_num"), F.lit(1).alias("__acc"),
                        F.col("total_pagos").alias("__total"))
    both = keys.join(acc, "obligacion_num", "full_outer")
    has_key = F.col("obligacion_num").isNotNull() & F.col("__rows").isNotNull()
    matched = has_key & F.col("__acc").isNotNull()
    agg = both.agg(
        F.coalesce(F.sum("__rows"), F.lit(0)).alias("filas"),
        F.coalesce(F.sum(F.when(has_key, F.col("__rows"))), F.lit(0)).alias("con_clave"),
        F.coalesce(F.sum(F.when(matched, F.col("__rows"))), F.lit(0)).alias("con_cuenta"),
        F.count("__acc").alias("cuentas"),
        F.count_if(matched).alias("cuentas_con_obligacion"),
        F.coalesce(F.sum(F.when(F.col("__acc").isNotNull() & ~matched, F.col("__total"))),
                   F.lit(0)).cast(SUM_TYPE).alias("total_huerfano"),
    )
    return agg.select(
        F.col("filas").cast("long"), F.col("con_clave").cast("long"),
        F.col("con_cuenta").cast("long"),
        (F.col("filas") - F.col("con_cuenta")).cast("long").alias("sin_cuenta"),
        F.col("cuentas").cast("long"), F.col("cuentas_con_obligacion").cast("long"),
        (F.col("cuentas") - F.col("cuentas_con_obligacion")).cast("long").alias("cuentas_huerfanas"),
        "total_huerfano")


def orphan_accounts(totals: DataFrame, obligation_rows: DataFrame) -> DataFrame:
    """Account totals whose account matches no obligation key (anti join)."""
    keys = obligation_rows.select(F.col("obligacion_num").alias("cuenta")).where(
        F.col("cuenta").isNotNull()).distinct()
    return totals.join(keys, "cuenta", "left_anti")


def band_summary(rows: DataFrame, band_col: str, balance_col: str) -> DataFrame:
    """Rows, summed balance and distinct customers per band."""
    return rows.groupBy(band_col).agg(
        F.count(F.lit(1)).alias("filas"),
        F.coalesce(F.sum(balance_col), F.lit(0)).cast(SUM_TYPE).alias("saldo"),
        F.count_distinct("identificacion").alias("clientes"))


def approx_distinct_customers(rows: DataFrame, group_col: str, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct customers per group with a mergeable HLL sketch.

    Sketches of 2^lg_config_k registers have a relative standard error of
    about 1.04 / sqrt(2^lg_config_k) (0.8% at the default) and count exactly
    while a group holds few distinct values, so small groups are exact. Each
    group carries a fixed-size sketch through the shuffle, whatever its size.
    """
    return rows.groupBy(group_col).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("identificacion", lg_config_k)).alias("clientes_aprox"))


def class_share(rows: DataFrame, label: str) -> DataFrame:
    """Rows per label value and their share of all rows.

    The total comes from a window over the aggregated counts, which hold one
    row per label value.
    """
    counts = rows.groupBy(label).agg(F.count(F.lit(1)).alias("filas"))
    total = F.sum("filas").over(Window.partitionBy())
    return counts.select(label, "filas", (F.col("filas") / total).cast("double").alias("proporcion"))


def class_counts(rows: DataFrame, label: str) -> DataFrame:
    """Rows per label value, most frequent first (the label bar chart's data)."""
    return rows.groupBy(label).agg(F.count(F.lit(1)).alias("filas")).orderBy(
        F.desc("filas"), F.asc(label))


def table_shape(df: DataFrame) -> DataFrame:
    """One row: the number of rows and of columns of ``df``."""
    return df.agg(F.count(F.lit(1)).alias("filas")).select(
        "filas", F.lit(len(df.columns)).cast("long").alias("columnas"))
