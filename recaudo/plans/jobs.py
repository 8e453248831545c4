"""Runnable jobs: enrichment with its exports, and the propensity model.

``run_enrichment`` is the production job: it builds the enriched table,
writes it once as Parquet under the output folder (the copy every later
step reads, so the joins run once), then writes the comma- and
pipe-separated UTF-8 exports from that copy, counts the paid rows and takes
the two previews. ``run_propensity`` reads the pipe export back with its
types, never cleaning numbers again, and trains and evaluates the model.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DecimalType, LongType

from recaudo.operators.audit import class_share, table_shape
from recaudo.operators.model import LABEL
from recaudo.plans import propensity
from recaudo.plans.enrichment import (
    count_paid,
    enrich_obligations as enrich,
    preview_enriched,
    preview_paid,
)
from recaudo.session import work_path
from recaudo.sources import delimited, tables

log = logging.getLogger(__name__)

ENRICHED_TYPES = {
    "saldo_capital_mes": DecimalType(18, 2),
    "pago_minimo": DecimalType(18, 2),
    "dias_mora": DecimalType(18, 2),
    "total_pagos": DecimalType(28, 2),
    "num_pagos": LongType(),
    "saldo_total_cliente": DecimalType(28, 2),
}
BUSINESS_COLUMNS = ["tipo_cliente", "estado_origen", "saldo_total_cliente", "rango_dias_mora",
                    "rango_mora_cliente", "cumple_pago_minimo"]


@dataclass
class EnrichmentRun:
    enriched: DataFrame
    table_path: str
    csv_path: str
    pipe_path: str
    paid_rows: int
    paid_preview: list
    business_preview: list


def run_enrichment(obligations: DataFrame, payments: DataFrame, phones: DataFrame,
                   output_dir: str, preview_rows: int = 5,
                   phone_col: str = "telefono_1") -> EnrichmentRun:
    """Enrich, persist as Parquet, export twice, count paid rows, preview."""
    spark = obligations.sparkSession
    out = output_dir.rstrip("/")
    table_path, csv_path, pipe_path = f"{out}/enriched", f"{out}/enriched_csv", f"{out}/enriched_pipe"
    enrich(obligations, payments, phones, phone_col=phone_col).write.mode("overwrite").parquet(table_path)
    enriched = spark.read.parquet(table_path)
    delimited.write_csv(enriched, csv_path)
    delimited.write_pipe(enriched, pipe_path)
    paid = count_paid(enriched)
    paid_preview = [r.asDict() for r in preview_paid(enriched, preview_rows).collect()]
    business = [r.asDict() for r in preview_enriched(
        enriched, preview_rows, ["identificacion", "obligacion", *BUSINESS_COLUMNS]).collect()]
    log.info("enriched rows with a payment: %d", paid)
    return EnrichmentRun(enriched, table_path, csv_path, pipe_path, paid, paid_preview, business)


def read_enriched(spark: SparkSession, pipe_path: str, columns: list[str]) -> DataFrame:
    """The pipe export read back with the enriched column types."""
    return delimited.read_export(spark, pipe_path, ENRICHED_TYPES, sep="|", columns=columns)


@dataclass
class PropensityRun:
    label_distribution: DataFrame
    input_shape: tuple
    scores: DataFrame
    coefficients: DataFrame
    metrics: DataFrame


def run_propensity(enriched_rows: DataFrame, test_fraction=0.3, seed: int = 42,
                   c: float = 1.0, max_iter: int = 1000) -> PropensityRun:
    """Label profile, model input shape, fit and hold-out metrics."""
    spark = enriched_rows.sparkSession
    distribution = class_share(
        enriched_rows.selectExpr(f"CAST(num_pagos > 0 AS INT) AS {LABEL}"), LABEL)
    prepared = propensity.prepare(enriched_rows, test_fraction, seed)
    shape = tuple(table_shape(prepared.split.drop("conjunto")).first())
    log.info("model input: %d rows, %d columns", *shape)
    fitted = propensity.fit(prepared, c, max_iter)
    return PropensityRun(distribution, shape, fitted.scores,
                         propensity.coefficient_table(spark, fitted), propensity.evaluate(fitted))


# ------------------------------------------------ jobs over a tables folder

def _enrich_into_work_folder(spark: SparkSession, tables_dir: str) -> EnrichmentRun:
    return run_enrichment(tables.obligations(spark, tables_dir), tables.payments(spark, tables_dir),
                          tables.phones(spark, tables_dir), work_path(spark, "enrichment"))


def enrich_obligations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the enrichment job with its exports; return the enriched table."""
    return _enrich_into_work_folder(spark, tables_dir).enriched


def read_enriched_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the enrichment and read its pipe export back with types."""
    run = _enrich_into_work_folder(spark, tables_dir)
    return read_enriched(spark, run.pipe_path, run.enriched.columns)


def payment_propensity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Enrichment, pipe export, model on the export; hold-out metrics."""
    run = _enrich_into_work_folder(spark, tables_dir)
    exported = read_enriched(spark, run.pipe_path, run.enriched.columns)
    return run_propensity(exported).metrics
