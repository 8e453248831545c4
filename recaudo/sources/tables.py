"""Project tables stored as Parquet, one file or folder per table.

A tables folder holds ``obligaciones``, ``pagos``, ``telefonos`` and
``lineas_archivo`` (see the README for their columns). Reading through these
helpers keeps column pruning and filter pushdown: callers select only the
columns they use and Catalyst pushes that projection into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

OBLIGATIONS = "obligaciones"
PAYMENTS = "pagos"
PHONES = "telefonos"
FILE_LINES = "lineas_archivo"
SNAPSHOTS = "cortes_mensuales"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def obligations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, OBLIGATIONS)


def payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, PAYMENTS)


def phones(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, PHONES)


def file_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, FILE_LINES)


def snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, SNAPSHOTS)
