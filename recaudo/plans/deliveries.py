"""Jobs over delivered text files: validation, reading, load report, enrichment.

``enrich_deliveries`` runs the enrichment of ``plans.enrichment`` on every
valid delivery at once: the delivery id is added to every join and grouping
key, so deliveries never mix and one Spark job serves them all, however
many there are.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recaudo.plans.enrichment import enrich_obligations as enrich
from recaudo.session import materialize, work_path
from recaudo.sources import delimited, tables
from recaudo.sources.delivered import (
    OBLIGATIONS_FILE,
    PAYMENTS_FILE,
    PHONES_FILE,
    accepted,
    data_lines,
    decoded_lines,
    headers,
    rejected,
)


@dataclass
class Parsed:
    decoded: DataFrame
    headers: DataFrame
    body: DataFrame


def parse(lines: DataFrame, write_once: bool = False) -> Parsed:
    """Decode and split every line; ``write_once`` writes the split lines
    to the shared folder first, for jobs that derive several outputs."""
    decoded = decoded_lines(lines)
    if write_once:
        decoded = materialize(decoded, "delivered-lines")
    hdr = headers(decoded)
    return Parsed(decoded, hdr, data_lines(decoded, hdr))


def header_check(parsed: Parsed) -> DataFrame:
    return parsed.headers.select("archivo", F.col("kind").alias("tipo"), "columnas", "faltantes",
                                 "repetidas", "valido")


def load_report(parsed: Parsed) -> DataFrame:
    """Per file: lines, empty lines, loaded, rejected and short lines.

    One aggregate over the lines; invalid files report 0 loaded, rejected
    and short lines.
    """
    hdr = parsed.headers.select("archivo", "valido", F.size("columnas").alias("__width"))
    per_line = parsed.decoded.select(
        "archivo", "linea", (F.col("texto") == "").alias("__empty"),
        F.size("campos_lista").alias("__fields"))
    joined = per_line.join(hdr, "archivo", "left")
    data = (F.col("linea") > 1) & ~F.col("__empty") & F.coalesce(F.col("valido"), F.lit(False))
    agg = joined.groupBy("archivo").agg(
        F.coalesce(F.max("valido"), F.lit(False)).alias("valido"),
        F.count(F.lit(1)).alias("lineas"),
        F.count_if("__empty").alias("vacias"),
        F.count_if(data & (F.col("__fields") <= F.col("__width"))).alias("filas"),
        F.count_if(data & (F.col("__fields") > F.col("__width"))).alias("rechazadas"),
        F.count_if(data & (F.col("__fields") < F.col("__width"))).alias("cortas"),
    )
    return agg.select("archivo", "valido", *[F.col(c).cast("long") for c in
                                             ("lineas", "vacias", "filas", "rechazadas", "cortas")])


def valid_deliveries(parsed: Parsed) -> DataFrame:
    """Deliveries whose three files are present and valid."""
    kinds = [OBLIGATIONS_FILE, PAYMENTS_FILE, PHONES_FILE]
    return (parsed.headers.groupBy("entrega")
            .agg(*[F.max(F.when(F.col("kind") == k, F.col("valido").cast("int"))).alias(k) for k in kinds])
            .where(" AND ".join(f"{k} = 1" for k in kinds))
            .select("entrega"))


def enriched_deliveries(parsed: Parsed) -> DataFrame:
    """Enriched rows of every valid delivery; ``entrega`` first."""
    ok = valid_deliveries(parsed)
    ob = accepted(parsed.body, OBLIGATIONS_FILE, with_delivery=True).join(ok, "entrega", "left_semi")
    pay = accepted(parsed.body, PAYMENTS_FILE, with_delivery=True).join(ok, "entrega", "left_semi")
    ph = accepted(parsed.body, PHONES_FILE, with_delivery=True).join(ok, "entrega", "left_semi")
    return enrich(ob.drop("archivo", "linea"), pay.drop("archivo", "linea"), ph.drop("archivo", "linea"),
                  scope=["entrega"], phone_col="telefono")


@dataclass
class DeliveryRun:
    enriched: DataFrame
    csv_path: str
    pipe_path: str
    report: DataFrame
    rejected: DataFrame


def run_delivery_enrichment(lines: DataFrame, output_dir: str) -> DeliveryRun:
    """Validate, read, enrich and export every delivery; write the load
    report and the quarantined lines beside the exports."""
    spark = lines.sparkSession
    out = output_dir.rstrip("/")
    parsed = parse(lines, write_once=True)
    enriched_path = f"{out}/enriched"
    enriched_deliveries(parsed).write.mode("overwrite").parquet(enriched_path)
    enriched = spark.read.parquet(enriched_path)
    delimited.write_csv(enriched, f"{out}/enriched_csv", partition_by=["entrega"])
    delimited.write_pipe(enriched, f"{out}/enriched_pipe", partition_by=["entrega"])
    load_report(parsed).write.mode("overwrite").parquet(f"{out}/load_report")
    rejected(parsed.body).write.mode("overwrite").parquet(f"{out}/rejected_lines")
    return DeliveryRun(enriched, f"{out}/enriched_csv", f"{out}/enriched_pipe",
                       spark.read.parquet(f"{out}/load_report"),
                       spark.read.parquet(f"{out}/rejected_lines"))


# ------------------------------------------------ jobs over a tables folder

def _parsed(spark: SparkSession, tables_dir: str) -> Parsed:
    return parse(tables.file_lines(spark, tables_dir))


def delivery_header_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Header names, missing and repeated columns and validity per file."""
    return header_check(_parsed(spark, tables_dir))


def read_obligations_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the valid obligation files, as text."""
    return accepted(_parsed(spark, tables_dir).body, OBLIGATIONS_FILE)


def read_payments_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the valid payment files, as text."""
    return accepted(_parsed(spark, tables_dir).body, PAYMENTS_FILE)


def read_phones_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the valid phone files, as text."""
    return accepted(_parsed(spark, tables_dir).body, PHONES_FILE)


def rejected_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of valid files with more fields than their header."""
    return rejected(_parsed(spark, tables_dir).body)


def delivery_load_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines read, empty, loaded, rejected and short per file."""
    return load_report(_parsed(spark, tables_dir))


def enrich_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the per-delivery enrichment with its exports; return the rows."""
    run = run_delivery_enrichment(tables.file_lines(spark, tables_dir),
                                  work_path(spark, "deliveries"))
    return run.enriched
