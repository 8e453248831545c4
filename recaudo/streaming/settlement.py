"""Pending payment attempts followed until their final status arrives.

Two jobs read the same payment stream:

* ``start_overdue_alerts`` reports each pending attempt that had no final row
  within five days, as soon as the stream's clock has passed them. It is an
  outer join of pending and final rows in event time, so its state only holds
  the attempts of the last days. A row that arrives further behind the clock
  than ``lateness`` is not seen by it: an attempt may then be reported although
  it was settled in time.
* ``start_settlements`` keeps the exact table. Each batch adds the few columns
  that decide about its attempts; ``current_settlements`` puts them together.
  Nothing depends on the order of arrival, on how rows are cut into batches or
  on stops, and late rows count like any other: the final row of an attempt
  that was reported as overdue turns it into ``TARDE``.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from recaudo.operators.payments import APPROVED
from recaudo.streaming import keyed_table
from recaudo.streaming.payments import with_trigger

PENDING = "PENDIENTE"
FINAL = (APPROVED, "RECHAZADO")
DAYS = 5

ALERT_SCHEMA = "id_pago long, cuenta string, pendiente_desde timestamp"
_FACTS_SCHEMA = ("id_pago long, pendiente struct<cargado_en:timestamp,cuenta:string>, "
                 "finales array<struct<cargado_en:timestamp,estado_pago:string>>, reloj timestamp")


def start_overdue_alerts(payments: DataFrame, output_dir: str, days: int = DAYS, lateness: str = "36 hours",
                         available_now: bool = False, processing_time: str | None = None) -> StreamingQuery:
    """Append pending attempts without a final row for ``days`` days to a table."""
    out = output_dir.rstrip("/")
    rows = payments.select("id_pago", "cuenta", "estado_pago", "cargado_en").withWatermark("cargado_en", lateness)

    def with_status(*statuses: str) -> DataFrame:
        """Rows of these statuses, repeats left out; only they are kept in state.

        The condition reads the load time, so that Spark applies it after the
        watermark: rows of every status move the stream's clock.
        """
        loaded = F.when(F.col("estado_pago").isin(*statuses), F.col("cargado_en"))
        return rows.where(loaded.isNotNull()).dropDuplicates(["id_pago", "estado_pago", "cargado_en"])

    pending = with_status(PENDING).select("id_pago", "cuenta", F.col("cargado_en").alias("pendiente_desde"))
    final = with_status(*FINAL).select(F.col("id_pago").alias("id_final"), F.col("cargado_en").alias("resuelto_en"))
    since = F.col("pendiente_desde")
    in_time = ((F.col("id_pago") == F.col("id_final")) & (F.col("resuelto_en") > since)
               & (F.col("resuelto_en") <= since + F.lit(timedelta(days=days))))
    overdue = pending.join(final, in_time, "left_outer").where(F.col("id_final").isNull())
    writer = (overdue.select("id_pago", "cuenta", "pendiente_desde").writeStream.format("parquet")
              .option("checkpointLocation", f"{out}/alerts-checkpoint"))
    return with_trigger(writer, available_now, processing_time).start(f"{out}/alerts")


def overdue_alerts(spark: SparkSession, output_dir: str) -> DataFrame:
    """All attempts reported as overdue so far."""
    return spark.read.schema(ALERT_SCHEMA).parquet(f"{output_dir.rstrip('/')}/alerts")


def _facts(batch: DataFrame) -> DataFrame:
    """Per attempt of a batch: its first pending row, its final rows, and the
    newest load time of any of its rows."""
    status = F.col("estado_pago")
    return batch.groupBy("id_pago").agg(
        F.min(F.when(status == PENDING, F.struct("cargado_en", "cuenta"))).alias("pendiente"),
        F.collect_set(F.when(status.isin(*FINAL), F.struct("cargado_en", "estado_pago"))).alias("finales"),
        F.max("cargado_en").alias("reloj"))


def start_settlements(payments: DataFrame, output_dir: str, available_now: bool = False,
                      processing_time: str | None = None) -> StreamingQuery:
    """Keep what ``current_settlements`` needs of every payment attempt."""
    out = output_dir.rstrip("/")
    write = keyed_table.batch_writer(f"{out}/table")
    writer = payments.writeStream.option("checkpointLocation", f"{out}/checkpoint").foreachBatch(
        lambda batch, batch_id: write(_facts(batch), batch_id))
    return with_trigger(writer, available_now, processing_time).start()


def current_settlements(spark: SparkSession, output_dir: str, days: int = DAYS) -> DataFrame:
    """One row per attempt that was ever pending, with its first final row after that.

    ``resultado`` is ``RESUELTO`` when it came within ``days`` days, ``TARDE``
    when later; without one ``VENCIDO`` once rows loaded more than ``days``
    days after it have arrived, else ``ABIERTO``.
    """
    facts = spark.read.schema(_FACTS_SCHEMA).parquet(keyed_table.changes_path(f"{output_dir.rstrip('/')}/table"))
    clock = facts.agg(F.max("reloj")).first()[0]
    attempts = facts.groupBy("id_pago").agg(
        F.min("pendiente").alias("pendiente"), F.flatten(F.collect_list("finales")).alias("finales"),
    ).where(F.col("pendiente").isNotNull())
    since = F.col("pendiente.cargado_en")
    settled = attempts.withColumn("final", F.array_min(F.filter("finales", lambda row: row["cargado_en"] > since)))
    deadline = since + F.lit(timedelta(days=days))
    when = F.col("final.cargado_en")
    result = (F.when(when <= deadline, "RESUELTO").when(when.isNotNull(), "TARDE")
              .when(F.lit(clock) > deadline, "VENCIDO").otherwise("ABIERTO"))
    return settled.select("id_pago", "pendiente.cuenta", since.alias("pendiente_desde"),
                          F.col("final.estado_pago").alias("estado_final"), when.alias("resuelto_en"),
                          result.alias("resultado"))
