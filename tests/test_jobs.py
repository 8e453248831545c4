"""Enrichment job outputs, per-delivery isolation and physical plan checks."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from recaudo.plans import deliveries, jobs, reports
from recaudo.plans.enrichment import enrich_obligations
from recaudo.sources import delimited, tables
from recaudo.sources.delivered import OBLIGATIONS_FILE, PAYMENTS_FILE, PHONES_FILE, accepted
from tests.compare import normalized


@pytest.fixture(scope="module")
def small(sf_small):
    return sf_small


def test_export_round_trip(spark, small):
    out = tempfile.mkdtemp(prefix="export-")
    run = jobs.run_enrichment(tables.obligations(spark, small), tables.payments(spark, small),
                              tables.phones(spark, small), out)
    back = jobs.read_enriched(spark, run.pipe_path, run.enriched.columns)
    assert back.dtypes == run.enriched.dtypes
    assert normalized(back.collect()) == normalized(run.enriched.collect())
    csv = spark.read.option("header", "true").option("multiLine", "true").option("escape", '"').csv(
        run.csv_path)
    assert csv.count() == run.enriched.count() == tables.obligations(spark, small).count()
    assert run.paid_rows == run.enriched.where("num_pagos > 0").count()
    assert len(run.paid_preview) == min(5, run.paid_rows)


def test_round_trip_of_awkward_text(spark):
    # Made-up text values exercising separators, quotes, breaks and accents.
    rows = [("a|b", 'q"x', "l1\nl2", "tab\there", ""), (None, "ñandú é", " sp ", None, "x"),
            ("\r", "", '""', None, None)]
    df = spark.createDataFrame(rows, "c1 string, c2 string, c3 string, c4 string, c5 string")
    path = os.path.join(tempfile.mkdtemp(prefix="awkward-"), "pipe")
    delimited.write_pipe(df, path)
    back = delimited.read_export(spark, path, {}, columns=df.columns)
    assert sorted(map(repr, (tuple(r) for r in back.collect()))) == sorted(map(repr, rows))


def test_deliveries_never_mix(spark, small):
    parsed = deliveries.parse(tables.file_lines(spark, small))
    together = deliveries.enriched_deliveries(parsed)
    ok = [r[0] for r in deliveries.valid_deliveries(parsed).collect()]
    assert ok
    separate = None
    for entrega in ok:
        def rows(kind):
            return (accepted(parsed.body, kind, with_delivery=True)
                    .where(F.col("entrega") == entrega).drop("archivo", "linea"))
        one = enrich_obligations(rows(OBLIGATIONS_FILE), rows(PAYMENTS_FILE), rows(PHONES_FILE),
                                 scope=["entrega"], phone_col="telefono")
        separate = one if separate is None else separate.unionByName(one)
    assert normalized(together.collect()) == normalized(separate.collect())
    invalid = set(r["entrega"] for r in parsed.headers.where("NOT valido").collect())
    assert not invalid & set(r[0] for r in together.select("entrega").distinct().collect())


def _physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_enrichment_plan_is_native_and_distributed(spark, small):
    plan = _physical_plan(reports.enriched(spark, small))
    assert "EvalPython" not in plan
    assert "SinglePartition" not in plan
    scan_columns = reports.payment_totals_per_account(spark, small)._jdf.queryExecution() \
        .executedPlan().toString()
    assert "PushedFilters: [IsNotNull(cuenta), EqualTo(estado_pago,APROBADO)]" in scan_columns \
        or "EqualTo(estado_pago,APROBADO)" in scan_columns
    assert "canal" not in scan_columns.split("ReadSchema:")[-1].split("\n")[0]
