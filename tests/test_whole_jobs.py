"""Jobs from end to end, with every figure worked out again in plain Python."""

from __future__ import annotations

from decimal import Decimal

import pytest

from recaudo.operators import metrics
from recaudo.operators.audit import class_share, key_coverage
from recaudo.plans import reports
from recaudo.plans.deliveries import run_delivery_enrichment
from recaudo.plans.enrichment import count_paid, preview_enriched, preview_paid
from recaudo.plans.jobs import run_propensity
from recaudo.sources import tables


def test_propensity_metrics_follow_from_the_scores(spark, sf_mid):
    run = run_propensity(reports.with_payments(spark, sf_mid))
    scores = [(r[metrics.LABEL], int(r[metrics.PREDICTION]), r[metrics.PROBABILITY]) for r in run.scores.collect()]
    found = {(r.metrica, r.clase): r.valor for r in run.metrics.collect()}
    cell = {(a, p): sum((y, q) == (a, p) for y, q, _ in scores) for a in (0, 1) for p in (0, 1)}
    expected = {("tn", None): cell[0, 0], ("fp", None): cell[0, 1], ("fn", None): cell[1, 0], ("tp", None): cell[1, 1],
                ("accuracy", None): (cell[0, 0] + cell[1, 1]) / len(scores)}
    per_class = {}
    for c in (0, 1):
        predicted, actual = cell[0, c] + cell[1, c], cell[c, 0] + cell[c, 1]
        precision, recall = cell[c, c] / predicted, cell[c, c] / actual
        per_class[c] = precision, recall, 2 * precision * recall / (precision + recall), actual
    share = [per_class[c][3] / len(scores) for c in (0, 1)]
    averages = {"macro avg": (0.5, 0.5), "weighted avg": share}
    for name, values in [("0", per_class[0]), ("1", per_class[1])] + [
            (n, (*[sum(w * per_class[c][i] for c, w in enumerate(ws)) for i in range(3)], len(scores))) for n, ws in averages.items()]:
        expected |= {(metric, name): v for metric, v in zip(("precision", "recall", "f1-score", "support"), values)}
    paying, others = ([p for y, _, p in scores if y == label] for label in (1, 0))
    expected["roc_auc", None] = sum((a > b) + (a == b) / 2 for a in paying for b in others) / len(paying) / len(others)
    assert found == pytest.approx(expected) and all(q == (p > 0.5) for _, q, p in scores)
    assert run.label_distribution.count() == 2


def test_key_coverage_counts_rows_and_accounts(spark):
    rows = spark.createDataFrame([("1",), ("1",), ("2",), ("0500",), (None,)], "obligacion_num string")
    totals = spark.createDataFrame([("1", Decimal(5), 1), ("500", Decimal("7.5"), 2), ("9", Decimal(-1), 1)],
                                   "cuenta string, total_pagos decimal(28,2), num_pagos long")
    found = key_coverage(rows, totals).first().asDict()
    assert found == found | {"filas": 5, "con_clave": 4, "con_cuenta": 2, "sin_cuenta": 3, "cuentas": 3,
                             "cuentas_con_obligacion": 1, "total_huerfano": Decimal("6.50")}


def test_class_shares_add_up_to_one(spark):
    labels = spark.createDataFrame([(0,)] * 3 + [(1,)], "target_pago int")
    assert {tuple(r) for r in class_share(labels, "target_pago").collect()} == {(0, 3, 0.75), (1, 1, 0.25)}


def test_customer_label_covers_all_obligations(spark, tmp_path):
    obligations = [("01", "TC-5"), ("1", "TC-6"), ("2", "TC-7"), (None, "TC-5"), ("3", None)]
    payments = [("5", "$ 0", "APROBADO"), ("5", "$ 1", "APROBADO"), ("7", "$ 1", "RECHAZADO"), ("7", "NA", "APROBADO")]
    spark.createDataFrame(obligations, "identificacion string, obligacion string").write.parquet(f"{tmp_path}/obligaciones.parquet")
    spark.createDataFrame(payments, "cuenta string, pagos string, estado_pago string").write.parquet(f"{tmp_path}/pagos.parquet")
    found = {tuple(r) for r in reports.customer_payment_label(spark, str(tmp_path)).collect()}
    assert found == {("1", 2, 2, 1), ("2", 1, 0, 0), ("3", 1, 0, 0)}


def test_previews_show_the_first_rows_by_key(spark):
    rows = [(str(i), f"TC-{i}", str(i), i % 3, Decimal(i)) for i in range(9, 0, -1)]
    enriched = spark.createDataFrame(
        rows, "identificacion string, obligacion string, obligacion_num string, num_pagos long, total_pagos decimal(28,2)")
    assert [tuple(r) for r in preview_paid(enriched, 3).collect()] == [
        ("1", "TC-1", 1, Decimal(1)), ("2", "TC-2", 2, Decimal(2)), ("4", "TC-4", 1, Decimal(4))]
    assert [tuple(r) for r in preview_enriched(enriched, 2).collect()] == rows[:-3:-1]
    assert [tuple(r) for r in preview_enriched(enriched, 2, ["num_pagos"]).collect()] == [(1,), (2,)]
    assert count_paid(enriched) == 6


def test_delivery_exports_read_back(spark, sf_small, tmp_path):
    run = run_delivery_enrichment(tables.file_lines(spark, sf_small), str(tmp_path / "out"))
    rows = {tuple(str(v) for v in r) for r in run.enriched.select("entrega", "obligacion", "total_pagos").collect()}
    for path, sep in ((run.csv_path, ","), (run.pipe_path, "|")):
        back = spark.read.option("multiLine", True).csv(path, sep=sep, header=True, escape='"')
        assert back.count() == run.enriched.count() > 0
        assert {tuple(str(v) for v in r) for r in back.select("entrega", "obligacion", "total_pagos").collect()} == rows
    assert run.report.count() > 0 and set(run.rejected.columns) >= {"archivo", "linea"}
