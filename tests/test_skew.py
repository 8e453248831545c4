"""Hot keys: one customer and one account key holding a third of the rows.

The rows are made up for the test. With the skew thresholds lowered to the
test's size, adaptive execution must split the hot partitions of the
enrichment joins over several tasks, and the result must equal the run
without splitting.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from recaudo.operators.payments import aggregate_payments, join_payments, with_obligation_key
from recaudo.operators.portfolio import attach_customer_figures, clean_obligations, customer_portfolio
from tests.compare import normalized

N = 30000

LOW_THRESHOLDS = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture(scope="module")
def skewed(spark):
    ob_rows = []
    for i in range(N):
        if i % 3 == 0:
            ident, obligation = "8600012345", f"TC-4999999 cuota {i}"
        elif i % 50 == 1:
            ident, obligation = None, f"SIN NUMERO {chr(65 + i % 26)}"
        else:
            ident, obligation = str(1000 + i % 4000), f"TC-{4000000 + i % 7000}"
        ob_rows.append((ident, obligation, f"$ {i}.000,00", "$ 1.000", str(i % 700), str(i % 3)))
    pay_rows = [("4999999" if i % 3 == 0 else str(4000000 + i % 7000), f"$ {i % 500},00",
                 "APROBADO" if i % 4 else "RECHAZADO") for i in range(N * 2)]
    ob = spark.createDataFrame(ob_rows, "identificacion string, obligacion string, saldo_capital_mes string, "
                                        "pago_minimo string, dias_mora string, estado_cliente string")
    pay = spark.createDataFrame(pay_rows, "cuenta string, pagos string, estado_pago string")
    return ob, pay


def _run(spark, settings, build):
    previous = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        df = build().withColumn("__task", F.spark_partition_id())
        rows = df.collect()
        return rows, df._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in previous.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def _largest_task(rows):
    counts = {}
    for r in rows:
        counts[r["__task"]] = counts.get(r["__task"], 0) + 1
    return max(counts.values())


@pytest.mark.parametrize("join", ["payments", "customers"])
def test_hot_key_partitions_are_split(spark, skewed, join):
    ob, pay = skewed
    rows = with_obligation_key(clean_obligations(ob))

    def build():
        if join == "payments":
            return join_payments(rows, aggregate_payments(pay))
        return attach_customer_figures(rows, customer_portfolio(rows))

    plain_rows, _ = _run(spark, {**LOW_THRESHOLDS, "spark.sql.adaptive.skewJoin.enabled": "false"}, build)
    split_rows, plan = _run(spark, LOW_THRESHOLDS, build)
    assert "SortMergeJoin(skew=true)" in plan
    assert _largest_task(plain_rows) >= N // 3
    assert _largest_task(split_rows) < _largest_task(plain_rows) / 2
    strip = lambda rs: normalized(tuple(v for k, v in r.asDict().items() if k != "__task") for r in rs)
    assert strip(split_rows) == strip(plain_rows)
    assert len(split_rows) == N
