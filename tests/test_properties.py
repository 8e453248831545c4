"""Properties of the enrichment on random dirty extracts (Hypothesis).

Rows are drawn from small pools of made-up ids, obligation texts, amounts,
statuses and phone numbers, including the dirt the real extracts carry.
"""

from __future__ import annotations

import re
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from recaudo.operators.model import class_weights
from recaudo.plans.enrichment import enrich_obligations

IDS = st.sampled_from(["1", "01", "2", "8600012345", None, "x9"])
OBLIGATIONS = st.sampled_from(["TC-100", "TC-0100", "OB-200-9", "SIN NUMERO", None, "300", "Crédito 300"])
AMOUNTS = st.sampled_from(["$ 1.000,50", "$ 0,00", "SIN DATO", "NA", "", None, "-$ 5", "60.000", "12,5"])
ACCOUNTS = st.sampled_from(["100", "0100", "200", "300", None, "999"])
STATUSES = st.sampled_from(["APROBADO", "aprobado", "APROBADO ", "RECHAZADO", None])
PHONES = st.sampled_from(["7000000001", "(75) 1234-5678", "234-5678", "+57 7012345678", "SIN DATO",
                          None, "1234567", "1234567"])

OB_SCHEMA = ("identificacion string, obligacion string, saldo_capital_mes string, pago_minimo string, "
             "dias_mora string, estado_cliente string")


def amount(text):
    if text is None:
        return None
    cleaned = text.replace("$", "").replace(" ", "").replace(".", "").replace(",", ".")
    if not re.fullmatch(r"-?([0-9]+(\.[0-9]*)?|\.[0-9]+)", cleaned):
        return None
    return Decimal(cleaned).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)


def canon(text):
    if text is not None and re.fullmatch(r"[0-9]+", text):
        return text.lstrip("0") or "0"
    return text


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    obligations=st.lists(st.tuples(IDS, OBLIGATIONS, AMOUNTS, AMOUNTS, AMOUNTS, st.sampled_from(["1", "0", None])),
                         min_size=1, max_size=25),
    payments=st.lists(st.tuples(ACCOUNTS, AMOUNTS, STATUSES), max_size=30),
    phones=st.lists(st.tuples(IDS, PHONES), max_size=15),
)
def test_enrichment_properties(spark, obligations, payments, phones):
    ob = spark.createDataFrame(obligations, OB_SCHEMA)
    pay = spark.createDataFrame(payments, "cuenta string, pagos string, estado_pago string")
    ph = spark.createDataFrame(phones, "identificacion string, telefono_1 string")
    rows = enrich_obligations(ob, pay, ph).collect()

    # One output row per input row.
    assert len(rows) == len(obligations)

    # Totals equal the approved, parsed amounts of the exactly matching account.
    totals = defaultdict(lambda: [Decimal(0), 0])
    for cuenta, pagos, estado in payments:
        if estado == "APROBADO" and cuenta is not None:
            value = amount(pagos)
            if value is not None:
                totals[canon(cuenta)][0] += value
                totals[canon(cuenta)][1] += 1
    for r in rows:
        expect = totals.get(r["obligacion_num"], [Decimal(0), 0]) if r["obligacion_num"] else [0, 0]
        assert (r["total_pagos"], r["num_pagos"]) == (expect[0], expect[1])

    # Phone cells hold valid numbers of the same customer, mobiles and landlines apart.
    valid = defaultdict(lambda: {"celular": [], "fijo": []})
    for ident, phone in phones:
        digits = re.sub(r"[^0-9]", "", phone or "")
        if ident is None:
            continue
        if re.fullmatch(r"7[0-5][0-9]{8}", digits):
            valid[canon(ident)]["celular"].append(digits)
        elif re.fullmatch(r"[1-5][0-9]{6}", digits):
            valid[canon(ident)]["fijo"].append(digits)
    for r in rows:
        for kind in ("celular", "fijo"):
            expect = sorted(valid[r["identificacion"]][kind])[:2] if r["identificacion"] is not None else []
            got = [r[f"{kind}_1"], r[f"{kind}_2"]]
            assert got == expect + [None] * (2 - len(expect))


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.sampled_from([0, 1]), min_size=2, max_size=60).filter(lambda xs: len(set(xs)) == 2))
def test_class_weights_sum_to_rows(spark, labels):
    df = spark.createDataFrame([(x,) for x in labels], "target_pago int")
    rows = class_weights(df).collect()
    assert abs(sum(r["filas_train"] * r["peso"] for r in rows) - len(labels)) < 1e-9
