"""End-to-end enrichment on a small hand-built set of extracts.

All rows below are made up for the test; expected values follow the
business rules by hand.
"""

from __future__ import annotations

from decimal import Decimal

import pytest

from recaudo.plans.enrichment import count_paid, enrich_obligations

OBLIGATIONS = [
    ("1", "TC-100", "$ 1.000,50", "$ 100", "0", "1"),
    ("1", "CX-200-9", "$ 2.000", "$ 100", "30", "0"),
    ("2", "Crédito 300", "$ 500", "$ 100", "540", "2"),
    ("3", "SIN NUMERO", "SIN DATO", "$ 100", "SIN DATO", "1"),
    ("4", "TC-0500", "$ 10", "$ 100", "-5", "0"),
    ("5", "TC-600", "$ 40", "$ 0", "119", "0"),
    ("5", "TC-600", "$ 60", "$ 100", "120", "0"),
    ("6", "TC-700", "$ 1.234.567,89", "SIN DATO", "359", None),
]
OBLIGATION_SCHEMA = ("identificacion string, obligacion string, saldo_capital_mes string, "
                     "pago_minimo string, dias_mora string, estado_cliente string")

PAYMENTS = [
    ("100", "$ 60", "APROBADO"),
    ("100", "$ 60,50", "APROBADO"),
    ("100", "$ 999", "RECHAZADO"),
    ("200", "$ 100", "APROBADO"),
    ("300", "$ 70", "APROBADO"),
    ("0500", "$ 100", "APROBADO"),
    ("600", "$ 50", "APROBADO"),
    ("700", "SIN DATO", "APROBADO"),
    ("700", "$ 80", "aprobado"),
    ("999", "$ 5", "APROBADO"),
]
PAYMENT_SCHEMA = "cuenta string, pagos string, estado_pago string"

PHONES = [
    ("1", "(75) 1234-5678"),
    ("1", "700 000 0001"),
    ("1", "234-5678"),
    ("2", "1234567"),
    ("2", "1234567"),
    ("3", "7612345678"),
    ("3", "3001234567"),
    ("4", "6123456"),
    ("4", "SIN DATO"),
    ("5", "+57 7012345678"),
    ("9", "5999999"),
]
PHONE_SCHEMA = "identificacion string, telefono_1 string"

D = Decimal
EXPECTED = [
    # id, num, total, count, cel1, cel2, fijo1, fijo2, tipo, origen, saldo, rango, rango_cli, cumple
    ("1", "100", D("120.50"), 2, "7000000001", "7512345678", "2345678", None,
     "MULTIPRODUCTO", "CON_ACUERDO", D("3000.50"), "AL DIA", "MENOS 60", "CUMPLE TOTAL"),
    ("1", "200", D("100.00"), 1, "7000000001", "7512345678", "2345678", None,
     "MULTIPRODUCTO", "SIN_ACUERDO", D("3000.50"), "MENOS 60", "MENOS 60", "CUMPLE PARCIAL"),
    ("2", "300", D("70.00"), 1, None, None, "1234567", "1234567",
     "MONOPRODUCTO", "SIN_ACUERDO", D("500.00"), "MAS DE 540", "MAS DE 540", "CUMPLE PARCIAL"),
    ("3", None, D("0.00"), 0, None, None, None, None,
     "MONOPRODUCTO", "CON_ACUERDO", D("0.00"), "MAS DE 540", "MAS DE 540", "NO CUMPLE"),
    ("4", "0500", D("0.00"), 0, None, None, None, None,
     "MONOPRODUCTO", "SIN_ACUERDO", D("10.00"), "MENOS 30", "MENOS 30", "NO CUMPLE"),
    ("5", "600", D("50.00"), 1, None, None, None, None,
     "MONOPRODUCTO", "SIN_ACUERDO", D("100.00"), "MENOS 120", "MENOS 180", "NO CUMPLE"),
    ("5", "600", D("50.00"), 1, None, None, None, None,
     "MONOPRODUCTO", "SIN_ACUERDO", D("100.00"), "MENOS 180", "MENOS 180", "NO CUMPLE"),
    ("6", "700", D("0.00"), 0, None, None, None, None,
     "MONOPRODUCTO", "SIN_ACUERDO", D("1234567.89"), "MENOS 360", "MENOS 360", "NO CUMPLE"),
]
COLUMNS = ["identificacion", "obligacion_num", "total_pagos", "num_pagos", "celular_1",
           "celular_2", "fijo_1", "fijo_2", "tipo_cliente", "estado_origen",
           "saldo_total_cliente", "rango_dias_mora", "rango_mora_cliente", "cumple_pago_minimo"]


@pytest.fixture(scope="module")
def enriched(spark):
    ob = spark.createDataFrame(OBLIGATIONS, OBLIGATION_SCHEMA)
    pay = spark.createDataFrame(PAYMENTS, PAYMENT_SCHEMA)
    ph = spark.createDataFrame(PHONES, PHONE_SCHEMA)
    return enrich_obligations(ob, pay, ph)


def _key(row):
    return tuple("" if v is None else str(v) for v in row)


def test_golden_rows(enriched):
    got = sorted((tuple(r) for r in enriched.select(*COLUMNS).collect()), key=_key)
    assert got == sorted(EXPECTED, key=_key)


def test_column_order_and_types(enriched):
    assert enriched.columns == [
        "identificacion", "obligacion", "saldo_capital_mes", "pago_minimo", "dias_mora",
        "estado_cliente", "obligacion_num", "total_pagos", "num_pagos", "celular_1", "celular_2",
        "fijo_1", "fijo_2", "tipo_cliente", "estado_origen", "saldo_total_cliente",
        "rango_dias_mora", "rango_mora_cliente", "cumple_pago_minimo"]
    types = dict(enriched.dtypes)
    assert types["saldo_capital_mes"] == "decimal(18,2)"
    assert types["total_pagos"] == "decimal(28,2)"
    assert types["num_pagos"] == "bigint"
    assert types["saldo_total_cliente"] == "decimal(28,2)"


def test_paid_count(enriched):
    assert count_paid(enriched) == 5


def test_null_customer_defaults(spark):
    ob = spark.createDataFrame([(None, "TC-1", "$ 5", "$ 1", "SIN DATO", "1"),
                                ("7", "A", "$ 1", "$ 1", "0", "0"),
                                ("7", None, "$ 1", "$ 1", "0", "0")], OBLIGATION_SCHEMA)
    pay = spark.createDataFrame([], PAYMENT_SCHEMA)
    ph = spark.createDataFrame([(None, "7000000000")], PHONE_SCHEMA)
    rows = {r["identificacion"]: r for r in enrich_obligations(ob, pay, ph).collect()}
    assert rows[None]["tipo_cliente"] == "MULTIPRODUCTO"
    assert rows[None]["saldo_total_cliente"] is None
    assert rows[None]["rango_mora_cliente"] == "MAS DE 540"
    assert rows[None]["celular_1"] is None
    # A real obligation and a null one count as two products.
    assert rows["7"]["tipo_cliente"] == "MULTIPRODUCTO"


def _write_latin1(path, header, rows, sep):
    with open(path, "w", encoding="latin-1", newline="") as f:
        f.write(sep.join(header) + "\r\n")
        for row in rows:
            f.write(sep.join("" if v is None else v for v in row) + "\r\n")


def test_golden_from_latin1_files(spark, tmp_path):
    from recaudo.plans.jobs import read_enriched, run_enrichment
    from recaudo.sources import delimited

    ob_path, pay_path, ph_path = (str(tmp_path / n) for n in ("EVOLUCION.txt", "PAGOS.txt", "TELEFONOS.txt"))
    _write_latin1(ob_path, ["IDENTIFICACION", "OBLIGACION", " SALDO CAPITAL MES", "PAGO MINIMO",
                            "DIAS MORA", "ESTADO CLIENTE "], OBLIGATIONS, "\t")
    _write_latin1(pay_path, ["CUENTA", "PAGOS", "ESTADO PAGO"], PAYMENTS, "|")
    _write_latin1(ph_path, ["IDENTIFICACION", "TELEFONO 1"], PHONES, "\t")
    ob = delimited.read_obligations(spark, ob_path)
    pay = delimited.read_payments(spark, pay_path)
    ph = delimited.read_phones(spark, ph_path)
    assert "telefono" in ph.columns
    run = run_enrichment(ob, pay, ph, str(tmp_path / "out"), phone_col="telefono")
    back = read_enriched(spark, run.pipe_path, run.enriched.columns)
    got = sorted((tuple(r) for r in back.select(*COLUMNS).collect()), key=_key)
    assert got == sorted(EXPECTED, key=_key)
    assert run.paid_rows == 5
    assert [r["identificacion"] for r in run.paid_preview] == ["1", "1", "2", "5", "5"]


def test_missing_required_column_is_reported(spark, tmp_path):
    from recaudo.sources import delimited

    path = str(tmp_path / "PAGOS.txt")
    _write_latin1(path, ["CUENTA", "VALOR"], [("1", "$ 5")], "|")
    with pytest.raises(ValueError, match="estado_pago"):
        delimited.read_payments(spark, path)


def test_extract_reader_leaves_out_long_lines(spark, tmp_path):
    from recaudo.sources import delimited

    path = str(tmp_path / "PAGOS.txt")
    # Made-up lines: one too long, one short, one with a null token.
    _write_latin1(path, ["CUENTA", "PAGOS", "ESTADO PAGO"],
                  [("1", "$ 5", "APROBADO", "X"), ("2", "$ 6"), ("3", "NA", "APROBADO")], "|")
    rows = sorted(tuple(r) for r in delimited.read_payments(spark, path).collect())
    assert rows == [("2", "$ 6", None), ("3", None, "APROBADO")]


def test_repeated_header_is_reported(spark, tmp_path):
    from recaudo.sources import delimited

    path = str(tmp_path / "TELEFONOS.txt")
    # Made-up header where two names collide after normalisation.
    _write_latin1(path, ["IDENTIFICACION", "TELEFONO 1", " telefono_1 "], [("1", "7000000001", "x")], "\t")
    with pytest.raises(ValueError, match="repeated columns: \\['telefono'\\]"):
        delimited.read_phones(spark, path)
