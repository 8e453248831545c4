"""Business rules on their boundary cases."""

from __future__ import annotations

import unicodedata
from decimal import Decimal

import pytest
from hypothesis import strategies as st
from pyspark.sql import functions as F

from recaudo.functions import (
    canonical_digits,
    classify_phone,
    clean_phone,
    delinquency_band,
    extract_key,
    minimum_payment_status,
    parse_amount,
    payment_label,
)
from recaudo.functions.rules import agreement_status
from recaudo.sources.delimited import normalize_header


def column(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_normalize_header():
    assert normalize_header(" Pago Minimo ") == "pago_minimo"
    assert normalize_header("Días  Mora") == "días__mora"


def test_parse_amount(spark):
    values = ["$ 1.234,56", "-$ 5", "12.5", "60.000", "1,2,3", "(5)", "abc", "", None, "SIN DATO",
              "NA", "$ 1,005", "-", ".5"]
    got = column(spark, values, parse_amount)
    assert got == [Decimal("1234.56"), Decimal("-5.00"), Decimal("125.00"), Decimal("60000.00"),
                   None, None, None, None, None, None, None, Decimal("1.01"), None, Decimal("5.00")]


def test_numeric_columns_are_not_cleaned(spark):
    from recaudo.functions.amounts import amount_column
    df = spark.createDataFrame([(30.0,), (None,), (1.5,)], "d double")
    got = [r[0] for r in df.select(amount_column(df, "d")).collect()]
    assert got == [Decimal("30.00"), None, Decimal("1.50")]


def test_keys(spark):
    assert column(spark, ["TC-007-9", "abc", None, "OB-1-22"], extract_key) == ["007", None, None, "1"]
    assert column(spark, ["00123", "000", "0a1", None, "0", "7"], canonical_digits) == [
        "123", "0", "0a1", None, "0", "7"]


def test_phone_classes(spark):
    values = ["7000000000", "7599999999", "1000000", "5999999", "7600000000", "0999999",
              "6000000", "123456", None]
    got = column(spark, values, lambda c: classify_phone(clean_phone(c)))
    assert got == ["CELULAR", "CELULAR", "FIJO", "FIJO", None, None, None, None, None]
    assert column(spark, ["(75) 1234-5678", "+57 7012345678", "SIN DATO", ""], clean_phone) == [
        "7512345678", "577012345678", None, None]


def test_delinquency_bands(spark):
    bounds = [30, 60, 90, 120, 180, 360, 540]
    values, expected = [0, -1, None], ["AL DIA", "MENOS 30", "MAS DE 540"]
    labels = [f"MENOS {b}" for b in bounds] + ["MAS DE 540"]
    for i, b in enumerate(bounds):
        values += [b - 1, b]
        expected += [labels[i], labels[i + 1]]
    got = column(spark, [None if v is None else Decimal(v) for v in values], delinquency_band,
                 "decimal(18,2)")
    assert got == expected


def test_minimum_payment_status(spark):
    rows = [("69.99", "100"), ("70", "100"), ("100", "100"), ("100.01", "100"), ("5.81", "8.30"),
            ("50", "0"), ("50", None), ("0", "100"), ("-80", "-100"), ("-120", "-100")]
    df = spark.createDataFrame([(Decimal(t), None if m is None else Decimal(m)) for t, m in rows],
                               "t decimal(28,2), m decimal(18,2)")
    got = [r[0] for r in df.select(minimum_payment_status("t", "m")).collect()]
    assert got == ["NO CUMPLE", "CUMPLE PARCIAL", "CUMPLE PARCIAL", "CUMPLE TOTAL", "CUMPLE PARCIAL",
                   "NO CUMPLE", "NO CUMPLE", "NO CUMPLE", "CUMPLE PARCIAL", "CUMPLE TOTAL"]


def test_agreement_status(spark):
    got = column(spark, ["1", "1.0", "0", "2", None, "x", " 1"], agreement_status)
    assert got == ["CON_ACUERDO", "CON_ACUERDO", "SIN_ACUERDO", "SIN_ACUERDO", "SIN_ACUERDO",
                   "SIN_ACUERDO", "CON_ACUERDO"]


def test_payment_label(spark):
    assert column(spark, [0, 1, 5, None], payment_label, "long") == [0, 1, 1, 0]


def python_normalize(text):
    import re
    folded = "".join(c for c in unicodedata.normalize("NFKD", text) if ord(c) < 128).lower()
    return re.sub(r"\s+", " ", re.sub(r"[^a-z0-9\s]", " ", folded)).strip()


# Characters drawn from ASCII, Latin-1, Latin Extended, ligatures, fractions,
# compatibility forms and a few scripts that fold to nothing.
_POOL = st.one_of(
    st.characters(min_codepoint=0x20, max_codepoint=0x24F),
    st.sampled_from(list("ﬁﬂﬀ½¼¾№™Ⅻⅱ①⑴㎏ＡＢｃ　  ß中文한글\t\n")),
)


def test_obligation_key_can_drop_leading_zeros(spark):
    from recaudo.operators.payments import with_obligation_key
    df = spark.createDataFrame([("TC-0500",), ("OB-000-1",)], "obligacion string")
    assert [r[1] for r in with_obligation_key(df).collect()] == ["0500", "000"]
    assert [r[1] for r in with_obligation_key(df, strip_zeros=True).collect()] == ["500", "0"]
