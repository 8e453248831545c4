"""Phone slots under skew, the wide layout, and approximate customer counts.

Phone numbers and customer ids here are made up for the test.
"""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from recaudo.operators.phones import first_phones, phone_slots, phones_wide, valid_phones
from recaudo.plans import reports


def test_slots_match_plain_ranking_for_a_hot_customer(spark):
    rng = random.Random(5)
    rows = [("HOT", f"7{rng.randint(0, 5)}{rng.randint(0, 99999999):08d}", "CRM") for _ in range(3000)]
    rows += [("HOT", rows[0][1], "CRM")] * 3
    rows += [(f"C{i}", f"{rng.randint(1, 5)}{rng.randint(0, 999999):06d}", "BURO") for i in range(200)]
    df = spark.createDataFrame(rows, "identificacion string, telefono_1 string, fuente string")
    got = phone_slots(valid_phones(df))
    expected = sorted(
        (ident, kind, phone, n) for (ident, kind), phones in _groups(rows).items()
        for n, phone in enumerate(sorted(phones), start=1))
    assert sorted(tuple(r)[:4] for r in got.collect()) == expected
    assert got.where("slot = concat(lower(tipo_telefono), '_', n)").count() == len(rows)


def _groups(rows):
    groups = {}
    for ident, phone, _ in rows:
        kind = "CELULAR" if len(phone) == 10 else "FIJO"
        groups.setdefault((ident, kind), []).append(phone)
    return groups


def test_wide_layout_orders_slots_as_text(spark):
    rows = [("1", f"70000000{i:02d}", "CRM") for i in range(10)] + [("2", "1234567", "CRM")]
    df = spark.createDataFrame(rows, "identificacion string, telefono_1 string, fuente string")
    wide = phones_wide(valid_phones(df))
    assert wide.columns == ["identificacion", "celular_1", "celular_10"] + [
        f"celular_{i}" for i in range(2, 10)] + ["fijo_1"]


def test_no_valid_phone_gives_no_phone_columns(spark):
    df = spark.createDataFrame([("1", "SIN DATO", "CRM")], "identificacion string, telefono_1 string, fuente string")
    assert phones_wide(valid_phones(df)).columns == ["identificacion"]


def test_approx_customers_within_bounds(spark, sf_mid):
    exact = {r["rango_dias_mora"]: r["clientes"]
             for r in reports.delinquency_band_counts(spark, sf_mid).collect()}
    approx = {r["rango_dias_mora"]: r["clientes_aprox"]
              for r in reports.approx_customers_per_band(spark, sf_mid).collect()}
    assert approx.keys() == exact.keys()
    for band, n in exact.items():
        if n < 100:
            assert approx[band] == n
        else:
            assert abs(approx[band] - n) <= 0.05 * n


def test_phone_type_counts_sum_to_rows(spark, sf_small):
    counts = reports.phone_type_counts(spark, sf_small)
    assert counts.count() == 3
    total = counts.agg(F.sum("filas")).first()[0]
    assert total == spark.read.parquet(f"{sf_small}/telefonos.parquet").count()


def test_repeated_number_gets_consecutive_slots(spark):
    # One made-up number repeated many times for one customer.
    rows = [("R", "7012345678", "CRM")] * 3000 + [("R", "7000000000", "CRM"), ("R", "7999999999", "CRM")]
    df = spark.createDataFrame(rows, "identificacion string, telefono_1 string, fuente string")
    got = sorted((r["telefono_limpio"], r["n"]) for r in phone_slots(valid_phones(df)).collect())
    assert got[0] == ("7000000000", 1)
    assert [n for _, n in got[1:]] == list(range(2, 3002))
    assert [tuple(r) for r in first_phones(valid_phones(df)).collect()] == [
        ("R", "7000000000", "7012345678", None, None)]


def test_expand_copies_in_pieces(spark):
    from recaudo.operators.ranking import expand_copies
    df = spark.createDataFrame([("a", 10, 0), ("b", 3, 5), ("c", 0, 9)], "k string, copies long, before long")
    got = sorted((r["k"], r["n"]) for r in expand_copies(df, "copies", "before", "n", ["k"], piece=4).collect())
    assert got == [("a", i) for i in range(1, 11)] + [("b", 6), ("b", 7), ("b", 8)]
