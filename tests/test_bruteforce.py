"""Jobs without reference SQL against plain Python on the same tables."""

from __future__ import annotations

import math
import os
import re
import unicodedata
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pyarrow.parquet as pq
import pytest

from recaudo.plans import propensity, reports

FAMILIES = [("CREDITO", ("credito", "cx")), ("TARJETA", ("tarjeta",)), ("HIPOTECARIO", ("hipotec",)),
            ("VEHICULO", ("vehicul",)), ("ROTATIVO", ("rotativo",))]


def fold(text):
    if text is None:
        return None
    ascii_text = "".join(c for c in unicodedata.normalize("NFKD", text) if ord(c) < 128).lower()
    return re.sub(r"\s+", " ", re.sub(r"[^a-z0-9\s]", " ", ascii_text)).strip()


def family(text):
    folded = fold(text)
    if folded is None:
        return None
    for name, keys in FAMILIES:
        if any(k in folded for k in keys):
            return name
    return "OTRO"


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


def table(tables_dir, name):
    return pq.read_table(os.path.join(tables_dir, f"{name}.parquet")).to_pylist()


def test_text_folding_and_families(spark, sf_mid):
    products = {r["producto"] for r in table(sf_mid, "obligaciones")}
    folded = {r["producto"]: r["texto"] for r in reports.normalize_text(spark, sf_mid).collect()}
    families = {r["producto"]: r["familia"] for r in reports.standardize_product(spark, sf_mid).collect()}
    assert folded.keys() == products == families.keys()
    for p in products:
        assert folded[p] == fold(p)
        assert families[p] == family(p)


def test_product_family_summary(spark, sf_mid):
    expect = defaultdict(lambda: [0, Decimal(0), set()])
    for r in table(sf_mid, "obligaciones"):
        e = expect[family(r["producto"])]
        e[0] += 1
        e[1] += amount(r["saldo_capital_mes"]) or 0
        if r["identificacion"] is not None:
            e[2].add(canon(r["identificacion"]))
    got = {r["familia"]: (r["filas"], r["saldo"], r["clientes"])
           for r in reports.product_family_summary(spark, sf_mid).collect()}
    assert got == {k: (v[0], v[1], len(v[2])) for k, v in expect.items()}


def test_phones_wide(spark, sf_mid):
    by_customer = defaultdict(lambda: defaultdict(list))
    for r in table(sf_mid, "telefonos"):
        digits = re.sub(r"[^0-9]", "", r["telefono_1"] or "")
        kind = ("celular" if re.fullmatch(r"7[0-5][0-9]{8}", digits)
                else "fijo" if re.fullmatch(r"[1-5][0-9]{6}", digits) else None)
        if kind and r["identificacion"] is not None:
            by_customer[canon(r["identificacion"])][kind].append(digits)
    wide = reports.phones_wide(spark, sf_mid)
    width = {k: max(len(v[k]) for v in by_customer.values()) for k in ("celular", "fijo")}
    names = (sorted(f"celular_{i}" for i in range(1, width["celular"] + 1))
             + sorted(f"fijo_{i}" for i in range(1, width["fijo"] + 1)))
    assert wide.columns == ["identificacion", *names]
    got = {r["identificacion"]: r.asDict() for r in wide.collect()}
    assert got.keys() == by_customer.keys()
    for ident, kinds in by_customer.items():
        for kind, numbers in kinds.items():
            for i, number in enumerate(sorted(numbers), start=1):
                assert got[ident][f"{kind}_{i}"] == number


@pytest.fixture(scope="module")
def fitted(spark, sf_small):
    return propensity.fit(propensity.prepare(reports.enriched(spark, sf_small)))


def test_scores_follow_the_coefficients(fitted):
    rows = fitted.scored_test.collect()
    w = np.array(fitted.coefficients)
    for r in rows:
        z = np.array([r[f] for f in propensity.Z_FEATURES])
        p = 1 / (1 + math.exp(-(fitted.intercept + float(w @ z))))
        assert r["probabilidad"] == pytest.approx(p, rel=1e-12)
        assert r["prediccion"] == int(p > 0.5)


def test_metrics_match_pair_counting(fitted):
    from recaudo.operators import metrics
    rows = fitted.scores.collect()
    pos = [r["probabilidad"] for r in rows if r["target_pago"] == 1]
    neg = [r["probabilidad"] for r in rows if r["target_pago"] == 0]
    pairs = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    assert metrics.roc_auc(fitted.scores).first()[0] == pytest.approx(pairs / (len(pos) * len(neg)))
    cells = Counter((r["target_pago"], r["prediccion"]) for r in rows)
    got = {(r[0], r[1]): r[2] for r in metrics.confusion_matrix(fitted.scores).collect()}
    assert got == {(a, p): cells.get((a, p), 0) for a in (0, 1) for p in (0, 1)}


def test_calibration_by_band(fitted):
    rows = fitted.scored_test.collect()
    got = {r["rango_dias_mora"]: r for r in propensity.calibration_by_band(fitted.scored_test).collect()}
    bounds = [30, 60, 90, 120, 180, 360, 540]

    def band(d):
        if d == 0:
            return "AL DIA"
        for b in bounds:
            if d < b:
                return f"MENOS {b}"
        return "MAS DE 540"
    expect = defaultdict(list)
    for r in rows:
        expect[band(r["dias_mora"])].append((r["target_pago"], r["probabilidad"]))
    assert {k: v["filas"] for k, v in got.items()} == {k: len(v) for k, v in expect.items()}
    for k, v in expect.items():
        assert got[k]["proporcion_pago"] == pytest.approx(sum(t for t, _ in v) / len(v))
        assert got[k]["probabilidad_media"] == pytest.approx(sum(p for _, p in v) / len(v))


def test_payment_delay_profile(spark, sf_mid):
    hours = defaultdict(list)
    for r in table(sf_mid, "pagos"):
        if r["fecha_pago"] is not None:
            hours[r["canal"]].append((r["cargado_en"] - r["fecha_pago"]).total_seconds() / 3600)
    got = {r["canal"]: r for r in reports.payment_delay_profile(spark, sf_mid).collect()}
    assert got.keys() == hours.keys()
    for canal, h in hours.items():
        row, values = got[canal], np.sort(np.array(h))
        assert row["filas"] == len(h)
        assert row["retraso_medio_horas"] == pytest.approx(values.mean())
        assert row["tardios"] == int((values > 36).sum())
        assert row["retraso_max_dias"] == pytest.approx(values.max() / 24)
        for q, col in ((0.5, "retraso_p50_horas"), (0.95, "retraso_p95_horas")):
            rank = np.searchsorted(values, row[col], side="right") / len(values)
            assert abs(rank - q) <= 0.01
