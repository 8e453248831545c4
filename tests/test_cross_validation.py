"""Cross-validation by customer, over made-up rows with one large customer."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from recaudo.operators.model import FEATURES
from recaudo.plans.cross_validation import customer_folds, fold_metrics, held_out_scores, metric_spread
from tests.test_next_month import area
from tests.test_model import newton_logistic

SCHEMA = "identificacion string, obligacion string, target_pago int, " + ", ".join(f"{f} double" for f in FEATURES)


def model_rows():
    rng = np.random.default_rng(11)
    rows = []
    for i in range(600):
        x = [float(v) for v in rng.normal(size=4)]
        customer = "big" if i % 3 == 0 else None if i % 50 == 1 else str(i // 4)
        rows.append((customer, f"o{i}", int(x[0] - x[1] + rng.normal() > 0.8), *x))
    return rows + rows[:3]


def test_rows_are_scored_without_their_customer(spark):
    rows = model_rows()
    scores = held_out_scores(spark.createDataFrame(rows, SCHEMA).repartition(5))
    got = scores.collect()
    assert Counter(tuple(r[:3]) for r in got) == Counter(r[:3] for r in rows)
    fold = {r.obligacion: r.pliegue for r in got}
    assert len({(r.identificacion, r.pliegue) for r in got}) == len({r.identificacion for r in got})
    assert set(fold.values()) == {1, 2, 3, 4, 5}
    expected = {}
    for k in range(1, 6):
        train = [r for r in rows if fold[r[1]] != k]
        x, y = np.array([r[3:] for r in train]), np.array([r[2] for r in train])
        center, scale = x.mean(0), x.std(0)
        w, b = newton_logistic((x - center) / scale, y,
                               np.where(y == 1, len(y) / 2 / y.sum(), len(y) / 2 / (len(y) - y.sum())))
        expected |= {r[1]: 1 / (1 + np.exp(-((np.array(r[3:]) - center) / scale @ w + b)))
                     for r in rows if fold[r[1]] == k}
    for r in got:
        assert r.probabilidad == pytest.approx(expected[r.obligacion], abs=1e-5)

    by_fold = {r.pliegue: r for r in fold_metrics(scores).collect()}
    for k, found in by_fold.items():
        held = [(r.target_pago, r.probabilidad) for r in got if r.pliegue == k]
        cells = Counter((y, int(p > 0.5)) for y, p in held)
        assert (found.tp, found.fp, found.fn, found.tn) == (cells[1, 1], cells[0, 1], cells[1, 0], cells[0, 0])
        assert found.precision == pytest.approx(found.tp / (found.tp + found.fp))
        assert found.recall == pytest.approx(found.tp / (found.tp + found.fn))
        assert found.roc_auc == pytest.approx(area([y for y, _ in held], [p for _, p in held]), abs=1e-9)
    spread = {r.metrica: r for r in metric_spread(fold_metrics(scores)).collect()}
    values = [r.roc_auc for r in by_fold.values()]
    assert spread["roc_auc"][1:] == pytest.approx((np.mean(values), np.std(values), min(values), max(values)))


def test_folds_hold_similar_numbers_of_customers(spark):
    customers = spark.range(2000).selectExpr("CAST(id AS STRING) AS identificacion")
    sizes = [r["count"] for r in customer_folds(customers).groupBy("pliegue").count().collect()]
    assert len(sizes) == 5 and min(sizes) > 300 and max(sizes) < 500


def test_training_rows_of_one_class_are_an_error(spark):
    rows = [r for r in model_rows() if r[2] == 0]
    with pytest.raises(ValueError):
        held_out_scores(spark.createDataFrame(rows, SCHEMA))
