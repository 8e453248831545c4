"""Model steps: exact split quotas, scaling, weights, the fit and the metrics.

Feature values and labels below are generated or written for the test.
"""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from recaudo.operators import metrics
from recaudo.operators.model import (
    apply_scaler,
    class_weights,
    fit_logistic,
    scaler_statistics,
    split_quotas,
    stratified_split,
)


def test_split_quotas():
    assert split_quotas({0: 88, 1: 12}, 0.3) == {0: 26, 1: 4}
    assert split_quotas({0: 6, 1: 3}, 0.3) == {0: 2, 1: 1}
    q = split_quotas({0: 4979, 1: 590}, 0.3)
    assert sum(q.values()) == math.ceil(0.3 * 5569 - 1e-9)


def _rows(spark, negatives=88, positives=12):
    rows = [(f"c{i}", f"o{i}", float(i), 0) for i in range(negatives)]
    rows += [(f"p{i}", f"q{i}", float(i) * 2, 1) for i in range(positives)]
    return spark.createDataFrame(rows, "identificacion string, obligacion string, x double, target_pago int")


def test_stratified_split_sizes_and_determinism(spark):
    df = _rows(spark)
    split = stratified_split(df)
    counts = {(r["target_pago"], r["conjunto"]): r["count"]
              for r in split.groupBy("target_pago", "conjunto").count().collect()}
    assert counts == {(0, "test"): 26, (0, "train"): 62, (1, "test"): 4, (1, "train"): 8}
    shuffled = stratified_split(df.repartition(7).orderBy(F.rand(3)))
    a = sorted(tuple(r) for r in split.collect())
    b = sorted(tuple(r) for r in shuffled.collect())
    assert a == b


def test_split_rejects_tiny_class(spark):
    with pytest.raises(ValueError):
        stratified_split(_rows(spark, 5, 1))


def test_scaler_and_weights(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "a double, b double")
    stats = scaler_statistics(df, ["a", "b"])
    z = [tuple(round(v, 6) for v in r) for r in apply_scaler(df, stats).select("z_a", "z_b").collect()]
    assert z == [(-1.224745, 0.0), (0.0, 0.0), (1.224745, 0.0)]
    labels = spark.createDataFrame([(0,)] * 6 + [(1,)] * 3, "target_pago int")
    w = {r["target_pago"]: (r["filas_train"], r["peso"]) for r in class_weights(labels).collect()}
    assert w == {0: (6, 0.75), 1: (3, 1.5)}


def newton_logistic(x, y, weights, c=1.0, iterations=50):
    """Minimise 0.5*|w|^2 + C*sum(weight * logloss), intercept unpenalised."""
    n, d = x.shape
    xa = np.hstack([x, np.ones((n, 1))])
    beta = np.zeros(d + 1)
    penalty = np.eye(d + 1)
    penalty[d, d] = 0.0
    for _ in range(iterations):
        p = 1.0 / (1.0 + np.exp(-xa @ beta))
        grad = c * xa.T @ (weights * (p - y)) + penalty @ beta
        hess = c * (xa.T * (weights * p * (1 - p))) @ xa + penalty
        beta -= np.linalg.solve(hess, grad)
    return beta[:d], beta[d]


def test_fit_matches_newton_solution(spark):
    rng = np.random.default_rng(7)
    n = 400
    x = rng.normal(size=(n, 3))
    y = (x @ np.array([1.0, -2.0, 0.5]) + rng.normal(size=n) > 0.8).astype(int)
    df = spark.createDataFrame([(float(a), float(b), float(c), int(t)) for (a, b, c), t in zip(x, y)],
                               "f1 double, f2 double, f3 double, target_pago int")
    weights = class_weights(df)
    coef, intercept = fit_logistic(df, weights, ["f1", "f2", "f3"])
    w = {r["target_pago"]: r["peso"] for r in weights.collect()}
    ref_coef, ref_intercept = newton_logistic(x, y, np.array([w[t] for t in y]))
    assert np.allclose(coef, ref_coef, atol=1e-5)
    assert abs(intercept - ref_intercept) < 1e-5


@pytest.fixture(scope="module")
def scored(spark):
    pos = [0.9, 0.6, 0.4]
    neg = [0.7, 0.6, 0.5, 0.3, 0.2, 0.1]
    rows = [(1, p, int(p > 0.5)) for p in pos] + [(0, p, int(p > 0.5)) for p in neg]
    return spark.createDataFrame(rows, "target_pago int, probabilidad double, prediccion int")


def test_confusion_matrix(scored):
    cm = {(r[0], r[1]): r[2] for r in metrics.confusion_matrix(scored).collect()}
    assert cm == {(0, 0): 4, (0, 1): 2, (1, 0): 1, (1, 1): 2}


def test_classification_report(scored):
    report = {r["clase"]: r for r in metrics.classification_report(
        metrics.confusion_matrix(scored)).collect()}
    expect = {"0": (4 / 5, 2 / 3, 8 / 11, 6), "1": (1 / 2, 2 / 3, 4 / 7, 3),
              "macro avg": (13 / 20, 2 / 3, 50 / 77, 9), "weighted avg": (7 / 10, 2 / 3, 52 / 77, 9)}
    for clase, (p, r, f, s) in expect.items():
        row = report[clase]
        assert row["precision"] == pytest.approx(p)
        assert row["recall"] == pytest.approx(r)
        assert row["f1"] == pytest.approx(f)
        assert row["support"] == s
    assert report["accuracy"]["precision"] is None
    assert report["accuracy"]["f1"] == pytest.approx(2 / 3)


def test_roc_auc(scored):
    assert metrics.roc_auc(scored).first()[0] == pytest.approx(0.75)
    assert metrics.roc_auc_binned(scored).first()[0] == pytest.approx(0.75, abs=0.01)


def test_binned_auc_close_to_exact(spark):
    rng = np.random.default_rng(3)
    n = 20000
    y = rng.random(n) < 0.12
    score = 1 / (1 + np.exp(-(rng.normal(size=n) + 0.8 * y)))
    df = spark.createDataFrame([(int(t), float(s), int(s > 0.5)) for t, s in zip(y, score)],
                               "target_pago int, probabilidad double, prediccion int")
    exact = metrics.roc_auc(df).first()[0]
    binned = metrics.roc_auc_binned(df).first()[0]
    order = np.argsort(score)
    ranks = np.empty(n)
    ranks[order] = np.arange(1, n + 1)
    p = y.sum()
    brute = (ranks[y].sum() - p * (p + 1) / 2) / (p * (n - p))
    assert exact == pytest.approx(brute, abs=1e-12)
    assert abs(binned - exact) < 0.01


def test_auc_absent_class_is_null(spark):
    df = spark.createDataFrame([(0, 0.2, 0), (0, 0.4, 0)], "target_pago int, probabilidad double, prediccion int")
    assert metrics.roc_auc(df).first()[0] is None


def test_split_with_a_large_group_of_copies(spark):
    # Made-up rows: one row repeated 3000 times among distinct ones.
    rows = [("c", "o", 1.0, 0)] * 3000 + [(f"c{i}", f"o{i}", float(i), i % 2) for i in range(200)]
    df = spark.createDataFrame(rows, "identificacion string, obligacion string, x double, target_pago int")
    split = stratified_split(df)
    counts = {(r["target_pago"], r["conjunto"]): r["count"]
              for r in split.groupBy("target_pago", "conjunto").count().collect()}
    q = split_quotas({0: 3100, 1: 100}, 0.3)
    assert counts[(0, "test")] == q[0] and counts[(1, "test")] == q[1]
    assert counts[(0, "train")] == 3100 - q[0] and counts[(1, "train")] == 100 - q[1]
    assert sorted(tuple(r)[:4] for r in split.collect()) == sorted(rows)


def test_missing_feature_is_an_error_unless_dropped(spark):
    from decimal import Decimal
    from recaudo.operators.model import model_input
    rows = [(f"c{i}", "o", Decimal(1), Decimal(2), None if i == 0 else Decimal(3), Decimal(4), i % 2)
            for i in range(4)]
    df = spark.createDataFrame(rows, "identificacion string, obligacion string, saldo_capital_mes decimal(18,2), "
                                     "pago_minimo decimal(18,2), dias_mora decimal(18,2), "
                                     "saldo_total_cliente decimal(28,2), num_pagos long")
    with pytest.raises(ValueError):
        model_input(df)
    assert model_input(df, on_null="drop").count() == 3
