"""The next-month model and its backtest, over made-up monthly rows."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from recaudo.plans import next_month
from tests.test_model import newton_logistic

MONTHS = [dt.date(2026, 6, 30), dt.date(2026, 7, 31), dt.date(2026, 8, 31), dt.date(2026, 9, 30)]
SCHEMA = ("fecha_corte date, identificacion string, obligacion string, target_pago int, "
          + ", ".join(f"{f} double" for f in next_month.FEATURES))


def monthly_rows(per_month=150, first_month_pays=True):
    rng = np.random.default_rng(5)
    rows = []
    for month in MONTHS:
        for i in range(per_month):
            x = [float(v) for v in rng.normal(size=6)]
            pays = int(x[2] - x[4] + rng.normal() > 0.5)
            if month == MONTHS[0] and not first_month_pays:
                pays = 0
            rows.append((month, str(i), f"o{i}", None if month == MONTHS[-1] else pays, *x))
    rows.append((MONTHS[0], "x", "x", 1, None, 1.0, 1.0, 1.0, 1.0, 1.0))
    rows.append((MONTHS[-1], "x", "x", None, None, 1.0, 1.0, 1.0, 1.0, 1.0))
    return rows


def reference_scores(train, rows):
    x, y = np.array([r[4:] for r in train]), np.array([r[3] for r in train])
    center, scale = x.mean(0), x.std(0)
    weight = np.where(y == 1, len(y) / 2 / y.sum(), len(y) / 2 / (len(y) - y.sum()))
    w, b = newton_logistic((x - center) / scale, y, weight)
    return 1 / (1 + np.exp(-((np.array([r[4:] for r in rows]) - center) / scale @ w + b)))


def area(labels, scores):
    above = [(s > t) + (s == t) / 2 for s, p in zip(scores, labels) if p for t, q in zip(scores, labels) if not q]
    return sum(above) / len(above)


def test_newest_snapshot_is_scored_by_past_ones(spark):
    rows = monthly_rows()
    got = next_month.next_month_propensity(spark.createDataFrame(rows, SCHEMA)).collect()
    complete = [r for r in rows if r[4] is not None]
    newest = [r for r in complete if r[0] == MONTHS[-1]]
    expected = dict(zip([r[2] for r in newest],
                        reference_scores([r for r in complete if r[0] != MONTHS[-1]], newest)))
    assert len(got) == len(newest) + 1 and {r.fecha_corte for r in got} == {MONTHS[-1]}
    for r in got:
        assert r.probabilidad == (None if r.obligacion == "x" else pytest.approx(expected[r.obligacion], abs=1e-5))


def test_training_rows_need_both_classes(spark):
    rows = [r for r in monthly_rows() if r[3] != 1]
    with pytest.raises(ValueError):
        next_month.next_month_propensity(spark.createDataFrame(rows, SCHEMA))


def test_each_month_is_tested_by_the_months_before(spark):
    rows = monthly_rows(first_month_pays=False)
    found = next_month.propensity_backtest(spark.createDataFrame(rows, SCHEMA)).collect()
    got = {(r.modelo, r.fecha_corte): r for r in found}
    assert len(found) == len(got) == 4
    complete = [r for r in rows if r[4] is not None]
    test = [r for r in complete if r[0] == MONTHS[2]]
    labels = [r[3] for r in test]
    for model in (next_month.LOGISTIC, next_month.TREES):
        # The first month alone holds no obligation with a payment.
        assert got[model, MONTHS[1]].roc_auc is None
        assert got[model, MONTHS[2]][2:5] == (300, 150, sum(labels))
    expected = area(labels, reference_scores([r for r in complete if r[0] < MONTHS[2]], test))
    assert got[next_month.LOGISTIC, MONTHS[2]].roc_auc == pytest.approx(expected, abs=1e-4)
    assert got[next_month.TREES, MONTHS[2]].roc_auc > 0.7


def test_trees_learn_once_from_rows_alike_in_all_ranges(spark, monkeypatch):
    rng = np.random.default_rng(8)
    amounts = rng.normal(size=(6000, 2))
    rows = [(MONTHS[0], str(i), f"o{i}", int(x + y > 1), float(x), float(y), 1.0, 1.0, float(i % 2), 0.0)
            for i, (x, y) in enumerate(amounts)]
    learned, fit = [], next_month.RandomForestClassifier.fit

    def watched(forest, train):
        learned.extend(r["__weight"] for r in train.select("__weight").collect())
        return fit(forest, train)

    monkeypatch.setattr(next_month.RandomForestClassifier, "fit", watched)
    train = spark.createDataFrame(rows, SCHEMA)
    scores = next_month.tree_scores(train, train).collect()
    # 32 ranges of each amount, two counts of days, and two classes along their border.
    assert len(learned) < 2500 and sum(learned) == pytest.approx(6000)
    assert len(scores) == 6000
    assert area([r.target_pago for r in scores], [r.probabilidad for r in scores]) > 0.97


def test_contributions_of_features_add_up_to_the_probability(spark):
    monthly = spark.createDataFrame(monthly_rows(), SCHEMA)
    scores = {r.obligacion: r.probabilidad for r in next_month.next_month_propensity(monthly).collect()}
    got = next_month.score_explanations(monthly).collect()
    assert len(got) == len(scores) and len({r.base for r in got}) == 1
    for r in got:
        parts = [r[f"aporte_{f}"] for f in next_month.FEATURES]
        assert r.probabilidad == (None if r.obligacion == "x" else pytest.approx(scores[r.obligacion], abs=1e-9))
        if r.obligacion == "x":
            assert parts[0] is None and None not in parts[1:]
        else:
            assert r.probabilidad == pytest.approx(1 / (1 + np.exp(-r.base - sum(parts))), abs=1e-9)


def test_thresholds_count_the_scores_of_all_tested_months(spark):
    rows = monthly_rows(first_month_pays=False)
    found = next_month.decision_thresholds(spark.createDataFrame(rows, SCHEMA)).orderBy("umbral").collect()
    complete = [r for r in rows if r[4] is not None]
    # The first month alone teaches nothing, so only the third is tested.
    test = [r for r in complete if r[0] == MONTHS[2]]
    scores = reference_scores([r for r in complete if r[0] < MONTHS[2]], test)
    assert [str(r.umbral) for r in found] == [f"0.{i:02}" for i in range(1, 100)]
    for r in found:
        above = scores > float(r.umbral)
        pays = np.array([t[3] for t in test]) == 1
        if np.abs(scores - float(r.umbral)).min() > 1e-5:
            assert (r.tp, r.fp, r.fn, r.tn) == ((above & pays).sum(), (above & ~pays).sum(), (~above & pays).sum(),
                                                (~above & ~pays).sum())
        assert r.f1 == (pytest.approx(2 * r.tp / (2 * r.tp + r.fp + r.fn)) if r.tp else 0)
    best = max(found, key=lambda r: (r.f1, -r.umbral))
    assert [r.umbral for r in found if r.mejor] == [best.umbral]


def test_thresholds_without_scores(spark):
    found = next_month.decision_thresholds(spark.createDataFrame([], SCHEMA)).collect()
    assert len(found) == 99 and not any(r.tp + r.fp + r.fn + r.tn + r.f1 for r in found)
    assert [str(r.umbral) for r in found if r.mejor] == ["0.01"]
