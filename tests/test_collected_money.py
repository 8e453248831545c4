"""Jobs on payments over time against plain Python, over made-up rows with one
account that holds a third of them."""

from __future__ import annotations

import datetime as dt
import random
import statistics
from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from recaudo.operators.ordered import in_pieces, running_max, running_sum
from recaudo.plans.allocation import allocate_payments
from recaudo.plans.payment_history import payment_streaks_of, payments_as_of_snapshot, repeated_charge_runs
from recaudo.plans.snapshot_sets import band_flows, snapshot_changes

PAYMENTS = ("id_pago long, cuenta string, pagos string, estado_pago string, fecha_pago timestamp, "
            "cargado_en timestamp, canal string")
OBLIGATIONS = "identificacion string, obligacion string, saldo_capital_mes string, dias_mora string, producto string"
START = dt.datetime(2026, 11, 28, tzinfo=dt.timezone.utc)
HOT = "900"


def money(text: str | None) -> Decimal | None:
    return None if text in (None, "SIN DATO") else Decimal(text.replace("$ ", "").replace(",", "."))


def band(days: int | None) -> str:
    if days is None or days >= 540:
        return "MAS DE 540"
    return "AL DIA" if days == 0 else next(f"MENOS {b}" for b in (30, 60, 90, 120, 180, 360, 540) if days < b)


@pytest.fixture(scope="module", autouse=True)
def many_small_tasks(spark):
    """Keeps small partitions apart, so that large groups span several tasks."""
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    yield
    spark.conf.set(name, before)


@pytest.fixture(scope="module")
def payment_rows():
    rng = random.Random(5)
    rows = []
    for i in range(1200):
        when = START + dt.timedelta(minutes=rng.randrange(100 * 24 * 60)) if rng.random() > 0.02 else None
        rows.append((i, rng.choice([HOT, HOT, HOT, None, "0011", "11", "12", "13", "14", "15"]),
                     rng.choice(["$ 5", "$ 5", "$ 7,25", "$ 100", "-3", "$ 0", "SIN DATO", f"$ {rng.randrange(90)}"]),
                     rng.choice(["APROBADO"] * 4 + ["PENDIENTE", None]), when, START,
                     rng.choice(["web", "caja", None])))
    return rows


@pytest.fixture(scope="module")
def payments(spark, payment_rows):
    # Every tenth row twice: copies of an attempt.
    return spark.createDataFrame(payment_rows + payment_rows[::10], PAYMENTS)


@pytest.fixture(scope="module")
def approved(payment_rows):
    """``(id, account, amount, time)`` of the approved attempts."""
    return [(i, a and a.lstrip("0"), money(m), t) for i, a, m, s, t, _, _ in payment_rows if s == "APROBADO"]


@pytest.fixture(scope="module")
def obligation_rows():
    rng = random.Random(6)
    accounts = [HOT, "11", "12", "13", "77", None]
    rows = [(rng.choice(["1", "01", "2", "3", None]), a and f"TC-{a}", rng.choice(["$ 40", "$ 900,50", "-5", None]),
             rng.choice(["0", "12", "75", "600", None]), rng.choice(["Crédito", "Tarjeta oro", None]))
            for a in accounts * 4]
    # One customer with very many debts.
    return rows + [("8", f"OB-{n}-1", "$ 2", str(n % 5), "x") for n in [*range(2000, 2300), 14, 15]]


def test_running_values_equal_those_of_a_plain_window(spark):
    rng = random.Random(1)
    rows = [(rng.choice("aaaab"), i, rng.randrange(9)) for i in range(3000)]
    df = spark.createDataFrame(rows, "g string, at int, n int").repartition(5)
    pieces = in_pieces(df, ["g"], ["at"], "test-pieces")
    assert pieces.select("__piece").distinct().count() > 3
    known = F.when(F.col("n") == 0, F.col("at"))
    sums = {(r.g, r["at"]): r.total for r in running_sum(pieces, ["g"], ["at"], "n", "total").collect()}
    last = {(r.g, r["at"]): r.last for r in running_max(pieces, ["g"], ["at"], {"last": known}).collect()}
    total, seen = Counter(), {}
    for g, at, n in rows:
        total[g] += n
        seen[g] = at if n == 0 else seen.get(g)
        assert sums[g, at] == total[g] and last[g, at] == seen[g]


def test_payments_fill_the_most_overdue_debts_first(spark, payments, approved, obligation_rows):
    owed, worst = defaultdict(Decimal), {}
    for who, text, saldo, days, _ in obligation_rows:
        if who and text:
            key = who.lstrip("0"), text.split("-")[1]
            owed[key] += money(saldo) or 0
            worst[key] = max(worst.get(key, -1), -1 if days is None else int(days))
    expected = {}
    owner = {}
    for who, account in sorted(owed, reverse=True):
        owner[account] = who
    left = dict(owed)
    late = dt.datetime.max.replace(tzinfo=dt.timezone.utc)
    for i, account, amount, _ in sorted(approved, key=lambda p: (p[3] or late, p[0])):
        if account not in owner or not amount or amount < 0:
            continue
        for key in sorted((k for k in owed if k[0] == owner[account]), key=lambda k: (-worst[k], k[1])):
            share = min(amount, left[key])
            if share > 0:
                expected[i, *key] = share
                left[key] -= share
                amount -= share
    found = allocate_payments(spark.createDataFrame(obligation_rows, OBLIGATIONS), payments).collect()
    assert len(found) == len(expected) > 300
    assert {tuple(r)[:3]: r.asignado for r in found} == expected


def test_payments_see_the_last_snapshot_before_their_day(spark, payments, approved):
    rng = random.Random(7)
    dates = [dt.date(2026, 11, 30), dt.date(2026, 12, 31), dt.date(2027, 1, 31)]
    cuts = [(d, f"TC-{a}", rng.choice(["$ 10", "$ 2,50", None]), rng.choice(["0", "45", None]))
            for d in dates for a in (HOT, "11", "12", "13") for _ in range(rng.randrange(3))]
    table = spark.createDataFrame(cuts, "fecha_corte date, obligacion string, saldo_capital_mes string, dias_mora string")
    found = {r.id_pago: r for r in payments_as_of_snapshot(table, payments).collect()}
    assert len(found) == len(approved)
    for i, account, amount, when in approved:
        earlier = [c for c in cuts if when and c[1] == f"TC-{account}" and c[0] < when.date()]
        last = [c for c in earlier if c[0] == max(e[0] for e in earlier)]
        days = [int(c[3]) for c in last if c[3]]
        expected = (last[0][0], band(max(days, default=None)), sum(money(c[2]) or 0 for c in last)) if last else (None,) * 3
        r = found[i]
        assert (r.fecha_corte, r.rango_dias_mora, r.saldo) == expected and r.monto == amount


def test_repeated_charges_are_found_across_midnight(spark, payments, approved):
    runs = []
    paid = [p for p in approved if p[1] and p[3] and p[2] and p[2] > 0]
    for _, account, amount, when in sorted(paid, key=lambda p: (p[1], p[2], p[3])):
        if runs and runs[-1][:2] == [account, amount] and when - runs[-1][3] <= dt.timedelta(hours=24):
            runs[-1][3:] = [when, runs[-1][4] + 1]
        else:
            runs.append([account, amount, when, when, 1])
    expected = Counter((a, m, n, m * (n - 1)) for a, m, _, _, n in runs if n > 1)
    found = repeated_charge_runs(payments).collect()
    assert Counter((r.cuenta, r.monto, r.cargos, r.exceso) for r in found) == expected and max(r.cargos for r in found) > 5
    edge = [(n, "1", "5", "APROBADO", START + dt.timedelta(hours=h), START, None) for n, h in enumerate([0, 24, 49, 73])]
    found = repeated_charge_runs(spark.createDataFrame(edge, PAYMENTS)).collect()
    assert [(r.hasta - r.desde, r.cargos) for r in found] == [(dt.timedelta(hours=24), 2)] * 2
    with pytest.raises(ValueError):
        repeated_charge_runs(payments, pause_hours=2)


def test_streaks_run_over_the_turn_of_the_year(spark):
    months = {"1": [(2026, 10), (2026, 12), (2027, 1)], "2": [(2026, 10), (2026, 11)], "3": [(2027, 1), (2026, 11)], "4": []}
    rows = [(n, f"0{a}", "0", "APROBADO", dt.datetime(y, m, 15), START, None)
            for n, (a, paid) in enumerate(months.items()) for y, m in paid for _ in range(2)]
    obligations = spark.createDataFrame([(f"TC-{a}",) for a in [*months, *months]] + [("no number",), (None,)],
                                        "obligacion string")
    found = {tuple(r) for r in payment_streaks_of(obligations, spark.createDataFrame(rows, PAYMENTS)).collect()}
    assert found == {("1", 3, 2, dt.date(2026, 12, 1), 2), ("2", 2, 2, dt.date(2026, 10, 1), 0),
                     ("3", 2, 1, dt.date(2027, 1, 1), 1), ("4", 0, 0, None, 0)}
    nobody = payment_streaks_of(obligations, spark.createDataFrame([], PAYMENTS)).collect()
    assert {tuple(r)[1:] for r in nobody} == {(0, 0, None, 0)}


CUTS = ("fecha_corte date, identificacion string, obligacion string, saldo_capital_mes string, pago_minimo string, "
        "dias_mora string")


@pytest.fixture(scope="module")
def cut_rows():
    rng = random.Random(8)
    dates = [dt.date(2026, m, 28) for m in (6, 7, 9)]
    # Few values, with nulls that move from one column to the next.
    return [(rng.choice(dates), rng.choice(["1", "01", "2", None]), rng.choice(["a", "b", None, f"c{i % 90}"]),
             rng.choice(["$ 1", None]), rng.choice(["$ 1", None]), rng.choice(["0", "20", None])) for i in range(900)]


@pytest.mark.parametrize("blocks", [1, 1 << 14])
def test_difference_turns_one_snapshot_into_the_next(spark, cut_rows, blocks):
    found = snapshot_changes(spark.createDataFrame(cut_rows, CUTS), blocks).collect()
    at = {d: Counter(r[1:] for r in cut_rows if r[0] == d) for d in sorted({r[0] for r in cut_rows})}
    dates = sorted(at)
    for before, after in zip(dates, dates[1:]):
        steps = [r for r in found if (r.fecha_anterior, r.fecha_corte) == (before, after)]
        rebuilt = Counter(at[before])
        for r in steps:
            rebuilt[tuple(r)[3:-1]] += r.copias
            old, new = ({c[1] for c in at[d]} for d in (before, after))
            assert r.copias and r.cambio == ("ALTA" if r.obligacion not in old else "BAJA" if r.obligacion not in new else "CAMBIO")
        assert {c: n for c, n in rebuilt.items() if n} == at[after] and len({tuple(r)[3:-1] for r in steps}) == len(steps)
    same = spark.createDataFrame([(d, *r[1:]) for r in cut_rows for d in dates], CUTS)
    assert snapshot_changes(same, blocks).count() == 0


def test_band_flows_are_close_to_exact_sets(spark):
    rng = random.Random(9)
    dates = [dt.date(2026, m, 28) for m in (6, 7, 8)]
    rows = [(d, str(c), "a", None, None, rng.choice(["0", "20", "700"])) for d in dates for c in range(3000)]
    members = defaultdict(set)
    for d, c, *_, days in rows:
        members[d, band(int(days))].add(c)
    cuts = spark.createDataFrame(rows, CUTS)
    for size, error in ((14, 0), (10, 0.1)):
        found = band_flows(cuts, size).collect()
        assert len(found) == 6 * 6
        for r in found:
            a, b = (set().union(*[members[d, x] for d in dates if r.desde <= d <= r.hasta]) for x in (r.rango_a, r.rango_b))
            for got, exact in ((r.clientes_a, a), (r.en_ambos, a & b), (r.solo_a, a - b)):
                assert abs(got - len(exact)) <= error * len(a | b)
