"""Small operators: class counts, table shape, phone order, account keys.

Rows are made up for the test.
"""

from __future__ import annotations

from recaudo.operators.audit import class_counts, status_counts, table_shape
from recaudo.operators.payments import canonical_keys
from recaudo.operators.phones import sort_phones, valid_phones


def test_class_counts_most_frequent_first(spark):
    df = spark.createDataFrame([(0,)] * 5 + [(1,)] * 2, "target_pago int")
    assert [tuple(r) for r in class_counts(df, "target_pago").collect()] == [(0, 5), (1, 2)]


def test_table_shape(spark):
    df = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "x int, y string")
    assert tuple(table_shape(df).first()) == (3, 2)


def test_sort_phones_mobiles_first(spark):
    df = spark.createDataFrame([("2", "2345678"), ("1", "2345678"), ("1", "7000000001"), ("1", "1234567")],
                               "identificacion string, telefono_1 string")
    got = [(r["identificacion"], r["telefono_limpio"]) for r in sort_phones(valid_phones(df)).collect()]
    assert got == [("1", "7000000001"), ("1", "1234567"), ("1", "2345678"), ("2", "2345678")]


def test_canonical_keys_and_status_counts(spark):
    df = spark.createDataFrame([("0500", "APROBADO"), ("000", "aprobado"), ("A01", None), (None, None)],
                               "cuenta string, estado_pago string")
    assert [r["cuenta"] for r in canonical_keys(df).collect()] == ["500", "0", "A01", None]
    counts = {r["estado_pago"]: r["filas"] for r in status_counts(df).collect()}
    assert counts == {"APROBADO": 1, "aprobado": 1, None: 2}


def test_remove_work_paths_deletes_only_own_tables(spark, tmp_path):
    import os
    from recaudo.session import materialize, remove_work_paths
    keep = str(tmp_path / "result")
    spark.range(3).write.parquet(keep)
    table = materialize(spark.range(5), "scratch")
    path = table.inputFiles()[0].rsplit("/", 1)[0].removeprefix("file:")
    assert os.path.isdir(path)
    remove_work_paths(spark)
    assert not os.path.exists(path)
    assert spark.read.parquet(keep).count() == 3
