"""Delivered-file jobs against a plain Python reading of the same lines."""

from __future__ import annotations

import os
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from recaudo.plans import deliveries
from recaudo.sources.delivered import NULL_TOKENS, OUTPUT_COLUMNS, REQUIRED

SEP = {"EVOLUCION": "\t", "PAGOS": "|", "TELEFONOS": "\t"}


def split_line(line: str, sep: str) -> list[str]:
    fields, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            j = i + 1
            while j < n:
                if line[j] == '"':
                    if j + 1 < n and line[j + 1] == '"':
                        j += 2
                        continue
                    break
                j += 1
            if j < n:
                fields.append(line[i + 1:j].replace('""', '"'))
                k = line.find(sep, j + 1)
                if k == -1:
                    return fields
                i = k + 1
                continue
        k = line.find(sep, i)
        if k == -1:
            fields.append(line[i:])
            return fields
        fields.append(line[i:k])
        i = k + 1


def normalize(name: str) -> str:
    return name.strip(" \t\n\r\x0b\x0c\x1c\x1d\x1e\x1f\x85\xa0").lower().replace(" ", "_")


def reference(tables_dir: str):
    table = pq.read_table(os.path.join(tables_dir, "lineas_archivo.parquet")).to_pylist()
    files = defaultdict(dict)
    for r in table:
        text = bytes(r["contenido"]).decode("latin-1")
        if text.endswith("\r"):
            text = text[:-1]
        files[r["archivo"]][r["linea"]] = text
    headers, rows, rejected, report = {}, defaultdict(list), [], {}
    for archivo, lines in files.items():
        kind = archivo.rsplit("/", 1)[-1].split(".")[0].upper()
        sep = SEP[kind]
        names = [normalize(x) for x in split_line(lines[1], sep)]
        if kind == "TELEFONOS":
            names = ["telefono" if x == "telefono_1" else x for x in names]
        missing = [c for c in REQUIRED[kind] if c not in names]
        repeated = []
        for x in names:
            if names.count(x) > 1 and x not in repeated:
                repeated.append(x)
        valid = not missing and not repeated
        headers[archivo] = (kind, names, missing, repeated, valid)
        counts = dict(lineas=len(lines), vacias=0, filas=0, rechazadas=0, cortas=0)
        for linea in sorted(lines):
            if linea == 1:
                continue
            text = lines[linea]
            if text == "":
                counts["vacias"] += 1
                continue
            if not valid:
                continue
            fields = split_line(text, sep)
            if len(fields) > len(names):
                counts["rechazadas"] += 1
                rejected.append((archivo, linea, len(fields), len(names), text))
                continue
            counts["filas"] += 1
            counts["cortas"] += len(fields) < len(names)
            values = []
            for c in OUTPUT_COLUMNS[kind]:
                v = fields[names.index(c)] if c in names and names.index(c) < len(fields) else None
                values.append(None if v in NULL_TOKENS else v)
            rows[kind].append((archivo, linea, *values))
        if not valid:
            counts.update(filas=0, rechazadas=0, cortas=0)
        report[archivo] = (valid, *counts.values())
    return headers, rows, rejected, report


def _dirs():
    base = os.environ.get("TEST_DATA_DIR")
    if not base:
        return []
    return [os.path.join(base, d) for d in ("sf0.001", "odd", "sf0.01")
            if os.path.isdir(os.path.join(base, d))]


@pytest.fixture(scope="module", params=_dirs())
def case(request):
    return request.param, reference(request.param)


def test_split_line():
    assert split_line('a\t"b\tc"\t\t"x""y"', "\t") == ["a", "b\tc", "", 'x"y']
    assert split_line("a|", "|") == ["a", ""]


def test_header_check(spark, case):
    tables_dir, (headers, _, _, _) = case
    got = {r["archivo"]: (r["tipo"], r["columnas"], r["faltantes"], r["repetidas"], r["valido"])
           for r in deliveries.delivery_header_check(spark, tables_dir).collect()}
    assert got == headers


@pytest.mark.parametrize("kind,job", [("EVOLUCION", deliveries.read_obligations_file),
                                      ("PAGOS", deliveries.read_payments_file),
                                      ("TELEFONOS", deliveries.read_phones_file)])
def test_readers(spark, case, kind, job):
    tables_dir, (_, rows, _, _) = case
    got = sorted(tuple(r) for r in job(spark, tables_dir).collect())
    assert got == sorted(rows[kind])


def test_rejected_lines(spark, case):
    tables_dir, (_, _, rejected, _) = case
    got = sorted(tuple(r) for r in deliveries.rejected_lines(spark, tables_dir).collect())
    assert got == sorted(rejected)


def test_load_report(spark, case):
    tables_dir, (_, _, _, report) = case
    got = {r["archivo"]: tuple(r)[1:] for r in deliveries.delivery_load_report(spark, tables_dir).collect()}
    assert got == report
    for valid, lineas, vacias, filas, rechazadas, _ in got.values():
        if valid:
            assert filas + rechazadas + vacias + 1 == lineas


def test_lines_from_files_round_trip(spark, sf_small, tmp_path):
    """Delivered files written from the lines table read back to the same lines."""
    from recaudo.sources.delivered import lines_from_files
    table = pq.read_table(os.path.join(sf_small, "lineas_archivo.parquet")).to_pylist()
    files = defaultdict(dict)
    for r in table:
        files[r["archivo"]][r["linea"]] = bytes(r["contenido"])
    for archivo, lines in files.items():
        path = tmp_path / archivo
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(b"\n".join(lines[i] for i in sorted(lines)) + b"\n")
    expect = sorted((r["archivo"], r["linea"], bytes(r["contenido"])) for r in table)
    got = sorted((r["archivo"], r["linea"], bytes(r["contenido"]))
                 for r in lines_from_files(spark, str(tmp_path)).collect())
    assert got == expect
    # The same with every file cut into many small pieces read by many tasks.
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "512")
    try:
        pieces = lines_from_files(spark, str(tmp_path))
        got = sorted((r["archivo"], r["linea"], bytes(r["contenido"])) for r in pieces.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert got == expect
    report = deliveries.delivery_load_report(spark, sf_small)
    from_files = deliveries.load_report(deliveries.parse(lines_from_files(spark, str(tmp_path))))
    assert sorted(map(tuple, report.collect())) == sorted(map(tuple, from_files.collect()))
