"""Lines, keys and texts come through whole; all values are made up."""

from __future__ import annotations

import pytest

from recaudo.functions.amounts import parse_amount
from recaudo.functions.keys import canonical_digits
from recaudo.session import checkpoint_root
from recaudo.sources.delivered import PAYMENTS_FILE, PHONES_FILE, decoded_lines

CASES = [
    (PHONES_FILE, b"\t1\t2", ["", "1", "2"]),
    (PHONES_FILE, b"\t\t", ["", "", ""]),
    (PHONES_FILE, b"a\t\"b\tc\"\td", ["a", "b\tc", "d"]),
    (PHONES_FILE, b"\"say \"\"hi\"\"\"\tx\r\r", ['say "hi"', "x\r"]),
    (PHONES_FILE, b"\"abc\"def\tx", ["abcdef", "x"]),
    (PHONES_FILE, b"\"open\tx", ['"open', "x"]),
    (PAYMENTS_FILE, b"|1|2", ["", "1", "2"]),
    (PAYMENTS_FILE, b"|1|2|3|4", ["", "1", "2", "3", "4"]),
    (PAYMENTS_FILE, b"", [""]),
]


def test_fields_stay_in_their_columns(spark):
    rows = [(f"d/{kind}.txt", i, bytearray(line)) for i, (kind, line, _) in enumerate(CASES)]
    lines = spark.createDataFrame(rows, "archivo string, linea long, contenido binary")
    found = {r.linea: r.campos_lista for r in decoded_lines(lines).collect()}
    assert [found[i] for i in range(len(CASES))] == [fields for _, _, fields in CASES]


def test_trailing_line_break_is_text(spark):
    df = spark.createDataFrame([("007\n", "123\n"), ("007", "123")], "k string, a string")
    assert [tuple(r) for r in df.select(canonical_digits("k"), parse_amount("a").cast("string")).collect()] == [
        ("007\n", None), ("7", "123.00")]


class _Session:
    """Just what ``checkpoint_root`` asks of a session."""

    def __init__(self, master: str):
        self.conf, self.sparkContext, self.master = self, self, master

    def get(self, key, default):
        return default

    def getCheckpointDir(self):
        return None

    def setCheckpointDir(self, path):
        self.root = path


def test_only_local_sessions_may_lack_a_shared_folder():
    assert checkpoint_root(_Session("local[4]"))
    with pytest.raises(ValueError):
        checkpoint_root(_Session("spark://host:7077"))


def test_one_scan_finds_the_first_phones(spark, sf_small):
    from recaudo.plans.reports import phones_two_slots
    plan = phones_two_slots(spark, sf_small)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") == 1


def test_model_input_reads_no_phones(spark, sf_small):
    from recaudo.plans.propensity import model_input_job
    files = model_input_job(spark, sf_small).inputFiles()
    assert files and not any("telefonos" in f for f in files)
