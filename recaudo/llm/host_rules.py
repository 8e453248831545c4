"""Quality rules for whole hosts.

Each document is measured and tested by a few rules on its text. A host is
judged by the share of its documents that fail, shrunk towards the corpus
rate by a beta prior that is estimated from all hosts, so that a host with
few documents is not condemned by one of them. Documents of a rejected host
go, whatever they look like themselves.

Everything is built-in column functions. A text's words are hashed in windows
of three; window hash and position are packed into one number, so one sort of
the text's array brings equal windows together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recaudo.session import materialize

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MAX_SYMBOL_PERCENT = 20
MAX_HOST_FAILURE_RATE = 0.5
WINDOW_WORDS = 3
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

_SPACES = r"[ \t-\r]+"
_NO_SYMBOLS = r"[^#*$%&|<>]+"


def _low_bits(packed: Column, bits: Column) -> Column:
    return packed.bitwiseAND(F.call_function("shiftleft", F.lit(1).cast("long"), bits) - 1)


def _high_bits(packed: Column, bits: Column) -> Column:
    return F.call_function("shiftright", packed, bits)


def with_measures(docs: DataFrame, text: Column) -> DataFrame:
    """Add the columns of ``MEASURES`` to ``docs``.

    ``n_words`` counts runs of characters other than ASCII white space and
    ``word_chars`` their characters; ``n_symbols`` counts ``# * $ % & | < >``;
    ``n_dup_lines`` counts lines with a word that equal an earlier one;
    ``n_repeat_words`` counts words inside three-word windows that occur more
    than once in the text, the first occurrence included. A null text has
    zeros throughout.
    """
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.rlike(line, F.lit(r"[^ \t-\r]")))
    counted = docs.withColumns({
        "__words": F.array_remove(F.split(text, _SPACES), ""), "__lines": lines,
        "n_symbols": F.length(F.regexp_replace(text, _NO_SYMBOLS, "")).cast("long"),
    }).withColumns({
        "n_words": F.size("__words").cast("long"),
        "word_chars": F.length(F.array_join("__words", "")).cast("long"),
        "n_dup_lines": (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long"),
        # As many low bits as positions in this text need; the rest is hash.
        "__bits": F.length(F.bin(F.size("__words").cast("long"))),
    })
    windows = F.transform("__words", lambda word, i: F.call_function(
        "shiftleft", F.xxhash64(word, F.get("__words", i + 1), F.get("__words", i + 2)),
        F.col("__bits")).bitwiseOR(i.cast("long")))
    packed = counted.withColumn("__windows", F.sort_array(
        F.slice(windows, F.lit(1), F.greatest(F.size("__words") - (WINDOW_WORDS - 1), F.lit(0)))))
    hash_at = lambda i: _high_bits(F.get("__windows", i), F.col("__bits"))
    repeated = F.filter("__windows", lambda packed, i: _high_bits(packed, F.col("__bits")).isin(
        hash_at(i - 1), hash_at(i + 1)))
    placed = packed.withColumn("__repeated", repeated).withColumn("__places", F.sort_array(
        F.transform("__repeated", lambda packed: _low_bits(packed, F.col("__bits")))))
    width = F.lit(WINDOW_WORDS).cast("long")
    covered = F.transform("__places", lambda at, i: F.least(
        width, F.coalesce(F.get("__places", i + 1) - at, width)))
    return placed.withColumn("n_repeat_words", F.aggregate(
        covered, F.lit(0).cast("long"), lambda total, words: total + words)).drop(
        "__words", "__lines", "__bits", "__windows", "__repeated", "__places")


def base_failed() -> Column:
    """Too few words, or over half of them in repeated windows."""
    return ((F.col("n_words") < MIN_WORDS)
            | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")))


def host_failure_rates(measured: DataFrame) -> DataFrame:
    """``(host, n_docs, n_failed, failure_rate)`` with shrunk rates.

    The prior is a beta distribution with the corpus failure rate as mean.
    Its weight, in documents, comes from how much more the hosts' rates vary
    than documents drawn at that rate would (method of moments); it is at
    least 1, and a million where hosts do not differ.
    """
    heaviest = 1e6
    failed = F.col("base_failed") | (100 * F.col("n_symbols") > MAX_SYMBOL_PERCENT * F.col("word_chars"))
    hosts = materialize(measured.groupBy("host").agg(
        F.count("*").alias("n_docs"), F.count_if(failed).alias("n_failed")), "host-failures")
    total = hosts.agg(F.count("*").alias("hosts"), F.sum("n_docs").alias("docs"),
                      F.sum("n_failed").alias("failed"),
                      F.sum(F.col("n_docs").cast("double") ** 2).alias("squares"),
                      F.sum(F.col("n_failed").cast("double") ** 2 / F.col("n_docs")).alias("spread")).first()
    mean, weight = 0.0, heaviest
    if total.hosts:
        mean, extra = total.failed / total.docs, total.hosts - 1
        room = total.docs - total.squares / total.docs - extra
        if 0 < mean < 1 and room > 0:
            between = (total.spread - total.docs * mean ** 2) / (mean * (1 - mean)) - extra
            weight = min(max(room / between - 1, 1.0), heaviest) if between > 0 else heaviest
    return hosts.withColumn("failure_rate", (F.col("n_failed") + weight * mean) / (F.col("n_docs") + weight))


def host_rule_verdicts(docs: DataFrame, host: Column, text_col: str = "text",
                       id_col: str = "doc_id") -> DataFrame:
    """One row per row of ``docs``: id, measures, ``base_failed``, ``kept``.

    A document is kept if it passes the base rules and its host's shrunk
    failure rate is at most ``MAX_HOST_FAILURE_RATE``. Documents without a
    host form one host of their own. Repeated rows count and return once
    each, an empty table gives an empty result, other columns are not read.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), host.alias("host"), F.col(text_col).alias("__text"))
    measured = with_measures(rows, F.col("__text")).drop("__text").withColumn("base_failed", base_failed())
    measured = materialize(measured, "text-measures")
    rates = materialize(host_failure_rates(measured).select(F.col("host").alias("__host"), "failure_rate"),
                        "host-rates")
    judged = measured.join(rates, F.col("host").eqNullSafe(F.col("__host")), "left")
    return judged.select("doc_id", *MEASURES, "base_failed",
                         (~F.col("base_failed") & (F.col("failure_rate") <= MAX_HOST_FAILURE_RATE)).alias("kept"),
                         "host", "failure_rate")
