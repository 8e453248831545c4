"""Documents that contain benchmark questions, re-parameterised ones included.

A text is read as words in which numbers, names and units stand for what they
are: a number, a name, a unit. Windows of ``WINDOW_WORDS`` such words are
hashed and joined between documents and questions. A question with other
numbers or names in it has the same windows; whether it is the same question
shows in its slots, for each value of the question must stand for one value in
the document wherever it occurs. A document is contaminated by a question if it
has at least ``MIN_SHARE`` of its windows with slots that agree.

Windows of the plain lower-case words are compared alongside, so that copies
which changed the case of names are found as well. A question shorter than a
window is one window of its own length.

Documents are sifted where they lie by a bit table of fixed size made from the
questions' windows, and only windows that pass it are joined. Candidates come
from the rarest windows of each question alone: a document with ``MIN_SHARE``
of the windows must have one of them, and phrases that many questions share
never pair up everything that contains them.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recaudo.llm.text_arrays import PART_BYTES, mixed, parts, run_hashes
from recaudo.llm.workers import map_batches
from recaudo.session import materialize

WINDOW_WORDS = 5
MIN_SHARE = 0.8
MIN_PLAIN_WORDS = 3
#: The same for windows of fewer words than ``WINDOW_WORDS``.
MIN_PLAIN_WORDS_SHORT = 2
#: Where a very long text is cut, so much of it is read twice. Signs and spaces
#: between words are shortened there, so windows are far shorter than this
#: unless their words have thousands of letters.
OVERLAP_BYTES = 1 << 16
_LONG_GAP = re.compile(rb"[\x00-/:-@\[-`{-\x7f]{64,}+")
SIEVE_BITS = 24
PLAIN, TEMPLATE = 0, 1
# Units that may follow a number.
UNITS = """
    mm cm m km in ft yd mi inch inches foot feet yard yards mile miles meter meters metre metres
    mg g kg t oz lb lbs gram grams kilogram kilograms ton tons pound pounds ounce ounces
    ml l liter liters litre litres gallon gallons s min h hr sec second seconds minute minutes hour hours
    day days week weeks month months year years usd eur gbp dollar dollars euro euros cent cents
    mph kmh percent degree degrees w kw kwh v a hz mb gb tb
""".split()

_OTHER, _DIGIT, _LETTER = 0, 1, 2
_NUMBER, _UNIT, _NAME = 1, 2, 3


def _byte_kinds() -> np.ndarray:
    kinds = np.zeros(256, np.uint8)
    kinds[48:58] = _DIGIT
    for lo, hi in ((65, 91), (97, 123), (128, 256)):
        kinds[lo:hi] = _LETTER
    return kinds


_KINDS = _byte_kinds()


def _hash_words(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(start, hash in lower case, slot kind or 0)`` of the words in UTF-8 ``data``."""
    after = np.append(data[1:], np.uint8(0))
    kind = _KINDS[data]
    # Signs of Latin-1 and general punctuation are no letters.
    kind[(data == 0xC2) | np.append(False, data[:-1] == 0xC2)] = _OTHER
    quote = np.flatnonzero((data == 0xE2) & (after == 0x80))
    for i in range(3):
        kind[np.minimum(quote + i, len(kind) - 1)] = _OTHER
    # 1,234.5 is one number.
    point = np.flatnonzero((data[1:-1] == 46) | (data[1:-1] == 44)) + 1
    kind[point[(kind[point - 1] == _DIGIT) & (kind[point + 1] == _DIGIT)]] = _DIGIT
    edge = np.flatnonzero(np.diff(kind, prepend=_OTHER, append=_OTHER))
    start, end = edge[:-1], edge[1:]
    word = kind[start] != _OTHER
    start, end = start[word], end[word]
    capital = (data >= 65) & (data <= 90)
    accented = (data == 0xC3) & (after >= 0x80) & (after <= 0x9E)
    lower = data + capital * np.uint8(32)
    lower[1:] += accented[:-1] * np.uint8(32)
    hashes = run_hashes(lower, start, end)
    wide = accented | (data == 0xD0) & (after >= 0x90) & (after <= 0xAF) | (data == 0xCE) & (after <= 0xA9)
    second = np.minimum(start + 1 + wide[start], len(data) - 1)
    slot = np.where((capital | wide)[start] & ~(capital | wide)[second], _NAME, 0)
    slot[kind[start] == _DIGIT] = _NUMBER
    unit = np.flatnonzero(np.isin(hashes[1:], _UNIT_HASHES)) + 1 if len(_UNIT_HASHES) else np.zeros(0, int)
    slot[unit[slot[unit - 1] == _NUMBER]] = _UNIT
    return start, hashes, slot


_UNIT_HASHES = np.zeros(0, np.uint64)
_UNIT_HASHES = _hash_words(np.frombuffer(" ".join(UNITS).encode(), np.uint8))[1]


def text_windows(texts: list[bytes], sieve: np.ndarray | None = None,
                 sizes: tuple[int, ...] | None = None) -> tuple[np.ndarray, ...]:
    """``(text number, family, window hash, slot values, slot count, words)``.

    Slot values of all windows follow each other; plain windows have none. With
    ``sieve``, only windows whose bit is set are returned. ``sizes`` are the
    numbers of words in a window. Without them, windows have ``WINDOW_WORDS``
    words, or all words of a text that has fewer.
    """
    found = []
    texts = [_LONG_GAP.sub(b" ", text) if len(text) > PART_BYTES else text for text in texts]
    for data, owner, first in parts(texts, OVERLAP_BYTES):
        start, words, all_slots = _hash_words(data)
        piece = np.searchsorted(first, start, "right") - 1
        in_piece = np.bincount(piece, minlength=len(first))
        for size in sizes or range(1, WINDOW_WORDS + 1):
            count = len(words) - size + 1
            if count < 1:
                continue
            whole = piece[:count] == piece[size - 1:]
            if sizes is None and size < WINDOW_WORDS:
                whole &= in_piece[piece[:count]] == size
            # In a short window a capital mostly just begins the sentence.
            slot = all_slots if size == WINDOW_WORDS else np.where(all_slots == _NAME, 0, all_slots)
            masked = np.where(slot > 0, slot.astype(np.uint64), words)
            plain_words = np.cumsum(np.append(0, slot == 0))
            least = MIN_PLAIN_WORDS if size == WINDOW_WORDS else MIN_PLAIN_WORDS_SHORT
            enough = plain_words[size:] - plain_words[:-size] >= least
            for family, tokens, valid in ((PLAIN, words, whole), (TEMPLATE, masked, whole & enough)):
                window = np.full(count, family + 2 * (WINDOW_WORDS - size), np.uint64)
                for i in range(size):
                    window = window * np.uint64(0x100000001B3) + tokens[i:i + count]
                window = mixed(window)
                if sieve is not None:
                    bit = window & np.uint64((1 << SIEVE_BITS) - 1)
                    valid = valid & (sieve[bit >> np.uint64(6)] >> (bit & np.uint64(63)) & np.uint64(1)).astype(bool)
                at = np.flatnonzero(valid)
                spots = at[:, None] + np.arange(size)
                open_slots = (slot[spots] > 0) & (family == TEMPLATE)
                found.append((owner[piece[at]], np.full(len(at), family), window[at],
                              words[spots][open_slots], open_slots.sum(1), np.full(len(at), size)))
    if not found:
        return tuple(np.zeros(0, t) for t in (int, int, np.uint64, np.uint64, int, int))
    return tuple(map(np.concatenate, zip(*found)))


def window_table(texts: DataFrame, sieve: np.ndarray | None = None,
                 sizes: tuple[int, ...] | None = None) -> DataFrame:
    """``(id, text_hash, family, window, slots, words)`` from ``(id, text)`` rows."""
    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        text, family, window, values, count, words = text_windows(batch.column(2).to_pylist(), sieve, sizes)
        slots = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(count)), pa.int32()),
                                         pa.array(values.view(np.int64)))
        return pa.RecordBatch.from_arrays(
            [batch.column(0).take(pa.array(text)), batch.column(1).take(pa.array(text)),
             pa.array(family, pa.int32()), pa.array(window.view(np.int64)), slots, pa.array(words, pa.int32())],
            names=["id", "text_hash", "family", "window", "slots", "words"])

    rows = texts.select("id", F.xxhash64("text").alias("text_hash"),
                        F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    return map_batches(rows, run, f"id {kind}, text_hash long, family int, window long, slots array<long>, words int")


def _sieve(windows: DataFrame) -> np.ndarray:
    """Bit table with the low bits of all windows set; 2 MB at any size."""
    bit = F.col("window").bitwiseAND((1 << SIEVE_BITS) - 1)
    one = F.call_function("shiftleft", F.lit(1).cast("long"), bit.bitwiseAND(63).cast("int"))
    cells = windows.groupBy(F.shiftright(bit, 6).alias("cell")).agg(F.bit_or(one).alias("bits")).collect()
    table = np.zeros(1 << SIEVE_BITS - 6, np.int64)
    table[[c.cell for c in cells]] = [c.bits for c in cells]
    return table.view(np.uint64)


def contaminations(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   item_col: str = "item_id", min_share: float = MIN_SHARE) -> DataFrame:
    """``(id, text_hash, item_id, share)`` for every question found in a document.

    ``share`` is the part of the question's distinct windows that the document
    has with agreeing slots. A question of fewer than ``WINDOW_WORDS`` words is
    found where all its words stand in a row, with other numbers if two other
    words are left; of questions with the same text the smallest id stands
    for all, and one without any word is nowhere. Null and empty texts contain nothing.
    Documents with the same id and text share their rows.
    """
    items = benchmark.groupBy(F.col(text_col).alias("text")).agg(F.min(item_col).alias("id"))
    asked = materialize(window_table(items).select(F.col("id").alias("item_id"), "family", "window",
                                                   F.col("slots").alias("item_slots"), "words").distinct(), "item-windows")
    sizes = tuple(sorted(row.words for row in asked.select("words").distinct().collect()))
    asked = asked.drop("words")
    hits = materialize(window_table(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")),
                                    _sieve(asked), sizes or (WINDOW_WORDS,)).drop("words").distinct(), "document-windows")
    distinct = asked.select("item_id", "family", "window").distinct()
    common = distinct.groupBy("family", "window").agg(F.count("*").alias("n_items"))
    rarest = F.row_number().over(Window.partitionBy("item_id", "family").orderBy("n_items", "window"))
    size = F.count("*").over(Window.partitionBy("item_id", "family"))
    anchors = materialize(
        distinct.join(common, ["family", "window"]).withColumn("place", rarest).withColumn("n_windows", size)
        .where(F.col("place") <= F.col("n_windows") - F.ceil(min_share * F.col("n_windows")) + 1)
        .select("item_id", "family", "window", "n_windows"), "item-anchors")
    pair = ["id", "text_hash", "item_id", "family", "n_windows"]
    candidates = (hits.select("id", "text_hash", "family", "window").distinct()
                  .join(anchors, ["family", "window"]).select(*pair).distinct())
    held = hits.select(F.col("id").alias("__id"), F.col("text_hash").alias("__hash"),
                       F.col("family").alias("__family"), F.col("window").alias("__window"), "slots")
    shared = candidates.join(asked, ["item_id", "family"]).join(
        held, F.col("id").eqNullSafe(F.col("__id")) & (F.col("text_hash") == F.col("__hash"))
        & (F.col("family") == F.col("__family")) & (F.col("window") == F.col("__window")))
    slots = shared.select(*pair, "window", F.xxhash64("item_slots", "slots").alias("place"),
                          F.explode_outer(F.arrays_zip("item_slots", "slots")).alias("slot")).select(
        *pair, "window", "place", F.col("slot.item_slots").alias("asked"), F.col("slot.slots").alias("given"))
    votes = slots.withColumn("votes", F.count("*").over(Window.partitionBy(*pair, "asked", "given")))
    # The value that most windows give for the slot's, and the other way round.
    given = F.max(F.struct("votes", "given")).over(Window.partitionBy(*pair, "asked"))["given"]
    asked_for = F.max(F.struct("votes", "asked")).over(Window.partitionBy(*pair, "given"))["asked"]
    agrees = F.col("asked").isNull() | ((F.col("best_given") == F.col("given"))
                                        & (F.col("best_asked") == F.col("asked")))
    agreed = (votes.withColumn("best_given", given).withColumn("best_asked", asked_for)
              .groupBy(*pair, "window", "place").agg(F.bool_and(agrees).alias("agrees")).where("agrees"))
    shares = agreed.groupBy(*pair).agg((F.count_distinct("window") / F.col("n_windows")).alias("share"))
    return (shares.where(F.col("share") >= min_share).groupBy("id", "text_hash", "item_id")
            .agg(F.max("share").alias("share")))


def without_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id",
                         text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that contain no benchmark question."""
    found = materialize(contaminations(docs, benchmark, id_col, text_col).select(
        F.col("id").alias("__id"), F.col("text_hash").alias("__hash")).distinct(), "contaminated")
    return docs.join(found, (F.xxhash64(text_col) == F.col("__hash"))
                     & F.col(id_col).eqNullSafe(F.col("__id")), "left_anti")
