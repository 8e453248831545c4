"""Documents packed into training sequences with hardly a gap.

``token_pieces`` turns texts into token ids and cuts what is longer than a
sequence; ``packed`` gives every piece a place in a sequence. Only lengths
matter for that, and there are no more lengths than a sequence has tokens. The
driver therefore plans with the number of pieces of each length: the longest
piece left is completed by one, two or three others that fill its gap exactly,
found by the sum of their lengths, else by the longest piece that fits. Such a
pattern is repeated as long as its pieces last. Spark numbers the pieces of each
length, and a piece's number tells its place in the plan.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recaudo.llm.token_trees import LeafCounter
from recaudo.llm.workers import map_batches, send_package
from recaudo.session import materialize

CAPACITY = 1024
#: Bytes of token ids that a task holds before it hands them on.
_FLUSH_BYTES = 8 << 20


@lru_cache(2)
def _encoder(ranks: bytes):
    return LeafCounter(ranks).encode


def token_pieces(docs: DataFrame, ranks: bytes, end_id: int, capacity: int = CAPACITY, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``(doc_id, piece, start, length, token_ids)``: the token ids of each text
    and ``end_id``, as little-endian 32-bit numbers.

    A document of more than ``capacity`` ids becomes several pieces of that
    length, the first of which may be shorter; ``piece`` counts from zero and
    ``start`` is the number of ids before it. A null text counts as empty and
    has one piece, the end id. ``ranks`` is the content of a byte-level BPE
    rank file (see ``token_trees``).
    """
    send_package(docs.sparkSession)
    fields = [("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("token_ids", pa.binary())]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(ranks)

        def joined(batch: pa.RecordBatch, owners: list[int], rows: list[tuple]) -> pa.RecordBatch:
            columns = [pa.array(values, kind) for values, (_, kind) in zip(zip(*rows), fields)]
            return pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(owners)), *columns],
                                              names=["doc_id", *[name for name, _ in fields]])

        for batch in batches:
            owners, rows, held = [], [], 0
            for owner, text in enumerate(batch.column(1)):
                ids = np.array([*encode(text.as_py()), end_id], "<u4")
                first = (len(ids) - 1) % capacity + 1
                bounds = [0, *range(first, len(ids) + 1, capacity)]
                for piece, (start, stop) in enumerate(zip(bounds, bounds[1:])):
                    owners.append(owner)
                    rows.append((piece, start, stop - start, ids[start:stop].tobytes()))
                held += ids.nbytes
                if held > _FLUSH_BYTES:
                    yield joined(batch, owners, rows)
                    owners, rows, held = [], [], 0
            if rows:
                yield joined(batch, owners, rows)

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col), F.coalesce(text_col, F.lit("")).alias("text")).mapInArrow(
        cut, f"doc_id {kind}, piece int, start long, length long, token_ids binary")


class Complements:
    """Up to three lengths with a given sum, among pieces that are used up.

    Combinations are indexed by their sum once they are found. Pieces only
    become fewer, so a sum without one never gets one again.
    """

    def __init__(self, counts: dict[int, int], capacity: int):
        self.left = np.zeros(capacity + 1, np.int64)
        for length, count in counts.items():
            self.left[length] = count
        self.by_sum: dict[int, tuple[int, ...]] = {}

    def available(self, lengths: Iterable[int]) -> bool:
        return all(self.left[length] >= count for length, count in Counter(lengths).items())

    def _pair(self, total: int) -> tuple[int, ...]:
        short = np.arange(1, total // 2 + 1)
        both = (self.left[short] > 0) & (self.left[total - short] > (short * 2 == total))
        found = np.flatnonzero(both)
        return (total - int(short[found[0]]), int(short[found[0]])) if len(found) else ()

    def _search(self, total: int) -> tuple[int, ...]:
        if self.left[total]:
            return (total,)
        if pair := self._pair(total):
            return pair
        for longest in np.flatnonzero(self.left[:total])[::-1]:
            if longest * 3 < total:
                break
            self.left[longest] -= 1
            pair = self._pair(total - int(longest))
            self.left[longest] += 1
            if pair:
                return (int(longest), *pair)
        return ()

    def filling(self, total: int) -> tuple[int, ...]:
        """Lengths that add up to ``total``, as few as possible; none if there are none."""
        known = self.by_sum.get(total)
        if known is None or known and not self.available(known):
            known = self.by_sum[total] = self._search(total)
        return known

    def longest_within(self, gap: int) -> int:
        fitting = np.flatnonzero(self.left[:gap + 1])
        return int(fitting[-1]) if len(fitting) else 0


def packing_patterns(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, list[int]]]:
    """``(repetitions, lengths in one sequence)`` that use up all pieces.

    ``counts`` has the number of pieces of each length from 1 to ``capacity``.
    """
    pieces, patterns = Complements(counts, capacity), []
    while longest := pieces.longest_within(capacity):
        lengths, gap = [longest], capacity - longest
        pieces.left[longest] -= 1
        while gap:
            more = pieces.filling(gap) or (pieces.longest_within(gap),)
            if not more[0]:
                break
            for length in more:
                pieces.left[length] -= 1
            lengths += more
            gap -= sum(more)
        used = Counter(lengths)
        again = min(int(pieces.left[length]) // count for length, count in used.items())
        for length, count in used.items():
            pieces.left[length] -= again * count
        patterns.append((again + 1, lengths))
    return patterns


_NUMBERS = 1 << 44  # more than pieces of one length


def _places(patterns: list[tuple[int, list[int]]]) -> np.ndarray:
    """``(length and first number, first sequence, offset)`` rows, sorted: where
    the pieces of a length go, by their number."""
    used, sequence, places = Counter(), 0, []
    for times, lengths in patterns:
        offset = 0
        for length in lengths:
            places.append((length * _NUMBERS + used[length], sequence, offset))
            used[length] += times
            offset += length
        sequence += times
    return np.array(sorted(places), np.int64).reshape(-1, 3)


def packed(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: the sequence that holds
    each, and the tokens before it there.

    ``length`` must lie between 1 and ``capacity``. Sequences have no gaps
    between their pieces. Other columns stay as they are and may repeat; a
    table without rows gives none.
    """
    send_package(pieces.sparkSession)
    schema = pieces.schema.simpleString()[len("struct<"):-1]

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for batch in batches:
            lengths = batch.column("length").to_numpy()
            order = np.argsort(lengths, kind="stable")
            counts = np.bincount(lengths, minlength=capacity + 1)
            nth = np.empty(len(lengths), np.int64)
            nth[order] = np.arange(len(lengths)) - np.repeat(np.cumsum(counts) - counts - seen, counts)
            seen += counts
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(np.full(len(nth), part)), pa.array(nth)],
                names=[*batch.schema.names, "__part", "__nth"])

    numbered = materialize(pieces.mapInArrow(number, f"{schema}, __part long, __nth long"), "numbered-pieces")
    per_part = numbered.groupBy("length", "__part").agg(F.count("*").alias("__n"))
    earlier = Window.partitionBy("length").orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    before = materialize(per_part.withColumn("__before", F.coalesce(F.sum("__n").over(earlier), F.lit(0))), "piece-counts")
    # One row for each length.
    counts = {r["length"]: r["n"] for r in before.groupBy("length").agg(F.sum("__n").alias("n")).collect()}
    places = _places(packing_patterns(counts, capacity))

    def place(batch: pa.RecordBatch) -> pa.RecordBatch:
        key = batch.column("length").to_numpy() * _NUMBERS + batch.column("__number").to_numpy()
        first, sequence, offset = places[np.searchsorted(places[:, 0], key, "right") - 1].T
        return pa.RecordBatch.from_arrays(
            [*batch.columns[:-1], pa.array(sequence + key - first), pa.array(offset)],
            names=[*batch.schema.names[:-1], "sequence_id", "offset"])

    rows = numbered.join(before.drop("__n"), ["length", "__part"]).select(
        *pieces.columns, (F.col("__nth") + F.col("__before")).alias("__number"))
    return map_batches(rows, place, f"{schema}, sequence_id long, offset long")
