"""Groups of near-duplicate documents by SimHash.

A document's fingerprint has 64 bits; each bit is the majority vote of the
hashes of its word shingles. Two documents are linked when their fingerprints
differ in at most ``RADIUS`` bits, and a group is everything that links
connect.

Equal fingerprints are merged first. The rest are compared exactly, in tiles:
two fingerprints within the radius must agree on at least ``SHARED`` of
``RADIUS + SHARED`` blocks of bits, so every choice of agreeing blocks sends
the fingerprints with the same bits there to one task. The task sorts them by
block bits and population count, cuts them into tiles and compares tile
against tile with exclusive-or and bit counts, leaving out tile pairs without
common block bits or whose population counts differ by more than the radius.
It returns a spanning forest of the links it found, never all pairs. A set of
block bits shared by more than ``GROUP_ROWS`` fingerprints is dealt to
several tasks by pairs of subsets, which together still compare everything.
Fingerprints reach a task sorted by these groups, and it compares whole groups
as they arrive, so it never holds more than ``HELD_ROWS`` and one group.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, islice

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recaudo.llm.components import components
from recaudo.llm.workers import map_batches, send_package
from recaudo.session import materialize

SHINGLE_WORDS = 3
HASH_SEED = 42
RADIUS = 3
SHARED = 2
TILE = 256
GROUP_ROWS = 50_000
HELD_ROWS = 1 << 18
_CHUNK = 1 << 16
_MOST_LINKS = 1 << 20


def text_fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Fingerprint of one UTF-8 text, as a signed 64-bit number.

    Words are runs of bytes other than ASCII white space, with A-Z in lower
    case; a text with fewer words than a shingle counts as one shingle, one
    without words gives zero.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = iter([words])
    else:
        shingles = zip(*(islice(words, i, None) for i in range(shingle_words)))
    votes, total = np.zeros(64, np.uint64), 0
    hashes = (xxhash.xxh64_intdigest(b" ".join(s), HASH_SEED) for s in shingles)
    while len(part := np.fromiter(islice(hashes, _CHUNK), "<u8")):
        votes += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0)
        total += len(part)
    return int(np.packbits(2 * votes > total, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, text_hash, fingerprint)`` for every row; a null text counts as empty."""
    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        prints = [text_fingerprint(text.as_py()) for text in batch.column(2)]
        return pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(prints, pa.int64())],
                                          names=["id", "text_hash", "fingerprint"])

    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"),
                       F.col(text_col).cast("binary").alias("text"))
    kind = docs.schema[id_col].dataType.simpleString()
    return map_batches(rows, run, f"id {kind}, text_hash long, fingerprint long")


def _block_masks(radius: int, shared: int) -> list[int]:
    """Signed masks that each keep ``shared`` of ``radius + shared`` blocks."""
    edges = np.linspace(0, 64, radius + shared + 1).round().astype(int).tolist()
    blocks = [(1 << hi) - (1 << lo) for lo, hi in zip(edges, edges[1:])]
    masks = [sum(chosen) for chosen in combinations(blocks, shared)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def spanning_forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links ``(node, smallest node of its component)`` that connect exactly
    what the links ``a[i] - b[i]`` connect."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    u, v = ends[:len(a)], ends[len(a):]
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[u], root[v])
        hooked = root.copy()
        np.minimum.at(hooked, root[u], low)
        np.minimum.at(hooked, root[v], low)
        while not np.array_equal(hooked, hooked[hooked]):
            hooked = hooked[hooked]
        if np.array_equal(hooked, root):
            kept = root != np.arange(len(nodes))
            return nodes[kept], nodes[root[kept]]
        root = hooked


def tile_links(group: np.ndarray, prints: np.ndarray, radius: int = RADIUS,
               tile: int = TILE) -> tuple[np.ndarray, np.ndarray]:
    """Spanning forest of the links between fingerprints of the same group.

    Rows are sorted by group and population count. A tile is compared with
    the next ones only while they continue its last group and the population
    counts there are within the radius.
    """
    ones = np.bitwise_count(prints.view(np.uint64))
    order = np.lexsort((prints, ones, group))
    group, prints, ones = group[order], prints[order], ones[order].astype(np.int64)
    found_a, found_b, n_found = [], [], 0
    for start in range(0, len(prints), tile):
        end = min(start + tile, len(prints))
        for other in range(start, len(prints), tile):
            if other > start and (group[other] != group[end - 1]
                                  or ones[other] - ones[end - 1] > radius):
                break
            apart = np.bitwise_count((prints[start:end, None] ^ prints[None, other:other + tile])
                                     .view(np.uint64))
            i, j = np.nonzero(apart <= radius)
            if other == start:
                i, j = i[i < j], j[i < j]
            found_a.append(prints[start + i])
            found_b.append(prints[other + j])
            n_found += len(i)
            if n_found > _MOST_LINKS:
                a, b = spanning_forest(np.concatenate(found_a), np.concatenate(found_b))
                found_a, found_b, n_found = [a], [b], 0
    if not found_a:
        return prints, prints
    return spanning_forest(np.concatenate(found_a), np.concatenate(found_b))


def whole_groups(batches: Iterator[pa.RecordBatch],
                 least: int = HELD_ROWS) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``(group, fingerprint)`` arrays of about ``least`` rows from batches
    sorted by group; no group is in two of them."""
    held, rows = [], 0
    for batch in batches:
        held.append((batch.column(0).to_numpy(), batch.column(1).to_numpy()))
        rows += batch.num_rows
        if rows >= least:
            group, prints = (np.concatenate(c) for c in zip(*held))
            last = int(np.searchsorted(group, group[-1]))
            if last:
                yield group[:last], prints[:last]
            held, rows = [(group[last:], prints[last:])], len(group) - last
    if rows:
        group, prints = (np.concatenate(c) for c in zip(*held))
        yield group, prints


def _links(prints: DataFrame, radius: int, shared: int) -> DataFrame:
    """Links between distinct ``fingerprint`` values within the radius."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group, values in whole_groups(batches):
            a, b = tile_links(group, values, radius)
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    keys = F.array(*[F.struct(F.lit(t).alias("t"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits"))
                     for t, m in enumerate(_block_masks(radius, shared))])
    keyed = prints.select("fingerprint", F.explode(keys).alias("key")).select("fingerprint", "key.*")
    large = (keyed.groupBy("t", "bits").count().where(F.col("count") > GROUP_ROWS)
             .select("t", "bits", F.ceil(F.col("count") / GROUP_ROWS).cast("long").alias("parts")))
    subset = F.pmod(F.xxhash64("fingerprint"), F.coalesce("parts", F.lit(1)))
    # Every pair of subsets meets in one task, named by the pair.
    meets = F.transform(F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1),
                        lambda other: F.xxhash64("t", "bits", F.least("subset", other),
                                                 F.greatest("subset", other)))
    dealt = (keyed.join(large, ["t", "bits"], "left").withColumn("subset", subset)
             .select(F.explode(meets).alias("task_group"), "fingerprint"))
    send_package(prints.sparkSession)
    return dealt.repartition("task_group").sortWithinPartitions("task_group").mapInArrow(run, "a long, b long")


def fingerprint_roots(distinct: DataFrame, radius: int = RADIUS, shared: int = SHARED) -> DataFrame:
    """``distinct``, which has each ``fingerprint`` once, with its group's
    ``root``: one fingerprint that stands for all that links connect."""
    roots = (components(_links(distinct.select("fingerprint"), radius, shared))
             .withColumnRenamed("node", "fingerprint"))
    return materialize(distinct.join(roots, "fingerprint", "left")
                       .withColumn("root", F.coalesce("root", "fingerprint")), "fingerprint-roots")


def simhash_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   radius: int = RADIUS, shared: int = SHARED) -> DataFrame:
    """``(id, text_hash, fingerprint, component_id)`` for every row of ``docs``.

    ``component_id`` is the smallest id among all rows that links of at most
    ``radius`` bits lead to, the row itself included. Texts that are null,
    empty or white space have fingerprint zero and are linked like others.
    Rows with a null id take part in links and get their group's smallest
    id, null if it has none. Repeated rows stay repeated, an empty table
    gives an empty result, and other columns are not read.
    """
    return _rooted_groups(docs, id_col, text_col, radius, shared).drop("root")


def _rooted_groups(docs: DataFrame, id_col: str, text_col: str, radius: int = RADIUS,
                   shared: int = SHARED) -> DataFrame:
    """As ``simhash_groups``, with the ``root`` fingerprint of each group."""
    rows = materialize(fingerprints(docs, id_col, text_col), "fingerprints")
    distinct = materialize(rows.groupBy("fingerprint").agg(F.min("id").alias("first_id")),
                           "distinct-fingerprints")
    rooted = fingerprint_roots(distinct, radius, shared)
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = materialize(rooted.join(smallest, "root").select("fingerprint", "component_id", "root"),
                        "fingerprint-groups")
    return rows.join(named, "fingerprint").select("id", "text_hash", "fingerprint", "component_id", "root")


def one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that carry their group's smallest id, one for each
    group.

    An id that stands for several groups keeps a row in each. Rows without an
    id cannot be told apart and all stay. The columns are those of ``docs``.
    """
    groups = materialize(_rooted_groups(docs, id_col, text_col), "simhash-groups")
    others = groups.where("id <> component_id").select(F.col("id").alias("__id"),
                                                       F.col("text_hash").alias("__hash"))
    same = (F.col(id_col) == F.col("__id")) & (F.xxhash64(text_col) == F.col("__hash"))
    # The list grows with the corpus, so the join is the same at every size.
    kept = docs.join(others.hint("merge"), same, "left_anti")
    texts = groups.where("id = component_id").groupBy("id", "root", "text_hash").count()
    repeated = texts.groupBy("id", "root").agg(F.sum("count").alias("n")).where("n > 1")
    again = materialize(texts.join(repeated, ["id", "root"]).select(
        F.col("id").alias("__id"), F.col("text_hash").alias("__hash"), F.col("root").alias("__root")),
        "simhash-repeated")
    if again.isEmpty():
        return kept
    return kept.join(again, same, "left_anti").unionByName(
        kept.join(again, same).dropDuplicates([id_col, "__root"]).select(*docs.columns))
