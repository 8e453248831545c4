"""The best documents for each text of a query set, by shared terms.

Documents are read in blocks. In a block, every query term has a posting list:
the documents that hold it, in order, with the term's impact on their score. A
range-maximum table over the lists gives the largest impact within any stretch
of documents at once, so the sum over a query's terms bounds every score there.
The search takes the stretches with the highest bounds first, scores the
document with the largest impact in each and goes on with the stretches on both
sides of it, until no bound reaches the scores already found. The result is
exact: what is passed over cannot rank.

Impacts are integers. A term's weight is ``floor(1000 ln((2N + 2) / (2 df + 1)))``
for ``df`` of ``N`` documents; ``tf`` occurrences in a document of ``n`` terms
count ``10**9 tf div (1000 tf + 8 m)``, where ``m`` is 10 and 90 times the
document's length relative to the mean (rounded down).
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from recaudo.llm.workers import send_package
from recaudo.session import materialize

#: In UTF-8: digits, ASCII letters and every character beyond ASCII.
TERM = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
BEST = 10
#: Bytes of query texts that are searched for in one pass over the documents.
QUERY_BYTES = 8 << 20
_BLOCK_POSTINGS = 1 << 20
_BATCH = 64


def _terms(text: bytes) -> Iterator[bytes]:
    # Lower-casing bytes changes ASCII letters only.
    return (match[0] for match in TERM.finditer(text.lower()))


class PostingLists:
    """Impacts of a block's postings, with the largest one of any stretch.

    ``term`` and ``doc`` number the query terms and the block's documents.
    """

    def __init__(self, term: np.ndarray, doc: np.ndarray, impact: np.ndarray, n_terms: int, n_docs: int):
        order = np.lexsort((doc, term))
        self.doc, self.impact, self.n_docs = doc[order], np.append(impact[order], 0), n_docs
        self.place = term[order] * np.int64(n_docs) + self.doc
        self.first = np.searchsorted(term[order], np.arange(n_terms + 1))
        longest = int(np.diff(self.first).max(initial=1))
        # best[level][i] is where the largest of the 2 ** level impacts from i stands.
        self.best = [np.arange(len(doc) + 1, dtype=np.int32)]
        for level in range(max(longest, 1).bit_length() - 1):
            last, step = self.best[-1], 1 << level
            right = np.append(last[step:], np.full(step, len(doc), np.int32))
            self.best.append(np.where(self.impact[right] > self.impact[last], right, last))
        self.best = np.stack(self.best)

    def largest(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        """Where the largest impact of each stretch stands; past the end for none."""
        length = stop - start
        level = np.frexp(np.maximum(length, 1))[1] - 1
        left, right = self.best[level, start], self.best[level, np.maximum(stop - (1 << level), 0)]
        found = np.where(self.impact[right] > self.impact[left], right, left)
        return np.where(length > 0, found, len(self.doc))

    def search(self, terms: np.ndarray, least: int, count: int) -> tuple[np.ndarray, np.ndarray]:
        """``(documents, scores)`` with every document of the ``count`` best that
        scores at least ``least``, ties included, and some others."""
        start, stop = self.first[terms][None], self.first[terms + 1][None]
        docs, scores, leading = [np.empty(0, np.int64)], [np.empty(0, np.int64)], np.empty(0, np.int64)
        top = self.largest(start, stop)
        bound = self.impact[top].sum(1)
        while True:
            open_ = bound >= max(least, 1)
            start, stop, top, bound = start[open_], stop[open_], top[open_], bound[open_]
            if not len(bound):
                return np.concatenate(docs), np.concatenate(scores)
            best = np.argpartition(-bound, _BATCH)[:_BATCH] if len(bound) > _BATCH else np.arange(len(bound))
            lo, hi, peaks = start[best], stop[best], top[best]
            doc = self.doc[peaks[np.arange(len(best)), self.impact[peaks].argmax(1)]]
            place = terms * np.int64(self.n_docs) + doc[:, None]
            at = np.clip(np.searchsorted(self.place, place), lo, hi)
            holds = (at < hi) & (self.place[np.minimum(at, len(self.place) - 1)] == place)
            docs.append(doc)
            scores.append(np.where(holds, self.impact[at], 0).sum(1))
            leading = np.sort(np.concatenate([leading, scores[-1]]))[-count:]
            if len(leading) == count:
                least = max(least, int(leading[0]))
            lo, hi = np.concatenate([lo, at + holds]), np.concatenate([at, hi])
            peaks = self.largest(lo, hi)
            rest = np.ones(len(bound), bool)
            rest[best] = False
            start, stop = np.concatenate([start[rest], lo]), np.concatenate([stop[rest], hi])
            top = np.concatenate([top[rest], peaks])
            bound = np.concatenate([bound[rest], self.impact[peaks].sum(1)])


def _term_counts(docs: DataFrame, number: dict[bytes, int], id_col: str, text_col: str) -> DataFrame:
    """``(doc_id, n_terms, terms, counts)``: a document's number of terms, and
    which of the numbered terms it holds how often."""
    schema = [("n_terms", pa.int64()), ("terms", pa.list_(pa.int32())), ("counts", pa.list_(pa.int64()))]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(1):
                found = Counter(_terms(text.as_py()))
                held = found.keys() & number.keys()
                rows.append((found.total(), [number[t] for t in held], [found[t] for t in held]))
            columns = zip(*rows) if rows else [[]] * 3
            yield pa.RecordBatch.from_arrays([batch.column(0), *[pa.array(c, t) for c, (_, t) in zip(columns, schema)]],
                                             names=["doc_id", *[name for name, _ in schema]])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col), F.coalesce(text_col, F.lit("")).cast("binary")).mapInArrow(
        count, f"doc_id {kind}, n_terms long, terms array<int>, counts array<long>")


class _Leaders:
    """The best documents found so far for one query, ties by the lower id."""

    def __init__(self, count: int):
        self.count, self.found = count, []

    @property
    def least(self) -> int:
        return -self.found[-1][0] if len(self.found) == self.count else 1

    def add(self, doc_ids: pa.ChunkedArray, docs: np.ndarray, scores: np.ndarray) -> None:
        least = np.partition(scores, -self.count)[-self.count] if len(scores) > self.count else 1
        for at in np.flatnonzero(scores >= max(least, self.least)):
            doc_id = doc_ids[int(docs[at])].as_py()
            self.found.append((-int(scores[at]), doc_id is None, doc_id))
        self.found.sort(key=lambda entry: entry[:2] if entry[1] else entry)
        del self.found[self.count:]


def _search_items(docs: DataFrame, items: list[Row], best: int, id_col: str, text_col: str) -> DataFrame:
    """``(item, doc_id, score)``: every task's best documents for each of ``items``."""
    wanted: list[set[bytes]] = [set(_terms("\n".join(item.texts).encode())) for item in items]
    number = {term: i for i, term in enumerate(sorted(set().union(*wanted)))}
    queries = [np.array([number[t] for t in terms], np.int64) for terms in wanted]
    counts = materialize(_term_counts(docs, number, id_col, text_col), "term-counts")
    total = counts.agg(F.count_if(F.col("n_terms") > 0).alias("docs"), F.sum("n_terms").alias("terms")).first()
    n_docs, n_terms = total.docs, total.terms or 1
    weight = np.zeros(len(number), np.int64)
    # One row for each query term.
    for row in counts.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("df")).collect():
        weight[row.term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * row.df + 1)))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        leaders = [_Leaders(best) for _ in queries]

        def look_up(block: pa.Table) -> None:
            length, terms = block["n_terms"].to_numpy(), block["terms"].combine_chunks()
            doc = np.repeat(np.arange(len(length)), terms.value_lengths().to_numpy())
            term, tf = terms.flatten().to_numpy().astype(np.int64), block["counts"].combine_chunks().flatten().to_numpy()
            m = 10 + 90 * length * n_docs // n_terms
            impact = weight[term] * (1_000_000_000 * tf // (1000 * tf + 8 * m[doc]))
            lists = PostingLists(term, doc, impact, len(number), len(length))
            for query, top in zip(queries, leaders):
                top.add(block["doc_id"], *lists.search(query, top.least, best))

        held, size, kind = [], 0, None
        for batch in batches:
            kind = batch.schema.field("doc_id").type
            held.append(batch)
            size += len(batch.column("terms").flatten())
            if size >= _BLOCK_POSTINGS:
                look_up(pa.Table.from_batches(held))
                held, size = [], 0
        if size:
            look_up(pa.Table.from_batches(held))
        rows = [(item, doc_id, -score) for item, top in enumerate(leaders) for score, _, doc_id in top.found]
        if rows:
            columns = zip(zip(*rows), (pa.int32(), kind, pa.int64()))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in columns], names=["item", "doc_id", "score"])

    return counts.mapInArrow(search, f"item int, doc_id {counts.schema['doc_id'].dataType.simpleString()}, score long")


def ranked_documents(docs: DataFrame, queries: DataFrame, best: int = BEST, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """``(item_id, rank, doc_id, score)``: the ``best`` documents for each query.

    ``queries`` has ``item_id`` and ``text``; rows of one id (or of none) are
    one query. Each distinct term of a query counts once. Only documents that
    share a term with weight are ranked; of equal scores the lower id comes
    first, a null id last. Texts that are null have no terms. Every row of
    ``docs`` is a document, also when its id or text occurs again.

    The query set is taken in groups of a few megabytes of text; each group is
    sent to the tasks and meets all documents. What comes back from a task is at
    most ``best`` rows for each query.
    """
    spark = docs.sparkSession
    send_package(spark)
    size = queries.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = 1 + size // QUERY_BYTES
    item = F.struct("item_id")
    kind = queries.schema["item_id"].dataType.simpleString()
    results = []
    for group in range(groups):
        items = queries.where(F.pmod(F.xxhash64("item_id"), F.lit(groups)) == group).groupBy(item.alias("item")).agg(
            F.collect_list("text").alias("texts")).select("item.item_id", "texts").collect()
        numbers = spark.createDataFrame([(n, i.item_id) for n, i in enumerate(items)], f"item int, item_id {kind}")
        results.append(_search_items(docs, items, best, id_col, text_col).join(F.broadcast(numbers), "item"))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = reduce(DataFrame.unionByName, results).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= best).select("item_id", "rank", "doc_id", "score")
