"""Document quality by attention over passages.

A document is a bag of passages. Every passage of every document is encoded
into one vector; a gated attention weighs the passages, and the weighted sum
is scored. Only whole documents are labelled: which passages matter is
learned together with the score.

The passage vector starts from figures that hold in any language: how kinds
of characters follow each other, word lengths, and how many words and word
pairs are new within the passage. A learned layer turns them into the vector.
Training uses a bounded sample of labelled documents; encoding and scoring run
where the documents are, with the small model sent along.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recaudo.llm.text_arrays import mixed, parts, run_bounds, run_hashes
from recaudo.llm.workers import map_batches
from recaudo.session import materialize

PASSAGE_BYTES = 1000
#: Most labelled documents that a model is trained on, chosen by hash. All their
#: passages count, so fewer are taken where their figures would exceed so many
#: bytes. Scoring has no such bounds.
TRAIN_DOCS = 3000
TRAIN_BYTES = 256 << 20
#: Passages whose gradients are worked out at once.
STEP_PASSAGES = 1 << 14
WIDTH = 24
STEPS = 120
RATE = 0.03
THRESHOLD = 0.7
_SPACE, _KINDS = 0, 12


def _kinds() -> np.ndarray:
    """Kind of each byte: white space, letters, digits and groups of signs."""
    groups = [b" \t\r\x0b\x0c", bytes(range(97, 123)), bytes(range(65, 91)), bytes(range(48, 58)),
              b".,;:", b"!?", b"'\"()-", b"#*$%&", b"|<>/\\=+_~^`@", b"[]{}", b"\n"]
    table = np.full(256, len(groups), np.uint8)
    for kind, group in enumerate(groups):
        table[list(group)] = kind
    return table


_KIND = _kinds()
FIGURES = _KINDS * _KINDS + 5


def passage_figures(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """``(number of the text, figures)`` for every passage of ``texts``.

    A text is cut into equal passages of up to ``PASSAGE_BYTES`` bytes; an
    empty one has a single passage without figures.
    """
    owners, figures = [], []
    for data, owner, start in parts(texts):
        length = np.diff(start, append=len(data))
        count = np.maximum(1, -(-length // PASSAGE_BYTES))
        first = np.cumsum(count) - count
        within = np.arange(count.sum()) - np.repeat(first, count)
        cut = np.repeat(start, count) + within * np.repeat(length, count) // np.repeat(count, count)
        passage = np.repeat(np.arange(len(cut)), np.diff(cut, append=len(data)))
        kind = _KIND[data]
        step = kind[:-1] * np.uint8(_KINDS) + kind[1:]
        pairs = np.bincount(passage[1:] * _KINDS ** 2 + step,
                            minlength=len(cut) * _KINDS ** 2).reshape(len(cut), -1)
        size = np.maximum(1, pairs.sum(1))
        begin, end = run_bounds((kind != _SPACE) & (kind != _KINDS - 2))
        home = passage[begin]
        word = run_hashes(data, begin, end)
        words = np.maximum(1, np.bincount(home, minlength=len(cut)))
        letters = np.bincount(home, end - begin, minlength=len(cut))
        squares = np.bincount(home, (end - begin) ** 2, minlength=len(cut))
        pair = mixed(word[:-1] * np.uint64(3) + word[1:])
        new_pairs = _distinct(home[1:], pair, len(cut))
        owners.append(np.repeat(owner, count))
        figures.append(np.column_stack([
            np.sqrt(pairs / size[:, None]), _distinct(home, word, len(cut)) / words,
            new_pairs / words, letters / words / 10, np.sqrt(squares / words) / 10, np.log(words) / 10]))
    return np.concatenate(owners), np.concatenate(figures).astype(np.float32)


def _distinct(home: np.ndarray, values: np.ndarray, homes: int) -> np.ndarray:
    """Number of distinct hashes in each home; 40 bits of a hash suffice."""
    keys = np.sort(home.astype(np.uint64) << np.uint64(40) | values & np.uint64((1 << 40) - 1))
    new = np.ones(len(keys), bool)
    new[1:] = keys[1:] != keys[:-1]
    return np.bincount((keys[new] >> np.uint64(40)).astype(np.int64), minlength=homes)


@dataclass
class PassageModel:
    """Encoder, gated attention and score; arrays of a few thousand numbers."""

    center: np.ndarray
    scale: np.ndarray
    weights: dict[str, np.ndarray]

    def _forward(self, figures: np.ndarray, first: np.ndarray) -> dict[str, np.ndarray]:
        """``first``: position of each document's first passage, in order."""
        w, x = self.weights, figures
        count = np.diff(first, append=len(x))
        h = np.tanh(x @ w["encode"] + w["encode0"])
        t, g = np.tanh(h @ w["attend"]), 1 / (1 + np.exp(-(h @ w["gate"])))
        raw = (t * g) @ w["weigh"]
        e = np.exp(raw - np.repeat(np.maximum.reduceat(raw, first), count))
        a = e / np.repeat(np.add.reduceat(e, first), count)
        z = np.add.reduceat(a[:, None] * h, first)
        p = 1 / (1 + np.exp(-np.clip(z @ w["score"] + w["score0"], -30, 30)))
        return {"x": x, "h": h, "t": t, "g": g, "a": a, "z": z, "p": p, "count": count}

    def score(self, figures: np.ndarray, first: np.ndarray) -> np.ndarray:
        return self._forward((figures - self.center) / self.scale, first)["p"]

    def attention(self, figures: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Weight of each passage in its document; they add up to one."""
        return self._forward((figures - self.center) / self.scale, first)["a"]

    def _gradients(self, x: np.ndarray, first: np.ndarray, label: np.ndarray,
                   importance: np.ndarray) -> dict[str, np.ndarray]:
        w, s = self.weights, self._forward(x, first)
        error = (s["p"] - label) * importance
        dz = np.repeat(error[:, None] * w["score"], s["count"], 0)
        da = (dz * s["h"]).sum(1)
        raw = s["a"] * (da - np.repeat(np.add.reduceat(s["a"] * da, first), s["count"]))
        dt = raw[:, None] * w["weigh"] * s["g"] * (1 - s["t"] ** 2)
        dg = raw[:, None] * w["weigh"] * s["t"] * s["g"] * (1 - s["g"])
        dh = (s["a"][:, None] * dz + dt @ w["attend"].T + dg @ w["gate"].T) * (1 - s["h"] ** 2)
        return {"encode": x.T @ dh, "encode0": dh.sum(0), "attend": s["h"].T @ dt, "gate": s["h"].T @ dg,
                "weigh": (s["t"] * s["g"]).T @ raw, "score": s["z"].T @ error, "score0": error.sum()}


_SHAPES = {"encode": (FIGURES, WIDTH), "encode0": (WIDTH,), "attend": (WIDTH, WIDTH),
           "gate": (WIDTH, WIDTH), "weigh": (WIDTH,), "score": (WIDTH,), "score0": ()}


def undecided_model() -> PassageModel:
    """Scores one half for every document."""
    return PassageModel(np.zeros(FIGURES), np.ones(FIGURES), {k: np.zeros(n) for k, n in _SHAPES.items()})


def fit_model(figures: np.ndarray, first: np.ndarray, label: np.ndarray,
              steps: int = STEPS, seed: int = 7) -> PassageModel:
    """Train on all given documents (Adam, both labels weighing alike).

    Every step sums the gradients of all documents, a few at a time.
    """
    rng = np.random.default_rng(seed)
    center, scale = figures.mean(0), figures.std(0) + np.float32(1e-3)
    weights = {k: rng.normal(0, 1 / np.sqrt(n[0]), n) if len(n) == 2 or k in ("weigh", "score") else np.zeros(n)
               for k, n in _SHAPES.items()}
    model = PassageModel(center, scale, {k: np.asarray(v, np.float32) for k, v in weights.items()})
    # Documents that begin in the same stretch of passages are taken together.
    groups = np.split(np.arange(len(first)), np.flatnonzero(np.diff(first // STEP_PASSAGES)) + 1)
    ends = np.append(first, len(figures))
    share = np.clip(label.mean(), 1e-3, 1 - 1e-3)
    importance = np.where(label == 1, 0.5 / share, 0.5 / (1 - share)) / len(label)
    mean = {k: 0.0 for k in weights}
    square = {k: 0.0 for k in weights}
    for step in range(1, steps + 1):
        total = {k: 1e-4 * w for k, w in model.weights.items()}
        for group in groups:
            start, end = ends[group[0]], ends[group[-1] + 1]
            x = ((figures[start:end] - center) / scale).astype(np.float32)
            for k, g in model._gradients(x, first[group] - start, label[group], importance[group]).items():
                total[k] = total[k] + g
        for k, g in total.items():
            mean[k] = 0.9 * mean[k] + 0.1 * g
            square[k] = 0.999 * square[k] + 0.001 * g ** 2
            change = mean[k] / (1 - 0.9 ** step) / (np.sqrt(square[k] / (1 - 0.999 ** step)) + 1e-8)
            model.weights[k] = (model.weights[k] - RATE * change).astype(np.float32)
    return model


def _first_of_each(owner: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.diff(owner, prepend=-1))


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "quality") -> PassageModel:
    """Fit a model on a bounded number of labelled documents, each as a whole.

    ``labels`` has one row per id; rows with a null id or label are left out.
    Without any labelled document the model scores one half.
    """
    chosen = labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull()).select(
        F.col(id_col).alias("__id"), F.col(label_col).cast("int").alias("label"))
    chosen = chosen.orderBy(F.xxhash64("__id"), "__id").limit(TRAIN_DOCS)
    texts = docs.select(F.col(id_col).alias("__doc"), F.coalesce(text_col, F.lit("")).cast("binary").alias("text"))
    rows = texts.join(F.broadcast(chosen), F.col("__doc") == F.col("__id")).select("__id", "label", "text")

    def encode(batch: pa.RecordBatch) -> pa.RecordBatch:
        owner, figures = passage_figures(batch.column(2).to_pylist())
        bags = [bag.tobytes() for bag in np.split(figures, _first_of_each(owner)[1:])]
        return pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(bags, pa.binary())],
                                          names=["id", "label", "figures"])

    kind = chosen.schema["__id"].dataType.simpleString()
    encoded = materialize(map_batches(rows, encode, f"id {kind}, label int, figures binary"), "training-passages")
    sizes = encoded.select("id", F.octet_length("figures").alias("size")).orderBy(F.xxhash64("id"), "id").collect()
    within = [row.id for row, total in zip(sizes, np.cumsum([row.size for row in sizes])) if total <= TRAIN_BYTES]
    bags = sorted(encoded.where(F.col("id").isin(within or [sizes[0].id])).collect()) if sizes else []
    if not bags:
        return undecided_model()
    arrays = [np.frombuffer(bag.figures, np.float32).reshape(-1, FIGURES) for bag in bags]
    first = np.cumsum([0, *map(len, arrays[:-1])])
    return fit_model(np.concatenate(arrays), first, np.array([bag.label for bag in bags]))


def text_scores(model: PassageModel, texts: list[bytes], at_once: int = 1000) -> np.ndarray:
    """Score of each text, a thousand texts in memory at a time."""
    scores = []
    for i in range(0, len(texts), at_once):
        owner, figures = passage_figures(texts[i:i + at_once])
        scores.append(model.score(figures, _first_of_each(owner)))
    return np.concatenate(scores).astype(np.float64)


def scored(docs: DataFrame, model: PassageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, text_hash, score)`` for every row; a null text counts as empty.

    The score is the probability of label 1, from 0 to 1.
    """
    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        scores = text_scores(model, batch.column(2).to_pylist())
        return pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(scores)],
                                          names=["id", "text_hash", "score"])

    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"),
                       F.coalesce(text_col, F.lit("")).cast("binary").alias("text"))
    kind = docs.schema[id_col].dataType.simpleString()
    return map_batches(rows, run, f"id {kind}, text_hash long, score double")


def accepted(docs: DataFrame, model: PassageModel, text_col: str = "text",
             threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` whose score is at least ``threshold``, unchanged.

    Texts are scored in column batches next to the rows they belong to, so no
    join is needed; null and empty texts are scored like others.
    """
    place = docs.columns.index(text_col)

    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = [(text.as_py() or "").encode() for text in batch.column(place)]
        return batch.filter(pa.array(text_scores(model, texts) >= threshold))

    return map_batches(docs, run, docs.schema)
