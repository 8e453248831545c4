"""Token counts that survive edits without reading whole texts again.

A text is cut between pre-tokens of the tokenizer into leaves of a few hundred
characters, which are encoded one by one. They are the leaves of the document's
segment tree; every node above holds the sums of its two children in characters
and tokens. An edit goes down the tree by character sums to the leaves it
touches. Only their text, with the leaf before where the edit is next to it, is
encoded again; the sums above the changed leaves follow and every other leaf is
taken over. The counts are those of encoding the new text whole.

The vocabulary is a rank file of byte-level BPE (a base64 token and its rank on
each line). The driver reads it and sends it to the executors.
"""

from __future__ import annotations

import base64
import os
from dataclasses import dataclass
from functools import lru_cache

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recaudo.llm.workers import map_batches

LEAF_CHARS = 400
# The split pattern that the rank files are made for.
PRE_TOKEN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Places where one pre-token ends and another begins whatever stands further away.
_CUT = regex.compile(r"(?<=\S)(?= \p{L})|(?<=\p{L})(?=[^\s\p{L}\p{N}])")
TREE_TYPE = "struct<chars:array<array<int>>,tokens:array<array<int>>>"
EDITS_TYPE = "array<struct<start:int,stop:int,text:string>>"


@dataclass
class TokenTree:
    """``chars[0]`` and ``tokens[0]`` hold the leaves; each further level sums
    pairs of the one before, up to the root."""

    chars: list[list[int]]
    tokens: list[list[int]]

    @classmethod
    def over(cls, leaves: list[tuple[int, int]]) -> TokenTree:
        tree = cls([[c for c, _ in leaves] or [0]], [[t for _, t in leaves] or [0]])
        for levels in (tree.chars, tree.tokens):
            while len(levels[-1]) > 1:
                last = levels[-1]
                levels.append([sum(last[i:i + 2]) for i in range(0, len(last), 2)])
        return tree

    @property
    def n_tokens(self) -> int:
        return self.tokens[-1][0]

    def leaf_at(self, char: int) -> tuple[int, int, int]:
        """``(leaf, its first and past-the-end character)`` for a position."""
        node, begin = 0, 0
        for level in range(len(self.chars) - 2, -1, -1):
            node *= 2
            left = self.chars[level][node]
            if char >= begin + left and node + 1 < len(self.chars[level]):
                node, begin = node + 1, begin + left
        return node, begin, begin + self.chars[0][node]

    def replace_leaves(self, first: int, end: int, leaves: list[tuple[int, int]]) -> TokenTree:
        """The tree with the leaves ``first`` to ``end`` replaced.

        With as many new leaves as old ones, only the sums above them change.
        """
        if len(leaves) != end - first:
            kept = list(zip(self.chars[0], self.tokens[0]))
            return TokenTree.over(kept[:first] + leaves + kept[end:])
        for levels, values in ((self.chars, [c for c, _ in leaves]), (self.tokens, [t for _, t in leaves])):
            levels[0][first:end] = values
            lo, hi = first, end
            for below, level in zip(levels, levels[1:]):
                lo, hi = lo // 2, (hi + 1) // 2
                level[lo:hi] = [sum(below[2 * i:2 * i + 2]) for i in range(lo, hi)]
        return self


class LeafCounter:
    """Cuts text into leaves and counts the tokens of each."""

    def __init__(self, ranks: bytes):
        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.encode = tiktoken.Encoding("ranks", pat_str=PRE_TOKEN, mergeable_ranks=table,
                                        special_tokens={}).encode_ordinary

    def leaves(self, text: str) -> list[tuple[int, int]]:
        """``(characters, tokens)`` of each leaf; none for an empty text."""
        found, at = [], 0
        while at < len(text):
            cut = _CUT.search(text, at + LEAF_CHARS)
            end = cut.start() if cut else len(text)
            found.append((end - at, len(self.encode(text[at:end]))))
            at = end
        return found

    def tree(self, text: str) -> TokenTree:
        return TokenTree.over(self.leaves(text))

    def edit(self, text: str, tree: TokenTree, start: int, stop: int, new: str) -> tuple[str, TokenTree, int]:
        """``(text, tree, characters read)`` after ``new`` replaces ``text[start:stop]``."""
        start = max(0, min(start, len(text)))
        stop = max(start, min(stop, len(text)))
        # A cut rests on the character before it and the two after it.
        first, begin, _ = tree.leaf_at(max(0, start - 2))
        last, _, end = tree.leaf_at(stop)
        edited = text[:start] + new + text[stop:]
        region = edited[begin:end + len(edited) - len(text)]
        return edited, tree.replace_leaves(first, last + 1, self.leaves(region)), len(region)


@lru_cache(2)
def _counter(ranks: bytes) -> LeafCounter:
    return LeafCounter(ranks)


def read_ranks(path: str | None = None) -> bytes:
    """Content of a rank file; by default the one in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


def with_token_trees(docs: DataFrame, ranks: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, text, tree)`` for every row; a null text counts as empty."""
    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        counter = _counter(ranks)
        trees = [vars(counter.tree(text.as_py())) for text in batch.column(1)]
        return pa.RecordBatch.from_arrays([*batch.columns, pa.array(trees, _TREE_ARROW)],
                                          names=["doc_id", "text", "tree"])

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col), F.coalesce(text_col, F.lit("")).alias("text"))
    return map_batches(rows, run, f"doc_id {kind}, text string, tree {TREE_TYPE}")


_LEVELS_ARROW = pa.list_(pa.list_(pa.int32()))
_TREE_ARROW = pa.struct([("chars", _LEVELS_ARROW), ("tokens", _LEVELS_ARROW)])


def apply_edits(trees: DataFrame, ranks: bytes) -> DataFrame:
    """New text, tree and counts from ``(doc_id, text, tree, edits)`` rows.

    ``edits`` is an array of ``(start, stop, text)``: characters ``start`` to
    ``stop`` of the old text are replaced. The edits of a row must not overlap,
    and additions at one place follow each other as given;
    positions outside the text mean its ends. A null or empty array changes
    nothing, nor does an edit that is null or lacks a position. ``n_read_chars`` tells how much text was encoded again.
    """
    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        counter, out = _counter(ranks), []
        for text, tree, edits in zip(*(column.to_pylist() for column in batch.columns[1:])):
            tree, read = TokenTree(**tree), 0
            before = tree.n_tokens
            # From the last edit to the first, so that positions stay true.
            placed = [e for e in edits or [] if e and e["start"] is not None and e["stop"] is not None]
            in_order = sorted(placed, key=lambda e: (e["start"], e["stop"]))
            for edit in reversed(in_order):
                text, tree, seen = counter.edit(text, tree, edit["start"], edit["stop"], edit["text"] or "")
                read += seen
            out.append((text, vars(tree), before, tree.n_tokens, read))
        text, tree, before, after, read = zip(*out)
        return pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(text, pa.string()), pa.array(tree, _TREE_ARROW), pa.array(before, pa.int64()),
             pa.array(after, pa.int64()), pa.array(read, pa.int64())],
            names=["doc_id", "text", "tree", "n_tokens_before", "n_tokens", "n_read_chars"])

    kind = trees.schema["doc_id"].dataType.simpleString()
    return map_batches(trees.select("doc_id", "text", "tree", F.col("edits").cast(EDITS_TYPE)), run,
                       f"doc_id {kind}, text string, tree {TREE_TYPE}, n_tokens_before long, n_tokens long, "
                       "n_read_chars long")
