"""Conversation repair, sequence packing and ranked search against plain Python."""

from __future__ import annotations

import bisect
import math
import random
import re
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest

from recaudo.llm.conversation_repair import SharedEndings, repair_plans, repaired_messages
from recaudo.llm.ranked_search import ranked_documents
from recaudo.llm.sequence_packing import packed, packing_patterns, token_pieces
from recaudo.llm.token_trees import LeafCounter, read_ranks

LEGAL = re.compile("(s?(ua)+)?")


def every_repair(word: str) -> tuple:
    """Cheapest edits of a short word, by trying all of them."""
    best = None
    for added in product(range(3), repeat=len(word) + 1):
        for edits in product("DKR", repeat=len(word)):
            audit = "".join("I" * n + e for n, e in zip(added, (*edits, "")))
            if any(e != "D" and c == "-" for e, c in zip(edits, word)):
                continue
            cost = 5 * sum(added) + sum({"D": 2, "K": 0, "R": 1}[e] + 5 * (e != "D" and c.isupper())
                                        for e, c in zip(edits, word))
            if best is not None and (cost, audit) >= best[:2]:
                continue
            slots, at = [], 0
            for edit in audit:
                if edit != "D":
                    slots.append(word[at].lower() if edit == "K" else "ua")
                at += edit != "I"
            roles = next((r for r in map("".join, product(*slots)) if LEGAL.fullmatch(r)), None)
            if roles is not None:
                best = cost, audit, roles
    return best


def test_shared_endings_give_the_cheapest_edits():
    rng = random.Random(1)
    words = {"".join(rng.choice("suaxSUA-") for _ in range(rng.randrange(4))) for _ in range(120)}
    in_order = SharedEndings()
    for word in sorted(words, key=lambda w: w[::-1]):
        # Neither order nor what was built before may matter.
        assert in_order.cheapest(word) == SharedEndings().cheapest(word) == every_repair(word), word


CONVERSATIONS = "conv_id string, turn int, role string, text string, kept string"


def test_conversations_are_repaired(spark):
    # Made-up chats, with faults in all of them but the first.
    rows = [("a", 0, "system", "Be brief."), ("a", 1, "user", "Hi!"), ("a", 2, "assistant", "Hello."),
            ("b", 1, "user", "One?"), ("b", 1, "user", "One?"), ("b", 4, "user", "Two."), ("b", None, None, " \t"),
            ("c", None, "user", None), (None, 3, "tool", "Odd one."), (None, 4, "assistant", "and so"),
            *[("long", i, ("user", "assistant")[i % 2], f"Number {i}.") for i in range(3000)]]
    df = spark.createDataFrame([(*r, "extra") for r in rows], CONVERSATIONS).repartition(5)
    plans = repair_plans(df)
    found = {r.conv_id: tuple(r)[1:8] for r in plans.collect()}
    assert found == {"a": (0, 0, 0, 0, 0, 0, "KKK"), "b": (2, 1, 1, 0, 3, 5, "DKDR"),
                     "c": (0, 1, 0, 0, 0, 2, "D"), None: (0, 0, 0, 1, 1, 4, "DD"), "long": (0, 0, 0, 0, 0, 0, "K" * 3000)}
    messages = defaultdict(list)
    for r in sorted(repaired_messages(df, plans).collect(), key=lambda r: r.position):
        messages[r.conv_id].append((r.role, r.text))
    assert messages["a"] == [tuple(r[2:]) for r in rows[:3]] and messages["b"] == [("user", "One?"), ("assistant", "Two.")]
    assert messages["long"] == [tuple(r[2:]) for r in rows[-3000:]] and not messages["c"]
    assert repair_plans(df.limit(0)).count() == 0


def best_fit(lengths: list[int], capacity: int) -> int:
    gaps: list[int] = []
    for length in sorted(lengths, reverse=True):
        at = bisect.bisect_left(gaps, length)
        gap = gaps.pop(at) if at < len(gaps) else capacity
        bisect.insort(gaps, gap - length)
    return len(gaps)


def test_patterns_use_every_piece_and_fill_gaps():
    rng = random.Random(2)
    ours = plain = 0
    for kind in range(60):
        choice = [rng.randint(1, 64) for _ in range(5)] if kind % 2 else range(12, 33)
        lengths = [rng.choice(choice) for _ in range(rng.randint(0, 300))]
        patterns = packing_patterns(Counter(lengths), 64)
        assert sum((Counter({n: k * c for n, c in Counter(p).items()}) for k, p in patterns), Counter()) == Counter(lengths)
        assert all(sum(p) <= 64 for _, p in patterns)
        ours += sum(k for k, _ in patterns)
        plain += best_fit(lengths, 64)
    assert ours <= plain
    # 30 + 20 + 14 fill a sequence; taking the longest that fits would not.
    assert packing_patterns({30: 2, 20: 2, 14: 2, 26: 1}, 64)[0][1] != [30, 30]


def test_packed_sequences_give_the_texts_back(spark):
    rng = random.Random(3)
    ranks = read_ranks()
    encode = LeafCounter(ranks).encode
    texts = [None, "", "x", "same text"] + ["copy of a text"] * 300 + [
        " ".join(rng.choice(["word", "né", "12", "\n"]) for _ in range(rng.choice([3, 40, 900]))) for _ in range(200)]
    df = spark.createDataFrame([(f"d{i}" if i else None, t, 0) for i, t in enumerate(texts)],
                               "doc_id string, text string, length int").repartition(7)
    rows = packed(token_pieces(df, ranks, 2, capacity=100), 100).collect()
    sequences, docs = defaultdict(dict), defaultdict(list)
    for r in rows:
        ids = np.frombuffer(r.token_ids, "<u4").tolist()
        assert len(ids) == r.length and r.offset not in sequences[r.sequence_id]
        sequences[r.sequence_id][r.offset] = r.length
        docs[r.doc_id].append((r.piece, r.start, ids))
    for places in sequences.values():
        assert [sum(places[o] for o in places if o < at) for at in sorted(places)] == sorted(places)
        assert sum(places.values()) <= 100
    for i, text in enumerate(texts):
        pieces = sorted(docs[f"d{i}" if i else None])
        assert sum((p[2] for p in pieces), []) == [*encode(text or ""), 2]
        assert [p[0] for p in pieces] == list(range(len(pieces))) and all(len(p[2]) == 100 for p in pieces[1:])
    assert len(sequences) <= best_fit([r.length for r in rows], 100)
    assert packed(token_pieces(df.limit(0), ranks, 2)).count() == 0


TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_search(docs, items, best):
    lower = str.maketrans({c: c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"})
    terms = [(i, Counter(TERM.findall((t or "").translate(lower)))) for i, t in docs]
    n_docs, total = sum(bool(c) for _, c in terms), sum(c.total() for _, c in terms)
    df = Counter(t for _, c in terms for t in c)
    wanted = defaultdict(set)
    for item, text in items:
        wanted[item] |= set(TERM.findall((text or "").translate(lower)))
    for item, query in wanted.items():
        scores = []
        for i, c in terms:
            m = 10 + 90 * c.total() * n_docs // max(total, 1)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
                        * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in query if c[t])
            if score > 0:
                scores.append((-score, i is None, i or 0))
        yield from ((item, rank, None if null else i, -s) for rank, (s, null, i) in enumerate(sorted(scores)[:best], 1))


@pytest.mark.parametrize("best", [1, 4])
def test_search_equals_scoring_every_document(spark, best):
    rng = random.Random(4)
    words = ["the"] * 30 + ["É", "é", "Zoo", "zoo", "x1", "ß9", "rare", "..", "名前"] + [f"w{i}" for i in range(40)]
    docs = [(i, " ".join(rng.choices(words, k=rng.choice([0, 2, 30, 400])))) for i in range(500)]
    docs += [(None, "rare zoo"), (600, None)] + [(700 + i, "rare copies of one text, w1") for i in range(300)]
    items = [(f"q{i}", " ".join(rng.choices(words, k=6))) for i in range(20)]
    items += [("copies", "RARE copies"), ("none", "unknown"), ("null", None), (None, "w3 w4"), ("q1", "w5"), ("empty", "")]
    table = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, score string").repartition(6)
    queries = spark.createDataFrame([(*i, 1) for i in items], "item_id string, text string, rank int")
    found = ranked_documents(table, queries, best).collect()
    assert {tuple(r) for r in found} == set(plain_search(docs, items, best)) and len(found) > 20 * best
    assert ranked_documents(table.limit(0), queries).count() == 0 == ranked_documents(table, queries.limit(0)).count()
