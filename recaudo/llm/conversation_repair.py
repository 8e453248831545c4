"""Cheapest repair of conversations with faulty turns.

A training conversation should be an optional system message followed by pairs
of user and assistant messages. Blank and repeated messages must go; a message
that breaks off may stay at a price; roles may be changed and missing messages
added empty. ``repair_plans`` finds the cheapest list of edits for every
conversation, ``repaired_messages`` carries them out.

What an edit costs depends only on the role and fault of each message, written
as one letter, and on what the grammar allows next. All conversations that end
in the same letters share the rest of the way. Their words are therefore kept
as an automaton that is minimal from the end: one node for each distinct
ending, with the cost to go and the best next edit for every state of the
grammar. Words are sorted by their ends, so each node is built once, directly
on the node of its own ending, and dropped when no further word shares it.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recaudo.llm.workers import send_package

DELETE_COST, INSERT_COST, REROLE_COST, BROKEN_OFF_COST = 2, 5, 1, 5
ROLES = {"s": "system", "u": "user", "a": "assistant"}
_SPACE = " \t\n\x0b\x0c\r"
# Grammar states: nothing yet, after system, after user, after assistant. Each
# gives the role that an added or renamed message takes, and the state after it.
_NEXT = (("u", 2), ("u", 2), ("a", 3), ("u", 2))
_KEEP = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
_LEGAL_PAIRS = {"su", "ua", "au"}
_MUST_GO = "-"

Node = list[tuple[float, str, int]]  # per grammar state: cost to go, edit, state after it


def _with_additions(node: Node) -> Node:
    # Never more than two messages are added in a row.
    for _ in range(2):
        node = [min(best, (INSERT_COST + node[after][0], "I", after)) for best, (_, after) in zip(node, _NEXT)]
    return node


END: Node = _with_additions([(0, "", 0), (float("inf"), "", 1), (float("inf"), "", 2), (0, "", 3)])


def _node(letter: str, rest: Node) -> Node:
    """The node of ``letter`` followed by the ending of ``rest``.

    Of equally cheap edits the first in the alphabet counts. No two edits of
    one message share a letter, so this also picks the least list of edits.
    """
    broken_off = BROKEN_OFF_COST if letter.isupper() else 0
    node = []
    for state in range(len(_NEXT)):
        ways = [(DELETE_COST + rest[state][0], "D", state)]
        if letter != _MUST_GO:
            renamed = _NEXT[state][1]
            ways.append((REROLE_COST + broken_off + rest[renamed][0], "R", renamed))
            kept = _KEEP[state].get(letter.lower())
            if kept is not None:
                ways.append((broken_off + rest[kept][0], "K", kept))
        node.append(min(ways))
    return _with_additions(node)


class SharedEndings:
    """The automaton's nodes along the endings of the last word."""

    def __init__(self):
        self.word, self.nodes = "", [END]

    def cheapest(self, word: str) -> tuple[int, str, str]:
        """``(cost, edits, role letters of the messages that stay)``."""
        ending, last = word[::-1], self.word
        shared = next((i for i, (a, b) in enumerate(zip(ending, last)) if a != b), min(len(ending), len(last)))
        del self.nodes[shared + 1:]
        for letter in ending[shared:]:
            self.nodes.append(_node(letter, self.nodes[-1]))
        self.word = ending
        at, state, edits, roles = len(word), 0, [], []
        cost = self.nodes[at][state][0]
        while self.nodes[at][state][1]:
            _, edit, after = self.nodes[at][state]
            edits.append(edit)
            if edit != "D":
                roles.append(word[len(word) - at].lower() if edit == "K" else _NEXT[state][0])
            at, state = at - (edit != "I"), after
        return int(cost), "".join(edits), "".join(roles)


def _faults(messages: list[dict]) -> dict:
    """Counts and word of a conversation's messages in order."""
    seen, word, initials = set(), [], []
    count = {"blank": 0, "duplicate": 0, "truncated": 0}
    for m in messages:
        initial = m["role"][:1] or " "
        initials.append(initial)
        letter = initial if initial in ROLES else "x"
        said = m["role"], m["digest"]
        if not m["last"]:
            fault, letter = "blank", _MUST_GO
        elif said in seen:
            fault, letter = "duplicate", _MUST_GO
        else:
            fault = "" if m["last"] in ".!?" else "truncated"
            letter = letter.upper() if fault else letter
        if fault:
            count[fault] += 1
        seen.add(said)
        word.append(letter)
    turns = {m["turn"] for m in messages if m["turn"] is not None}
    return count | {"word": "".join(word), "gaps": max(turns) - min(turns) + 1 - len(turns) if turns else 0,
                    "illegal": sum(a + b not in _LEGAL_PAIRS for a, b in zip(initials, initials[1:]))}


_COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal")
_MESSAGES = "array<struct<turn:long,role:string,digest:string,last:string>>"
_KEPT = "array<struct<role:string,was:string,digest:string>>"


def _columns(batch: pa.RecordBatch, names: list[str], rows: list[dict], schema: pa.Schema) -> pa.RecordBatch:
    kept = {name: batch.column(name) for name in names}
    return pa.RecordBatch.from_arrays(
        [kept[f.name] if f.name in kept else pa.array([r[f.name] for r in rows], f.type) for f in schema], schema=schema)


def _arrow(kind: pa.DataType, names: list[str], last: list[pa.Field]) -> pa.Schema:
    return pa.schema([("conv_id", kind), *[(name, pa.int64()) for name in names], *last])


def repair_plans(conversations: DataFrame) -> DataFrame:
    """One row per ``conv_id``: its faults and its cheapest repair.

    Messages are read in order of ``turn``, nulls first, and of role and text
    within a turn. Each counts for its first fault: ``blank`` (white space
    only), ``duplicate`` (role and text seen earlier in the conversation) or
    ``truncated`` (its last character other than white space does not end a
    sentence). ``gaps`` counts missing turn numbers, ``illegal`` neighbouring
    roles that may not follow each other. ``audit`` has one letter for every
    edit: Keep, Rerole, Delete, Insert; of equally cheap ones it is the least
    in ASCII order. ``kept`` names the messages that remain, with their roles.

    A null role or text counts as empty; null ids form one conversation. Only
    a digest of each text is gathered here, some fifty bytes for each message,
    like the audit itself.
    """
    send_package(conversations.sparkSession)
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    gathered = conversations.select("conv_id", F.struct(
        F.col("turn").cast("long").alias("turn"), role.alias("role"), F.md5(text).alias("digest"),
        F.right(F.rtrim(text, F.lit(_SPACE)), F.lit(1)).alias("last")).alias("message"),
    ).groupBy("conv_id").agg(F.sort_array(F.collect_list("message")).cast(_MESSAGES).alias("messages"))
    kind = conversations.schema["conv_id"].dataType.simpleString()
    counts = ", ".join(f"{name} long" for name in _COUNTS)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            schema = _arrow(batch.schema.field("conv_id").type, _COUNTS, [
                pa.field("word", pa.string()), batch.schema.field("messages")])
            yield _columns(batch, ["conv_id", "messages"], [_faults(m.as_py()) for m in batch["messages"]], schema)

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        endings = SharedEndings()
        kept_type = pa.list_(pa.struct([(n, pa.string()) for n in ("role", "was", "digest")]))
        for batch in batches:
            rows = []
            for word, messages in zip(batch["word"].to_pylist(), batch["messages"].to_pylist()):
                cost, audit, roles = endings.cheapest(word)
                # Added messages come from no message; deleted ones lead to none.
                sources, letters = iter(messages), iter(roles)
                taken = [(edit, None if edit == "I" else next(sources)) for edit in audit]
                rows.append({"cost": cost, "audit": audit, "kept": [
                    {"role": m["role"] if edit == "K" else ROLES[letter], "was": m and m["role"], "digest": m and m["digest"]}
                    for (edit, m), letter in zip((t for t in taken if t[0] != "D"), letters)]})
            schema = _arrow(batch.schema.field("conv_id").type, [*_COUNTS, "cost"], [
                pa.field("audit", pa.string()), pa.field("kept", kept_type)])
            yield _columns(batch, ["conv_id", *_COUNTS], rows, schema)

    words = gathered.mapInArrow(judge, f"conv_id {kind}, {counts}, word string, messages {_MESSAGES}")
    by_ending = words.withColumn("ending", F.reverse("word")).repartitionByRange("ending", "conv_id").sortWithinPartitions(
        "ending").drop("ending")
    return by_ending.mapInArrow(repair, f"conv_id {kind}, {counts}, cost long, audit string, kept {_KEPT}")


def repaired_messages(conversations: DataFrame, plans: DataFrame) -> DataFrame:
    """``(conv_id, position, role, text)`` after the edits of ``plans``.

    ``plans`` are the rows that ``repair_plans`` gave for the same table.
    Added messages have an empty text.
    """
    text = F.coalesce("text", F.lit(""))
    texts = conversations.select(
        F.struct("conv_id", F.coalesce("role", F.lit("")).alias("was"), F.md5(text).alias("digest")).alias("source"),
        text.alias("text")).groupBy("source").agg(F.first("text").alias("text"))
    kept = plans.select("conv_id", F.posexplode("kept").alias("position", "message")).withColumn(
        "source", F.struct("conv_id", "message.was", "message.digest"))
    return kept.join(texts, "source", "left").select(
        "conv_id", "position", "message.role", F.coalesce("text", F.lit("")).alias("text"))
