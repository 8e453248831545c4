"""Conversations rebuilt from the quotes in their messages.

Each message is split into its own paragraphs and the quoted ones, with their
quote level. Paragraphs are normalised (case, punctuation and line breaks do not
count) and hashed. A quoted hash is joined to the latest earlier message of the same
thread that said it; the message whose paragraphs are quoted most at the lowest level
is the one that is answered. Following the answers gives every message its root
and its distance from it, and in that order, without quotes, messages read as a
conversation.
"""

from __future__ import annotations

import re

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recaudo.llm.workers import map_batches
from recaudo.operators.ordered import in_pieces, running_max
from recaudo.session import materialize

_QUOTE = re.compile(r"(?:[ \t]?>)+[ \t]?")
_NOT_WORDS = re.compile(r"[\W_]+")
# The line that mail programs put above a quote.
_WROTE = re.compile(r"^.{0,200}\b(?:wrote|writes|schrieb|a écrit|escribió)\b.{0,40}:\s*$", re.I)


def passage_hash(passage: str) -> int:
    """Signed 64-bit hash of the passage's words."""
    words = _NOT_WORDS.sub(" ", passage.casefold()).strip()
    digest = xxhash.xxh64_intdigest(words.encode("utf-8", "surrogatepass"))
    return digest - (1 << 64) if digest >> 63 else digest


def parse_quotes(text: str) -> tuple[str, list[tuple[int, int]]]:
    """``(own text, [(level, passage hash)])``; level zero is the message's own.

    A passage is a run of lines of one level without a blank one between.
    Passages without a word have no hash.
    """
    own: list[str] = []
    passages: list[tuple[int, list[str]]] = []
    quoting = False
    for line in text.split("\n"):
        quote = _QUOTE.match(line)
        level, rest = (quote.group().count(">"), line[quote.end():]) if quote else (0, line)
        if quote and not quoting and own and _WROTE.match(own[-1]):
            own.pop()
            passages[-1][1].pop()
        quoting = bool(quote)
        if not quote:
            own.append(line)
        if not passages or passages[-1][0] != level or not rest.strip():
            passages.append((level, []))
        if rest.strip():
            passages[-1][1].append(rest)
    hashes = [(level, passage_hash(" ".join(lines))) for level, lines in passages
              if _NOT_WORDS.sub("", " ".join(lines))]
    return "\n".join(own).strip(), hashes


def _parsed(messages: DataFrame) -> DataFrame:
    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [parse_quotes(text.as_py() or "") for text in batch.column(3)]
        passages = [[{"level": level, "hash": value} for level, value in hashes] for _, hashes in found]
        return pa.RecordBatch.from_arrays(
            [*batch.columns[:3], pa.array([own for own, _ in found], pa.string()),
             pa.array(passages, pa.list_(pa.struct([("level", pa.int32()), ("hash", pa.int64())])))],
            names=["thread", "id", "sent", "text", "passages"])

    kinds = ", ".join(f"{c} {messages.schema[c].dataType.simpleString()}" for c in ("thread", "id", "sent"))
    return map_batches(messages, run, f"{kinds}, text string, passages array<struct<level:int,hash:long>>")


def answered_messages(parsed: DataFrame) -> DataFrame:
    """``(thread, id, parent)`` for the messages that answer another one.

    A message counts as sent when its first version was. Only earlier messages
    can be answered, so answers never run in circles.
    """
    first = materialize(parsed.groupBy("thread", "id").agg(F.min("sent").alias("sent")), "first-versions")
    each = parsed.select("thread", "id", F.explode("passages").alias("passage")).select(
        "thread", "id", "passage.*").join(first.where("sent IS NOT NULL"), ["thread", "id"])
    said = F.col("level").isNull()
    moments = each.groupBy("thread", "id", "sent", "hash", F.col("level") == 0).agg(F.min("level").alias("level"))
    moments = moments.select("thread", "id", "sent", "hash", F.when(F.col("level") > 0, F.col("level")).alias("level"))
    # Quotes come before what is said at the same time, which they cannot answer.
    passage, order = ["thread", "hash"], [F.col("sent"), said, F.col("id")]
    links = running_max(in_pieces(moments, passage, order, "passages-in-order"), passage, order, {
        "parent": F.when(said, F.struct("sent", "id"))}).where(~said & F.col("parent").isNotNull())
    votes = links.groupBy("thread", "id", "parent").agg(
        F.min("level").alias("level"), F.count("*").alias("passages"))
    best = F.max_by("parent", F.struct(-F.col("level"), F.col("passages"), F.col("parent.sent"), F.col("parent.id")))
    return votes.groupBy("thread", "id").agg(best.alias("parent")).select("thread", "id", F.col("parent.id").alias("parent"))


def _roots(answers: DataFrame) -> DataFrame:
    """``(thread, id, root, depth)`` by doubling the steps in every round.

    Only messages that have not reached their root take part in a round.
    """
    onward = answers.select("thread", F.col("id").alias("root"), F.lit(False).alias("done"))
    steps = answers.select("thread", "id", F.col("parent").alias("root"), F.lit(1).alias("depth"))
    state = materialize(steps.join(onward, ["thread", "root"], "left").select(
        "thread", "id", "root", "depth", F.coalesce("done", F.lit(True)).alias("done")), "answer-steps")
    finished, active = state.where("done"), state.where("NOT done")
    while not active.isEmpty():
        known = finished.unionByName(active).select(
            "thread", F.col("id").alias("root"), F.col("root").alias("next"), F.col("depth").alias("more"), "done")
        state = materialize(active.drop("done").join(known, ["thread", "root"]).select(
            "thread", "id", F.col("next").alias("root"), (F.col("depth") + F.col("more")).alias("depth"), "done"),
            "answer-steps")
        finished, active = finished.unionByName(state.where("done")), state.where("NOT done")
    return finished.drop("done")


def quote_threads(messages: DataFrame, thread_col: str, id_col: str, sent_col: str,
                  text_col: str = "text") -> DataFrame:
    """``(thread, id, sent, parent, root, depth, text)`` for every message.

    ``thread_col`` bounds where a quote's origin is looked for (a mailbox, a
    list, a conversation); within a thread ids name messages and ``sent_col``
    orders them. Sorting by thread, root, depth and ``sent`` gives each
    conversation with every message after the one it answers. ``text`` has no
    quotes; a null one is empty. A message that quotes nothing known is a root
    of depth zero. Rows with the same thread and id count as one message said
    in several versions: each returns, with the same parent. Rows with a null
    thread or id are messages without links, and so are those without any
    ``sent``. Of messages sent at the same time none answers another.
    """
    parsed = materialize(_parsed(messages.select(
        F.col(thread_col).alias("thread"), F.col(id_col).alias("id"), F.col(sent_col).alias("sent"),
        F.col(text_col).alias("text"))), "parsed-messages")
    answers = materialize(answered_messages(parsed.where(F.col("thread").isNotNull() & F.col("id").isNotNull())),
                          "answers")
    placed = materialize(answers.join(_roots(answers), ["thread", "id"]), "answer-roots")
    return parsed.join(placed, ["thread", "id"], "left").select(
        "thread", "id", "sent", "parent", F.coalesce("root", "id").alias("root"),
        F.coalesce("depth", F.lit(0)).alias("depth"), "text")
