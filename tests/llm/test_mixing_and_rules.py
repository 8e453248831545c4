"""Source mixing, host rules and site lines against plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from recaudo.llm.host_rules import MEASURES, host_rule_verdicts, with_measures
from recaudo.llm.line_frequency import drop_boilerplate
from recaudo.llm.source_mixing import WEIGHTS, mix_sources, mixed_copies

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_targets(sizes: dict) -> dict:
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: WEIGHTS[i % 3] for i, s in enumerate(order)}
    target, left, free = {}, sum(sizes.values()), set(order)
    while free:
        unit = left / sum(weight[s] for s in free)
        full = {s for s in free if weight[s] * unit > 3 * sizes[s]}
        if not full:
            return target | {s: weight[s] * unit for s in free}
        target |= {s: 3 * sizes[s] for s in full}
        left, free = left - sum(3 * sizes[s] for s in full), free - full
    return target


def test_mix_meets_its_targets(spark):
    rng = random.Random(4)
    rows = [(i, rng.choice(["b", "a", "é", "", None, "z", "tiny"] + ["hot"] * 4), " w\t" * rng.choice([1, 9, 70, 900]))
            for i in range(900)]
    rows = [(i, s, t if s != "tiny" else "x") for i, s, t in rows] + [(1000, "empty", ""), (1001, "empty", None)]
    df = spark.createDataFrame(rows, "doc_id long, source string, text string")
    found = mixed_copies(df).collect()
    sizes = defaultdict(int)
    for _, source, text in rows:
        sizes[source] += len(WORD.findall(text or ""))
    targets = plain_targets(sizes)
    taken = Counter()
    for r in found:
        assert r.source_size == sizes[r.source] and abs(r.target - targets[r.source]) < 1e-6 * sum(sizes.values())
        assert 0 <= r.copies <= 3
        taken[r.source] += r.copies * r.size
    for source, target in targets.items():
        assert abs(taken[source] - target) <= 2 * 900
    copies = {r.doc_id: r.copies for r in found}
    assert copies == {r.doc_id: r.copies for r in mixed_copies(df.repartition(7)).collect()}
    emitted = Counter(r.doc_id for r in mix_sources(df).collect())
    assert emitted == Counter({i: n for i, n in copies.items() if n})
    assert mix_sources(df.limit(0)).count() == 0


def test_equal_rows_share_their_copies(spark):
    # Equal in id, text and source; the note tells them apart.
    rows = [(7, "a", "one two three", i % 2) for i in range(3000)] + [(i + 10, "a", "x y z", 0) for i in range(3000)]
    rows += [(i + 9000, "b", "word " * 30, None) for i in range(400)]
    df = spark.createDataFrame(rows, "doc_id long, source string, text string, note int")
    target = {r.source: r.target for r in mixed_copies(df).select("source", "target").distinct().collect()}
    mixed = mix_sources(df).collect()
    words = Counter()
    for r in mixed:
        words[r.source] += len(r.text.split())
    assert abs(words["a"] - target["a"]) <= 3 and abs(words["b"] - target["b"]) <= 30
    equal = Counter(r.note for r in mixed if r.doc_id == 7)
    each = sum(equal.values()) // 3000
    assert all(each * 1500 <= n <= (each + 1) * 1500 for n in equal.values())
    assert max(Counter(r.doc_id for r in mixed if r.doc_id != 7).values()) <= 3


def plain_measures(text: str | None) -> tuple:
    words = WORD.findall(text or "")
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(covered))


def test_measures_match_plain_python(spark):
    rng = random.Random(5)
    texts = [None, "", " ", "a b", "a b c", "a a a a a", "x\n\nx\n x\nx", "😀 é # | <\x0b>\x1f y", "a b c " * 3000]
    texts += ["".join(rng.choice(["a", "b", "cé", " ", " ", "\n", "\t", "#"]) for _ in range(rng.choice([9, 60, 900])))
              for _ in range(150)]
    df = spark.createDataFrame(list(enumerate(texts)), "i int, t string")
    for r in with_measures(df, F.col("t")).collect():
        assert tuple(r[m] for m in MEASURES) == plain_measures(texts[r.i]), repr(texts[r.i][:80])


def test_bad_host_takes_its_documents_along(spark):
    good, bad = " ".join(f"w{i}" for i in range(80)), "too short"
    rows = [("good", good)] * 95 + [("good", bad)] * 5 + [("bad", bad)] * 90 + [("bad", good)] * 10
    rows += [("new", good), ("new2", bad), (None, good), (None, None)]
    df = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id long, source string, text string")
    found = {r.doc_id: r for r in host_rule_verdicts(df, F.col("source")).collect()}
    assert len(found) == len(rows)
    for i, (host, text) in enumerate(rows):
        assert found[i].base_failed == (text != good)
        assert found[i].kept == (text == good and host != "bad")
    assert 0.3 < found[len(rows) - 3].failure_rate < 1
    assert host_rule_verdicts(df.limit(0), F.col("source")).count() == 0


def test_lines_of_the_site_go(spark):
    rows = [(i, "s", f"Menu  of site\nown line {i}\n\nmenu of site") for i in range(200)]
    rows += [(i, "t", f"own line\nrare {i}") for i in range(200, 204)] + [(300, None, None), (301, "s", "Menu of site")]
    df = spark.createDataFrame(rows, "doc_id long, source string, text string").withColumn("pages", F.lit(1))
    cut = drop_boilerplate(df, F.col("source"))
    assert cut.columns == df.columns
    found = {r.doc_id: r.text for r in cut.collect()}
    assert found[7] == "own line 7\n" and found[201] == "own line\nrare 201"
    assert found[300] is None and found[301] == "" and len(found) == len(rows)
