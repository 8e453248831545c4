"""Near-duplicate groups against brute force over made-up texts."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import xxhash

from recaudo.llm import simhash_groups as S
from recaudo.llm.components import components


def plain_fingerprint(text: str | None) -> int:
    words = []
    for word in "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").replace("\t", " ").split(" "):
        words += [w for w in word.split("\n") if w]
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if sum(h >> bit & 1 for h in hashes) * 2 > len(hashes))


def plain_groups(prints: dict[int, int], radius: int) -> dict[int, int]:
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= radius and group[a] > group[b]:
                    group[a], changed = group[b], True
    return group


def made_up_texts() -> list[str | None]:
    rng = random.Random(3)
    words = [f"w{i}" for i in range(400)]
    texts: list[str | None] = [None, "", " \n\t ", "One", "one two", "ONE TWO three", "é É ÉA"]
    for _ in range(12):
        base = [rng.choice(words) for _ in range(rng.choice([5, 60, 400]))]
        texts.append(" ".join(base))
        for _ in range(4):
            copy = list(base)
            copy[rng.randrange(len(copy))] = "changed"
            texts.append("\n".join(copy).upper() if rng.random() < 0.3 else " ".join(copy))
    return texts + ["same text again and again"] * 5


def test_groups_match_brute_force(spark):
    texts = made_up_texts()
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = S.simhash_groups(df.selectExpr("doc_id", "text", "text AS fingerprint", "1 AS id")).collect()
    prints = {i: plain_fingerprint(t) for i, t in enumerate(texts)}
    assert {r.id: r.fingerprint % (1 << 64) for r in rows} == prints
    assert {r.id: r.component_id for r in rows} == plain_groups(prints, S.RADIUS)
    kept = [r.doc_id for r in S.one_per_group(df).collect()]
    assert sorted(kept) == sorted(set(plain_groups(prints, S.RADIUS).values()))


def test_tiles_find_every_link():
    rng = np.random.default_rng(1)
    centers = rng.integers(0, 1 << 63, 40, dtype=np.int64)
    prints = np.unique(np.concatenate([centers] + [
        centers ^ (np.int64(1) << rng.integers(0, 63, 40)) for _ in range(8)]))
    pairs = {(a, b) for a in prints.tolist() for b in prints.tolist() if 0 < (a ^ b).bit_count() <= 3}
    for mask in S._block_masks(3, 2):
        a, b = S.tile_links(prints & np.int64(mask), prints, tile=7)
        root = dict(zip(a.tolist(), b.tolist()))
        for x, y in pairs:
            if x & mask == y & mask:
                assert root.get(x, x) == root.get(y, y)


def test_groups_stay_whole_and_few_are_held():
    rng = np.random.default_rng(2)
    group = np.sort(np.concatenate([rng.integers(-90, 90, 900), np.full(300, 7)]))
    prints = rng.integers(0, 1 << 62, len(group))
    table = pa.table({"task_group": group, "fingerprint": prints})
    for size in (1, 13, 5000):
        parts = list(S.whole_groups(iter(table.to_batches(size)), least=40))
        assert np.array_equal(np.concatenate([g for g, _ in parts]), group)
        assert np.array_equal(np.concatenate([p for _, p in parts]), prints)
        seen = [set(g.tolist()) for g, _ in parts]
        assert sum(map(len, seen)) == len(set(group.tolist()))
        if size < 40:
            assert all(len(g) < 80 or 7 in g for g, _ in parts)
    assert not list(S.whole_groups(iter([])))


def test_large_groups_are_split(spark, monkeypatch):
    monkeypatch.setattr(S, "GROUP_ROWS", 5)
    prints = [0] + [1 << i for i in range(60)] + [(1 << 62) | (1 << 40) | (1 << 20) | (1 << 10) | 3]
    links = S._links(spark.createDataFrame([(p,) for p in prints], "fingerprint long"), 3, 2)
    groups = {r.node: r.root for r in components(links).collect()}
    assert {p: groups.get(p, p) for p in prints} == {p: 0 for p in prints[:-1]} | {prints[-1]: prints[-1]}


def test_long_chain_and_odd_links(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(5, 5), (None, 7), (3, 2), (2, 3), (3, 2)]
    found = components(spark.createDataFrame(links, "a long, b long"))
    assert {r.node: r.root for r in found.collect()} == {i: 100 for i in range(100, 161)} | {2: 2, 3: 2}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_rows_without_or_with_repeated_ids(spark):
    rows = [(1, "a b c d"), (1, "a b c d"), (2, "a b c d"), (None, "a b c d"), (None, None), (3, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [r.doc_id for r in S.one_per_group(df).collect()]
    assert sorted(kept, key=str) == [1, 3, None, None]
    assert S.one_per_group(df.limit(0)).count() == 0


def test_an_id_with_different_texts_keeps_each(spark):
    one, other = ("one text about apples and pears in the garden", "quite another story of ships far out at sea")
    df = spark.createDataFrame([(0, one), (0, other), (0, other), (3, other), (4, one)], "doc_id long, text string")
    assert sorted(map(tuple, S.one_per_group(df).collect())) == [(0, one), (0, other)]
