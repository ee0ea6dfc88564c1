"""Shards against every possible way to cut."""

from __future__ import annotations

import itertools
import random
import zlib

from tonetide.llm.sharding import cut_points, shard_documents


def test_capacity_is_the_smallest_possible():
    rng = random.Random(1)
    for _ in range(300):
        sizes = [rng.choice([1, 2, 5, 9, 40]) for _ in range(rng.randrange(1, 9))]
        shards = rng.randrange(1, 5)
        best = min(
            max(sum(sizes[a:b]) for a, b in zip((0, *cuts), (*cuts, len(sizes))))
            for cuts in itertools.combinations_with_replacement(range(len(sizes) + 1), shards - 1)
        )
        got = cut_points(sizes, shards)
        assert got == sorted(got) and len(got) == len(sizes) and got[-1] < shards
        assert max(sum(s for s, g in zip(sizes, got) if g == k) for k in range(shards)) == best


def test_even_sizes_give_even_shards():
    got = cut_points([10] * 2400, 24)
    assert {got.count(k) for k in range(24)} == {100}
    assert cut_points([], 24) == []


def test_documents(spark):
    rng = random.Random(2)
    texts = [None, "", "é" * 9] + ["".join(rng.choices("abc ", k=rng.randrange(1, 3000))) for _ in range(2000)]
    texts += ["same text"] * 1500 + ["x" * 100000]
    df = spark.createDataFrame([(i // 2, t, 7) for i, t in enumerate(texts)], "doc_id long, text string, shard int")
    rows = shard_documents(df, 24).collect()
    assert len(rows) == len(texts)
    assert sorted((r.doc_id, r.size, r.text_crc32) for r in rows) == sorted(
        (i // 2, len((t or "").encode()) + 8, zlib.crc32((t or "").encode())) for i, t in enumerate(texts)
    )
    by_text: dict[int, set] = {}
    for r in rows:
        by_text.setdefault(r.text_crc32, set()).add(r.shard)
    assert all(len(s) == 1 for s in by_text.values())
    size = [sum(r.size for r in rows if r.shard == k) for k in range(24)]
    assert max(size) < 1.2 * sum(size) / 24 and min(size) > 0.8 * sum(size) / 24
    for k in range(24):
        assert sorted(r.slot for r in rows if r.shard == k) == list(range(sum(r.shard == k for r in rows)))


def test_empty_table(spark):
    assert shard_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0
