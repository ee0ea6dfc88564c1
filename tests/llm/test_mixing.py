"""Source mix against targets worked out one excess at a time."""

from __future__ import annotations

import random

import pytest

from tonetide.llm.mixing import mix_sources, plan_mix, source_targets


def shared_out(sizes: dict, weights: list[float], most: float) -> dict:
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    w = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, stopped, rest = dict.fromkeys(order, 0.0), set(), float(sum(sizes.values()))
    while rest > 1e-9 and len(stopped) < len(order):
        free = sum(w[s] for s in order if s not in stopped)
        for s in [s for s in order if s not in stopped]:
            target[s] += rest * w[s] / free
        rest = 0.0
        for s in order:
            if target[s] >= most * sizes[s]:
                rest += target[s] - most * sizes[s]
                target[s] = most * sizes[s]
                stopped.add(s)
    return target


@pytest.mark.parametrize("seed", range(4))
def test_targets(spark, seed):
    rng = random.Random(seed)
    sizes = {f"s{i}": rng.choice([0, 1, 10, 100, 5000]) for i in range(9)} | {None: 40, "": 7}
    df = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    got = {r.source: r.target for r in source_targets(df, [1, 2, 3]).collect()}
    want = shared_out(sizes, [1, 2, 3], 3)
    assert got == pytest.approx(want)
    assert sum(got.values()) == pytest.approx(sum(sizes.values()))


def rows(n: int = 3000) -> list[tuple]:
    rng = random.Random(5)
    out = [(i, "w " * rng.choice([1, 5, 60, 900]), "hot" if i % 3 else f"s{i % 7}", i) for i in range(n)]
    return out + [(n, None, "hot", 0), (n + 1, "", None, 0), (n + 2, "a\tb c\n", None, 0)]


def test_words_taken_come_near_the_targets(spark):
    df = spark.createDataFrame(rows(), "doc_id long, text string, source string, extra long")
    got = plan_mix(df, [1, 2, 3]).collect()
    assert len(got) == len(rows())
    assert {r.doc_id: r.size for r in got}[3002] == 2
    for source in {r.source for r in got}:
        mine = [r for r in got if r.source == source]
        taken = sum(r.size * r.copies for r in mine)
        assert abs(taken - mine[0].target) <= max(r.size for r in mine)
        assert mine[0].source_size == sum(r.size for r in mine)
        assert len({r.copies for r in mine if r.size}) <= 2
    assert max(r.copies for r in got) <= 3
    assert sorted(got) == sorted(plan_mix(df.repartition(7), [1, 2, 3]).collect())


def test_mixed_rows(spark):
    df = spark.createDataFrame(rows(), "doc_id long, text string, source string, extra long")
    copies = {r.doc_id: r.copies for r in plan_mix(df, [3, 1]).collect()}
    mixed = mix_sources(df, [3, 1])
    assert mixed.columns == df.columns
    found = {r.doc_id: r["count"] for r in mixed.groupBy("doc_id").count().collect()}
    assert found == {i: n for i, n in copies.items() if n}


def test_empty_and_wordless_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, source string")
    assert mix_sources(empty, [1]).count() == 0
    wordless = spark.createDataFrame([(1, None, "a"), (2, " ", None)], "doc_id long, text string, source string")
    assert {r.copies for r in plan_mix(wordless, [1]).collect()} == {0}


def test_columns_of_any_name_stay(spark):
    df = spark.createDataFrame(
        [(i, "a b c", "s", 999, -1, "x", 7) for i in range(20)], "doc_id long, text string, source string, size long, cut int, row string, copies int"
    )
    got = mix_sources(df, [1])
    assert got.columns == df.columns
    assert {tuple(r)[1:] for r in got.collect()} == {("a b c", "s", 999, -1, "x", 7)}
