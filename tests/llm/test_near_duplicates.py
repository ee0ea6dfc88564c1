"""Near-duplicate groups against a comparison of all pairs."""

from __future__ import annotations

import random
import re

from tonetide.llm.near_duplicates import near_duplicates, shared_values, sketch_size


def brute_force(docs: dict[int, str | None], size: int, percent: int) -> dict[int, tuple]:
    sets = {}
    for i, t in docs.items():
        lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in t or "")
        w = re.findall(r"[^\x20\x09-\x0D]+", lower)
        sets[i] = {tuple(w[j : j + size]) for j in range(max(1, len(w) - size + 1))} if w else set()
    group = {i: i for i in docs}
    links = [
        (a, b)
        for a in docs
        for b in docs
        if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    ]
    changed = True
    while changed:
        changed = False
        for a, b in links:
            m = min(group[a], group[b])
            changed |= group[a] != m or group[b] != m
            group[a] = group[b] = m
    return {i: (len(sets[i]), group[i], group[i] == i) for i in docs}


def edited(rng: random.Random, words: list[str], share: float) -> str:
    return " ".join("x%d" % rng.randrange(10**6) if rng.random() < share else w for w in words)


def made_up_documents() -> dict[int, str | None]:
    rng = random.Random(3)
    passage = [f"p{i}" for i in range(60)]
    texts: list[str | None] = [None, "", " \t\n", "one", "ONE", "one two", "One  two\n", "É é", "é é", "a b c d", "A b c d"]
    for n in (12, 40, 300):
        base = [f"w{rng.randrange(500)}" for _ in range(n)]
        texts += [edited(rng, base, s) for s in (0, 0, 0.01, 0.02, 0.03, 0.05, 0.05, 0.2)]
    hot = [f"h{i}" for i in range(150)]
    texts += [edited(rng, hot, 0.02) for _ in range(60)]
    texts += [" ".join([f"u{rng.randrange(10**6)}" for _ in range(40)] + passage) for _ in range(40)]
    texts += ["long " * 30000, "x" * 200000]
    rng.shuffle(texts)
    return {7 * i + 1: t for i, t in enumerate(texts)}


def test_groups_equal_all_pairs(spark):
    docs = made_up_documents()
    df = spark.createDataFrame([(i, t, i, "s") for i, t in docs.items()], "doc_id long, text string, n long, id string")
    for size in (4, 5):
        rows = near_duplicates(df, shingle=size).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == brute_force(docs, size, 80)
        assert len(rows) == len(docs)


def test_other_thresholds_and_sketches(spark):
    rng = random.Random(5)
    for percent, k in ((50, 32), (80, 16)):
        # Pairs just above the threshold: single words, so that every word is a shingle.
        docs = {}
        for i in range(150):
            words = [f"{i}w{rng.randrange(10**9)}" for _ in range(200)]
            own = 200 - -(-200 * 2 * percent // (100 + percent))
            docs[2 * i] = " ".join(words)
            docs[2 * i + 1] = " ".join(words[own:] + [f"{i}v{rng.randrange(10**9)}" for _ in range(own)])
        df = spark.createDataFrame(list(docs.items()), "doc_id long, text string")
        rows = near_duplicates(df, shingle=1, percent=percent, k=k).collect()
        assert {r.doc_id: r.component_id for r in rows} == {i: i - i % 2 for i in docs}


def test_shared_values():
    assert [shared_values(*x) for x in ((80, 32), (80, 16), (60, 32), (50, 32), (100, 32))] == [14, 4, 6, 4, 32]
    assert sketch_size(80, 32) == 32 and sketch_size(10, 32) > 100


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
