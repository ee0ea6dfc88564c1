"""Runs of repeated words against a search through every period."""

from __future__ import annotations

import random
import re
from hashlib import sha256
from itertools import product

import numpy as np

from tonetide.llm.periods import find_runs, periodic_runs, run_digests


def plain_runs(w: list, least: int) -> list[tuple[int, int, int]]:
    out = {}
    for q in range(1, len(w) // 2 + 1):
        i = 0
        while i < len(w) - q:
            j = i
            while j < len(w) - q and w[j] == w[j + q]:
                j += 1
            if j - i >= q and j - i + q >= least:
                out.setdefault((i, j - i + q), q)
            i = max(j, i + 1)
    return sorted((i, n, q) for (i, n), q in out.items())


def found(w: list, least: int) -> list[tuple]:
    return [tuple(r) for r in find_runs(np.array(w, dtype=np.uint64), least).tolist()]


def test_every_short_sequence():
    for letters, longest in ((2, 12), (3, 8)):
        for n in range(longest + 1):
            for w in product(range(letters), repeat=n):
                assert found(list(w), 2) == plain_runs(list(w), 2), w


def test_long_sequences():
    rng = random.Random(8)
    a, b = [0], [1]
    for _ in range(11):
        a, b = a + b, a
    cases = [a, [7] * 700, ([1] * 40 + [2]) * 9, ([1, 2] * 30 + [3]) * 5 + [1, 2] * 50]
    for _ in range(150):
        w: list[int] = []
        while len(w) < 120:
            part = [rng.randrange(rng.choice((2, 3, 50))) for _ in range(rng.randint(1, 12))]
            w += (part * rng.randint(1, 6))[: rng.randint(1, 60)]
        cases.append(w + w[: rng.randrange(len(w))] if rng.random() < 0.5 else w)
    for w in cases:
        for least in (2, 12):
            assert found(w, least) == plain_runs(w, least)


def test_documents(spark):
    rng = random.Random(2)
    texts = [None, "", " \n", "one", "a " * 11, "a " * 12, "A a " * 6, "a b c " * 4 + "a b x", "ça va bien \t" * 9, "long " * 30_000]
    texts += [" ".join(rng.choice("ab") for _ in range(40)) for _ in range(30)]
    df = spark.createDataFrame([(i, t, i, "s") for i, t in enumerate(texts)], "doc_id long, text string, runs long, collapsed string")
    rows = {r.doc_id: r for r in periodic_runs(df).collect()}
    digests = {r.doc_id: r for r in run_digests(df).collect()}
    for i, t in enumerate(texts):
        w = re.findall(r"[^\x20\x09-\x0D]+", t or "")
        runs = plain_runs(w, 12) if len(w) < 1000 else [(0, 30_000, 1)]
        gone = {j for s, n, q in runs for j in range(s + q, s + n)}
        collapsed = " ".join(x for j, x in enumerate(w) if j not in gone)
        assert ([tuple(r) for r in rows[i].runs], rows[i].collapsed, rows[i].n_words) == (runs, collapsed, len(w))
        s, n, q = min(runs, key=lambda r: (-r[1], r[0], r[2])) if runs else (None,) * 3
        lines = "".join(f"{s},{n},{q}\n" for s, n, q in runs)
        assert tuple(digests[i])[1:] == (
            len(runs), s, n, q, n and 1000 * n // q, sha256(lines.encode()).hexdigest(), sha256(collapsed.encode()).hexdigest()
        )


def test_odd_tables(spark):
    rows = [(None, "a " * 20), (1, "a " * 20), (1, "b"), (1, "b")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted((str(r.doc_id), len(r.runs)) for r in periodic_runs(df).collect()) == [("1", 0), ("1", 0), ("1", 1), ("None", 1)]
    assert periodic_runs(df.limit(0)).count() == 0
