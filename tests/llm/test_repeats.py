"""Removed repeats against a look at every string."""

from __future__ import annotations

import random

from tonetide.llm.repeats import remove_repeats


def brute_force(docs: dict[int, str | None], length: int) -> dict[int, tuple]:
    seen, out = set(), {}
    for i in sorted(docs):
        data = (docs[i] or "").encode()
        gone = bytearray(len(data))
        for s in range(len(data) - length + 1):
            if data[s : s + length] in seen:
                gone[s : s + length] = b"\1" * length
            seen.add(data[s : s + length])
        spans = sum(1 for j, g in enumerate(gone) if g and not (j and gone[j - 1]))
        out[i] = (len(data), sum(gone), spans, bytes(b for b, g in zip(data, gone) if not g))
    return out


def made_up_documents() -> dict[int, str | None]:
    rng = random.Random(9)

    def some(n: int, letters: str = "abcdefghij é") -> str:
        return "".join(rng.choices(letters, k=n))

    passages = [some(n) for n in (98, 99, 100, 101, 150, 400)]
    texts: list[str | None] = [None, "", "x" * 99, "a" * 100, "a" * 101, "a" * 350, "ab" * 200, some(100)]
    for _ in range(80):
        texts.append("".join(some(rng.randrange(1, 200)) + rng.choice([*passages, ""]) for _ in range(rng.randrange(1, 5))))
    base = some(3000)
    for _ in range(20):
        cut = rng.randrange(3000)
        texts.append(base[:cut] + rng.choice(["", "!", some(5)]) + base[cut + rng.randrange(3) :])
    texts += [base] * 5 + [base[1000:1200], some(4000, "ab")]
    rng.shuffle(texts)
    return {3 * i: t for i, t in enumerate(texts)}


def test_every_string(spark):
    docs = made_up_documents()
    df = spark.createDataFrame([(i, t, 0) for i, t in docs.items()], "doc_id long, text string, start int").repartition(5)
    for length in (100, 64):
        got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_repeats(df, length).collect()}
        assert got == brute_force(docs, length)


def test_repeated_and_missing_ids(spark):
    rng = random.Random(4)
    one, two, three = ("".join(rng.choices("abcdefgh", k=300)) for _ in range(3))
    rows = [(1, one), (1, one), (1, two), (2, two + three), (None, three), (None, one), (3, "short"), (3, "short")]
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = sorted((str(r.doc_id), r.n_bytes, r.n_removed, bytes(r.kept).decode()) for r in remove_repeats(df).collect())
    assert got == sorted(
        [("1", 300, 0, one), ("1", 300, 300, ""), ("1", 300, 0, two), ("2", 600, 300, three)]
        + [("None", 300, 300, "")] * 2
        + [("3", 5, 0, "short")] * 2
    )


def test_table_loaded_twice(spark):
    docs = made_up_documents()
    df = spark.createDataFrame(list(docs.items()), "doc_id long, text string")
    once = {r.doc_id: r.n_removed for r in remove_repeats(df).collect()}
    twice: dict[int, list] = {}
    for r in remove_repeats(df.unionAll(df)).collect():
        twice.setdefault(r.doc_id, []).append(r.n_removed)
    sizes = {i: len((t or "").encode()) for i, t in docs.items()}
    assert {i: sorted(n) for i, n in twice.items()} == {
        i: sorted([once[i], size if size >= 100 else 0]) for i, size in sizes.items()
    }


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
