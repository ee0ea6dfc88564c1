"""The language model against a plain reading of its formulas."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from tonetide.llm import language_model
from tonetide.llm.language_model import discounts, fit_language_model, score_texts


def tokens(text: str | None) -> list[str]:
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return ["<s>", *re.findall(r"[^\x20\x09-\x0D]+", lower), "</s>"]


class Plain:
    """Interpolated Kneser-Ney with three discounts, from dictionaries."""

    def __init__(self, texts: list):
        self.pairs = Counter(p for t in texts for p in zip(tokens(t), tokens(t)[1:]))
        self.before, self.preceding, self.single = Counter(), Counter(), Counter()
        for (v, w), n in self.pairs.items():
            self.before[v] += n
            self.single[w] += n
            self.preceding[w] += 1
        self.d2, self.d1 = (self.discounts(c) for c in (self.pairs, self.preceding))

    @staticmethod
    def discounts(counts: Counter):
        t = Counter(counts.values())
        if not (t[1] and t[2] and t[3]):
            return [0, 0.5, 1, 1.5]
        y = t[1] / (t[1] + 2 * t[2])
        return [0] + [min(max(i - (i + 1) * y * t[i + 1] / t[i], 0), i) for i in (1, 2, 3)]

    def alone(self, w: str) -> float:
        if not self.pairs:
            return 1.0
        n = len(self.pairs)
        spare = sum(self.d1[min(c, 3)] for c in self.preceding.values()) / n
        return (self.preceding[w] - self.d1[min(self.preceding[w], 3)]) / n + spare / (len(self.preceding) + 1)

    def after(self, v: str, w: str) -> float:
        if not self.before[v]:
            return self.alone(w)
        spare = sum(self.d2[min(n, 3)] for (x, _), n in self.pairs.items() if x == v)
        n = self.pairs[v, w]
        return (n - self.d2[min(n, 3)] + spare * self.alone(w)) / self.before[v]

    def row(self, text: str | None) -> tuple:
        t = tokens(text)
        c = [self.single[w] for w in t[1:]]
        total = sum(self.single.values()) + 0.1 * (len(self.single) + 1)
        base = sum(math.log10((n + 0.1) / total) for n in c)
        return len(c), sum(n > 0 for n in c), base, sum(math.log10(self.after(*p)) for p in zip(t, t[1:]))


def made_up_texts() -> list[str | None]:
    rng = random.Random(6)
    words = [f"w{i}" for i in range(60)]
    texts = [" ".join(words[min(int(rng.expovariate(0.1)), 59)] for _ in range(rng.randint(1, 60))) for _ in range(80)]
    return texts + [None, "", " \n", "W1 w2\tW3", "é É", "same same " * 400, "w1"]


@pytest.mark.parametrize("bucket_bytes", [1 << 20, 500])
def test_scores_equal_plain_formulas(spark, monkeypatch, bucket_bytes):
    texts = made_up_texts()
    df = spark.createDataFrame([(i, t, i, "x") for i, t in enumerate(texts)], "doc_id long, text string, score long, word string").repartition(3)
    model = fit_language_model(df.where("doc_id % 4 > 0").select("text"), bucket_bytes)
    assert model.buckets == 1 or len(model.frequent) > 1
    plain = Plain([t for i, t in enumerate(texts) if i % 4])
    assert (model.n_tokens, model.n_words, model.n_pairs) == (sum(plain.single.values()), len(plain.single), len(plain.pairs))
    for r in score_texts(df, model).collect():
        assert tuple(r)[1:] == pytest.approx(plain.row(texts[r.doc_id]), rel=1e-9)


def test_probabilities_add_up_to_one(spark):
    df = spark.createDataFrame([("a b a c",), ("a b b",), ("c a b d",), ("d",)], "text string")
    model = fit_language_model(df)
    words = language_model.Words(language_model.pa.array(["a b c d unseen"])).hashes
    words = np.append(words, language_model.END)
    for v in [*words[:5], language_model.START]:
        _, logs = model.scores(np.full(len(words), v), words)
        assert (10**logs).sum() == pytest.approx(1)


def test_nothing_to_learn_from(spark):
    df = spark.createDataFrame([(1, "a b"), (None, None), (1, "a b")], "doc_id long, text string")
    model = fit_language_model(df.limit(0).select("text"))
    assert [(r.n_tokens, r.n_known, r.score) for r in score_texts(df, model).sort("doc_id").collect()] == [(1, 0, 0), (3, 0, 0), (3, 0, 0)]
    assert score_texts(df.limit(0), model).count() == 0


def test_discounts():
    assert discounts([4, 2, 1, 0, 3]).tolist() == pytest.approx([0.5, 1.25, 3.0])
    assert discounts([4, 0, 1, 0, 3]).tolist() == [0.5, 1.0, 1.5]
