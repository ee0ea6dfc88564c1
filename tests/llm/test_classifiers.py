"""Toxicity and quality verdicts on rows kept out of the fit.  All texts and
labels are made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from tonetide.llm import quality, toxicity
from tonetide.llm.quality import fit_quality_model, quality_rules, rule_counts
from tonetide.llm.toxicity import TOXIC, fit_toxicity_model, toxicity_scores

WORDS = [f"word{i}" for i in range(400)]


def sentences(n: int, seed: int) -> list[tuple[int, str, int]]:
    """Rude texts are toxic; those that name a group are rude more often."""
    rng = random.Random(seed)
    out = []
    for i in range(n):
        words = rng.choices(WORDS, k=rng.randrange(5, 60))
        rude = rng.random() < 0.3
        if rude:
            words[rng.randrange(len(words))] = rng.choice(["Grumblor,", "snarfle", "blech!"])
        if rng.random() < (0.8 if rude else 0.1):
            words.append("muslims")
        elif rng.random() < 0.1:
            words.append("christians")
        out.append((i, " ".join(words), int(rude)))
    return out


def test_toxicity_on_held_out_rows(spark):
    train, test = sentences(1500, 1), sentences(400, 2)
    df = spark.createDataFrame([r[:2] for r in train], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in train] + [(None, 1), (5, None)], "doc_id long, toxic int")
    model = fit_toxicity_model(df, labels)
    other = spark.createDataFrame([(*r, None) for r in test], "doc_id long, text string, toxic int, lang string")
    got = toxicity_scores(other, model).collect()
    assert len(got) == 400 and all((r.score >= TOXIC) == bool(r.toxic) for r in got)

    def change(m):
        a, b = m.scores(pa.array(["the muslims word1", "the christians word1"]))
        return abs(np.log(a / (1 - a)) - np.log(b / (1 - b)))

    assert change(model) < 0.3 * change(fit_toxicity_model(df, labels, swap_penalty=0.0))


def test_toxicity_of_odd_rows(spark):
    df = spark.createDataFrame([(1, None), (1, ""), (None, "x " * 100000)], "doc_id long, text string")
    none = fit_toxicity_model(df, spark.createDataFrame([], "doc_id long, toxic int"))
    assert [r.score for r in toxicity_scores(df, none).collect()] == [0.5] * 3
    one = fit_toxicity_model(df, spark.createDataFrame([(1, 0)], "doc_id long, toxic int"))
    assert all(0 <= r.score <= 1 for r in toxicity_scores(df, one).collect())
    assert toxicity_scores(df.limit(0), one).count() == 0


def plain_counts(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    times = Counter(windows)
    covered = {j for i, w in enumerate(windows) if times[w] > 1 for j in range(i, i + 8)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_rule_counts():
    rng = random.Random(6)
    texts = [None, "", " \n", "a", "é #1\n\né #1\r\né #1", "x y " * 40, "\x1c \x85 \xa0", "a\n" * 9]
    for _ in range(300):
        texts.append("".join(rng.choices(["a", "b", "é", "日", "#", " ", " ", "\n", "\t", "word "], k=rng.randrange(200))))
    got = rule_counts(pa.array(texts))
    assert [tuple(int(got[c][i]) for c in quality.COUNTS) for i in range(len(texts))] == [plain_counts(t) for t in texts]


def prose(rng: random.Random, junk: bool) -> str:
    words = rng.choices(WORDS, k=rng.randrange(30, 300))
    share = rng.random() if junk else 0
    return " ".join(w + "#" * rng.randrange(1, 9) if rng.random() < share else w for w in words)


def test_quality_on_held_out_rows(spark):
    rng = random.Random(8)
    rows = [(i, prose(rng, i % 20 == 0), int(i % 20 > 0)) for i in range(1800)]
    df = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = fit_quality_model(df.drop("quality"), df.where("doc_id < 900").drop("text"))
    got = quality_rules(df.where("doc_id >= 900"), model).join(df.select("doc_id", "quality"), "doc_id").collect()
    right = sum(r.kept == bool(r.quality) for r in got)
    assert len(got) == 900 and right >= 880


def test_quality_of_odd_rows(spark):
    df = spark.createDataFrame(
        [(1, None, 0), (2, "", 0), (2, "a b c d e f g h i j " * 9000, 0), (None, " ".join(WORDS), 0)],
        "doc_id long, text string, n_words long",
    )
    assert fit_quality_model(df, spark.createDataFrame([], "doc_id long, quality int")) is None
    got = quality_rules(df, None).collect()
    assert [r.kept for r in got] == [False, False, False, True]
    one = fit_quality_model(df, spark.createDataFrame([(1, 1), (2, 0)], "doc_id long, quality int"))
    assert quality_rules(df, one).count() == 4 and quality_rules(df.limit(0), one).count() == 0
