"""Themes of invented articles about three subjects."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np

from tests.tables import articles
from tonetide.operators.themes import content_word_set
from tonetide.plans.themes import article_themes
from tonetide.sources.articles import read_articles, read_stop_words

SUBJECTS = {s: [f"{s}{i}" for i in range(40)] for s in ("goal", "vote", "rain")}


def made_up_articles() -> list[tuple]:
    rng = random.Random(1)
    rows = []
    for i in range(240):
        subject = rng.choice(list(SUBJECTS))
        words = rng.choices(SUBJECTS[subject], k=25) + rng.choices([f"any{j}" for j in range(60)], k=10) + ["the"] * 5
        rng.shuffle(words)
        rows.append((i, rng.choice(["2019-01-05", "2019-02-05", None]), subject, " ".join(words), float(rng.randint(-3, 3)), "positive"))
    odd = [(300, None, "none", None, 1.0, None), (301, None, "none", "the The", 1.0, None), (302, None, "none", " ", 1.0, None)]
    return rows + odd + rows[:5]


def write(spark, folder: str, rows: list[tuple], parts: int) -> str:
    articles(spark, rows).repartition(parts).write.parquet(f"{folder}/news_articles.parquet")
    spark.createDataFrame([("the", "core")], "word string, lexicon string").write.parquet(f"{folder}/stop_words.parquet")
    return folder


def test_subjects_are_found_whatever_the_order(spark, tmp_path):
    rows = made_up_articles()
    results = []
    for parts in (1, 5):
        out = f"{tmp_path}/out{parts}"
        got = article_themes(spark, write(spark, f"{tmp_path}/{parts}", rows if parts == 1 else rows[::-1], parts), out, n_themes=3)
        results.append(sorted(map(tuple, got.collect())))
    assert results[0] == results[1] and len(results[0]) == 245
    subject = {r[0]: r[2] for r in rows}
    theme = dict(results[0])
    assert len({(subject[i], t) for i, t in theme.items()}) == 3 == len(set(theme.values()))
    for r in spark.read.parquet(f"{out}/leading_words").collect():
        assert {s for i, s in subject.items() if theme.get(i) == r.theme} == {r.word.rstrip("0123456789")}
    month = {r[0]: r[1] and r[1][:7] for r in rows}
    for r in spark.read.parquet(f"{out}/trend").collect():
        scores = [x[4] for x in rows if theme.get(x[0]) == r.theme and month[x[0]] == (r.month and str(r.month)[:7])]
        assert r.n_articles == len(scores) and abs(r.avg_sentiment - np.mean(scores)) < 1e-9


def test_articles_of_a_theme_share_words(spark, test_data_dir, tmp_path):
    data = f"{test_data_dir}/sf0.01"
    theme = {r.id: r.theme for r in article_themes(spark, data, str(tmp_path)).collect()}
    found = read_articles(spark, data).select("id", "content", content_word_set(read_stop_words(spark, data)).alias("w"))
    rows = [(r.id, r.content, set(r.w)) for r in found.where("size(w) > 0").orderBy("id").limit(500).collect()]
    overlap: dict[bool, list] = {True: [], False: []}
    for a, b in combinations(rows, 2):
        if a[1] != b[1]:
            overlap[theme[a[0]] == theme[b[0]]].append(len(a[2] & b[2]) / len(a[2] | b[2]))
    assert np.mean(overlap[True]) >= 1.25 * np.mean(overlap[False])


def test_no_articles(spark, tmp_path):
    assert article_themes(spark, write(spark, f"{tmp_path}/in", [], 1), f"{tmp_path}/out").count() == 0
