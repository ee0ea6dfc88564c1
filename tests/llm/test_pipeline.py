"""Each stage of the corpus pipeline by what it keeps, drops and changes.  All texts
are made up for the test."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

RNG = random.Random(4)
WORDS = [f"word{i}" for i in range(400)]


def text(n: int = 60) -> str:
    return " ".join(RNG.choices(WORDS, k=n))


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Clean texts, toxic ones, copies and personal data, from two sources."""
    clean = {i: text() for i in range(200)}
    toxic = {i: f"{text(20)} vile scum {text(20)}" for i in range(200, 260)}
    same = text()
    near = same.split()
    near[30] = "other"
    more = {300: same, 301: same, 302: " ".join(near), 303: "two words", 304: "", 305: None, 306: f"{text()} write to ann@mail.example now"}
    rows = [(i, t, "en", "a" if i % 3 else "b", len(t or "")) for i, t in (clean | toxic | more).items()]
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    labels = [(i, 1, int(i in toxic)) for i in range(260)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder, spark.read.parquet(f"{folder}/documents.parquet"), toxic.keys()


def ids(df) -> list[int]:
    return sorted(r.doc_id for r in df.select("doc_id").collect())


def test_toxic_documents_go(spark, corpus):
    folder, docs, toxic = corpus
    kept = corpus_pipeline.drop_toxic(spark, docs, folder)
    assert kept.columns == docs.columns and ids(kept) == [i for i in ids(docs) if i not in toxic]


def test_one_near_duplicate_stays(spark, corpus):
    folder, docs, _ = corpus
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, folder)
    assert kept.columns == docs.columns and ids(kept) == [i for i in ids(docs) if i not in (301, 302)]


def test_personal_data_is_replaced(spark, corpus):
    folder, docs, _ = corpus
    before = {r.doc_id: r for r in docs.collect()}
    after = {r.doc_id: r for r in corpus_pipeline.replace_personal_data(spark, docs, folder).collect()}
    assert [i for i in before if before[i].text != after[i].text] == [306]
    assert "ann@mail" not in after[306].text and after[306].text.endswith(" now") and after[306].n_chars == len(after[306].text)


def test_sources_are_mixed(spark, corpus):
    folder, docs, _ = corpus
    mixed = corpus_pipeline.mix_to_weights(spark, docs, folder)
    assert mixed.columns == docs.columns and set(mixed.collect()) <= set(docs.collect())
    words = {r.source: r.n for r in mixed.selectExpr("source", "size(filter(split(text, ' '), x -> x != '')) n").groupBy("source").agg({"n": "sum"}).toDF("source", "n").collect()}
    assert words["b"] / words["a"] == pytest.approx(2, rel=0.1)


def test_whole_run(spark, corpus):
    folder, docs, toxic = corpus
    left = {r.doc_id for r in corpus_pipeline.run(spark, folder).collect()}
    assert left and not left & {*toxic, 301, 302} and left <= set(ids(docs))
