"""Themes: groups of articles that share a vocabulary.

Spherical k-means over the content words of the articles.  The model is one weight
per theme and word, for a bounded number of words, so it is small however many
articles there are.  A round assigns every article where it lies and adds up, per
theme and word, the articles that have the word.  These counts are whole numbers and
the first themes come from articles chosen by hash, so reruns agree, in whatever
order the rows are read.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tonetide.functions.text import words
from tonetide.schema import CONTENT

#: Most frequent content words that the themes are made of.
VOCABULARY = 20_000
#: Articles from which the first themes are taken.
SEED_ARTICLES = 2_000
LEADING_WORDS = 10


def content_word_set(stop_words: DataFrame, text: Column | str = CONTENT) -> Column:
    """The distinct words of ``text`` that aren't stop words."""
    return F.array_except(words(text), stop_words.agg(F.collect_set("word")).scalar())


@dataclass
class ThemeModel:
    """``counts`` has the articles with each word, per theme."""

    vocabulary: list[str]
    rarity: np.ndarray
    counts: np.ndarray

    def weights(self) -> np.ndarray:
        """One row per word: what it adds to the likeness to each theme."""
        middle = self.counts * self.rarity
        return (middle / np.maximum(np.linalg.norm(middle, axis=1, keepdims=True), 1e-30) * self.rarity).T

    def leading_words(self, k: int = LEADING_WORDS) -> list[tuple[int, int, str, int]]:
        """``theme``, ``rank``, ``word`` and ``n_articles``: the words whose share in a
        theme exceeds that in all themes most."""
        share = self.counts / np.maximum(self.counts.sum(axis=1, keepdims=True), 1)
        excess = share - self.counts.sum(axis=0) / max(self.counts.sum(), 1)
        out = []
        for t, row in enumerate(excess):
            best = [w for w in np.argsort(-row, kind="stable")[:k].tolist() if row[w] > 0 or not excess.any() and self.counts[t, w]]
            out += [(t + 1, i + 1, self.vocabulary[w], int(self.counts[t, w])) for i, w in enumerate(best)]
        return out


def _nearest(weights: np.ndarray, terms: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The most alike theme of each article, the first among equals."""
    sums = np.concatenate([np.zeros((1, weights.shape[1])), np.cumsum(np.rint(weights[terms] * 2**40), axis=0)])
    ends = np.cumsum(sizes)
    return (sums[ends] - sums[ends - sizes]).argmax(axis=1)


def _first_counts(articles: list[list[int]], n_words: int, rarity: np.ndarray, k: int, tries: int = 8) -> np.ndarray:
    """Counts per theme from a few rounds over some articles.  Each try starts from
    articles unlike those already chosen; the one with the closest themes counts."""
    rng = np.random.default_rng(1)
    rows = np.zeros((len(articles), n_words), dtype=np.float32)
    for i, terms in enumerate(articles):
        rows[i, terms] = 1
    alike = rows * rarity.astype(np.float32)
    alike /= np.maximum(np.linalg.norm(alike, axis=1, keepdims=True), 1e-30)
    best, counts = -1.0, np.zeros((k, n_words), dtype=np.int64)
    for _ in range(tries if len(articles) else 0):
        far = np.ones(len(rows))
        middles = []
        for _ in range(k):
            chance = far**2 if far.any() else np.ones(len(rows))
            pick = rng.choice(len(rows), p=chance / chance.sum())
            middles.append(alike[pick])
            far = np.minimum(far, np.maximum(1 - alike @ alike[pick], 0))
        middle = np.array(middles)
        for _ in range(10):
            near = alike @ middle.T
            theme = near.argmax(axis=1)
            middle = np.stack([alike[theme == t].sum(axis=0) for t in range(k)])
            middle /= np.maximum(np.linalg.norm(middle, axis=1, keepdims=True), 1e-30)
        if near.max(axis=1).sum() > best:
            best = near.max(axis=1).sum()
            counts = np.stack([rows[theme == t].sum(axis=0) for t in range(k)]).astype(np.int64)
    return counts


def number_words(articles: DataFrame, vocabulary: list[str], column: str = "words") -> DataFrame:
    """``column`` as sorted places in ``vocabulary``; other words go."""
    schema = T.StructType([T.StructField(column, T.ArrayType(T.IntegerType())) if f.name == column else f for f in articles.schema])
    known = pa.array(vocabulary, pa.string())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index(column)
            lists = batch.column(at)
            row = np.repeat(np.arange(len(lists)), pc.list_value_length(lists).to_numpy(zero_copy_only=False))
            terms = pc.index_in(lists.flatten(), value_set=known)
            row, terms = row[terms.is_valid().to_numpy(zero_copy_only=False)], terms.drop_null().to_numpy()
            order = np.lexsort((terms, row))
            ends = np.append(0, np.cumsum(np.bincount(row, minlength=len(lists)))).astype(np.int32)
            columns = list(batch.columns)
            columns[at] = pa.ListArray.from_arrays(ends, terms[order].astype(np.int32))
            yield pa.RecordBatch.from_arrays(columns, names=batch.schema.names)

    return articles.mapInArrow(run, schema)


def with_theme(articles: DataFrame, model: ThemeModel, terms: str = "words") -> DataFrame:
    """Adds ``theme``, from 1.  An article without a word of the vocabulary gets 1."""
    weights = model.weights()
    schema = T.StructType([*articles.schema, T.StructField("theme", T.IntegerType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(terms)
            sizes = pc.list_value_length(lists).to_numpy(zero_copy_only=False)
            theme = _nearest(weights, lists.flatten().to_numpy(zero_copy_only=False), sizes) + 1
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(theme, pa.int32())], names=[*batch.schema.names, "theme"])

    return articles.mapInArrow(run, schema)


def fit_themes(articles: DataFrame, vocabulary: list[str], k: int, rounds: int = 5, terms: str = "words") -> ThemeModel:
    """Themes of ``articles``, whose ``terms`` are places in ``vocabulary``.  Themes are
    numbered by size, the largest first; some may be empty."""
    n = len(vocabulary)
    found = articles.select(F.explode(terms).alias("w")).groupBy("w").count().collect()
    frequency = np.ones(n)
    for r in found:
        frequency[r["w"]] = r["count"]
    rarity = np.log1p(articles.count() / frequency)
    some = articles.where(F.size(terms) > 0).select(terms).orderBy(F.xxhash64(terms), terms).limit(SEED_ARTICLES).collect()
    model = ThemeModel(vocabulary, rarity, _first_counts([r[0] for r in some], n, rarity, k))
    for _ in range(rounds):
        counts = np.zeros_like(model.counts)
        for r in with_theme(articles, model, terms).select("theme", F.explode(terms).alias("w")).groupBy("theme", "w").count().collect():
            counts[r["theme"] - 1, r["w"]] = r["count"]
        if (counts == model.counts).all():
            break
        model.counts = counts
    model.counts = model.counts[np.argsort(-model.counts.sum(axis=1), kind="stable")]
    return model
