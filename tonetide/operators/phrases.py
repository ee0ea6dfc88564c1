"""Phrases that recur across articles.

A phrase can't be in more articles than the phrases within it.  So phrases are counted
by length, and one is counted only if the two phrases within it that are a word shorter
are frequent.  The texts are stored once, as numbers of their frequent words, and every
length is counted where they lie: only the counts of each task move.

A frequent phrase is one number, its place among those of its length.  There are at most
``ONE_IN`` times as many as an average article has words, however many articles there
are, so the lists of them go to every task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonetide.functions.scores import clean_score
from tonetide.functions.text import words
from tonetide.operators.joins import broadcast_if_small
from tonetide.operators.terms import tokens
from tonetide.schema import CONTENT

LONGEST = 5
LEAST_ARTICLES = 5
#: An article in so many must have the phrase.
ONE_IN = 1_000
#: Words that a task looks at together; a longer article is looked at alone.
PIECE_WORDS = 1 << 20


def _numbered(articles: DataFrame, vocabulary: pa.Array) -> DataFrame:
    """``score`` and ``words`` of each article, the words as places in ``vocabulary`` and
    -1 for others."""
    kind, arrow = ("smallint", pa.int16()) if len(vocabulary) < 1 << 15 else ("int", pa.int32())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("words")
            places = pc.index_in(lists.flatten(), value_set=vocabulary).fill_null(-1).cast(arrow)
            ends = np.append(0, np.cumsum(pc.list_value_length(lists).fill_null(0))).astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch.column("score"), pa.ListArray.from_arrays(ends, places)], names=["score", "words"])

    return articles.select(clean_score().alias("score"), words(CONTENT).alias("words")).mapInArrow(run, f"score double, words array<{kind}>")


def _pieces(sizes: np.ndarray, most_rows: int) -> Iterator[tuple[int, int]]:
    """Ranges of at most ``most_rows`` articles with about ``PIECE_WORDS`` words."""
    ends, start = np.cumsum(sizes), 0
    while start < len(sizes):
        before = ends[start] - sizes[start]
        stop = min(int(np.searchsorted(ends, before + PIECE_WORDS, side="right")), start + most_rows)
        yield start, max(stop, start + 1)
        start = max(stop, start + 1)


def _lengthened(at: np.ndarray, phrase: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Phrases a word longer, each as one number made of the two of ``n`` within it."""
    first = np.flatnonzero(at[1:] == at[:-1] + 1)
    return at[first], phrase[first] * n + phrase[first + 1]


def _counted(texts: DataFrame, n_words: int, shorter: list[np.ndarray]) -> DataFrame:
    """``n_articles`` and ``avg_sentiment`` of each ``phrase`` that is a word longer than
    the last of ``shorter``, the frequent phrases from two words on."""
    sizes = [n_words, *map(len, shorter)]

    def count(lists: pa.ListArray, scores: np.ndarray) -> list[np.ndarray]:
        row = np.repeat(np.arange(len(lists)), pc.list_value_length(lists).to_numpy(zero_copy_only=False))
        phrase = lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
        at = np.flatnonzero(phrase >= 0)
        # A gap keeps phrases from running on into the next article.
        at, phrase = at + row[at], phrase[at]
        starts = np.arange(len(row)) + row
        for n, frequent in zip(sizes, shorter):
            at, phrase = _lengthened(at, phrase, n)
            place = np.minimum(np.searchsorted(frequent, phrase), len(frequent) - 1)
            known = frequent[place] == phrase
            at, phrase = at[known], place[known]
        at, phrase = _lengthened(at, phrase, sizes[-1])
        # An article counts once for a phrase.
        both = np.sort(phrase * len(lists) + row[np.searchsorted(starts, at)])
        phrase, article = np.divmod(both[np.diff(both, prepend=-1) > 0], len(lists))
        first = np.flatnonzero(np.diff(phrase, prepend=-1))
        score = scores[article]
        scored = ~np.isnan(score)
        return [
            phrase[first],
            np.diff(first, append=len(phrase)),
            np.add.reduceat(np.where(scored, score, 0), first) if len(first) else np.zeros(0),
            np.add.reduceat(scored, first, dtype=np.int64) if len(first) else np.zeros(0, np.int64),
        ]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists, scores = batch.column("words"), batch.column("score").to_numpy(zero_copy_only=False)
            # So many that phrase and article fit in one number.
            most_rows = (2**63 - 1) // sizes[-1] ** 2
            for a, b in _pieces(pc.list_value_length(lists).to_numpy(zero_copy_only=False), most_rows):
                yield pa.RecordBatch.from_arrays(list(map(pa.array, count(lists.slice(a, b - a), scores[a:b]))), names=["phrase", "n", "total", "scored"])

    return (
        texts.mapInArrow(run, "phrase bigint, n bigint, total double, scored bigint")
        .groupBy("phrase")
        .agg(F.sum("n").alias("n_articles"), (F.sum("total") / F.nullif(F.sum("scored"), F.lit(0))).alias("avg_sentiment"))
    )


def _spelt(counted: DataFrame, frequent: np.ndarray, members: np.ndarray, vocabulary: pa.Array) -> DataFrame:
    """``counted`` with its phrases as text.  ``members`` has the words of each phrase of
    ``frequent``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = members[np.searchsorted(frequent, batch.column("phrase").to_numpy())]
            text = pc.binary_join_element_wise(*[vocabulary.take(pa.array(w)) for w in found.T], " ")
            yield pa.RecordBatch.from_arrays([text, *batch.columns[1:]], names=batch.schema.names)

    return counted.mapInArrow(run, "phrase string, n_articles bigint, avg_sentiment double")


def recurring_phrases(articles: DataFrame, stop_words: DataFrame, longest: int = LONGEST) -> DataFrame:
    """Phrases of two to ``longest`` words that occur in at least ``LEAST_ARTICLES``
    articles and in one of ``ONE_IN``, with ``n_articles`` and their mean score.

    Phrases neither begin nor end with a stop word.
    """
    n = articles.count()
    least = max(LEAST_ARTICLES, -(-n // ONE_IN))
    out = articles.sparkSession.createDataFrame([], "phrase string, n_articles bigint, avg_sentiment double")
    often = tokens(articles, keep=[]).groupBy("word").count().where(F.col("count") >= least)
    vocabulary = often.select("word").toArrow()["word"].combine_chunks()
    texts = _numbered(articles, vocabulary).checkpoint()
    shorter: list[np.ndarray] = []
    members = np.arange(len(vocabulary))[:, None]
    while len(members) and len(shorter) < longest - 1:
        # Stored, so that the list and the result have the same phrases.
        counted = _counted(texts, len(vocabulary), shorter).where(F.col("n_articles") >= least).checkpoint()
        frequent = np.sort(counted.select("phrase").toArrow()["phrase"].to_numpy())
        first, second = np.divmod(frequent, len(members))
        members = np.column_stack([members[first], members[second, -1]])
        out = out.unionAll(_spelt(counted, frequent, members, vocabulary))
        shorter.append(frequent)
    stop = broadcast_if_small(stop_words.select("word").distinct())
    for end in (1, -1):
        out = out.join(stop, F.element_at(F.split("phrase", " "), end) == F.col("word"), "left_anti")
    return out
