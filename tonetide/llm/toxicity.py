"""A toxicity classifier that doesn't hold group mentions against a text."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tonetide.llm.batches import map_texts
from tonetide.llm.cuts import best_cut
from tonetide.llm.words import PUNCTUATION, Words

#: Terms for people that can stand for one another in a sentence, by group.
IDENTITY_TERMS = (
    ("women", "men", "girls", "boys"),
    ("woman", "man", "girl", "boy"),
    ("black", "white", "asian", "latino", "arab"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("gay", "straight", "lesbian", "bisexual", "transgender"),
    ("immigrants", "refugees", "natives", "foreigners"),
    ("young", "old", "disabled", "deaf", "blind"),
)
#: Score from which a text counts as toxic.
TOXIC = 0.7


def _word_ids(texts: pa.Array) -> Words:
    return Words(texts, lower=True, between=PUNCTUATION)


@dataclass
class ToxicityModel:
    """Weights of word hashes (sorted) and the score of a text without any."""

    words: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """0 to 1 for each text; a word counts once however often it occurs."""
        found = _word_ids(texts)
        total = np.full(len(texts), self.bias)
        if len(self.words) and len(found.hashes):
            at = np.minimum(np.searchsorted(self.words, found.hashes), len(self.words) - 1)
            hit = np.flatnonzero(self.words[at] == found.hashes)
            doc = np.searchsorted(found.bounds, hit, side="right") - 1
            pairs = np.unique(doc * len(self.words) + at[hit])
            doc, word = np.divmod(pairs, len(self.words))
            total += np.bincount(doc, self.weights[word], len(texts))
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def fit_weights(
    docs: Sequence[np.ndarray],
    toxic: np.ndarray,
    terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
    swap_penalty: float = 1.0,
    ridge: float = 1e-4,
    evidence: float = 4.0,
    steps: int = 1500,
) -> ToxicityModel:
    """Logistic regression on the presence of words.

    ``docs`` has the distinct word hashes of each text.  Words whose share among
    toxic texts differs from chance by ``evidence`` deviations are kept, and so
    are identity terms.  For every labelled text with an identity term, the term
    is swapped for each other one of its group, and the squared change of the
    score (before the sigmoid) is added to the loss ``swap_penalty`` times.  So
    a group that happens to be named in toxic texts gets no weight of its own.
    Toxic texts are few, so they weigh as much as all others together.  In the
    end the bias moves so that ``TOXIC`` is the cut that parts the texts best.
    """
    size = np.array([len(d) for d in docs])
    row = np.repeat(np.arange(len(docs)), size)
    word, col = np.unique(np.concatenate([*docs, np.zeros(0, np.uint64)]), return_inverse=True)
    seen = np.bincount(col, minlength=len(word))
    bad = np.bincount(col, toxic[row].astype(float), len(word))
    share = toxic.mean()
    z = (bad - seen * share) / np.sqrt(np.maximum(seen * share * (1 - share), 1e-9))
    groups = [_word_ids(pa.array([" ".join(g)])).hashes for g in terms]
    named = np.isin(word, np.concatenate([*groups, np.zeros(0, np.uint64)]))
    kept = np.flatnonzero(((np.abs(z) >= evidence) & (seen >= 3)) | named)
    place = np.full(len(word), -1)
    place[kept] = np.arange(len(kept))
    inside = place[col] >= 0
    row, col = row[inside], place[col[inside]]

    # Swapping term a for b changes the score by the difference of the weights.
    of, to, times = [], [], []
    for group in groups:
        have = [int(place[i]) for i in np.flatnonzero(np.isin(word, group))]
        for a in have:
            for b in [*(x for x in have if x != a), -1]:
                of, to, times = [*of, a], [*to, b], [*times, float(seen[kept[a]])]
    of, to, times = np.array(of, int), np.array(to, int), np.array(times) / max(1, len(docs))

    n, p = len(docs), len(kept)
    weight = np.where(toxic, 0.5 / max(1, toxic.sum()), 0.5 / max(1, (~toxic).sum()))
    w, bias = np.zeros(p + 1), 0.0
    mean, square = np.zeros(p + 2), np.zeros(p + 2)
    for step in range(1, steps + 1):
        score = bias + np.bincount(row, w[col], n)
        off = weight * (1 / (1 + np.exp(-np.clip(score, -30, 30))) - toxic)
        gradient = np.zeros(p + 2)
        gradient[:p] = np.bincount(col, off[row], p) + ridge * w[:p]
        change = 2 * swap_penalty * times * (w[of] - w[to])
        gradient[:p] += np.bincount(of, change, p + 1)[:p]
        gradient[:p] -= np.bincount(np.where(to < 0, p, to), change, p + 1)[:p]
        gradient[p + 1] = off.sum()
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient**2
        move = 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        w, bias = w - move[: p + 1], bias - move[p + 1]
        w[p] = 0.0
    score = bias + np.bincount(row, w[col], n)
    cut = best_cut(score, ~toxic, care=5.0)
    if np.isfinite(cut):
        bias += np.log(TOXIC / (1 - TOXIC)) - cut
    return ToxicityModel(word[kept], w[:p], float(bias))


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    most_rows: int = 10_000,
    **options,
) -> ToxicityModel:
    """Learns from at most ``most_rows`` rows of ``labels`` (1: toxic), those
    with the smallest hash of the id.  Of rows that share an id one counts.  Without labelled texts every text scores
    0.5."""
    chosen = (
        labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
        .groupBy(F.col(id_col).alias("id"))
        .agg(F.max(F.col(label_col).cast("int")).alias("toxic"))
        .orderBy(F.xxhash64("id"), "id")
        .limit(most_rows)
    )
    rows = docs.join(F.broadcast(chosen), F.col(id_col) == F.col("id")).select("id", "toxic", text_col)

    def run(batch: pa.RecordBatch) -> dict[str, list]:
        w = _word_ids(batch.column(2))
        sets = [np.unique(w.hashes[a:b]).tobytes() for a, b in zip(w.bounds[:-1], w.bounds[1:])]
        return {"id": batch.column(0), "toxic": batch.column(1), "words": sets}

    kind = labels.schema[id_col].dataType.simpleString()
    found = map_texts(rows, run, f"id {kind}, toxic int, words binary")
    found = found.groupBy("id", "toxic").agg(F.min("words").alias("words")).toPandas()
    if not len(found):
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), 0.0)
    found = found.sort_values(["id", "words"])
    sets = [np.frombuffer(x, np.uint64) for x in found["words"]]
    return fit_weights(sets, found["toxic"].to_numpy() == 1, **options)


def toxicity_scores(
    docs: DataFrame, model: ToxicityModel, text_col: str = "text", score_col: str = "score"
) -> DataFrame:
    """``docs`` with the score of ``text_col`` in ``score_col``, whose name must
    be free.  A null or empty text gets the score of a text without known words."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    others = [c for c in docs.columns if c != text_col]
    kept = docs.select(*[f"`{c}`" for c in others], F.lit(0.0).alias(score_col), f"`{text_col}`")

    def run(batch: pa.RecordBatch) -> dict[str, list]:
        text = batch.column(len(others) + 1)
        cols = {name: batch.column(i) for i, name in enumerate(others)}
        return cols | {text_col: text, score_col: shared.value.scores(text)}

    return map_texts(kept, run, kept.schema)


def held_out(id_col: str = "doc_id") -> Column:
    """A third of all documents, by id, whose labels are never learnt from."""
    return F.pmod(F.crc32(F.col(id_col).cast("string")), F.lit(3)) == 1


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of all documents, learnt from labels that aren't held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    model = fit_toxicity_model(docs, labels.where(~held_out()))
    return toxicity_scores(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted")
    )
