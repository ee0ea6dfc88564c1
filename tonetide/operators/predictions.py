"""Sentiment labels learned from the words of labelled articles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonetide.functions.text import words
from tonetide.schema import CONTENT, LABEL, LABELS

#: Articles' worth of doubt: a word seen in few articles says little.
SMOOTHING = 2.0
#: How far (as chi-squared) the labels of a word's articles must differ from
#: those of all articles.  Thousands of words that say nothing would otherwise
#: outweigh the few that do.
TELLING = 9.0


def predict_labels(articles: DataFrame) -> DataFrame:
    """Adds ``predicted``, the label that the words suggest, and ``label``: the
    article's own if it has one of ``LABELS``, else the predicted one.

    A naive Bayes classifier over the distinct telling words of a text.  Articles with
    the same text are left out of the counts that their prediction uses, so
    predictions of labelled articles are a fair test.  Texts without words get
    the most frequent label.  ``predicted`` is null only if no article with
    another text has a label.
    """
    ids = range(len(LABELS))
    per_label = [F.count(F.when(F.col(LABEL) == name, 1)).alias(f"own_{i}") for i, name in enumerate(LABELS)]
    own = [f"own_{i}" for i in ids]
    text_key = F.coalesce(F.sha2(CONTENT, 256), F.lit("")).alias("__text")
    texts = articles.groupBy(CONTENT).agg(*per_label)
    found = texts.select(text_key, *own, F.explode_outer(F.array_distinct(words(CONTENT))).alias("word"))
    counts = found.where("word is not null").groupBy("word").agg(*[F.sum(c).alias(f"with_{c}") for c in own])

    labelled = articles.agg(F.struct(*per_label).alias("n")).scalar()
    others = [labelled[c] - F.col(c) for c in own]
    shares = [F.try_divide(n, sum(others, F.lit(0))) for n in others]
    elsewhere = [F.coalesce(F.col(f"with_{c}") - F.col(c), F.lit(0)) for c in own]
    n_elsewhere = sum(elsewhere, F.lit(0))
    expected = [n_elsewhere * share for share in shares]
    distance = sum((F.coalesce(F.try_divide((e - x) * (e - x), x), F.lit(0.0)) for e, x in zip(elsewhere, expected)), F.lit(0.0))
    evidence = [
        F.when((n > 0) & (distance < TELLING), F.lit(0.0)).when(
            n > 0, F.ln((e + SMOOTHING * share) / (n_elsewhere + SMOOTHING) / share)
        )
        for n, e, share in zip(others, elsewhere, shares)
    ]
    scores = found.join(counts, "word", "left").groupBy("__text", *own).agg(
        *[F.sum(e).alias(f"evidence_{i}") for i, e in enumerate(evidence)]
    )
    ranked = F.array(
        *[
            F.when(others[i] > 0, F.struct((F.ln(shares[i]) + F.col(f"evidence_{i}")).alias("score"), F.lit(LABELS[i]).alias("name")))
            for i in ids
        ]
    )
    best = scores.select("__text", F.array_max(ranked)["name"].alias("predicted"))
    return (
        articles.withColumn("__text", text_key)
        .join(best, "__text", "left")
        .drop("__text")
        .withColumn("label", F.when(F.col(LABEL).isin(LABELS), F.col(LABEL)).otherwise(F.col("predicted")))
    )
