"""Words of the articles and the words that separate sentiment classes.

Tokenising is a JVM regular expression followed by ``explode``: no Python
runs per row.  Stop words are removed with a left anti-join against the
distinct stop-word list, broadcast after a size check.  Word counts are hash
aggregates with a map-side partial step, which also absorbs the skew of very
common words.

Comparison scoring follows the comparison word cloud: with ``P`` and ``N``
the total positive and negative word occurrences of a group,
``k = positive * N - negative * P`` ranks the words (exactly, in decimal
arithmetic), ``score = |k| / (2 * P * N)`` and the sign of ``k`` names the
class.  Class totals are per-group aggregates joined back by group key, not
a window over the whole vocabulary, and the top-k is a ``row_number`` filter
that Spark plans as a partial group limit before the shuffle, so even a hot
group sends at most ``k`` rows per task to its final task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tonetide.functions.scores import clean_score
from tonetide.functions.text import words
from tonetide.operators.joins import DEFAULT_BROADCAST_ROWS, broadcast_if_small, join_on_keys
from tonetide.schema import CONTENT, ID, LABEL, LABELS, SCORE

TOP_WORDS = 50
# Exact integer type for the k statistic: counts fit in 18 digits, and the
# product of two such counts in 38.
_COUNT_DECIMAL = "decimal(18,0)"


def tokens(
    df: DataFrame, keep: Sequence[str] = (ID, LABEL), text: str = CONTENT, out: str = "word"
) -> DataFrame:
    """One row per word occurrence, with the ``keep`` columns unchanged.
    Null, empty or separator-only text gives no rows."""
    return df.select(*keep, F.explode(words(text)).alias(out))


def remove_stop_words(
    tokens_df: DataFrame,
    stop_words: DataFrame,
    word: str = "word",
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Drops occurrences of stop words (exact text).  A word listed by
    several lexicons is removed once; other rows pass unchanged.  The
    distinct stop list is broadcast when it has at most
    ``max_broadcast_rows`` words; a longer list is joined by shuffle."""
    stop = stop_words.select(F.col("word").alias(word)).where(F.col(word).isNotNull()).distinct()
    lookup = broadcast_if_small(stop, max_broadcast_rows)
    return tokens_df.join(lookup, on=word, how="left_anti").select(*tokens_df.columns)


def word_counts(words_df: DataFrame, keys: Sequence[str] = (LABEL,), word: str = "word") -> DataFrame:
    """Occurrences per key combination and word, repeats included."""
    return words_df.groupBy(*keys, word).agg(F.count(F.lit(1)).alias("n"))


def label_matrix(
    words_df: DataFrame,
    group: Sequence[str] = (),
    label: str = LABEL,
    labels: Sequence[str] = LABELS,
    word: str = "word",
) -> DataFrame:
    """One row per group and word with a count column per label (0 where
    none).  Labels outside ``labels`` and null labels are dropped.  One aggregate
    counts each label conditionally, so the matrix costs one shuffle of partial
    counts keyed by group and word."""
    kept = words_df.where(F.col(label).isin(list(labels)))
    return kept.groupBy(*group, word).agg(
        *[F.count(F.when(F.col(label) == lab, 1)).alias(lab) for lab in labels]
    )


def comparison_terms(
    matrix: DataFrame,
    group: Sequence[str] = (),
    k: int = TOP_WORDS,
    word: str = "word",
    keep_counts: bool = True,
    positive: str = "positive",
    negative: str = "negative",
) -> DataFrame:
    """The ``k`` words per group that best separate positive from negative.

    Ranked by ``|k|`` descending, ties by word ascending (code-point order);
    words seen only under other labels compete with score 0.  ``weight`` is
    ``0.5 + 1.5 * score / S``, ``S`` the largest kept score of the group
    (null when ``S`` is 0).  A group with no positive or no negative
    occurrence gives no rows.  ``rank`` numbers the kept words from 1.
    """
    group = list(group)
    counts = [c for c in matrix.columns if c not in group and c != word] if keep_counts else []
    # The totals read every count that is kept.  With the same columns on both
    # sides Spark shuffles the matrix once, so the text is split only once.
    totals = matrix.groupBy(*group).agg(
        F.sum(positive).cast(_COUNT_DECIMAL).alias("__P"),
        F.sum(negative).cast(_COUNT_DECIMAL).alias("__N"),
        F.sum(sum((F.col(c) for c in counts), F.lit(0))).alias("__all"),
    ).where((F.col("__P") > 0) & (F.col("__N") > 0) & (F.col("__all") >= 0)).drop("__all")
    if group:
        scored = join_on_keys(matrix, totals, group)
    else:
        scored = matrix.select(
            "*",
            totals.select("__P").scalar().alias("__P"),
            totals.select("__N").scalar().alias("__N"),
        ).where(F.col("__P").isNotNull())
    kstat = (
        F.col(positive).cast(_COUNT_DECIMAL) * F.col("__N")
        - F.col(negative).cast(_COUNT_DECIMAL) * F.col("__P")
    )
    scored = scored.withColumn("__k", kstat).withColumn("__absk", F.abs("__k"))
    order = Window.partitionBy(*group).orderBy(F.col("__absk").desc(), F.col(word).asc())
    top = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    score = F.col("__absk").cast("double") / (
        F.lit(2.0) * F.col("__P").cast("double") * F.col("__N").cast("double")
    )
    top = top.withColumn("score", score).withColumn(
        "sentiment", F.when(F.col("__k") >= 0, F.lit("positive")).otherwise(F.lit("negative"))
    )
    best = F.max("score").over(Window.partitionBy(*group))
    top = top.withColumn(
        "weight", F.lit(0.5) + F.lit(1.5) * F.try_divide(F.col("score"), best)
    )
    return top.select(*group, "rank", word, *counts, "sentiment", "score", "weight")


def top_words(counts: DataFrame, group: Sequence[str], k: int, word: str = "word") -> DataFrame:
    """The ``k`` most frequent words per group, ties by word ascending."""
    order = Window.partitionBy(*group).orderBy(F.col("n").desc(), F.col(word).asc())
    return (
        counts.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select(*group, "rank", word, "n")
    )


def distinctive_words(articles: DataFrame, stop_words: DataFrame, group: str, k: int = TOP_WORDS) -> DataFrame:
    """The ``k`` words per group that set it apart from all other groups.

    With ``n`` and ``m`` a word's occurrences within and outside the group, and
    ``N`` and ``M`` those of all words, words are ranked by ``n * M - m * N``
    (exact, above 0 only), ties by word; ``excess`` is that over ``N * M``.
    ``n_articles`` counts the group's articles with the word and
    ``avg_sentiment`` is their mean score.
    """
    # Sorted, the first of equal words stands for the article.
    in_order = articles.select(group, clean_score(SCORE).alias("score"), F.array_sort(words(CONTENT)).alias("words"))
    marked = F.transform(
        "words",
        lambda w, i: F.struct(w.alias("word"), ((i == 0) | (F.get("words", i - 1) != w)).alias("first")),
    )
    occurrences = remove_stop_words(in_order.select(group, "score", F.inline(marked)), stop_words)
    counts = occurrences.groupBy(group, "word").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if("first").alias("n_articles"),
        F.avg(F.when(F.col("first"), F.col("score"))).alias("avg_sentiment"),
    )
    # The totals read all counts, so that Spark shuffles them once and splits
    # the text once.
    totals = (
        counts.groupBy(group)
        .agg(F.sum("n").alias("__N"), F.sum("n_articles").alias("__a"), F.count("avg_sentiment").alias("__s"))
        .where("__a > 0 and __s >= 0")
        .select(
            group,
            F.col("__N").cast(_COUNT_DECIMAL),
            (F.sum("__N").over(Window.partitionBy()) - F.col("__N")).cast(_COUNT_DECIMAL).alias("__M"),
        )
    )
    everywhere = F.sum("n").over(Window.partitionBy("word"))
    outside = (everywhere - F.col("n")).cast(_COUNT_DECIMAL)
    scored = join_on_keys(counts.withColumn("__outside", outside), totals, [group]).withColumn(
        "__k", F.col("n").cast(_COUNT_DECIMAL) * F.col("__M") - F.col("__outside") * F.col("__N")
    )
    order = Window.partitionBy(group).orderBy(F.col("__k").desc(), F.col("word").asc())
    excess = F.col("__k").cast("double") / (F.col("__N").cast("double") * F.col("__M").cast("double"))
    return (
        scored.where("__k > 0")
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select(group, "rank", "word", "n", excess.alias("excess"), "n_articles", "avg_sentiment")
    )
