"""Jobs over the words of the articles.

Only ``id``, the label, the category or date needed for grouping, and the
content are read; the period filter is applied before tokenising so only the
period's text is split.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonetide.functions.dates import month_floor, publication_day
from tonetide.operators import periods, phrases, predictions, terms
from tonetide.schema import CATEGORY, CONTENT, DATE, ID, LABEL, SOURCE
from tonetide.sources.articles import read_articles, read_stop_words
from tonetide.sources.store import MONTH, PUB_DATE, read_article_store

TOP_WORDS_PER_LABEL = 20


def _content_words(spark: SparkSession, data_dir: str, df: DataFrame, keep) -> DataFrame:
    return terms.remove_stop_words(terms.tokens(df, keep=keep), read_stop_words(spark, data_dir))


def _period_words(spark: SparkSession, data_dir: str, only: str | None = None) -> DataFrame:
    chosen = [p for p in periods.DEFAULT_PERIODS if only is None or p[0] == only]
    sliced = periods.period_slice(read_articles(spark, data_dir).select(DATE, LABEL, CONTENT), chosen)
    return _content_words(spark, data_dir, sliced, ["period", LABEL])


def article_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every word occurrence of every article, lower-cased."""
    return terms.tokens(read_articles(spark, data_dir), keep=[ID, LABEL])


def content_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word occurrences with stop words removed."""
    return _content_words(spark, data_dir, read_articles(spark, data_dir), [ID, LABEL])


def word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """January 2019 content-word counts per label, most frequent first."""
    counts = terms.word_counts(_period_words(spark, data_dir, "jan_2019"), [LABEL])
    return counts.orderBy(F.col("n").desc(), F.col(LABEL).asc(), F.col("word").asc())


def term_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """January 2019 word-by-label count matrix."""
    return terms.label_matrix(_period_words(spark, data_dir, "jan_2019"))


def comparison_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 words that best separate positive from negative in January 2019."""
    return terms.comparison_terms(term_matrix(spark, data_dir)).drop("rank")


def comparison_by_period(sliced: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Comparison words of each period of ``sliced`` (rows with ``period``,
    the label and the content), every period scored independently."""
    words_df = terms.remove_stop_words(terms.tokens(sliced, keep=["period", LABEL]), stop_words)
    matrix = terms.label_matrix(words_df, group=["period"])
    return terms.comparison_terms(matrix, group=["period"]).drop("rank")


def period_comparison(
    spark: SparkSession, data_dir: str, chosen: Sequence[tuple[str, str, str]] = periods.DEFAULT_PERIODS
) -> DataFrame:
    """Comparison words of each period, computed independently: January and
    December 2019 unless ``chosen`` names others as (name, first day, last
    day)."""
    sliced = periods.period_slice(read_articles(spark, data_dir).select(DATE, LABEL, CONTENT), chosen)
    return comparison_by_period(sliced, read_stop_words(spark, data_dir))


def stored_period_comparison(
    spark: SparkSession,
    store_dir: str,
    data_dir: str,
    chosen: Sequence[tuple[str, str, str]] = periods.DEFAULT_PERIODS,
) -> DataFrame:
    """:func:`period_comparison` over an article store written by
    ``build_article_store``: the publication day is read, not parsed, and
    only the month folders the periods touch are listed and read.  Stop
    words come from ``data_dir``."""
    store = read_article_store(spark, store_dir).select(PUB_DATE, MONTH, LABEL, CONTENT)
    sliced = periods.stored_period_slice(store, chosen)
    return comparison_by_period(sliced, read_stop_words(spark, data_dir))


def monthly_comparison_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comparison words of every calendar month, each month independent."""
    df = (
        read_articles(spark, data_dir)
        .select(month_floor(publication_day(DATE)).alias("month"), LABEL, CONTENT)
        .where(F.col("month").isNotNull())
    )
    matrix = terms.label_matrix(_content_words(spark, data_dir, df, ["month", LABEL]), group=["month"])
    return terms.comparison_terms(matrix, group=["month"], keep_counts=False)


def category_comparison_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comparison words within each news category, over all dates."""
    df = read_articles(spark, data_dir)
    matrix = terms.label_matrix(_content_words(spark, data_dir, df, [CATEGORY, LABEL]), group=[CATEGORY])
    return terms.comparison_terms(matrix, group=[CATEGORY], keep_counts=False)


def outlet_comparison_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comparison words within each outlet (``source``), over all dates.

    As :func:`category_comparison_terms` with outlets as the groups (exact
    text, null its own outlet).  One outlet may carry a large share of the
    feed: its words are counted inside each task first, and its top 50 are
    cut per task before the final shuffle, so it never gathers its whole
    vocabulary in one task.
    """
    df = read_articles(spark, data_dir)
    matrix = terms.label_matrix(_content_words(spark, data_dir, df, [SOURCE, LABEL]), group=[SOURCE])
    return terms.comparison_terms(matrix, group=[SOURCE], keep_counts=False)


def top_words_per_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 most frequent content words under each label."""
    df = read_articles(spark, data_dir)
    counts = terms.word_counts(_content_words(spark, data_dir, df, [LABEL]), [LABEL])
    return terms.top_words(counts, [LABEL], TOP_WORDS_PER_LABEL)


def category_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 words that set each news category apart from all others, with the
    sentiment of the articles that use them."""
    return terms.distinctive_words(read_articles(spark, data_dir), read_stop_words(spark, data_dir), CATEGORY)


def recurring_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phrases of two to five words that recur across articles, with the sentiment of
    the articles that use them."""
    return phrases.recurring_phrases(read_articles(spark, data_dir), read_stop_words(spark, data_dir))


def predict_sentiment_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """A sentiment label for every article: its own, or else one learned from
    the text of labelled articles."""
    return predictions.predict_labels(read_articles(spark, data_dir)).select(ID, LABEL, "predicted", "label")
