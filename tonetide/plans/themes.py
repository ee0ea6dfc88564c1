"""The themes that run through the articles, and how each theme's tone moves."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonetide.functions.dates import date_by_prefix, month_floor
from tonetide.functions.scores import clean_score
from tonetide.operators import themes
from tonetide.plans.stateful import state_folder
from tonetide.schema import DATE, ID
from tonetide.sources.articles import read_articles, read_stop_words


def article_themes(spark: SparkSession, data_dir: str, out_dir: str | None = None, n_themes: int = 10) -> DataFrame:
    """The theme of every article that has a content word.

    Writes three tables under ``out_dir``, replacing earlier ones: ``articles`` (what is
    returned, with month and score), ``leading_words`` (ten words per theme) and
    ``trend`` (articles and mean score per theme and month).  The text is split twice:
    to find the vocabulary and to store the articles' words as numbers, which the
    rounds of clustering then read.
    """
    folder = out_dir or state_folder(spark, "article_themes", data_dir)
    found = (
        read_articles(spark, data_dir)
        .select(
            ID,
            month_floor(date_by_prefix(DATE)).alias("month"),
            clean_score().alias("score"),
            themes.content_word_set(read_stop_words(spark, data_dir)).alias("words"),
        )
        .where(F.size("words") > 0)
    )
    per_word = found.select(F.explode("words").alias("word")).groupBy("word").count()
    vocabulary = [r.word for r in per_word.orderBy(F.col("count").desc(), "word").limit(themes.VOCABULARY).collect()]
    themes.number_words(found, vocabulary).write.mode("overwrite").parquet(f"{folder}/numbered")
    numbered = spark.read.parquet(f"{folder}/numbered")
    model = themes.fit_themes(numbered, vocabulary, n_themes)
    themes.with_theme(numbered, model).drop("words").write.mode("overwrite").parquet(f"{folder}/articles")
    leading = spark.createDataFrame(model.leading_words(), "theme int, rank int, word string, n_articles bigint")
    leading.write.mode("overwrite").parquet(f"{folder}/leading_words")
    articles = spark.read.parquet(f"{folder}/articles")
    trend = articles.groupBy("theme", "month").agg(F.count(F.lit(1)).alias("n_articles"), F.avg("score").alias("avg_sentiment"))
    trend.write.mode("overwrite").parquet(f"{folder}/trend")
    return articles.select(ID, "theme")
