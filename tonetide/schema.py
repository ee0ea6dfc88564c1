"""Column names and types of the article feed."""

from __future__ import annotations

from pyspark.sql import types as T

ID = "id"
DATE = "date"
CATEGORY = "category_level_1"
SOURCE = "source"
CONTENT = "content"
SCORE = "afinn_score"
LABEL = "bing_sentiment"
INGESTED_AT = "ingested_at"
TITLE = "title"

# The twelve columns of a delivered article record, in feed order.
ARTICLE_COLUMNS = [
    "id",
    "date",
    "source",
    "url",
    "title",
    "content",
    "category_level_1",
    "category_level_2",
    "afinn_score",
    "bing_sentiment",
    "lang",
    "ingested_at",
]

ARTICLE_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("date", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("content", T.StringType()),
        T.StructField("category_level_1", T.StringType()),
        T.StructField("category_level_2", T.StringType()),
        T.StructField("afinn_score", T.DoubleType()),
        T.StructField("bing_sentiment", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

# Columns the analyses cannot run without; others pass through untouched.
REQUIRED_COLUMNS = [ID, DATE, CATEGORY, CONTENT, SCORE, LABEL]

# Sentiment labels in the order the term matrix lays them out.
LABELS = ["negative", "neutral", "positive"]
