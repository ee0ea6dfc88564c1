"""tonetide: sentiment-trend analytics over scored news articles, built on Spark.

The library turns a feed of news articles that already carry a lexicon
sentiment score (``afinn_score``) and a sentiment label (``bing_sentiment``)
into chart-ready tables: category-by-month heatmaps, label mixes, daily and
monthly trends, exact summary statistics, interquartile-range outliers and the
words that best separate positive from negative articles.

Every operator is a lazy ``DataFrame -> DataFrame`` function written with the
built-in Spark SQL functions, so Catalyst prunes columns, pushes filters into
the Parquet scan and keeps the work inside whole-stage code generation.
"""

__version__ = "0.1.0"
