"""Reading and writing the article feed: Parquet tables and CSV exports."""

from tonetide.sources.articles import (
    articles_path,
    read_articles,
    read_stop_words,
    require_columns,
    stop_words_path,
)

__all__ = [
    "articles_path",
    "read_articles",
    "read_stop_words",
    "require_columns",
    "stop_words_path",
]
