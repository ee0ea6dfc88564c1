"""DataFrame -> DataFrame operators of the sentiment-trend analysis."""
