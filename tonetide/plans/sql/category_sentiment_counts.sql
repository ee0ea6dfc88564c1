SELECT category_level_1, bing_sentiment, CAST(count(*) AS BIGINT) AS count
FROM news_articles GROUP BY category_level_1, bing_sentiment
