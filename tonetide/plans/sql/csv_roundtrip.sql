SELECT id, date, source, url, title, content, category_level_1, category_level_2,
       CASE WHEN isnan(afinn_score) THEN NULL ELSE afinn_score END AS afinn_score,
       bing_sentiment, lang, ingested_at
FROM news_articles
