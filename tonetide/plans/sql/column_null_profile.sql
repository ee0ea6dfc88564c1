SELECT 'id' AS column_name, CAST(count(*) FILTER (WHERE id IS NOT NULL) AS BIGINT) AS non_null, CAST(count(*) FILTER (WHERE id IS NULL) AS BIGINT) AS nulls FROM news_articles
UNION ALL
SELECT 'date' AS column_name, CAST(count(*) FILTER (WHERE date IS NOT NULL) AS BIGINT) AS non_null, CAST(count(*) FILTER (WHERE date IS NULL) AS BIGINT) AS nulls FROM news_articles
UNION ALL
SELECT 'source' AS column_name, CAST(count(*) FILTER (WHERE source IS NOT NULL) AS BIGINT) AS non_null, CAST(count(*) FILTER (WHERE source IS NULL) AS BIGINT) AS nulls FROM news_articles
UNION ALL
SELECT 'url' AS column_name, CAST(count(*) FILTER (WHERE url IS NOT NULL) AS BIGINT) AS non_null, CAST(count(*) FILTER (WHERE url IS NULL) AS BIGINT) AS nulls FROM news_articles
UNION ALL
SELECT 'title' AS column_name, CAST(count(*) FILTER (WHERE title IS NOT NULL) AS BIGINT) AS non_null, CAST(count(*) FILTER (WHERE title IS NULL) AS BIGINT) AS nulls FROM news_articles
UNION ALL
SELECT 'content' AS column_name, CAST(count(*) FILTER (WHERE content IS NOT NULL) AS BIGINT) AS non_null, CAST(count(*) FILTER (WHERE content IS NULL) AS BIGINT) AS nulls FROM news_articles
UNION ALL
SELECT 'category_level_1' AS column_name, CAST(count(*) FILTER (WHERE category_level_1 IS NOT NULL) AS BIGINT) AS non_null, CAST(count(*) FILTER (WHERE category_level_1 IS NULL) AS BIGINT) AS nulls FROM news_articles
UNION ALL
SELECT 'category_level_2' AS column_name, CAST(count(*) FILTER (WHERE category_level_2 IS NOT NULL) AS BIGINT) AS non_null, CAST(count(*) FILTER (WHERE category_level_2 IS NULL) AS BIGINT) AS nulls FROM news_articles
UNION ALL
SELECT 'afinn_score' AS column_name, CAST(count(*) FILTER (WHERE afinn_score IS NOT NULL AND NOT isnan(afinn_score)) AS BIGINT) AS non_null, CAST(count(*) FILTER (WHERE afinn_score IS NULL OR isnan(afinn_score)) AS BIGINT) AS nulls FROM news_articles
UNION ALL
SELECT 'bing_sentiment' AS column_name, CAST(count(*) FILTER (WHERE bing_sentiment IS NOT NULL) AS BIGINT) AS non_null, CAST(count(*) FILTER (WHERE bing_sentiment IS NULL) AS BIGINT) AS nulls FROM news_articles
UNION ALL
SELECT 'lang' AS column_name, CAST(count(*) FILTER (WHERE lang IS NOT NULL) AS BIGINT) AS non_null, CAST(count(*) FILTER (WHERE lang IS NULL) AS BIGINT) AS nulls FROM news_articles
UNION ALL
SELECT 'ingested_at' AS column_name, CAST(count(*) FILTER (WHERE ingested_at IS NOT NULL) AS BIGINT) AS non_null, CAST(count(*) FILTER (WHERE ingested_at IS NULL) AS BIGINT) AS nulls FROM news_articles
