WITH c AS (
  SELECT category_level_1, bing_sentiment, CAST(count(*) AS BIGINT) AS count
  FROM news_articles GROUP BY category_level_1, bing_sentiment
),
w AS (
  SELECT *, sum(count) OVER (PARTITION BY category_level_1) AS total,
         sum(count) OVER (PARTITION BY category_level_1 ORDER BY bing_sentiment DESC NULLS FIRST
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running
  FROM c
)
SELECT category_level_1, bing_sentiment, count,
       count::DOUBLE / total::DOUBLE AS proportion,
       (running - count)::DOUBLE / total::DOUBLE AS ymin,
       running::DOUBLE / total::DOUBLE AS ymax
FROM w
