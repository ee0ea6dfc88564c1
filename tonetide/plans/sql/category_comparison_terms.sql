WITH t AS (SELECT category_level_1, bing_sentiment, unnest(regexp_extract_all(lower(regexp_replace(replace(content, 'İ', 'i̇'), '(\p{L})Σ(\P{L}|$)', '\1ς\2', 'g')), '(?:\p{L}(?:[''’.]\p{L})*|\p{N}(?:[.,''’]\p{N})*|[\p{M}_])+')) AS word FROM news_articles),
w AS (SELECT * FROM t WHERE NOT EXISTS (SELECT 1 FROM stop_words s WHERE s.word = t.word)),
counts AS (SELECT category_level_1, bing_sentiment, word, CAST(count(*) AS BIGINT) AS n FROM w GROUP BY category_level_1, bing_sentiment, word),
mx AS (SELECT category_level_1, word,
         CAST(sum(CASE WHEN bing_sentiment = 'negative' THEN n ELSE 0 END) AS BIGINT) AS negative,
         CAST(sum(CASE WHEN bing_sentiment = 'neutral' THEN n ELSE 0 END) AS BIGINT) AS neutral,
         CAST(sum(CASE WHEN bing_sentiment = 'positive' THEN n ELSE 0 END) AS BIGINT) AS positive
  FROM counts WHERE bing_sentiment IN ('negative', 'neutral', 'positive')
  GROUP BY category_level_1, word),
totals AS (
  SELECT category_level_1, sum(positive)::HUGEINT AS P, sum(negative)::HUGEINT AS N FROM mx GROUP BY category_level_1
),
scored AS (
  SELECT m.*, t.P, t.N, m.positive::HUGEINT * t.N - m.negative::HUGEINT * t.P AS k
  FROM mx m JOIN totals t ON m.category_level_1 IS NOT DISTINCT FROM t.category_level_1
  WHERE t.P > 0 AND t.N > 0
),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY category_level_1 ORDER BY abs(k) DESC, word ASC) AS INTEGER) AS rank,
         abs(k)::DOUBLE / (2.0 * P::DOUBLE * N::DOUBLE) AS score,
         CASE WHEN k >= 0 THEN 'positive' ELSE 'negative' END AS sentiment
  FROM scored
),
kept AS (SELECT *, max(score) OVER (PARTITION BY category_level_1) AS best FROM ranked WHERE rank <= 50)
SELECT category_level_1, rank, word, sentiment, score,
       CASE WHEN best = 0 THEN NULL ELSE 0.5 + 1.5 * score / best END AS weight
FROM kept
