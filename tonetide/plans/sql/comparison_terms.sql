-- a: the article feed with both date rules applied and NaN scores as NULL
WITH a AS (
  SELECT *,
         CASE WHEN regexp_matches(date, '^(\d{4})[-/](\d{1,2})[-/](\d{1,2})') THEN TRY_CAST(
             regexp_extract(date, '^(\d{4})[-/](\d{1,2})[-/](\d{1,2})', 1) || '-' ||
             lpad(regexp_extract(date, '^(\d{4})[-/](\d{1,2})[-/](\d{1,2})', 2), 2, '0') || '-' ||
             lpad(regexp_extract(date, '^(\d{4})[-/](\d{1,2})[-/](\d{1,2})', 3), 2, '0') AS DATE) END AS date_p,
         CASE WHEN regexp_matches(date, '^\s*(\d{4})\D?(\d{1,2})\D?(\d{1,2})\s*$') THEN TRY_CAST(
             regexp_extract(date, '^\s*(\d{4})\D?(\d{1,2})\D?(\d{1,2})\s*$', 1) || '-' ||
             lpad(regexp_extract(date, '^\s*(\d{4})\D?(\d{1,2})\D?(\d{1,2})\s*$', 2), 2, '0') || '-' ||
             lpad(regexp_extract(date, '^\s*(\d{4})\D?(\d{1,2})\D?(\d{1,2})\s*$', 3), 2, '0') AS DATE) END AS date_y,
         CASE WHEN isnan(afinn_score) THEN NULL ELSE afinn_score END AS score
  FROM news_articles
),
b AS (
  SELECT *,
         CAST(date_trunc('month', date_p) AS DATE) AS month_p,
         CAST(date_trunc('month', date_y) AS DATE) AS month_y,
         COALESCE(date_p, date_y) AS day,
         CAST(date_trunc('month', COALESCE(date_p, date_y)) AS DATE) AS month_d
  FROM a
),
jan AS (SELECT * FROM b WHERE day BETWEEN DATE '2019-01-01' AND DATE '2019-01-31'),
t AS (SELECT bing_sentiment, unnest(regexp_extract_all(lower(regexp_replace(replace(content, 'İ', 'i̇'), '(\p{L})Σ(\P{L}|$)', '\1ς\2', 'g')), '(?:\p{L}(?:[''’.]\p{L})*|\p{N}(?:[.,''’]\p{N})*|[\p{M}_])+')) AS word FROM jan),
w AS (SELECT * FROM t WHERE NOT EXISTS (SELECT 1 FROM stop_words s WHERE s.word = t.word)),
counts AS (SELECT bing_sentiment, word, CAST(count(*) AS BIGINT) AS n FROM w GROUP BY bing_sentiment, word),
mx AS (SELECT word,
         CAST(sum(CASE WHEN bing_sentiment = 'negative' THEN n ELSE 0 END) AS BIGINT) AS negative,
         CAST(sum(CASE WHEN bing_sentiment = 'neutral' THEN n ELSE 0 END) AS BIGINT) AS neutral,
         CAST(sum(CASE WHEN bing_sentiment = 'positive' THEN n ELSE 0 END) AS BIGINT) AS positive
  FROM counts WHERE bing_sentiment IN ('negative', 'neutral', 'positive')
  GROUP BY word),
totals AS (
  SELECT sum(positive)::HUGEINT AS P, sum(negative)::HUGEINT AS N FROM mx 
),
scored AS (
  SELECT m.*, t.P, t.N, m.positive::HUGEINT * t.N - m.negative::HUGEINT * t.P AS k
  FROM mx m JOIN totals t ON TRUE
  WHERE t.P > 0 AND t.N > 0
),
ranked AS (
  SELECT *, CAST(row_number() OVER (ORDER BY abs(k) DESC, word ASC) AS INTEGER) AS rank,
         abs(k)::DOUBLE / (2.0 * P::DOUBLE * N::DOUBLE) AS score,
         CASE WHEN k >= 0 THEN 'positive' ELSE 'negative' END AS sentiment
  FROM scored
),
kept AS (SELECT *, max(score) OVER () AS best FROM ranked WHERE rank <= 50)
SELECT word, negative, neutral, positive, sentiment, score,
       CASE WHEN best = 0 THEN NULL ELSE 0.5 + 1.5 * score / best END AS weight
FROM kept
