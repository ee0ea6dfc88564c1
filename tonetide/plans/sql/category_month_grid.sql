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
s AS (SELECT unnest(generate_series(min(month_p)::TIMESTAMP, max(month_p)::TIMESTAMP, INTERVAL 1 MONTH)) AS m FROM b),
months AS (SELECT CAST(m AS DATE) AS month FROM s WHERE m IS NOT NULL),
cats AS (SELECT DISTINCT category_level_1 FROM b),
cells AS (SELECT category_level_1, month_p, count(*) AS n, avg(score) AS av FROM b WHERE month_p IS NOT NULL GROUP BY category_level_1, month_p)
SELECT c.category_level_1, m.month, CAST(coalesce(x.n, 0) AS BIGINT) AS n_articles, x.av AS avg_sentiment
FROM cats c CROSS JOIN months m
LEFT JOIN cells x ON x.category_level_1 IS NOT DISTINCT FROM c.category_level_1 AND x.month_p = m.month
