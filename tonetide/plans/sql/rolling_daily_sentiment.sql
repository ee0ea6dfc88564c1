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
d AS (
  SELECT date_y AS date, count(*) AS n_articles, count(score) AS n_scored, sum(score) AS score_sum
  FROM b WHERE date_y IS NOT NULL GROUP BY date_y
)
SELECT date,
       n_articles,
       CASE WHEN n_scored > 0 THEN score_sum / n_scored END AS avg_afinn,
       CAST(sum(n_scored) OVER w AS BIGINT) AS n_scored_7d,
       CASE WHEN sum(n_scored) OVER w > 0 THEN sum(score_sum) OVER w / sum(n_scored) OVER w END AS avg_afinn_7d
FROM d
WINDOW w AS (ORDER BY date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
