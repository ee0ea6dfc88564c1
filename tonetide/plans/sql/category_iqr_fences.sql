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
q AS (
  SELECT category_level_1, CAST(count(score) AS BIGINT) AS n_scored,
         quantile_cont(score, 0.25) AS q1, quantile_cont(score, 0.75) AS q3
  FROM b GROUP BY category_level_1
),
f AS (SELECT *, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower_bound, q3 + 1.5 * (q3 - q1) AS upper_bound FROM q),
o AS (
  SELECT f.category_level_1, count(b.score) AS n
  FROM f JOIN b ON b.category_level_1 IS NOT DISTINCT FROM f.category_level_1
  WHERE b.score < f.lower_bound OR b.score > f.upper_bound
  GROUP BY f.category_level_1
)
SELECT f.category_level_1, f.n_scored, f.q1, f.q3, f.iqr, f.lower_bound, f.upper_bound,
       CAST(coalesce(o.n, 0) AS BIGINT) AS n_outliers
FROM f LEFT JOIN o ON o.category_level_1 IS NOT DISTINCT FROM f.category_level_1
