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
periods(period, lo, hi) AS (
  VALUES ('jan_2019', DATE '2019-01-01', DATE '2019-01-31'), ('dec_2019', DATE '2019-12-01', DATE '2019-12-31')
),
sliced AS (
  SELECT p.period, b.* FROM b JOIN periods p ON b.day BETWEEN p.lo AND p.hi
)
SELECT period, category_level_1, bing_sentiment, CAST(count(*) AS BIGINT) AS count,
       count(*)::DOUBLE / sum(count(*)) OVER (PARTITION BY period, category_level_1)::DOUBLE AS proportion
FROM sliced GROUP BY period, category_level_1, bing_sentiment
