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
o AS (SELECT source, category_level_1 AS c, month_p AS m, count(score) AS n, sum(score) AS s FROM b GROUP BY ALL),
p AS (SELECT o.source, o.c, o.m, sum(x.s) / sum(x.n) AS peer
      FROM o JOIN o x ON x.c IS NOT DISTINCT FROM o.c AND x.m IS NOT DISTINCT FROM o.m
                     AND x.source IS DISTINCT FROM o.source AND x.n > 0
      GROUP BY ALL),
r AS (SELECT b.source, b.score, p.peer
      FROM b LEFT JOIN p ON p.source IS NOT DISTINCT FROM b.source AND p.c IS NOT DISTINCT FROM b.category_level_1
                        AND p.m IS NOT DISTINCT FROM b.month_p)
SELECT source, count(score) AS n_scored, count(score) FILTER (peer IS NOT NULL) AS n_compared,
       avg(score) FILTER (peer IS NOT NULL) AS mean_score,
       avg(peer) FILTER (score IS NOT NULL) AS peer_mean, mean_score - peer_mean AS bias
FROM r GROUP BY source
