WITH t AS (
  SELECT row_number() OVER () AS article, category_level_1 AS c,
         CASE WHEN isnan(afinn_score) THEN NULL ELSE afinn_score END AS score,
         unnest(regexp_extract_all(lower(regexp_replace(replace(content, 'İ', 'i̇'), '(\p{L})Σ(\P{L}|$)', '\1ς\2', 'g')), '(?:\p{L}(?:[''’.]\p{L})*|\p{N}(?:[.,''’]\p{N})*|[\p{M}_])+')) AS word
  FROM news_articles
),
w AS (SELECT * FROM t WHERE NOT EXISTS (SELECT 1 FROM stop_words s WHERE s.word = t.word)),
a AS (SELECT c, word, article, any_value(score) AS score, count(*) AS n FROM w GROUP BY c, word, article),
g AS (SELECT c, word, sum(n)::HUGEINT AS n, count(*) AS n_articles, avg(score) AS avg_sentiment FROM a GROUP BY c, word),
s AS (SELECT *, (sum(n) OVER (PARTITION BY word))::HUGEINT - n AS m, (sum(n) OVER (PARTITION BY c))::HUGEINT AS all_n,
             (sum(n) OVER ())::HUGEINT - (sum(n) OVER (PARTITION BY c))::HUGEINT AS all_m FROM g),
k AS (SELECT *, n * all_m - m * all_n AS k FROM s)
SELECT c AS category_level_1, row_number() OVER (PARTITION BY c ORDER BY k DESC, word)::INT AS rank, word,
       n::BIGINT AS n, k::DOUBLE / (all_n::DOUBLE * all_m::DOUBLE) AS excess, n_articles, avg_sentiment
FROM k WHERE k > 0 QUALIFY rank <= 50
