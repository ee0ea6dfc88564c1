WITH t AS (SELECT bing_sentiment, unnest(regexp_extract_all(lower(regexp_replace(replace(content, 'İ', 'i̇'), '(\p{L})Σ(\P{L}|$)', '\1ς\2', 'g')), '(?:\p{L}(?:[''’.]\p{L})*|\p{N}(?:[.,''’]\p{N})*|[\p{M}_])+')) AS word FROM news_articles),
w AS (SELECT * FROM t WHERE NOT EXISTS (SELECT 1 FROM stop_words s WHERE s.word = t.word)),
counts AS (SELECT bing_sentiment, word, CAST(count(*) AS BIGINT) AS n FROM w GROUP BY bing_sentiment, word),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY bing_sentiment ORDER BY n DESC, word ASC) AS INTEGER) AS rank FROM counts)
SELECT bing_sentiment, rank, word, n FROM r WHERE rank <= 20
