WITH occurrences AS MATERIALIZED (SELECT line_id, corpus, word FROM @tokens(corpus_lines)),
cells AS (SELECT corpus AS cell_corpus, word AS cell_word, count(*) AS n FROM occurrences GROUP BY ALL),
corpora AS (SELECT corpus, count(*) / sum(count(*)) OVER () AS token_share FROM occurrences GROUP BY corpus),
words AS (SELECT word, count(*) AS cnt, count(DISTINCT line_id) AS n_lines FROM occurrences GROUP BY word)
SELECT word, cnt, n_lines, count(n) AS n_corpora, sum(abs(coalesce(n, 0) / cnt - token_share)) / 2 AS unevenness
FROM words CROSS JOIN corpora LEFT JOIN cells ON word = cell_word AND corpus IS NOT DISTINCT FROM cell_corpus
GROUP BY ALL
