WITH lines AS (
    SELECT grouping(corpus) = 1 AS is_total, corpus, count(*) AS n_lines,
        count(*) FILTER (text IS NULL OR NOT regexp_matches(text, '[^\x00-\x20]')) AS blank_lines
    FROM corpus_lines GROUP BY ROLLUP (corpus)
),
words AS (
    SELECT grouping(corpus) = 1 AS is_total, corpus, sum(cnt)::BIGINT AS n_tokens, count(DISTINCT word) AS n_words
    FROM @corpus_counts() GROUP BY ROLLUP (corpus)
)
SELECT lines.*, coalesce(n_tokens, 0) AS token_total, coalesce(n_words, 0) AS vocabulary_size
FROM lines LEFT JOIN words ON lines.is_total = words.is_total AND lines.corpus IS NOT DISTINCT FROM words.corpus
