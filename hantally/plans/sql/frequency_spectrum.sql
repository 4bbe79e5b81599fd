SELECT cnt, n_words, (sum(n_words) OVER falling)::BIGINT AS words_kept, (sum(n_words * cnt) OVER falling)::BIGINT AS tokens_kept
FROM (SELECT cnt, count(*) AS n_words FROM @counts(corpus_lines) GROUP BY cnt)
WINDOW falling AS (ORDER BY cnt DESC)
