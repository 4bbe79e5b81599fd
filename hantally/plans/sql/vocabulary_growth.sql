WITH days AS (
    SELECT pub_day, sum(cnt)::BIGINT AS token_total, count(*) AS day_vocabulary, count(*) FILTER (nth_day = 1) AS new_words
    FROM (SELECT *, row_number() OVER (PARTITION BY word ORDER BY pub_day) AS nth_day FROM @daily_counts(corpus_lines))
    GROUP BY pub_day
)
SELECT *, (sum(token_total) OVER so_far)::BIGINT AS tokens_so_far, (sum(new_words) OVER so_far)::BIGINT AS vocabulary_so_far
FROM days WINDOW so_far AS (ORDER BY pub_day)
