WITH good AS (
    SELECT *, cnt - lag(cnt) OVER (PARTITION BY run_id ORDER BY line_no) AS step, count(*) OVER (PARTITION BY run_id, word) AS times
    FROM @listed()
)
SELECT run_id, count(*) AS n_lines, count(*) - count(cnt) AS malformed_lines, count(DISTINCT word) AS vocabulary_size,
    count(DISTINCT word) FILTER (times > 1) AS repeated_words, coalesce(sum(cnt), 0)::BIGINT AS token_total,
    CASE WHEN count(*) FILTER (step > 0) = 0 THEN 'descending' WHEN count(*) FILTER (step < 0) = 0 THEN 'ascending' ELSE 'unsorted' END AS sort_order
FROM saved_listings LEFT JOIN good USING (run_id, line_no) GROUP BY run_id
