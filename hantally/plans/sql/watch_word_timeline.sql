WITH daily AS MATERIALIZED @daily_counts(corpus_lines),
days AS (
    SELECT unnest(generate_series(min(published_at)::DATE, max(published_at)::DATE, INTERVAL 1 DAY))::DATE AS pub_day FROM corpus_lines
),
filled AS (
    SELECT word, pub_day, coalesce(cnt, 0) AS cnt FROM @words(watch_words) CROSS JOIN days LEFT JOIN daily USING (word, pub_day)
)
SELECT word, pub_day, cnt, 1000000 * cnt / total AS per_million,
    (sum(cnt) OVER (PARTITION BY word ORDER BY pub_day ROWS 6 PRECEDING))::BIGINT AS week_cnt
FROM filled LEFT JOIN (SELECT pub_day, sum(cnt) AS total FROM daily GROUP BY pub_day) USING (pub_day)
