WITH placed AS MATERIALIZED (SELECT row_id, start_pos, word FROM @tokens(corpus_lines) WHERE length(word) > 1),
pairs AS (
    SELECT a.word AS left_word, b.word AS right_word, count(*) AS cnt
    FROM placed a JOIN placed b ON a.row_id = b.row_id AND b.start_pos = a.start_pos + length(a.word) GROUP BY ALL
)
SELECT *, cnt * sum(cnt) OVER () / (sum(cnt) OVER (PARTITION BY left_word) * sum(cnt) OVER (PARTITION BY right_word)) AS lift
FROM pairs QUALIFY cnt >= 5
