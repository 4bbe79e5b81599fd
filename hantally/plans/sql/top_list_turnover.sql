WITH lists AS (
    SELECT pub_day, word, row_number() OVER (PARTITION BY pub_day ORDER BY cnt DESC, word) AS rank_no
    FROM @daily_counts(corpus_lines)
    QUALIFY rank_no <= 50
), days AS (
    SELECT pub_day, lag(pub_day) OVER (ORDER BY pub_day) AS previous_day
    FROM (SELECT DISTINCT pub_day FROM lists)
    QUALIFY previous_day IS NOT NULL
), earlier AS (
    SELECT days.*, word, rank_no AS rank_before FROM days JOIN lists ON lists.pub_day = previous_day
), later AS (
    SELECT days.*, word, rank_no AS rank_after FROM days JOIN lists USING (pub_day)
)
SELECT pub_day, previous_day, word, rank_before, rank_after
FROM earlier FULL JOIN later USING (pub_day, previous_day, word)
WHERE rank_before IS NULL OR rank_after IS NULL
