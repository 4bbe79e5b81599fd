WITH daily AS MATERIALIZED @daily_counts(corpus_lines),
compared AS (
    SELECT today.pub_day, today.word, today.cnt, coalesce(sum(earlier.cnt), 0)::BIGINT AS prior_cnt
    FROM daily today LEFT JOIN daily earlier ON today.word = earlier.word AND today.pub_day - earlier.pub_day BETWEEN 1 AND 7
    GROUP BY ALL
),
rising AS (SELECT *, 7 * cnt / (prior_cnt + 1) AS lift FROM compared WHERE cnt >= 5 AND 7 * cnt >= 3 * (prior_cnt + 1))
SELECT pub_day, row_number() OVER (PARTITION BY pub_day ORDER BY lift DESC, word) AS rank_no, word, cnt, prior_cnt, lift
FROM rising QUALIFY rank_no <= 50
