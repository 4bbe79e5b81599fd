WITH cells AS (
    SELECT corpus, word, cnt, (sum(cnt) OVER (PARTITION BY word) - cnt)::BIGINT AS rest_cnt,
        sum(cnt) OVER (PARTITION BY corpus) AS a, sum(cnt) OVER () - a AS b
    FROM @corpus_counts()
),
overused AS (SELECT *, (cnt + rest_cnt) / (a + b) AS p FROM cells WHERE cnt >= 5 AND cnt * b > rest_cnt * a)
SELECT corpus, word, cnt, rest_cnt,
    2 * (cnt * ln(cnt / (a * p)) + if(rest_cnt = 0, 0, rest_cnt * ln(rest_cnt / (b * p)))) AS keyness
FROM overused WHERE keyness >= 10.83
