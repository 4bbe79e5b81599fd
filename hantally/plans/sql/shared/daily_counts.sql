-- The frequency table of each publication day.
SELECT published_at::DATE AS pub_day, word, count(*) AS cnt
FROM @tokens($1) WHERE published_at IS NOT NULL GROUP BY ALL
