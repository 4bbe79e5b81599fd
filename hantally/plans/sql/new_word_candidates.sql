WITH counts AS MATERIALIZED (
    SELECT gram, count(*) AS cnt, count(DISTINCT previous) AS left_variety, count(DISTINCT next) AS right_variety
    FROM @grams(4) GROUP BY gram
),
splits AS (
    SELECT *, unnest(range(1, length(gram))) AS cut FROM counts ANTI JOIN lexicon ON gram = word
    WHERE cnt >= 5 AND left_variety >= 3 AND right_variety >= 3
)
SELECT s.gram AS word, s.cnt,
    min(s.cnt * (SELECT sum(cnt) FROM counts WHERE length(gram) = 1) / (a.cnt * b.cnt)) AS cohesion,
    s.left_variety, s.right_variety
FROM splits s JOIN counts a ON a.gram = left(s.gram, cut) JOIN counts b ON b.gram = substring(s.gram, cut + 1)
GROUP BY s.gram, s.cnt, s.left_variety, s.right_variety HAVING cohesion >= 100
