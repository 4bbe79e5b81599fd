WITH frequent AS MATERIALIZED (SELECT gram, count(*) AS cnt FROM @grams(16) WHERE length(gram) >= 5 GROUP BY gram HAVING cnt >= 10)
SELECT gram AS phrase, cnt, EXISTS (SELECT 1 FROM lexicon WHERE word = gram) AS in_lexicon
FROM frequent short
WHERE NOT EXISTS (SELECT 1 FROM frequent long WHERE long.cnt = short.cnt AND long.gram != short.gram AND contains(long.gram, short.gram))
