SELECT word, cnt, total_cnt
FROM (SELECT word, count(*) AS cnt FROM @all_tokens(corpus_lines) WHERE kinds = ['uncovered'] GROUP BY word)
JOIN (SELECT gram AS word, count(*) AS total_cnt FROM @grams(1) GROUP BY gram) USING (word)
