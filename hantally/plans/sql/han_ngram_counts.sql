SELECT length(gram)::INTEGER AS gram_length, row_number() OVER (PARTITION BY length(gram) ORDER BY cnt DESC, gram) AS rank_no, gram, cnt
FROM (SELECT gram, count(*) AS cnt FROM @grams(4) GROUP BY gram) QUALIFY rank_no <= 1000
