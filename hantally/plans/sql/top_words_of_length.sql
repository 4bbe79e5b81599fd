SELECT word, cnt, row_number() OVER (ORDER BY cnt DESC, word) AS rank_no, count(*) OVER () AS vocabulary_size
FROM @counts(corpus_lines) WHERE length(word) = 2 QUALIFY rank_no <= 50
