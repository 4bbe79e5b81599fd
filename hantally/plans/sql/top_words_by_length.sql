SELECT size::INTEGER AS word_length, row_number() OVER (PARTITION BY size ORDER BY cnt DESC, word) AS rank_no, word, cnt
FROM @counts(corpus_lines) JOIN range(8) AS sizes(size) ON size IN (0, length(word))
QUALIFY rank_no <= 50
