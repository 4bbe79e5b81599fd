SELECT row_number() OVER (ORDER BY cnt, word) AS rank_no, word, cnt FROM @counts(corpus_lines)
