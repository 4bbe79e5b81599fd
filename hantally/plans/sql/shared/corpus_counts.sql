-- The frequency table of each corpus.
SELECT corpus, word, count(*) AS cnt FROM @tokens(corpus_lines) GROUP BY ALL
