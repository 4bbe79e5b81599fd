SELECT word, cnt FROM @counts(corpus_lines)
