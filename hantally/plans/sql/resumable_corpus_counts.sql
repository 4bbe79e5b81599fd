SELECT corpus, word, cnt FROM @corpus_counts()
