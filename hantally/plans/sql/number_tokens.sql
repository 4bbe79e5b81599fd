SELECT word, count(*) AS cnt FROM @all_tokens(corpus_lines) WHERE list_contains(kinds, 'number') GROUP BY word
