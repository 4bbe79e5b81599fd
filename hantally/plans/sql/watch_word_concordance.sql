SELECT DISTINCT line_id, start_pos, word,
    right(left(folded, start_pos - 1), 10) AS left_text, substring(folded, start_pos + length(word), 10) AS right_text
FROM @tokens(corpus_lines) SEMI JOIN @words(watch_words) USING (word)
