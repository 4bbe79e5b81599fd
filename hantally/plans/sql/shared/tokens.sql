-- The tokens of a table's text that are not stop words.
SELECT * FROM @all_tokens($1) ANTI JOIN @words(stop_words) USING (word)
