-- The entries of a word list that can match.
SELECT word FROM @words($1)
WHERE regexp_full_match(word, '[一-鿿〇a-zß-öø-ɏ0-9]+') AND regexp_matches(word, '[一-鿿〇]')
