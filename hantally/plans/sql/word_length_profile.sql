SELECT CASE WHEN regexp_full_match(word, '[一-鿿〇]+') THEN 'han' WHEN regexp_matches(word, '[一-鿿〇]') THEN 'mixed' ELSE 'alphanumeric' END AS script,
    length(word)::INTEGER AS word_length, count(*) AS vocabulary_size, sum(cnt)::BIGINT AS token_total,
    first(word ORDER BY cnt DESC, word) AS top_word
FROM @counts(corpus_lines) GROUP BY ALL
