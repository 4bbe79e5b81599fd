SELECT word, count(line_id) AS cnt, count(DISTINCT line_id) AS n_lines, max(published_at)::DATE AS last_day
FROM @entries(lexicon)
LEFT JOIN (SELECT * FROM @all_tokens(corpus_lines) WHERE list_contains(kinds, 'lexicon')) USING (word)
GROUP BY word
