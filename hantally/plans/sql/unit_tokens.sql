SELECT word,
    count(*) FILTER (list_contains(kinds, 'after_digit')) AS after_digit,
    count(*) FILTER (list_contains(kinds, 'after_numeral')) AS after_numeral,
    count(*) AS cnt
FROM @all_tokens(corpus_lines) WHERE list_has_any(kinds, ['after_digit', 'after_numeral']) GROUP BY word
