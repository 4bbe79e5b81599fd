SELECT word, earlier.cnt AS initial_cnt, coalesce(earlier.cnt, 0) + coalesce(loaded.cnt, 0) AS cnt
FROM @merged_partials() earlier FULL JOIN @counts(corpus_lines) loaded USING (word)
