WITH ranked AS (
    SELECT word, row_number() OVER falling AS place, sum(cnt) OVER falling AS covered, sum(cnt) OVER () AS total
    FROM @counts(corpus_lines) WINDOW falling AS (ORDER BY cnt DESC, word)
)
SELECT pct::INTEGER AS pct, min(place) AS n_words, min(covered)::BIGINT AS covered_cnt, arg_min(word, place) AS last_word
FROM ranked JOIN range(1, 101) AS percentages(pct) ON covered * 100 >= pct * total GROUP BY ALL
