WITH all_items AS MATERIALIZED (SELECT DISTINCT line_id, word FROM @tokens(corpus_lines) WHERE length(word) > 1),
baskets AS (SELECT count(DISTINCT line_id) AS n, greatest(5, n / 1000) AS needed FROM all_items),
items AS MATERIALIZED (SELECT * FROM all_items QUALIFY count(*) OVER (PARTITION BY word) >= (SELECT needed FROM baskets)),
pairs AS MATERIALIZED (
    SELECT line_id, a.word AS word_a, b.word AS word_b FROM items a JOIN items b USING (line_id)
    WHERE a.word < b.word AND NOT contains(a.word, b.word) AND NOT contains(b.word, a.word)
    QUALIFY count(*) OVER (PARTITION BY a.word, b.word) >= (SELECT needed FROM baskets)
),
word_sets AS (
    SELECT word_a, word_b, '' AS word_c FROM pairs
    UNION ALL
    SELECT word_a, p.word_b, q.word_b FROM pairs p JOIN pairs q USING (line_id, word_a)
    WHERE p.word_b < q.word_b AND NOT contains(p.word_b, q.word_b) AND NOT contains(q.word_b, p.word_b)
)
SELECT word_a, word_b, word_c, count(*) AS n_lines, count(*) / (SELECT n FROM baskets) AS support
FROM word_sets GROUP BY word_a, word_b, word_c HAVING count(*) >= (SELECT needed FROM baskets)
