WITH placed AS MATERIALIZED (SELECT row_id, start_pos, start_pos + length(word) AS end_pos, word FROM @tokens(corpus_lines)),
covers AS (SELECT row_id, unnest(range(start_pos, end_pos)) AS place, end_pos, length(word) AS size FROM placed)
SELECT word, count(*) AS cnt, count(*) FILTER (NOT is_nested) AS standalone_cnt
FROM (
    SELECT word, EXISTS (
        SELECT 1 FROM covers c WHERE c.row_id = p.row_id AND c.place = p.start_pos AND c.end_pos >= p.end_pos AND c.size > length(p.word)
    ) AS is_nested
    FROM placed p
)
GROUP BY word
