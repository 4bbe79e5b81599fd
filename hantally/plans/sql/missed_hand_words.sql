WITH cuts AS (
    SELECT DISTINCT line_id, cut
    FROM (SELECT line_id, unnest(word_ends) AS cut FROM line_labels)
    WHERE cut > 0
), pieces AS (
    SELECT line_id, lag(cut, 1, 0) OVER (PARTITION BY line_id ORDER BY cut) + 1 AS start_pos, cut FROM cuts
), lines AS (
    SELECT DISTINCT * REPLACE (replace(text, 'İ', '_') AS text) FROM corpus_lines
), hand_words AS (
    SELECT line_id, start_pos, substr(text, start_pos, cut - start_pos + 1) AS word FROM pieces JOIN lines USING (line_id)
), found AS (
    SELECT line_id, start_pos, word, true AS is_found FROM @tokens(lines)
)
SELECT word, count(*) AS cnt, count(*) - count(is_found) AS missed_cnt
FROM hand_words LEFT JOIN found USING (line_id, start_pos, word)
WHERE regexp_full_match(word, '[一-鿿]{2,}')
GROUP BY word
HAVING missed_cnt > 0
