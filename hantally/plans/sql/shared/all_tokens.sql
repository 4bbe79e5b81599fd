-- Every token of a table's text, stop words included, with the table's other columns.
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, * EXCLUDE (text), @normalized(text) AS folded FROM $1
),
known AS MATERIALIZED (
    SELECT word, true AS in_lexicon FROM @entries(lexicon)
    UNION ALL
    SELECT word, false FROM @entries(unit_words)
),
places AS MATERIALIZED (
    SELECT row_id, unnest(range(1, length(folded) + 1)) AS start_pos, unnest(string_split(folded, '')) AS letter
    FROM texts WHERE folded != ''
),
surroundings AS (
    SELECT row_id, start_pos,
        lag(letter, 1, '') OVER in_text AS previous,
        string_agg(letter, '') OVER (
            in_text ROWS BETWEEN CURRENT ROW AND (SELECT coalesce(max(length(word)), 0) FROM known) FOLLOWING
        ) AS ahead
    FROM places
    WINDOW in_text AS (PARTITION BY row_id ORDER BY start_pos)
),
substrings AS (
    SELECT row_id, start_pos, previous, left(ahead, size) AS word
    FROM surroundings, (SELECT DISTINCT length(word) AS size FROM known)
    WHERE length(ahead) >= size
),
patterns(kind, pattern) AS (VALUES
    ('letters', '[a-zß-öø-ɏ]+'),
    ('number', '[0-9]+(?:[.,][0-9]+)*'),
    ('compound', '[a-zß-öø-ɏ0-9][a-zß-öø-ɏ0-9.&+-]*'),
    ('numeral', '[零〇一二两三四五六七八九十百千万亿]+')
),
match_lists AS (
    SELECT row_id, kind, regexp_extract_all(folded, pattern) AS words, regexp_split_to_array(folded, pattern) AS gaps
    FROM texts, patterns
),
matches AS MATERIALIZED (
    SELECT row_id, kind, word,
        sum(length(gap || word)) OVER (PARTITION BY row_id, kind ORDER BY n) - length(word) + 1 AS start_pos
    FROM (SELECT row_id, kind, unnest(words) AS word, unnest(gaps) AS gap, generate_subscripts(words, 1) AS n FROM match_lists)
    WHERE word IS NOT NULL
),
number_pieces AS (
    SELECT row_id, piece AS word,
        start_pos + sum(length(piece) + 1) OVER (PARTITION BY row_id, start_pos ORDER BY n) - length(piece) - 1 AS piece_pos
    FROM (
        SELECT row_id, start_pos, unnest(string_split(word, ',')) AS piece, generate_subscripts(string_split(word, ','), 1) AS n
        FROM matches WHERE kind = 'number' AND contains(word, ',')
    )
),
spans AS MATERIALIZED (
    SELECT row_id, start_pos, word, list(kind) AS kinds
    FROM (
        SELECT row_id, start_pos, word,
            CASE WHEN in_lexicon THEN 'lexicon' WHEN previous BETWEEN '0' AND '9' THEN 'after_digit' ELSE 'after_numeral' END AS kind
        FROM substrings JOIN known USING (word)
        WHERE in_lexicon OR regexp_matches(previous, '[0-9零〇一二两三四五六七八九十百千万亿]')
        UNION ALL
        SELECT row_id, start_pos, word, kind FROM matches WHERE kind = 'numeral'
    )
    GROUP BY ALL
),
covered AS (
    SELECT row_id, unnest(range(start_pos::BIGINT, start_pos::BIGINT + length(word))) AS start_pos FROM spans
),
found AS (
    SELECT row_id, start_pos, word, kinds FROM spans
    UNION ALL
    SELECT row_id, start_pos, letter, ['uncovered'] FROM places ANTI JOIN covered USING (row_id, start_pos)
    WHERE regexp_matches(letter, '[一-鿿]')
    UNION ALL
    SELECT row_id, start_pos, word, [kind] FROM matches
    WHERE kind IN ('letters', 'number')
        OR kind = 'compound' AND NOT regexp_full_match(word, '[a-zß-öø-ɏ]+|[0-9]+(?:[.][0-9]+)*')
    UNION ALL
    SELECT row_id, piece_pos, word, ['number'] FROM number_pieces
)
SELECT texts.*, start_pos::INTEGER AS start_pos, word, kinds FROM found JOIN texts USING (row_id)
