WITH characters AS (
    SELECT corpus, row_id, kinds, unnest(range(start_pos, start_pos + length(word))) AS place, unnest(string_split(word, '')) AS letter
    FROM @all_tokens(corpus_lines)
),
classed AS (
    SELECT corpus AS source, row_id, place, bool_or(list_contains(kinds, 'lexicon')) AS in_lexicon, bool_or(kinds = ['uncovered']) AS alone
    FROM characters WHERE regexp_matches(letter, '[一-鿿]') GROUP BY ALL
)
SELECT corpus, count(place) AS han_chars, count(*) FILTER (in_lexicon) AS lexicon_chars,
    count(*) FILTER (NOT in_lexicon AND NOT alone) AS quantity_chars, count(*) FILTER (alone) AS uncovered_chars,
    (lexicon_chars + quantity_chars) / nullif(han_chars, 0) AS coverage
FROM (SELECT DISTINCT corpus FROM corpus_lines) LEFT JOIN classed ON corpus IS NOT DISTINCT FROM source
GROUP BY corpus
