-- The word lists after all valid edits.
WITH edits AS (
    SELECT dict_name, @normalized(word) AS word, op, edited_at, edit_id FROM dictionary_edits
    WHERE dict_name IN ('lexicon', 'unit_words', 'stop_words') AND op IN ('add', 'remove')
),
deciding AS (
    SELECT * FROM edits QUALIFY row_number() OVER (PARTITION BY dict_name, word ORDER BY edited_at DESC, edit_id DESC) = 1
)
SELECT dict_name, word, edit_id AS last_edit_id
FROM (SELECT DISTINCT * FROM @list_rows()) FULL JOIN deciding USING (dict_name, word)
WHERE word != '' AND op IS DISTINCT FROM 'remove'
