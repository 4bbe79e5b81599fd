WITH latest AS (
    SELECT * FROM file_changes WHERE op IN ('put', 'delete')
    QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY changed_at DESC, change_id DESC) = 1
),
resulting AS (
    SELECT file_path, file_bytes FROM text_files ANTI JOIN latest USING (file_path)
    UNION ALL
    SELECT file_path, file_bytes FROM latest WHERE op = 'put'
),
old_files AS @file_texts(text_files),
new_files AS @file_texts(resulting)
SELECT word, coalesce(old.cnt, 0) AS cnt_before, new.cnt FROM @counts(new_files) new LEFT JOIN @counts(old_files) old USING (word)
