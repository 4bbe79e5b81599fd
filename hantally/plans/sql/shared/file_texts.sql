-- Each file's bytes as text, with a space for every byte outside the well-formed UTF-8 sequences.
SELECT file_path, decode(unhex(array_to_string([
    if(sequence = '' OR sequence IS NULL, '20', sequence)
    FOR sequence IN regexp_extract_all(hex(file_bytes), replace(
        '([0-7].|(?:C[2-9A-F]|D.)~|(?:E0[AB].|ED[89].|E[1-9A-CEF]~)~|(?:F0[9AB].|F[1-3]~|F48.)~~)|..', '~', '[89AB].'
    ), 1)
], ''))) AS text
FROM $1
