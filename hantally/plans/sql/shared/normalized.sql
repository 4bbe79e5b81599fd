-- A string with width and case folded. DuckDB lower-cases U+0130 to one character, Unicode to two.
lower(replace(translate(
    $1,
    array_to_string([chr(code::INTEGER) FOR code IN range(65281, 65375)], '') || chr(12288),
    array_to_string([chr(code::INTEGER) FOR code IN range(33, 127)], '') || ' '
), 'İ', 'i' || chr(775)))
