WITH documents AS (
    SELECT source, coalesce(text, '') AS text FROM doc_files
    WHERE contains(source, '.')
      AND lower(regexp_extract(source, '\.([^.]*)$', 1)) IN ('md', 'txt', 'sql', 'yml', 'yaml')
),
doc_words AS (
    SELECT source, regexp_extract_all(text, '[^\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]+') AS words FROM documents
),
doc_starts AS (
    SELECT source, words, unnest(generate_series(0, greatest(len(words) - 11, 0), 90)) AS start
    FROM doc_words WHERE len(words) > 0
),
chunks AS (
    SELECT source, CAST(start // 90 AS INTEGER) AS chunk,
           array_to_string(list_slice(words, start + 1, start + 100), ' ') AS text
    FROM doc_starts
)
SELECT * FROM chunks
