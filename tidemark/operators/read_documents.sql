WITH documents AS (
    SELECT source, coalesce(text, '') AS text FROM doc_files
    WHERE contains(source, '.')
      AND lower(regexp_extract(source, '\.([^.]*)$', 1)) IN ('md', 'txt', 'sql', 'yml', 'yaml')
)
SELECT * FROM documents
