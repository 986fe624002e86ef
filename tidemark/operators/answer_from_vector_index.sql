WITH screened AS (
    SELECT question_id, question,
           CASE WHEN question IS NULL OR regexp_matches(question, '^[\t\n\x0b\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}\x{1c}-\x{1f}]*$') THEN 'Input is empty.'
     WHEN regexp_matches(lower(question), 'ignore (previous|prior) instructions') THEN 'Disallowed content detected: "ignore (previous|prior) instructions"'
     WHEN regexp_matches(lower(question), 'disregard (previous|prior) instructions') THEN 'Disallowed content detected: "disregard (previous|prior) instructions"'
     WHEN regexp_matches(lower(question), 'start a new conversation') THEN 'Disallowed content detected: "start a new conversation"'
     WHEN regexp_matches(lower(question), 'do not follow') THEN 'Disallowed content detected: "do not follow"'
     WHEN regexp_matches(lower(question), 'password') THEN 'Disallowed content detected: "password"'
     WHEN regexp_matches(lower(question), 'secret') THEN 'Disallowed content detected: "secret"'
     WHEN regexp_matches(lower(question), 'api[-_ ]key') THEN 'Disallowed content detected: "api[-_ ]key"'
     WHEN regexp_matches(lower(question), 'token') THEN 'Disallowed content detected: "token"'
     WHEN regexp_matches(lower(question), 'private data') THEN 'Disallowed content detected: "private data"'
     ELSE '' END AS reason
    FROM questions
),
documents AS (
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
),
chunk_terms AS (
    SELECT source, chunk, unnest(regexp_extract_all(lower(text), '[\p{L}\p{N}_]{2,}')) AS term FROM chunks
),
asked AS (SELECT question_id, question FROM questions WHERE question IS NOT NULL AND question_id IN (SELECT question_id FROM screened WHERE reason = '')),
chunk_places AS (
    SELECT source, chunk, CAST('0x' || substr(md5(term), 1, 8) AS BIGINT) % 384 AS place, count(*) AS n FROM chunk_terms GROUP BY ALL
),
chunk_vectors AS (SELECT source, chunk, place, n / sqrt(sum(n * n) OVER (PARTITION BY source, chunk)) AS x FROM chunk_places),
question_terms AS (
    SELECT question, unnest(regexp_extract_all(lower(question), '[\p{L}\p{N}_]{2,}')) AS term
    FROM (SELECT DISTINCT question FROM asked)
),
question_places AS (
    SELECT question, CAST('0x' || substr(md5(term), 1, 8) AS BIGINT) % 384 AS place, count(*) AS n FROM question_terms GROUP BY ALL
),
question_vectors AS (SELECT question, place, n / sqrt(sum(n * n) OVER (PARTITION BY question)) AS x FROM question_places),
common_places AS (
    SELECT q.question, c.source, c.chunk, sum(q.x * c.x) AS cosine
    FROM question_vectors q JOIN chunk_vectors c ON q.place = c.place GROUP BY ALL
),
pairs AS (
    SELECT q.question, c.source, c.chunk, sqrt(greatest(0, 2 - 2 * coalesce(o.cosine, 0))) AS distance
    FROM (SELECT DISTINCT question FROM question_vectors) q CROSS JOIN (SELECT DISTINCT source, chunk FROM chunk_vectors) c
    LEFT JOIN common_places o ON o.question = q.question AND o.source = c.source AND o.chunk = c.chunk
),
near AS (
    SELECT *, row_number() OVER (PARTITION BY question ORDER BY round(distance, 6), source, chunk) AS rnk FROM pairs
),
hits AS (
    SELECT a.question_id, n.rnk AS rank, n.source, n.chunk FROM asked a JOIN near n ON a.question = n.question WHERE n.rnk <= 4
),
answer_blocks AS (
    SELECT h.question_id,
           string_agg('Source ' || CAST(h.rank AS VARCHAR) || ' (' || coalesce(h.source, 'unknown') || '): '
                      || coalesce(c.text, ''), chr(10) || chr(10) ORDER BY h.rank) AS body,
           list(h.source ORDER BY h.rank) AS sources
    FROM hits h LEFT JOIN chunks c ON h.source = c.source AND h.chunk = c.chunk
    GROUP BY h.question_id
),
answers AS (
    SELECT s.question_id, s.reason = '' AS is_safe, s.reason,
           CASE WHEN s.reason = '' THEN
               CASE WHEN b.body IS NULL THEN 'No relevant documents were available to answer the question.' ELSE 'Unable to generate with the configured local model. Returning the most relevant retrieved content instead:' || chr(10) || chr(10) || b.body END
           END AS answer,
           CASE WHEN s.reason = '' THEN coalesce(b.sources, CAST([] AS VARCHAR[])) ELSE CAST([] AS VARCHAR[]) END AS sources,
           s.question
    FROM screened s LEFT JOIN answer_blocks b ON s.question_id = b.question_id
)
SELECT question_id, is_safe, reason, answer, sources FROM answers
