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
),
chunk_terms AS (
    SELECT source, chunk, unnest(regexp_extract_all(lower(text), '[\p{L}\p{N}_]{2,}')) AS term FROM chunks
),
tf AS (SELECT source, chunk, term, count(*) AS tf FROM chunk_terms GROUP BY ALL),
n_chunks AS (SELECT count(*) AS n FROM chunks),
vocab AS (
    SELECT term, count(*) AS df, ln((1.0 + (SELECT n FROM n_chunks)) / (1.0 + count(*))) + 1.0 AS idf
    FROM tf GROUP BY term
),
raw_weights AS (
    SELECT tf.source, tf.chunk, tf.term, tf.tf * vocab.idf AS raw FROM tf JOIN vocab ON tf.term = vocab.term
),
postings AS (
    SELECT term, source, chunk, raw / sqrt(sum(raw * raw) OVER (PARTITION BY source, chunk)) AS weight
    FROM raw_weights
),
asked AS (SELECT question_id, question FROM questions WHERE question IS NOT NULL AND TRUE),
q_terms AS (
    SELECT question, unnest(regexp_extract_all(lower(question), '[\p{L}\p{N}_]{2,}')) AS term
    FROM (SELECT DISTINCT question FROM asked)
),
q_tf AS (SELECT question, term, count(*) AS tf FROM q_terms GROUP BY ALL),
q_raw AS (SELECT q.question, q.term, q.tf * v.idf AS raw FROM q_tf q JOIN vocab v ON q.term = v.term),
q_w AS (SELECT question, term, raw / sqrt(sum(raw * raw) OVER (PARTITION BY question)) AS qw FROM q_raw),
scores AS (
    SELECT q.question, p.source, p.chunk, sum(q.qw * p.weight) AS score
    FROM q_w q JOIN postings p ON q.term = p.term GROUP BY ALL HAVING sum(q.qw * p.weight) > 0
),
ranked AS (
    SELECT question, source, chunk, score,
           row_number() OVER (PARTITION BY question ORDER BY round(score, 6) DESC, source, chunk) AS rnk
    FROM scores
),
hits AS (
    SELECT a.question_id, CAST(r.rnk AS INTEGER) AS rank, r.source, r.chunk, r.score
    FROM asked a JOIN ranked r ON a.question = r.question WHERE r.rnk <= 4
),
blocks AS (
    SELECT h.question_id,
           string_agg('Source: ' || coalesce(h.source, 'unknown') || chr(10) || coalesce(c.text, ''), chr(10) || chr(10)
                      ORDER BY h.rank) AS context
    FROM hits h LEFT JOIN chunks c ON h.source = c.source AND h.chunk = c.chunk
    GROUP BY h.question_id
)
SELECT a.question_id,
       'Answer using only the provided context.' || chr(10) || chr(10) || 'Context:' || chr(10) || coalesce(b.context, '')
       || chr(10) || chr(10) || 'User question: ' || a.question || chr(10) || chr(10) || 'Answer:' AS prompt
FROM asked a LEFT JOIN blocks b ON a.question_id = b.question_id
