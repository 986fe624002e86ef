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
word_hits AS (SELECT question, source, chunk, rnk AS word_rank FROM ranked WHERE rnk <= 20),
vector_hits AS (SELECT question, source, chunk, rnk AS vector_rank FROM near WHERE rnk <= 20),
joint AS (
    SELECT question, source, chunk, word_rank, vector_rank,
           coalesce(1.0::DOUBLE / (60 + word_rank), 0) + coalesce(1.0::DOUBLE / (60 + vector_rank), 0) AS score
    FROM word_hits FULL JOIN vector_hits USING (question, source, chunk)
),
placed AS (
    SELECT *, row_number() OVER (PARTITION BY question ORDER BY round(score, 12) DESC, source, chunk) AS place FROM joint
)
SELECT a.question_id, CAST(p.place AS INTEGER) AS rank, p.source, p.chunk, p.score,
       CAST(p.word_rank AS INTEGER) AS word_rank, CAST(p.vector_rank AS INTEGER) AS vector_rank
FROM asked a JOIN placed p ON a.question = p.question WHERE p.place <= 4
