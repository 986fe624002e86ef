WITH valid AS (
    SELECT vec_id, embedding FROM embeddings
    WHERE embedding IS NOT NULL AND NOT list_bool_or(list_transform(embedding, lambda x: x IS NULL OR isnan(x)))
),
q AS (SELECT vec_id, embedding FROM valid WHERE vec_id < 10),
d AS (
    SELECT q.vec_id AS question_vec_id, v.vec_id,
           sqrt(list_sum(list_transform(list_zip(q.embedding, v.embedding),
                                        lambda x: (CAST(x[1] AS DOUBLE) - CAST(x[2] AS DOUBLE)) ^ 2))) AS distance
    FROM q JOIN valid v ON len(q.embedding) = len(v.embedding)
),
ranked AS (
    SELECT question_vec_id, row_number() OVER (PARTITION BY question_vec_id ORDER BY round(distance, 6), vec_id) AS r,
           vec_id, distance
    FROM d
)
SELECT question_vec_id, CAST(r AS INTEGER) AS rank, vec_id, distance FROM ranked WHERE r <= 4
