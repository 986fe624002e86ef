WITH s AS (
    SELECT question_id,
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
)
SELECT question_id, reason = '' AS is_safe, reason FROM s
