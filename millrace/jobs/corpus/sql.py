"""DuckDB reference queries for the corpus jobs."""

WORD_COUNT_SQL = r"""
SELECT word, count(*) AS occurrences
FROM (SELECT unnest(regexp_extract_all(text, '[\pL\pN_'']+')) AS word FROM documents) GROUP BY word"""

ENCODE_TOKEN_SEQUENCES_SQL = """
WITH turns AS MATERIALIZED (
    SELECT row_number() OVER () AS id, conv_id, turn,
           ['<start>'] || regexp_extract_all(strip_accents(lower(text)), '[a-z]+|[?.!,¿]') || ['<end>'] AS tokens
    FROM conversations WHERE text IS NOT NULL),
entries AS (SELECT id, generate_subscripts(tokens, 1) AS place, unnest(tokens) AS token FROM turns),
vocabulary AS (SELECT token, row_number() OVER (ORDER BY count(*) DESC, token) AS code FROM entries GROUP BY token),
coded AS (SELECT id, list(code ORDER BY place) AS codes FROM entries JOIN vocabulary USING (token) GROUP BY id)
SELECT conv_id, turn, array_to_string(tokens, ' ') AS normalized, len(tokens)::INT AS n_tokens,
       list_resize(codes, greatest(len(codes), 64), 0) AS token_ids
FROM turns JOIN coded USING (id)"""

BATCH_CLASS_SCORING_SQL = """
WITH scored AS (
    SELECT vec_id, label,
           IF(len(embedding) > 0 AND len([x FOR x IN embedding IF isfinite(x)]) = len(embedding),
              [5 * coalesce(list_sum([embedding[i]::DOUBLE FOR i IN range(c + 1, len(embedding) + 1, 10)]), 0)
               FOR c IN range(10)], NULL) AS scores
    FROM embeddings)
SELECT vec_id, label, (list_position(scores, list_max(scores)) - 1)::INT AS predicted_class,
       1 / list_sum([exp(s - list_max(scores)) FOR s IN scores]) AS probability
FROM scored"""
