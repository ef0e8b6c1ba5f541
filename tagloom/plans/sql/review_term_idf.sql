-- Document frequency and idf = ln((N + 1) / (df + 1)) of every token over non-blank distinct reviews.
WITH docs AS (SELECT DISTINCT user_id, item_id, content FROM goods_reviews),
runs AS (
    SELECT user_id, item_id, content,
           regexp_extract_all(regexp_replace(coalesce(content, ''), '(\p{Han}+)', ' \1 ', 'g'), '[\p{L}\p{N}]+') AS rs
    FROM docs
),
tokens AS (
    SELECT user_id, item_id, content,
           list_filter(flatten(list_transform(rs, lambda r:
               CASE WHEN regexp_matches(r, '^\p{Han}')
                    THEN list_transform(range(1, greatest(length(r), 2)), lambda i: substr(r, i, 2))
                    ELSE [lower(r)] END)), lambda t: length(t) > 1) AS tokens
    FROM runs
),
corpus AS (SELECT * FROM tokens WHERE content IS NOT NULL AND trim(content) <> ''),
df AS (SELECT token, count(*) AS doc_freq FROM (SELECT DISTINCT user_id, item_id, content, unnest(tokens) AS token FROM corpus) GROUP BY token)
SELECT token, doc_freq, ln(((SELECT count(*) FROM corpus) + 1.0) / (doc_freq + 1)) AS idf FROM df
