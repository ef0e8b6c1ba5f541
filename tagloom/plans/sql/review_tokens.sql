-- Tokens of every distinct review: Han runs as overlapping bigrams, other letter/digit runs lower-cased.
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
)
SELECT user_id, item_id, content, tokens FROM tokens
