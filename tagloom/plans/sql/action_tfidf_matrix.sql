-- Dense action TF-IDF for every pair with counts and every action of the dimension.
WITH entries AS (
    SELECT DISTINCT user_id, item_id, list_sort(map_entries(tags)) AS es
    FROM action_tag_counts
    WHERE tags IS NOT NULL
      AND coalesce(list_bool_and(list_transform(map_entries(tags),
              lambda e: regexp_full_match(e.key, '[0-9]+') AND regexp_full_match(e.value, '[0-9]+'))), TRUE)
),
counts AS (
    SELECT user_id, item_id, action_id, sum(n) AS n FROM (
        SELECT user_id, item_id, CAST(e.key AS INTEGER) AS action_id, CAST(e.value AS BIGINT) AS n
        FROM (SELECT user_id, item_id, unnest(es) AS e FROM entries)
    ) WHERE action_id IN (SELECT action_id FROM action_dim)
    GROUP BY 1, 2, 3
),
idf AS (
    SELECT a.action_id, a.action_weight, coalesce(d.df, 0) AS df,
           CASE WHEN d.df > 0 THEN ln((SELECT sum(n) FROM counts) / d.df) ELSE 0 END AS idf
    FROM action_dim a LEFT JOIN (SELECT action_id, sum(n) AS df FROM counts GROUP BY 1) d USING (action_id)
),
weights AS (
    SELECT c.user_id, c.item_id, c.action_id, c.n,
           c.n / sum(c.n) OVER (PARTITION BY c.user_id, c.item_id) AS tf, i.idf, i.action_weight
    FROM counts c JOIN idf i USING (action_id)
    WHERE c.n > 0
),
pairs AS (SELECT user_id, item_id, sum(n) AS total FROM counts GROUP BY 1, 2 HAVING sum(n) > 0)
SELECT p.user_id, p.item_id, a.action_id, coalesce(c.n, 0) AS n,
       CASE WHEN coalesce(c.n, 0) > 0 THEN c.n / p.total * i.idf ELSE 0 END AS tfidf
FROM pairs p CROSS JOIN action_dim a
LEFT JOIN counts c ON c.user_id = p.user_id AND c.item_id = p.item_id AND c.action_id = a.action_id
LEFT JOIN idf i ON i.action_id = a.action_id
