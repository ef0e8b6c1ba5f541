-- Users holding both job:service and rank:owner.
WITH current AS (
    SELECT DISTINCT user_id, tag_family, tag_value, updated_at FROM (
        SELECT *, max(updated_at) OVER (PARTITION BY user_id, tag_family) AS latest FROM (
            SELECT user_id, lower(trim(tag_family)) AS tag_family, lower(trim(tag_value)) AS tag_value, updated_at
            FROM user_tag_feed
            WHERE tag_value IS NOT NULL AND trim(tag_value) <> ''
        )
    ) WHERE updated_at = latest
),
terms AS (SELECT user_id, tag_family, tag_family || ':' || tag_value AS term FROM current)
SELECT user_id FROM terms WHERE term IN ('job:service', 'rank:owner')
GROUP BY user_id HAVING count(DISTINCT term) = 2
