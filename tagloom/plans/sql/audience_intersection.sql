-- Members of both audience 1 and audience 2.
WITH current AS (
    SELECT DISTINCT user_id, tag_family, tag_value, updated_at FROM (
        SELECT *, max(updated_at) OVER (PARTITION BY user_id, tag_family) AS latest FROM (
            SELECT user_id, lower(trim(tag_family)) AS tag_family, lower(trim(tag_value)) AS tag_value, updated_at
            FROM user_tag_feed
            WHERE tag_value IS NOT NULL AND trim(tag_value) <> ''
        )
    ) WHERE updated_at = latest
),
terms AS (SELECT user_id, tag_family, tag_family || ':' || tag_value AS term FROM current),
pieces AS (
    SELECT crowd_id, tags,
           list_filter(list_transform(string_split(coalesce(tags, ''), '|'), lambda p: lower(trim(p))), lambda p: p <> '') AS ps
    FROM crowds
),
parsed AS (
    SELECT crowd_id, tags, ps,
           list_transform(ps, lambda p: struct_pack(has := strpos(p, ':') > 0, fam := trim(split_part(p, ':', 1)),
                                                val := trim(substr(p, strpos(p, ':') + 1)))) AS es
    FROM pieces
),
accepted AS (
    SELECT crowd_id, list_distinct(list_transform(es, lambda e: e.fam || ':' || e.val)) AS wanted
    FROM parsed
    WHERE tags IS NOT NULL AND len(ps) > 0
      AND NOT coalesce(list_bool_or(list_transform(es, lambda e: NOT e.has OR e.fam = '' OR e.val = '')), FALSE)
),
def_terms AS (SELECT crowd_id, unnest(wanted) AS term, len(wanted) AS n FROM accepted),
members AS (
    SELECT d.crowd_id, t.user_id
    FROM def_terms d JOIN terms t ON t.term = d.term
    GROUP BY d.crowd_id, t.user_id, d.n
    HAVING count(DISTINCT d.term) = d.n
)
SELECT user_id FROM members WHERE crowd_id = 1
INTERSECT
SELECT user_id FROM members WHERE crowd_id = 2
