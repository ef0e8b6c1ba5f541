-- Level, job, seniority, age band and income band tags from the user dimension.
SELECT DISTINCT * FROM (
    SELECT user_id, 'level' AS tag_family, CAST(user_lv_cd AS VARCHAR) AS tag_value FROM shop_users WHERE user_lv_cd IS NOT NULL
    UNION ALL
    SELECT user_id, 'job', lower(trim(occupation)) FROM shop_users WHERE occupation IS NOT NULL AND trim(occupation) <> ''
    UNION ALL
    SELECT user_id, 'seniority', CAST(seniority AS VARCHAR) FROM shop_users WHERE seniority IS NOT NULL
    UNION ALL
    SELECT user_id, 'age_band', CASE WHEN age < 20 THEN 'under_20' WHEN age < 25 THEN '20_24' WHEN age < 30 THEN '25_29'
                                     WHEN age < 40 THEN '30_39' WHEN age < 50 THEN '40_49' ELSE '50_plus' END
    FROM shop_users WHERE age BETWEEN 1 AND 120
    UNION ALL
    SELECT user_id, 'income', CASE WHEN income < 100000 THEN 'under_100k' WHEN income < 200000 THEN '100k_200k'
                                   WHEN income < 300000 THEN '200k_300k' WHEN income < 400000 THEN '300k_400k'
                                   WHEN income < 500000 THEN '400k_500k' WHEN income < 1000000 THEN '500k_1m' ELSE 'over_1m' END
    FROM shop_users WHERE income IS NOT NULL
)
