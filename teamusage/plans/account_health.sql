-- with: daily_area_use
SELECT u.id AS school_id, u.name AS school, a.area,
       CAST(coalesce(sum(items) FILTER (day >= DATE '2026-10-03'), 0) AS BIGINT) AS recent,
       CAST(coalesce(sum(items) FILTER (day BETWEEN DATE '2026-07-05' AND DATE '2026-10-02'), 0) AS BIGINT) AS previous,
       max(day) AS last_day
FROM university u
CROSS JOIN (VALUES ('paperwork'), ('recruiting_forms'), ('recruits'), ('questionnaires'), ('materials'),
                   ('activity_logs')) a(area)
LEFT JOIN daily_area_use d ON d.school_id = u.id AND d.area = a.area
WHERE u.is_active AND NOT u.is_test_data
GROUP BY ALL
