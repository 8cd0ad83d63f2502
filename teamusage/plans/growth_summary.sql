-- with: daily_area_use, monthly_area_use
WITH used AS (SELECT area, school_id, month, sum(items) AS items FROM monthly_area_use GROUP BY ALL),
grid AS (
  SELECT a.area, CAST(m.month AS DATE) AS month
  FROM (VALUES ('paperwork'), ('recruiting_forms'), ('recruits'), ('questionnaires'), ('materials'),
               ('activity_logs'), ('all')) a(area)
  CROSS JOIN (SELECT unnest(generate_series(DATE '2022-01-01', DATE '2026-12-01', INTERVAL 1 MONTH)) AS month) m
),
pairs AS (
  SELECT g.area, g.month, s.school_id, max(u.items) FILTER (u.month = g.month) AS now,
         max(u.items) FILTER (u.month = g.month - INTERVAL 1 MONTH) AS before,
         count(*) FILTER (u.month < g.month) AS earlier
  FROM grid g JOIN (SELECT DISTINCT area, school_id FROM used) s ON s.area = g.area
  JOIN used u ON u.area = g.area AND u.school_id = s.school_id
  GROUP BY ALL
)
SELECT g.area, g.month, CAST(coalesce(sum(now), 0) AS BIGINT) AS items, count(now) AS active_schools,
       count(*) FILTER (now IS NOT NULL AND earlier = 0) AS new_schools,
       count(*) FILTER (now IS NOT NULL AND before IS NOT NULL) AS kept_schools,
       count(*) FILTER (now IS NOT NULL AND before IS NULL AND earlier > 0) AS returned_schools,
       count(*) FILTER (now IS NULL AND before IS NOT NULL) AS lost_schools
FROM grid g LEFT JOIN pairs p ON p.area = g.area AND p.month = g.month
GROUP BY ALL
