-- with: daily_area_use
SELECT a.area, school_id, CAST(date_trunc('month', day) AS DATE) AS month, items
FROM daily_area_use d JOIN (
  SELECT DISTINCT area AS use_area, unnest([area, 'all']) AS area FROM daily_area_use) a ON d.area = a.use_area
WHERE year(day) <> 1970
