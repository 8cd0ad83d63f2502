-- with: daily_area_use
WITH each_school AS (
  SELECT u.id AS school_id, u.name AS school, u.division, a.area,
         CAST(coalesce((SELECT sum(items) FROM daily_area_use d WHERE d.school_id = u.id AND d.area = a.area
                        AND day >= DATE '2026-01-01'), 0) AS BIGINT) AS items,
         (SELECT count(DISTINCT t.id) FROM university_sport_team_map m JOIN sport_team t ON m.sport_team_id = t.id
          WHERE m.university_id = u.id) AS teams
  FROM university u
  CROSS JOIN (VALUES ('paperwork'), ('recruiting_forms'), ('recruits'), ('questionnaires'), ('materials'),
                     ('activity_logs')) a(area)
  WHERE u.is_active AND NOT u.is_test_data
), shares AS (SELECT *, CASE WHEN teams > 0 THEN items / teams END AS items_per_team FROM each_school)
SELECT s.*, (SELECT median(p.items_per_team) FROM shares p
             WHERE p.area = s.area AND p.division IS NOT DISTINCT FROM s.division) AS division_median,
       CASE WHEN items_per_team IS NOT NULL THEN
         1 + (SELECT count(*) FROM shares p WHERE p.area = s.area AND p.division IS NOT DISTINCT FROM s.division
              AND p.items_per_team > s.items_per_team) END AS division_rank
FROM shares s
