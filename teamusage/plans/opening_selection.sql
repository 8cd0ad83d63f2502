-- with: questionnaire_activity, recruits_daily, recruit_roster
WITH ps AS (
  SELECT o.school
  FROM (SELECT DISTINCT school FROM questionnaire_activity WHERE school IS NOT NULL) o
  LEFT JOIN (SELECT school, sum(total_recruits) AS n FROM recruits_daily GROUP BY school) t
    ON t.school = o.school
  ORDER BY coalesce(t.n, 0) DESC, o.school ASC
  LIMIT 1
), pt AS (
  SELECT d.team FROM recruits_daily d, ps
  WHERE d.school = ps.school AND d.team IS NOT NULL
  GROUP BY d.team ORDER BY sum(d.total_recruits) DESC, d.team ASC
  LIMIT 1
), py AS (
  SELECT r.high_school_graduation_year AS grad_year FROM recruit_roster r, ps, pt
  WHERE r.school = ps.school AND r.team = pt.team AND r.high_school_graduation_year IS NOT NULL
  GROUP BY 1 ORDER BY count(*) DESC, 1 ASC
  LIMIT 1
)
SELECT ps.school, pt.team, py.grad_year, 'SA' AS role,
       DATE '2023-01-01' AS start_date, current_date + 2 AS end_date
FROM ps LEFT JOIN pt ON true LEFT JOIN py ON true
