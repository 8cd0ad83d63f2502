-- with: paperwork_status_monthly
SELECT created_date, status, CAST(sum(n) AS BIGINT) AS counts
FROM (
  SELECT created_date, 'approved' AS status, approved AS n FROM paperwork_status_monthly WHERE role = 'SA'
  UNION ALL SELECT created_date, 'completed', completed FROM paperwork_status_monthly WHERE role = 'SA'
  UNION ALL SELECT created_date, 'viewed', viewed FROM paperwork_status_monthly WHERE role = 'SA'
  UNION ALL SELECT created_date, 'not_started', not_started FROM paperwork_status_monthly WHERE role = 'SA'
  UNION ALL SELECT created_date, 'in_progress', in_progress FROM paperwork_status_monthly WHERE role = 'SA'
  UNION ALL SELECT created_date, 'rejected', rejected FROM paperwork_status_monthly WHERE role = 'SA'
) t
GROUP BY 1, 2
HAVING sum(n) <> 0
