-- with: paperwork_status_monthly, opening_selection
SELECT CAST(coalesce(sum(p.completed), 0) AS BIGINT) AS completed,
       CAST(coalesce(sum(p.approved), 0) AS BIGINT) AS approved,
       CAST(coalesce(sum(p.viewed), 0) AS BIGINT) AS viewed,
       CAST(coalesce(sum(p.created), 0) AS BIGINT) AS created,
       CAST(coalesce(sum(p.not_started), 0) AS BIGINT) AS not_started,
       CAST(coalesce(sum(p.in_progress), 0) AS BIGINT) AS in_progress,
       CAST(coalesce(sum(p.rejected), 0) AS BIGINT) AS rejected
FROM paperwork_status_monthly p
JOIN opening_selection s
  ON p.school = s.school AND p.team = s.team AND p.role = s.role
 AND p.created_date BETWEEN s.start_date AND s.end_date
