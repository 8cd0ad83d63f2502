-- with: paperwork_status_monthly, opening_selection
SELECT p.role, CAST(sum(p.completed) AS BIGINT) AS completed, CAST(sum(p.approved) AS BIGINT) AS approved,
       CAST(sum(p.viewed) AS BIGINT) AS viewed, CAST(sum(p.created) AS BIGINT) AS created,
       CAST(sum(p.not_started) AS BIGINT) AS not_started, CAST(sum(p.in_progress) AS BIGINT) AS in_progress,
       CAST(sum(p.rejected) AS BIGINT) AS rejected
FROM paperwork_status_monthly p, opening_selection s
WHERE p.school = s.school AND p.team = s.team AND p.created_date BETWEEN s.start_date AND s.end_date
GROUP BY 1
