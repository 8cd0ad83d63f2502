-- with: paperwork_form_located
SELECT month AS created_date, school, team,
       CASE raw_role WHEN 'STUDENT_ATHLETE' THEN 'SA' WHEN 'COACH' THEN 'Coach' ELSE raw_role END AS role,
       sum(forms)::BIGINT AS created,
       coalesce(any_value(forms) FILTER (status = 'APPROVED'), 0) AS approved,
       coalesce(any_value(forms) FILTER (status = 'COMPLETED'), 0) AS completed,
       coalesce(any_value(forms) FILTER (status = 'VIEWED'), 0) AS viewed,
       coalesce(any_value(forms) FILTER (status = 'NOT_STARTED'), 0) AS not_started,
       coalesce(any_value(forms) FILTER (status = 'IN_PROGRESS'), 0) AS in_progress,
       coalesce(any_value(forms) FILTER (status = 'REJECTED'), 0) AS rejected
FROM (
  SELECT CAST(date_trunc('month', created_at) AS DATE) AS month, school, team,
         created_by_user_role AS raw_role, paperwork_form_status AS status, count(*) AS forms
  FROM paperwork_form_located GROUP BY ALL
)
GROUP BY month, school, team, raw_role
