-- with: recruiting_forms, opening_selection
SELECT f.created_date, f.id, f.creator_role, f.status, f.school, f.team, f.is_cara_events_approval_on
FROM recruiting_forms f, opening_selection s
WHERE f.school = s.school AND f.team = s.team AND f.created_date BETWEEN s.start_date AND s.end_date
