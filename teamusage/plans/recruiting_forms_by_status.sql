-- with: recruiting_forms, opening_selection
SELECT f.status, CAST(count(DISTINCT f.id) AS BIGINT) AS total_forms
FROM recruiting_forms f, opening_selection s
WHERE f.school = s.school AND f.team = s.team AND f.created_date BETWEEN s.start_date AND s.end_date
GROUP BY 1
