SELECT u.id AS school_id, u.name AS school,
       CAST(count(DISTINCT p.id) AS BIGINT) AS recruits,
       CAST(count(DISTINCT p.recruitment_coach_id) AS BIGINT) AS coaches,
       CAST(count(DISTINCT p.sport_team_id) AS BIGINT) AS teams,
       min(CAST(p.created_at AS DATE)) AS first_day, max(CAST(p.created_at AS DATE)) AS last_day
FROM prospective_student_athlete p
JOIN university u ON u.id = p.university_id
JOIN sport_team st ON st.id = p.sport_team_id
WHERE u.is_active IS TRUE AND u.is_test_data IS FALSE
  AND p.recruitment_coach_id IN (SELECT id FROM coach)
GROUP BY 1, 2
