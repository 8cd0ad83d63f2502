WITH r AS (
  SELECT DISTINCT id, psa_questionnaire_id, response_status, submitted_at, acknowledged_at
  FROM psa_questionnaire_response
), pairs AS (
  SELECT DISTINCT u.id AS school_id, u.name AS school, m.university_id, m.sport_team_id, st.name AS team
  FROM university_sport_team_map m
  JOIN university u ON u.id = m.university_id
  JOIN sport_team st ON st.id = m.sport_team_id
  WHERE u.is_active IS TRUE AND u.is_test_data IS FALSE
    AND u.product_plan = 'CONNECT' AND u.division <> 'JUCO_CC'
)
SELECT p.school_id, p.school, p.team, CAST(count(*) AS BIGINT) AS pending_responses,
       min(CAST(r.submitted_at AS DATE)) AS oldest_pending_date
FROM pairs p
JOIN psa_questionnaire q ON q.university_id = p.university_id AND q.sport_team_id = p.sport_team_id
JOIN r ON r.psa_questionnaire_id = q.id
WHERE r.response_status = 'PENDING'
GROUP BY 1, 2, 3
