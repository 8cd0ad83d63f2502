SELECT DISTINCT u.id AS school_id, u.name AS school, st.id AS sport_team_id, st.name AS team, u.division
FROM university_sport_team_map m
JOIN university u ON u.id = m.university_id
JOIN sport_team st ON st.id = m.sport_team_id
WHERE u.is_active IS TRUE AND u.is_test_data IS FALSE
  AND u.product_plan = 'CONNECT' AND u.division <> 'JUCO_CC'
  AND NOT EXISTS (SELECT 1 FROM psa_questionnaire q
                  WHERE q.university_id = m.university_id AND q.sport_team_id = m.sport_team_id)
