SELECT DISTINCT r.id, r.response_status, r.submitted_at, q.university_id, q.sport_team_id,
       q.is_public, CAST(q.created_at AS DATE) AS questionnaire_date
FROM psa_questionnaire_response r
JOIN psa_questionnaire q ON q.id = r.psa_questionnaire_id
