SELECT DISTINCT id, psa_questionnaire_id, acknowledged_at
FROM psa_questionnaire_response
WHERE response_status = 'APPROVED' AND acknowledged_at IS NOT NULL
