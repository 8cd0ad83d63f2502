SELECT DISTINCT id, CAST(submitted_at AS DATE) AS submitted_date,
       strftime(submitted_at, '%Y-%m-%d') AS submitted_text
FROM psa_questionnaire_response
