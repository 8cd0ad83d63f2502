WITH r AS (
  SELECT DISTINCT id, psa_questionnaire_id, response_status, submitted_at, acknowledged_at
  FROM psa_questionnaire_response
)
SELECT q.id AS psa_questionnaire_id,
       CAST(count(r.id) AS BIGINT) AS responses,
       CAST(count(r.id) FILTER (WHERE r.response_status = 'PENDING') AS BIGINT) AS pending,
       CAST(count(r.id) FILTER (WHERE r.response_status = 'DISMISSED') AS BIGINT) AS dismissed,
       CAST(count(r.id) FILTER (WHERE r.response_status = 'APPROVED' AND r.acknowledged_at IS NOT NULL)
         AS BIGINT) AS approved,
       min(r.submitted_at) AS first_submitted_at, max(r.submitted_at) AS last_submitted_at
FROM psa_questionnaire q
LEFT JOIN r ON r.psa_questionnaire_id = q.id
GROUP BY q.id
