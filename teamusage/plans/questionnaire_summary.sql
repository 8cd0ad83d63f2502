-- with: questionnaire_activity, opening_selection
SELECT a.team, a.school, CAST(sum(a.submitted_responses) AS BIGINT) AS submitted_responses,
       CAST(sum(a.pending_questionnaires) AS BIGINT) AS pending_questionnaires,
       CAST(sum(a.dismissed_questionnaires) AS BIGINT) AS dismissed_questionnaires
FROM questionnaire_activity a, opening_selection s
WHERE a.school = s.school AND a.created_date BETWEEN s.start_date AND s.end_date
GROUP BY 1, 2
