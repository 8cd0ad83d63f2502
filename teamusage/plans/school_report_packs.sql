-- with: questionnaire_activity, recruits_daily, recruiting_forms, paperwork_status_monthly, filter_options
WITH parts AS (
  SELECT school, created_date, 'PSA' AS section, team, NULL AS item,
         unnest(['Submitted_Responses', 'Pending_Questionnaires', 'Dismissed_Questionnaires']) AS measure,
         unnest([submitted_responses, pending_questionnaires, dismissed_questionnaires]) AS value
  FROM questionnaire_activity
  UNION ALL
  SELECT school, created_date, 'Recruits', team, NULL,
         unnest(['Total Recruits', 'Total PSA Through Questionnaire']),
         unnest([total_recruits, added_through_questionnaire])
  FROM recruits_daily
  UNION ALL
  SELECT school, created_date, 'Recruiting Forms', team, status, 'Total Forms', 1 FROM recruiting_forms
  UNION ALL
  SELECT school, created_date, 'Paperwork', team, role,
         unnest(['Total Completed', 'Total Approved', 'Total Viewed', 'Total Created', 'Total Not Started',
                 'Total In Progress', 'Total Rejected']),
         unnest([completed, approved, viewed, created, not_started, in_progress, rejected])
  FROM paperwork_status_monthly
)
SELECT school, section, team, item, measure, CAST(sum(value) AS BIGINT) AS value
FROM parts
WHERE created_date BETWEEN DATE '2023-01-01' AND current_date + 2
  AND school IN (SELECT value FROM filter_options WHERE field = 'school')
GROUP BY ALL
