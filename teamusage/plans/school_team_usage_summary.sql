-- with: paperwork_status_monthly, recruits_daily, questionnaire_activity, recruiting_forms, recruiting_materials_daily
SELECT school, team,
       CAST(sum(forms_created) AS BIGINT) AS forms_created, CAST(sum(recruits) AS BIGINT) AS recruits,
       CAST(sum(questionnaire_responses) AS BIGINT) AS questionnaire_responses,
       CAST(sum(recruiting_forms) AS BIGINT) AS recruiting_forms,
       CAST(sum(materials) AS BIGINT) AS materials
FROM (
  SELECT school, team, created AS forms_created, 0 AS recruits, 0 AS questionnaire_responses,
         0 AS recruiting_forms, 0 AS materials, created_date FROM paperwork_status_monthly
  UNION ALL SELECT school, team, 0, total_recruits, 0, 0, 0, created_date FROM recruits_daily
  UNION ALL SELECT school, team, 0, 0, submitted_responses, 0, 0, created_date FROM questionnaire_activity
  UNION ALL SELECT school, team, 0, 0, 0, 1, 0, created_date FROM recruiting_forms
  UNION ALL SELECT school, team, 0, 0, 0, 0, total_material, created_date FROM recruiting_materials_daily
) t
WHERE created_date BETWEEN DATE '2023-01-01' AND current_date + 2
GROUP BY 1, 2
HAVING greatest(sum(forms_created), sum(recruits), sum(questionnaire_responses),
                sum(recruiting_forms), sum(materials)) > 0
