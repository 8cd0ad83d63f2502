-- with: paperwork_status_monthly, recruits_daily, recruiting_forms, recruiting_materials_daily
SELECT month, school, CAST(count(DISTINCT team) AS BIGINT) AS active_teams,
       CAST(sum(forms_created) AS BIGINT) AS forms_created, CAST(sum(recruits_added) AS BIGINT) AS recruits_added,
       CAST(sum(recruiting_forms) AS BIGINT) AS recruiting_forms, CAST(sum(materials) AS BIGINT) AS materials
FROM (
  SELECT CAST(date_trunc('month', created_date) AS DATE) AS month, school, team,
         created AS forms_created, 0 AS recruits_added, 0 AS recruiting_forms, 0 AS materials
  FROM paperwork_status_monthly
  UNION ALL SELECT CAST(date_trunc('month', created_date) AS DATE), school, team, 0, total_recruits, 0, 0
  FROM recruits_daily
  UNION ALL SELECT CAST(date_trunc('month', created_date) AS DATE), school, team, 0, 0, 1, 0
  FROM recruiting_forms
  UNION ALL SELECT CAST(date_trunc('month', created_date) AS DATE), school, team, 0, 0, 0, total_material
  FROM recruiting_materials_daily
) t
WHERE greatest(forms_created, recruits_added, recruiting_forms, materials) > 0
GROUP BY 1, 2
