SELECT table_name, column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE ref IS NULL) AS BIGINT) AS null_refs,
       CAST(count(*) FILTER (WHERE ref IS NOT NULL AND NOT hit) AS BIGINT) AS dangling_refs
FROM (
  SELECT 'paperwork_form' AS table_name, 'paperwork_form_batch_id' AS column_name, paperwork_form_batch_id AS ref,
         paperwork_form_batch_id IN (SELECT id FROM paperwork_form_batch) AS hit FROM paperwork_form
  UNION ALL SELECT 'recruiting_form', 'recruiting_form_batch_id', recruiting_form_batch_id,
         recruiting_form_batch_id IN (SELECT id FROM recruiting_form_batch) FROM recruiting_form
  UNION ALL SELECT 'psa_questionnaire_response', 'psa_questionnaire_id', psa_questionnaire_id,
         psa_questionnaire_id IN (SELECT id FROM psa_questionnaire) FROM psa_questionnaire_response
  UNION ALL SELECT 'prospective_student_athlete', 'recruitment_coach_id', recruitment_coach_id,
         recruitment_coach_id IN (SELECT id FROM coach) FROM prospective_student_athlete
  UNION ALL SELECT 'university_sport_team_map', 'university_id', university_id,
         university_id IN (SELECT id FROM university) FROM university_sport_team_map
  UNION ALL SELECT 'university_sport_team_map', 'sport_team_id', sport_team_id,
         sport_team_id IN (SELECT id FROM sport_team) FROM university_sport_team_map
  UNION ALL SELECT 'paperwork_form_batch', 'university_id', university_id,
         university_id IN (SELECT id FROM university) FROM paperwork_form_batch
  UNION ALL SELECT 'paperwork_form_batch', 'sport_team_id', sport_team_id,
         sport_team_id IN (SELECT id FROM sport_team) FROM paperwork_form_batch
  UNION ALL SELECT 'recruiting_form_batch', 'university_id', university_id,
         university_id IN (SELECT id FROM university) FROM recruiting_form_batch
  UNION ALL SELECT 'recruiting_form_batch', 'sport_team_id', sport_team_id,
         sport_team_id IN (SELECT id FROM sport_team) FROM recruiting_form_batch
  UNION ALL SELECT 'prospective_student_athlete', 'university_id', university_id,
         university_id IN (SELECT id FROM university) FROM prospective_student_athlete
  UNION ALL SELECT 'prospective_student_athlete', 'sport_team_id', sport_team_id,
         sport_team_id IN (SELECT id FROM sport_team) FROM prospective_student_athlete
  UNION ALL SELECT 'psa_questionnaire', 'university_id', university_id,
         university_id IN (SELECT id FROM university) FROM psa_questionnaire
  UNION ALL SELECT 'psa_questionnaire', 'sport_team_id', sport_team_id,
         sport_team_id IN (SELECT id FROM sport_team) FROM psa_questionnaire
  UNION ALL SELECT 'recruiting_material', 'university_id', university_id,
         university_id IN (SELECT id FROM university) FROM recruiting_material
  UNION ALL SELECT 'recruiting_material', 'sport_team_id', sport_team_id,
         sport_team_id IN (SELECT id FROM sport_team) FROM recruiting_material
) t
GROUP BY 1, 2
