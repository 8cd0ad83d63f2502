-- with: program_schools
WITH answered AS (
  SELECT psa_questionnaire_id AS questionnaire, count(*) AS answers,
         count(*) FILTER (response_status = 'PENDING') AS pending,
         count(*) FILTER (response_status = 'DISMISSED') AS dismissed,
         count(acknowledged_at) FILTER (response_status = 'APPROVED') AS approved,
         min(submitted_at) AS earliest, max(submitted_at) AS latest
  FROM (SELECT DISTINCT * FROM psa_questionnaire_response) GROUP BY ALL
), offered AS (  -- a pair that is listed twice weighs twice in the status counts
  SELECT program_schools.name AS school, program_schools.id AS school_id, program_schools.division,
         sport_team.name AS team, asked.id AS questionnaire, asked.is_public,
         CAST(asked.created_at AS DATE) AS created_date, count(*) AS listed
  FROM university_sport_team_map AS pair
  JOIN program_schools ON program_schools.id = pair.university_id
  JOIN sport_team ON sport_team.id = pair.sport_team_id
  LEFT JOIN psa_questionnaire AS asked
    ON (asked.university_id, asked.sport_team_id) = (pair.university_id, pair.sport_team_id)
  GROUP BY ALL
)
SELECT created_date, school, school_id, division, team, is_public,
       if(is_public AND sum(answers) > 0, 'Active', 'Not Active') AS survey_is_active,
       coalesce(sum(answers), 0)::BIGINT AS submitted_responses,
       coalesce(sum(listed * pending), 0)::BIGINT AS pending_questionnaires,
       coalesce(sum(listed * dismissed), 0)::BIGINT AS dismissed_questionnaires,
       coalesce(sum(listed * approved), 0)::BIGINT AS approved_questionnaires,
       strftime(max(latest), '%Y-%m-%d') AS most_recent_submission,
       strftime(min(earliest), '%Y-%m-%d') AS first_submission
FROM offered LEFT JOIN answered USING (questionnaire)
GROUP BY created_date, school, school_id, division, team, is_public
