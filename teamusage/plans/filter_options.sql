-- with: questionnaire_activity, recruit_roster
SELECT DISTINCT 'school' AS field, school AS value FROM questionnaire_activity
UNION ALL SELECT DISTINCT 'team', team FROM questionnaire_activity
UNION ALL SELECT DISTINCT 'grad_year', CAST(high_school_graduation_year AS VARCHAR) FROM recruit_roster
