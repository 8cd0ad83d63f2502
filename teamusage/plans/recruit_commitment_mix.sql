-- with: recruit_roster
SELECT school, team, high_school_graduation_year, commitment_status,
       CAST(count(*) AS BIGINT) AS recruits,
       CAST(count(*) FILTER (WHERE is_added_through_questionnaire IS TRUE) AS BIGINT)
         AS added_through_questionnaire
FROM recruit_roster
GROUP BY 1, 2, 3, 4
