-- with: recruit_roster
SELECT recruitment_coach_email, CAST(count(*) AS BIGINT) AS recruits,
       CAST(count(DISTINCT school) AS BIGINT) AS schools,
       CAST(count(DISTINCT team) AS BIGINT) AS teams,
       CAST(count(*) FILTER (WHERE commitment_status = 'Signed') AS BIGINT) AS signed
FROM recruit_roster
GROUP BY 1
