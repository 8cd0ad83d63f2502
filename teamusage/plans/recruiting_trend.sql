-- with: recruits_daily, opening_selection
SELECT d.created_date, CAST(sum(d.total_recruits) AS BIGINT) AS total_recruits,
       CAST(sum(d.added_through_questionnaire) AS BIGINT) AS added_through_questionnaire
FROM recruits_daily d, opening_selection s
WHERE d.school = s.school AND d.team = s.team
GROUP BY 1
ORDER BY 1
