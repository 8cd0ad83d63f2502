-- with: recruits_daily, opening_selection
SELECT d.team, CAST(sum(d.total_recruits) AS BIGINT) AS total_recruits,
       CAST(sum(d.added_through_questionnaire) AS BIGINT) AS added_through_questionnaire
FROM recruits_daily d, opening_selection s
WHERE d.school = s.school AND d.created_date BETWEEN s.start_date AND s.end_date
GROUP BY 1
