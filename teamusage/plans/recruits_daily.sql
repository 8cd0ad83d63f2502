-- with: kept_recruits
SELECT day AS created_date, school, team, count(DISTINCT id) AS total_recruits,
       count(id) FILTER (is_added_through_questionnaire) AS added_through_questionnaire
FROM kept_recruits GROUP BY ALL
