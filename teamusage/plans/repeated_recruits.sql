WITH entry AS (
  SELECT *, regexp_replace(trim(lower(first_name), ' '), ' +', ' ', 'g') AS given,
         regexp_replace(trim(lower(last_name), ' '), ' +', ' ', 'g') AS family
  FROM prospective_student_athlete WHERE university_id IS NOT NULL
)
SELECT university_id AS school_id, given || ' ' || family AS name, count(*) AS recruits,
       list(id ORDER BY id) AS recruit_ids, count(*) FILTER (is_added_through_questionnaire) AS through_questionnaire,
       count(DISTINCT sport_team_id) AS teams, count(DISTINCT high_school_graduation_year) AS graduation_years
FROM entry WHERE given <> '' AND family <> '' GROUP BY ALL HAVING count(*) > 1
