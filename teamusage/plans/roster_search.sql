-- with: recruit_roster
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY created_date NULLS LAST, name NULLS LAST,
           commitment_status NULLS LAST, high_school_graduation_year NULLS LAST, team NULLS LAST,
           school NULLS LAST, recruitment_coach_email NULLS LAST,
           is_added_through_questionnaire NULLS LAST) AS BIGINT) AS position, *
  FROM recruit_roster
) t WHERE position BETWEEN 1 AND 25
