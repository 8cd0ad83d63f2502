-- with: kept_recruits
SELECT day AS created_date,
       coalesce(first_name, '') || ' ' || coalesce(last_name, '') AS name,
       array_to_string(list_transform(regexp_extract_all(commitment_status, '[\p{L}\p{N}]+|[^\p{L}\p{N}]+'),
                                      lambda part: upper(part[1]) || lower(part[2:])), '') AS commitment_status,
       high_school_graduation_year, team, school,
       (SELECT any_value(email) FROM coach WHERE coach.id = recruitment_coach_id) AS recruitment_coach_email,
       is_added_through_questionnaire
FROM kept_recruits
