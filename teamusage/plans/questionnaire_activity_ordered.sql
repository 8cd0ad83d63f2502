-- with: questionnaire_activity
SELECT CAST(row_number() OVER (ORDER BY created_date NULLS LAST, division NULLS LAST,
         school NULLS LAST, school_id NULLS LAST, team NULLS LAST, is_public NULLS LAST,
         survey_is_active NULLS LAST, submitted_responses NULLS LAST,
         pending_questionnaires NULLS LAST, dismissed_questionnaires NULLS LAST,
         approved_questionnaires NULLS LAST, most_recent_submission NULLS LAST,
         first_submission NULLS LAST) AS BIGINT) AS position, *
FROM questionnaire_activity
