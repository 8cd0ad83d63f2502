-- with: recruit_roster, opening_selection
SELECT r.created_date, r.name, r.commitment_status, r.high_school_graduation_year, r.team, r.school,
       r.recruitment_coach_email, r.is_added_through_questionnaire
FROM recruit_roster r, opening_selection s
WHERE r.school = s.school AND r.team = s.team AND r.high_school_graduation_year = s.grad_year
