-- with: eligible_schools
WITH forms AS (SELECT DISTINCT * FROM recruiting_form)
SELECT CAST(forms.created_at AS DATE) AS created_date, forms.id,
       if(created_by_user_role = 'COACH', 'Coach', created_by_user_role) AS creator_role,
       forms.status, school.name AS school, sport_team.name AS team, school.is_cara_events_approval_on
FROM forms
JOIN recruiting_form_batch AS sent ON sent.id = forms.recruiting_form_batch_id
JOIN sport_team ON sport_team.id = sent.sport_team_id
JOIN university AS school ON school.id = sent.university_id
SEMI JOIN eligible_schools ON eligible_schools.id = school.id
