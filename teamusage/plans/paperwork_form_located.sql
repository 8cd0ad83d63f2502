SELECT DISTINCT f.id, f.created_at, f.created_by_user_role, f.paperwork_form_status,
       b.university_id, b.sport_team_id, u.name AS school, st.name AS team
FROM paperwork_form f
JOIN paperwork_form_batch b ON f.paperwork_form_batch_id = b.id
JOIN university u ON b.university_id = u.id AND u.is_active IS TRUE AND u.is_test_data IS FALSE
JOIN sport_team st ON b.sport_team_id = st.id
