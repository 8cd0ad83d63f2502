SELECT area, u.id AS school_id, day, count(*) AS items
FROM (
  SELECT DISTINCT 'paperwork' AS area, f.id, b.university_id, CAST(f.created_at AS DATE) AS day
  FROM paperwork_form f JOIN paperwork_form_batch b ON f.paperwork_form_batch_id = b.id
  UNION ALL
  SELECT DISTINCT 'recruiting_forms', f.id, b.university_id, CAST(f.created_at AS DATE)
  FROM recruiting_form f JOIN recruiting_form_batch b ON f.recruiting_form_batch_id = b.id
  UNION ALL
  SELECT DISTINCT 'recruits', id, university_id, CAST(created_at AS DATE) FROM prospective_student_athlete
  UNION ALL
  SELECT DISTINCT 'questionnaires', r.id, q.university_id, CAST(r.submitted_at AS DATE)
  FROM psa_questionnaire_response r JOIN psa_questionnaire q ON r.psa_questionnaire_id = q.id
  UNION ALL
  SELECT DISTINCT 'materials', id, university_id, CAST(created_at AS DATE) FROM recruiting_material
  UNION ALL
  SELECT DISTINCT 'activity_logs', l.id, s.university_id, CAST(l.submitted_at AS DATE)
  FROM cara_logs l JOIN cara_logs_settings s ON l.cara_logs_settings_id = s.id
) i JOIN university u ON i.university_id = u.id
WHERE day <= DATE '2026-12-31' AND u.is_active AND NOT u.is_test_data
GROUP BY ALL
