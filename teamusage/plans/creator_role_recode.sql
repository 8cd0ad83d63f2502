SELECT DISTINCT id, created_by_user_role AS raw_role,
       CASE WHEN created_by_user_role = 'COACH' THEN 'Coach' ELSE created_by_user_role END AS role
FROM recruiting_form
