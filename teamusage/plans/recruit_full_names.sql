SELECT id, concat(first_name, ' ', last_name) AS name FROM prospective_student_athlete
