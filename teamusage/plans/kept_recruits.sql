-- with: eligible_schools
SELECT recruit.*, CAST(recruit.created_at AS DATE) AS day, eligible_schools.name AS school, sport_team.name AS team
FROM prospective_student_athlete AS recruit
SEMI JOIN coach ON coach.id = recruit.recruitment_coach_id
JOIN eligible_schools ON eligible_schools.id = recruit.university_id
JOIN sport_team ON sport_team.id = recruit.sport_team_id
