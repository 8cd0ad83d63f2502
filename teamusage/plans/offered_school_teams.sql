SELECT m.university_id, u.name AS school, m.sport_team_id, st.name AS team
FROM university_sport_team_map m
JOIN university u ON u.id = m.university_id
JOIN sport_team st ON st.id = m.sport_team_id
